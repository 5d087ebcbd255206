"""Fault injection for simulating a job failure between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from duesbook.sources.batch_tables import AppendLog


@contextmanager
def failing_on_write_to(table: Path) -> Iterator[None]:
    """Make appends under the ``table`` directory fail, and assert that the block raises the injected error."""
    original_append = AppendLog.append

    def fail_or_append(log, *args, **kwargs):
        if Path(log.path).is_relative_to(table):
            raise OSError("simulated outage")
        return original_append(log, *args, **kwargs)

    with mock.patch.object(AppendLog, "append", fail_or_append), pytest.raises(
        Exception, match="simulated outage"
    ):
        yield
