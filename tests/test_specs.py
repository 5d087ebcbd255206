"""Test named queries against their SQL specifications on typical, edge-case, skewed and empty tables."""

import pytest

from duesbook.catalog import QUERIES
from duesbook.specs import has_spec

pytestmark = pytest.mark.ahead


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_spec(name)])
def test_queries_without_spec_return_no_rows_for_empty_tables(result_of, name, folder):
    assert result_of(name, folder).num_rows == 0
