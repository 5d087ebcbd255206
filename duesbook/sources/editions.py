"""Versioned export folders, which replace an export atomically without deleting any files.

Each export writes to a new ``edition-<number>`` folder under its target and commits it with a success marker.
The highest committed version is the current export: it supersedes the previous version atomically, and a failed job
leaves the previous version current. All workbook readers in this library see only the current version.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from duesbook.sources import files

_VERSION_PREFIX = "edition-"
_STARTED = "_STARTED"
_VERSION_MARKER_PATTERN = re.compile(f"((.*)/{_VERSION_PREFIX}([0-9]+)/){_STARTED}")


@contextmanager
def new_edition(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new folder and commit it as the current version of ``target`` if the block exits without an error."""
    folder = f"{target}/{_VERSION_PREFIX}{max(files.list_folder_numbers(spark, target, _VERSION_PREFIX), default=0) + 1}"
    files.write_text(spark, f"{folder}/{_STARTED}")
    yield folder
    files.write_text(spark, f"{folder}/{files.SUCCESS}")


def get_current_version(spark: SparkSession, target: str) -> str:
    """Return the folder of the latest committed version of ``target``."""
    for version in reversed(files.list_folder_numbers(spark, target, _VERSION_PREFIX)):
        if files.exists(spark, f"{target}/{_VERSION_PREFIX}{version}/{files.SUCCESS}"):
            return f"{target}/{_VERSION_PREFIX}{version}"
    raise FileNotFoundError(f"there is no complete export in {target}")


def filter_current_version_files(paths: Collection[str]) -> list[str]:
    """Return ``paths`` without the files that belong to uncommitted or superseded versions."""
    markers = sorted(
        filter(None, map(_VERSION_MARKER_PATTERN.fullmatch, paths)),
        key=lambda marker: int(marker[3]),
    )
    current_folders = {
        marker[2]: marker[1] for marker in markers if marker[1] + files.SUCCESS in paths
    }
    excluded_folders = tuple(
        {marker[1] for marker in markers} - set(current_folders.values())
    )
    return [path for path in paths if not path.startswith(excluded_folders)]
