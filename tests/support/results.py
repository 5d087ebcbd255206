"""Run catalog queries and cache their results for the tests."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from duesbook.catalog import QUERIES
from duesbook.runtime import scratch_scope


class QueryResultCache:
    """Cache of query results, keyed by query name and input folder name.

    Small jobs leave most cores idle, so results needed by later tests can be prefetched in the background.
    """

    def __init__(self, folders: dict[str, str], sessions: dict[str, SparkSession]):
        self._folders = folders
        self._sessions = sessions
        self._started: dict[tuple[str, str], Future] = {}
        self._soon = ThreadPoolExecutor(max_workers=3)
        self._later = ThreadPoolExecutor(max_workers=3)

    def __call__(self, name: str, folder: str) -> pa.Table:
        self.prefetch(name, folder)
        return self._started[name, folder].result()

    def prefetch(self, name: str, folder: str, urgent: bool = True) -> None:
        if (name, folder) not in self._started:
            self._started[name, folder] = (
                self._soon if urgent else self._later
            ).submit(self._compute, name, folder)

    def close(self) -> None:
        for pool in (self._soon, self._later):
            pool.shutdown(cancel_futures=True)

    def _compute(self, name: str, folder: str) -> pa.Table:
        with scratch_scope():
            return QUERIES[name](
                self._sessions[folder], self._folders[folder]
            ).toArrow()
