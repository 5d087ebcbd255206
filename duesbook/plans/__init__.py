"""Batch jobs, with one package per domain.

Each package's modules transform DataFrames. Its ``queries`` module runs them against a data directory through
functions that take ``(spark, data_dir)``, and its ``.sql`` files specify the expected results.

Where needed, a query also takes the run date ``as_of`` and an output directory ``store``. If ``store`` is omitted,
output goes to a scratch directory.
"""

from datetime import date

# Default run date for the named queries.
DEFAULT_AS_OF_DATE = date(2025, 1, 1)
