"""Helpers for querying a folder of Parquet tables with DuckDB."""

import os
from collections import Counter

import duckdb
import pyarrow as pa

from duesbook.schemas import TABLES
from duesbook.specs import spec_sql
from tests.support.rows import bag


def connect(folder: str, *specs: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's tables and the given SQL specs registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    for name in specs:
        connection.sql(spec_sql(name)).create_view(name)
    return connection


def run_spec(folder: str, name: str) -> pa.Table:
    """Run the named query's SQL spec to get its expected result."""
    with connect(folder) as connection:
        return connection.sql(spec_sql(name)).to_arrow_table()


def run_spec_rows(folder: str, name: str) -> Counter:
    return bag(run_spec(folder, name))
