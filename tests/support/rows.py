"""Helpers for building and comparing small test DataFrames."""

import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duesbook.schemas import TABLES

AS_OF = date(2025, 1, 1)


def arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict] = ()
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(map(tuple, rows))


def column(df: DataFrame, name: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        df.select(name).toArrow().column(0).to_pylist(),
        key=lambda value: (value is not None, value),
    )


def write_tables(folder: Path, parts: int = 1, **tables: list[tuple | dict]) -> str:
    """Write every table to ``folder``, split round-robin across ``parts`` Parquet files. Omitted tables are empty."""
    for name, schema in TABLES.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            rows = tables.get(name, [])[part::parts]
            pq.write_table(
                arrow_table(schema, rows),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def explain_output(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def count_shuffles(df: DataFrame, *column_names: str) -> int:
    """Count the planned shuffles whose input has all the given columns. ``df`` must not have been executed yet."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", explain_output(df), re.MULTILINE
    )
    return sum(
        set(column_names) <= set(re.findall(r"(\w+)#\d", columns)) for columns in inputs
    )


def capture_write_plans(monkeypatch, module, writer_name: str) -> dict[str, list[str]]:
    """Patch a module's write function to record the physical plan of each DataFrame, keyed by output folder."""
    plans = defaultdict(list)
    original_write = getattr(module, writer_name)

    def capture_and_write(df: DataFrame, folder: str, *args):
        plans[folder].append(physical_plan(df))
        return original_write(df, folder, *args)

    monkeypatch.setattr(module, writer_name, capture_and_write)
    return plans


def money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of 2025."""
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def member(
    member_id: int | None, birth_date: str | None = "15.06.1990", **columns
) -> dict:
    defaults = dict(
        first_name="Kari",
        last_name="Lie",
        gender="K",
        member_type="Senior",
        street="Storgata 1",
    )
    return (
        dict(
            member_id=member_id,
            birth_date=birth_date,
            postcode=1500,
            city="Moss",
            **defaults,
        )
        | columns
    )


def payment(
    member_id: int | None,
    amount: float | None = 900,
    period: int | None = 2024,
    **columns,
) -> dict:
    return (
        dict(
            member_id=member_id,
            amount=money(amount),
            period=period,
            paid_date=date(2024, 2, 1),
        )
        | columns
    )


def make_fee(
    member_type: str | None,
    period: int | None,
    amount: float | None,
    age_group: str | None,
) -> dict:
    return dict(
        member_type=member_type, period=period, fee=money(amount), age_group=age_group
    )


def make_change(
    change_id: int, hours: float, change_type: str, member_id: int, **columns
) -> dict:
    payload = member(member_id) if change_type == "upsert" else {"member_id": member_id}
    return (
        dict(
            change_id=change_id,
            changed_at=timestamp_at(hours),
            change_type=change_type,
            **payload,
        )
        | columns
    )


def make_message(
    message_id: int, hours: float, member_id: int | None, **columns
) -> dict:
    return dict(
        message_id=message_id,
        booked_at=timestamp_at(hours),
        **payment(member_id, **columns),
    )
