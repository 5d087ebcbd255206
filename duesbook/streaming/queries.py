"""Entry points that run each streaming job over all data available in a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.runtime import create_scratch_folder
from duesbook.sources.tables import Tables
from duesbook.streaming.headcount import TypeHeadcount
from duesbook.streaming.intake import WorkbookIngestion
from duesbook.streaming.payments import (
    DailyReceipts,
    MemberBalances,
    PaymentRating,
    UniquePayments,
)
from duesbook.streaming.unknown_payers import UnknownPayers


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None
) -> DataFrame:
    """Reconcile workbooks as they arrive, each exactly once, and log the outcomes."""
    store = store or create_scratch_folder(spark)
    job = WorkbookIngestion(spark, store, as_of)
    return job.catch_up(Tables(spark, data_dir).stream("workbooks"))


def stream_rate_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None
) -> DataFrame:
    """Check each incoming payment against the member's expected fee."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    job = PaymentRating(spark, store, tables.members, tables.fees, as_of)
    return job.catch_up(tables.stream("payment_feed"))


def stream_sole_payments(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Enforce one payment per member, retracting an accepted payment if the member pays again."""
    store = store or create_scratch_folder(spark)
    return UniquePayments(spark, store).catch_up(
        Tables(spark, data_dir).stream("payment_feed")
    )


def stream_member_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None
) -> DataFrame:
    """Update balances per member and period as instalments arrive."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    job = MemberBalances(
        spark, store, tables.members, tables.fees, tables.payments, as_of
    )
    return job.catch_up(tables.stream("payment_feed"))


def stream_daily_receipts(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Incrementally aggregate receipts by payment date."""
    store = store or create_scratch_folder(spark)
    return DailyReceipts(spark, store).catch_up(
        Tables(spark, data_dir).stream("payment_feed")
    )


def stream_type_headcount(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain member counts by type from change events that may arrive out of order."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    return TypeHeadcount(spark, store, tables.members).catch_up(
        tables.stream("member_changes")
    )


def stream_match_unknown_payers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Match payments from unregistered member IDs to enrolments, and report those that remain unmatched."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    job = UnknownPayers(spark, store, tables.members)
    return job.catch_up(tables.stream("payment_feed"), tables.stream("member_changes"))
