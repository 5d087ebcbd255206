"""Payment cleaning jobs and ledger reports that read their input tables from a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.ledger import estimates, history, payments
from duesbook.runtime import create_scratch_folder
from duesbook.sources.tables import Tables, write_table


def split_duplicate_payments(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Keep payments from members who paid exactly once, and quarantine all payments on duplicate member IDs."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    return payments.quarantine_duplicate_payments(
        tables.payments, tables.members, store
    ).labelled()


def clean_payments(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write the cleaned payments used as input to the reconciliation."""
    store = store or create_scratch_folder(spark)
    single_payments = payments.get_single_payments(Tables(spark, data_dir).payments)
    return write_table(single_payments, f"{store}/payments")


def repeated_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments excluded by the single-payment rule."""
    return payments.get_repeated_payments(Tables(spark, data_dir).payments)


def enrich_payments(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Enrich the full payment history with each payer's cleaned details and age."""
    tables = Tables(spark, data_dir)
    return payments.with_payer_details(tables.payments, tables.members, as_of)


def payment_fee_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment that passes the single-payment rule to every fee for its period."""
    tables = Tables(spark, data_dir)
    return payments.fee_options(tables.payments, tables.fees)


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely double payments to refund, distinguishing them from instalments."""
    return payments.double_payments(Tables(spark, data_dir).payments)


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversals with no matching payment, which incorrectly put a member in arrears."""
    return payments.unmatched_reversals(Tables(spark, data_dir).payments)


def member_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce each payer's statement, with running totals."""
    return history.member_statements(Tables(spark, data_dir).payments)


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payment collection progress for each period."""
    return history.collection_progress(Tables(spark, data_dir).payments)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in later periods for each annual cohort of new payers."""
    tables = Tables(spark, data_dir)
    return history.retention_cohorts(tables.payments, tables.fees)


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct payer count for each month and its trailing year."""
    return estimates.estimate_distinct_payers(Tables(spark, data_dir).payments)


def approx_frequent_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect collective and placeholder member IDs by their disproportionate share of payments."""
    return estimates.find_frequent_payers(Tables(spark, data_dir).payments)
