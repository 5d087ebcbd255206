"""Fee schedule, assessment and balance queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook import operators as ops
from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.billing import assessment, balances, schedules
from duesbook.runtime import create_scratch_folder
from duesbook.sources.exports import write_quarantine
from duesbook.sources.tables import Tables, write_table


def load_fee_bands(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Validate and clean the fee schedule, then write it with numeric bounds. Fails on unparseable age groups."""
    store = store or create_scratch_folder(spark)
    schedule = ops.FeeSchedule(ops.fill_missing(Tables(spark, data_dir).fees))
    return write_table(schedule.bands, f"{store}/fee_bands")


def fee_band_coverage(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find gaps and overlaps in each period's age bands, and count the affected members."""
    tables = Tables(spark, data_dir)
    return schedules.band_coverage(tables.members, tables.fees, tables.payments, as_of)


def fee_draft_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Project revenue from all valid members under each draft schedule, and quarantine unparseable drafts."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    write_quarantine(
        schedules.rejected_drafts(tables.fee_drafts), f"{store}/rejected_drafts"
    )
    return schedules.draft_revenue(tables.members, tables.fee_drafts, as_of)


def assess_member_fees(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Write each member's expected type and fee for the upcoming period."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    path = f"{store}/assessments"
    return assessment.store_assessments(tables.members, tables.fees, path, as_of)


def upcoming_type_changes(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find members who age into another membership type during the coming year."""
    tables = Tables(spark, data_dir)
    return assessment.upcoming_type_changes(tables.members, tables.fees, as_of)


def age_rule_differences(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find members whose age in 365-day years exceeds their calendar age."""
    tables = Tables(spark, data_dir)
    return assessment.age_rule_differences(tables.members, tables.fees, as_of)


def member_period_balances(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Sum each member's instalments per period, and compare the total with the fee for their age."""
    return _balances(Tables(spark, data_dir), as_of)


def refunds_and_arrears(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Net each member's balances across all periods, and write the refunds and claims tables."""
    store = store or create_scratch_folder(spark)
    return balances.store_refunds_and_claims(
        _balances(Tables(spark, data_dir), as_of), store
    )


def top_debtors_by_city(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the top ten debtors in each city."""
    return balances.top_debtors_by_city(
        _balances(Tables(spark, data_dir), as_of, "city")
    )


def unpaid_members(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find members with no payments for the previous year. The reconciliation does not report them."""
    tables = Tables(spark, data_dir)
    return balances.unpaid_members(tables.members, tables.fees, tables.payments, as_of)


def _balances(tables: Tables, as_of: date, *columns: str) -> DataFrame:
    return balances.period_balances(
        tables.members, tables.fees, tables.payments, as_of, *columns
    )
