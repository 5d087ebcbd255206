"""Entry points for register cleaning and data quality reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.register import cleaning, quality
from duesbook.runtime import create_scratch_folder
from duesbook.sources.tables import Tables, write_table


def split_duplicate_members(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Split members by whether their ID is unique, and quarantine the duplicates."""
    store = store or create_scratch_folder(spark)
    return cleaning.quarantine_duplicate_members(
        Tables(spark, data_dir).members, store
    ).labelled()


def split_invalid_birth_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Parse birth dates and quarantine members whose date is missing, unparseable or in the future."""
    store = store or create_scratch_folder(spark)
    members = Tables(spark, data_dir).members
    return cleaning.quarantine_birth_dates(members, store, as_of).labelled()


def clean_member_register(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Write the cleaned register, with unique IDs, valid birth dates, normalized strings and ages."""
    store = store or create_scratch_folder(spark)
    register = cleaning.clean_register(Tables(spark, data_dir).members, as_of)
    return write_table(register, f"{store}/register")


def birth_date_faults(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Summarize invalid birth dates by rejection reason and raw format, which the quarantine doesn't retain."""
    return quality.birth_date_faults(Tables(spark, data_dir).members, as_of)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw spellings that normalize to the same value."""
    return quality.spelling_variants(Tables(spark, data_dir).members)


def postcode_city_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose city differs from the majority city of their postcode."""
    return quality.postcode_city_mismatches(Tables(spark, data_dir).members)


def duplicate_member_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicate member ID for manual review."""
    tables = Tables(spark, data_dir)
    return quality.duplicate_member_conflicts(tables.members, tables.payments)
