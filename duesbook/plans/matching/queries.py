"""Matching jobs that read their input tables from a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.matching import allocation, identities, strays
from duesbook.sources.tables import Tables


def resolve_merged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merge chains to the surviving member ID so that historical payments can be credited to it."""
    tables = Tables(spark, data_dir)
    return identities.resolve_merges(tables.member_changes, tables.payments)


def duplicate_person_clusters(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Cluster member IDs that belong to the same person."""
    return identities.cluster_duplicate_members(Tables(spark, data_dir).members, as_of)


def similar_member_pairs(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find members with the same birth date and nearly the same name."""
    return identities.find_similar_members(Tables(spark, data_dir).members, as_of)


def suggest_payment_owners(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Suggest candidate members for each payment with a mistyped member ID."""
    tables = Tables(spark, data_dir)
    return strays.suggest_owners(tables.members, tables.fees, tables.payments, as_of)


def allocate_anonymous_payments(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Allocate payments with a null or collective member ID to outstanding fees, using each payment at most once."""
    tables = Tables(spark, data_dir)
    return allocation.allocate_payments(
        tables.members, tables.fees, tables.payments, as_of
    )
