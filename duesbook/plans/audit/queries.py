"""Audit queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.audit import dispositions, inputs, sampling
from duesbook.plans.reconciliation.reconcile import reconcile
from duesbook.sources.tables import Tables


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in each column of the three input tables."""
    tables = Tables(spark, data_dir)
    return inputs.missing_value_profile(
        {"members": tables.members, "payments": tables.payments, "fees": tables.fees}
    )


def key_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary and foreign keys that the source declares but doesn't enforce."""
    tables = Tables(spark, data_dir)
    return inputs.key_constraint_check(tables.members, tables.fees, tables.payments)


def payment_dispositions(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Report whether each payment was reconciled and, if not, which rule rejected it."""
    tables = Tables(spark, data_dir)
    return dispositions.payment_dispositions(
        tables.members, tables.fees, tables.payments, as_of
    )


def control_totals(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute per-period totals showing that reconciled, quarantined and dropped amounts sum to the input."""
    tables = Tables(spark, data_dir)
    return dispositions.control_totals(
        tables.members, tables.fees, tables.payments, as_of
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Draw a deterministic stratified sample of reconciled payments."""
    tables = Tables(spark, data_dir)
    return sampling.audit_sample(
        reconcile(tables.members, tables.fees, tables.payments, as_of).result
    )
