"""Queries that train and apply the models on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.learning import (
    anomalies,
    forecast,
    member_types,
    risks,
    same_person,
    segments,
)
from duesbook.sources.tables import Tables


def learn_same_person(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Train a record linkage model on older reviewed pairs, and score the newer and unlabelled pairs."""
    tables = Tables(spark, data_dir)
    return same_person.score_pairs(
        tables.members, tables.reviewed_pairs, date(as_of.year - 1, 1, 1)
    )


def learn_type_without_birth_date(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Predict each member's correct type from their registered type and payments alone."""
    tables = Tables(spark, data_dir)
    return member_types.predict_member_types(
        tables.members, tables.fees, tables.payments, as_of
    )


def learn_lapse_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Predict which payers won't pay next year, so that they are reminded first."""
    tables = Tables(spark, data_dir)
    return risks.predict_lapse_risk(tables.members, tables.payments, as_of)


def learn_wrong_amount_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Predict which members will pay an incorrect total, so that they can get a clearer bill."""
    tables = Tables(spark, data_dir)
    return risks.predict_wrong_amount_risk(
        tables.members, tables.fees, tables.payments, as_of
    )


def payer_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Cluster paying members into five segments by age, number of periods paid and use of instalments."""
    tables = Tables(spark, data_dir)
    return segments.payer_segments(tables.members, tables.payments, as_of)


def forecast_monthly_receipts(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Forecast each city's monthly income for last year from prior years, alongside the actuals."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_receipts(tables.members, tables.payments, as_of.year - 1)


def unusual_payments(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Rank payments by how anomalous their amount or timing is for the member's age, period and payment history."""
    tables = Tables(spark, data_dir)
    return anomalies.unusual_payments(
        tables.members, tables.fees, tables.payments, as_of
    )
