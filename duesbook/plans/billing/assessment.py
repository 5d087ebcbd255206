"""Each member's proper type in the period of the run date, whether or not they have paid."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.bands import is_age_in_band
from duesbook.functions.dates import DAYS_PER_YEAR, calendar_age_on
from duesbook.functions.text import clean_text
from duesbook.plans.register.cleaning import valid_members
from duesbook.sources.tables import write_table


def assess_fees(members: DataFrame, fees: DataFrame, as_of: date) -> DataFrame:
    """One row per valid member and band that covers them, or a single row with a ``band_count`` of 0."""
    schedule = ops.FeeSchedule(fees)
    billed = valid_members(members, as_of, "member_type").select(
        "member_id",
        "age",
        clean_text("member_type").alias("registered_type"),
        F.lit(as_of.year).alias("period"),
    )
    assessed = schedule.with_bands(
        schedule.with_lowest_fee(billed).drop("fee"), how="left"
    )
    flagged = ops.flag_type_mismatch(
        assessed, "registered_type", "expected_type", "wrong_type"
    )
    return flagged.select(
        "member_id",
        "age",
        "registered_type",
        "expected_type",
        "fee",
        "band_count",
        "wrong_type",
    )


def store_assessments(
    members: DataFrame, fees: DataFrame, path: str, as_of: date
) -> DataFrame:
    """Assess the period of ``as_of`` into a table partitioned by period, leaving the other periods alone."""
    return write_table(assess_fees(members, fees, as_of), f"{path}/period={as_of.year}")


def upcoming_type_changes(
    members: DataFrame, fees: DataFrame, as_of: date
) -> DataFrame:
    """The bands that members enter when they next grow a year older, and the day that happens."""
    ageing = valid_members(members, as_of).withColumns(
        {"new_age": F.col("age") + 1, "period": F.lit(as_of.year)}
    )
    entering = (
        ops.FeeSchedule(fees)
        .with_bands(ageing, "new_age")
        .filter(~is_age_in_band(F.col("age")))
    )
    return entering.select(
        "member_id",
        F.date_add("birth_date", DAYS_PER_YEAR * F.col("new_age")).alias("change_date"),
        "new_age",
        F.col("expected_type").alias("new_type"),
        F.col("fee").alias("new_fee"),
    )


def age_rule_differences(members: DataFrame, fees: DataFrame, as_of: date) -> DataFrame:
    """The members whom 365-day years make too old, and whether some band covers just one of their two ages."""
    early = (
        valid_members(members, as_of)
        .withColumn("calendar_age", calendar_age_on("birth_date", as_of))
        .filter(F.col("age") != F.col("calendar_age"))
    )
    either_age = F.explode(F.array("age", "calendar_age")).alias("either_age")
    both = early.select("*", either_age, F.lit(as_of.year).alias("period"))
    differs = is_age_in_band(F.col("age")) != is_age_in_band(F.col("calendar_age"))
    banded = ops.FeeSchedule(fees).with_bands(both, "either_age", how="left")
    return banded.groupBy(*early.columns).agg(
        (F.count_if(differs) > 0).alias("band_differs")
    )
