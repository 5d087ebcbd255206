"""Evaluate active and draft fee schedules against the member register."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.bands import parse_age_band
from duesbook.functions.money import total
from duesbook.plans.register.cleaning import valid_members


def band_coverage(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return the member ages in a band gap or overlap for each period, with member and payer counts."""
    member_ages = valid_members(members, as_of).select("member_id", "age")
    coverage_issues = (
        ops.FeeSchedule(fees)
        .priced_headcounts(member_ages)
        .filter(F.col("band_count") != 1)
    )
    payers = (
        ops.known_rows(payments.select("member_id", "period"))
        .distinct()
        .join(member_ages, "member_id")
    )
    payer_counts = ops.key_counts(payers, ["period", "age"], "payer_count")
    return coverage_issues.join(payer_counts, ["period", "age"], "left").select(
        "period",
        "age",
        F.when(F.col("band_count") == 0, "gap").otherwise("overlap").alias("problem"),
        "band_count",
        "member_count",
        F.coalesce("payer_count", F.lit(0)).alias("payer_count"),
    )


def rejected_drafts(drafts: DataFrame) -> DataFrame:
    """The drafts that could never be in force, with each of their unreadable age groups."""
    return (
        drafts.filter(~parse_age_band("age_group").readable)
        .select("draft_id", "age_group")
        .distinct()
    )


def draft_revenue(members: DataFrame, drafts: DataFrame, as_of: date) -> DataFrame:
    """Return projected revenue and counts of priced and unpriced members for each valid draft and period.

    Members are pre-aggregated by age, so additional drafts need no extra scans of the members table.
    """
    valid_drafts = ops.rows_without_keys(drafts, "draft_id", rejected_drafts(drafts))
    priced = ops.FeeSchedule(valid_drafts, scope=["draft_id"]).priced_headcounts(
        valid_members(members, as_of)
    )
    periods = ops.known_rows(valid_drafts.select("draft_id", "period")).distinct()

    def count_members(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("member_count"))), F.lit(0))

    return (
        periods.join(priced, ["draft_id", "period"], "left")
        .groupBy("draft_id", "period")
        .agg(
            count_members(F.col("fee").isNotNull()).alias("priced_members"),
            count_members(F.col("fee").isNull()).alias("unpriced_members"),
            count_members(F.col("band_count") > 1).alias("overlap_members"),
            total(F.col("fee") * F.col("member_count")).alias("revenue"),
        )
    )
