"""Match payments with mistyped member IDs to candidate members."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.bands import is_age_in_band
from duesbook.plans.register.cleaning import valid_members
from duesbook.runtime import materialize

UNMATCHED_PAYMENT_COLUMNS = ["typed_id", "period", "amount"]


def with_typo_candidates(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Return a row per same-length ID that differs from ``id_col`` by one substitution or adjacent transposition."""
    id_text, position = F.col("_text"), F.col("_at")
    digit = F.substr(id_text, position, F.lit(1))
    next_digit = F.substr(id_text, position + 1, F.lit(1))
    replacements = F.array(
        *[F.lit(str(new_digit)) for new_digit in range(10)], F.concat(next_digit, digit)
    )
    first_digit_position = F.when(F.col(id_col) < 0, 2).otherwise(1)
    return (
        df.withColumn("_text", F.col(id_col).cast("string"))
        .withColumn(
            "_at", F.explode(F.sequence(first_digit_position, F.length(id_text)))
        )
        .withColumn("_slip", F.explode(replacements))
        .withColumn(output_col, F.overlay(id_text, "_slip", position).try_cast("long"))
        .filter(
            (F.col(output_col) != F.col(id_col))
            & (F.length(F.col(output_col).cast("string")) == F.length(id_text))
        )
        .drop("_text", "_at", "_slip")
    )


def suggest_owners(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """For each payment with an unknown ID, find members one typo away who owe exactly that fee for the period."""
    non_null_payments = ops.known_rows(payments.select("member_id", "period", "amount"))
    fee_matches = ops.FeeSchedule(fees).with_bands_priced_at(
        non_null_payments, "amount"
    )
    unknown_id_payments = ops.lookup_join(
        fee_matches, members.select("member_id").distinct(), "member_id", "left_anti"
    )
    distinct_unmatched = materialize(
        unknown_id_payments.withColumnRenamed("member_id", "typed_id").distinct()
    )

    member_ages = valid_members(members, as_of).select(
        F.col("member_id").alias("candidate_id"), "age"
    )
    candidate_ids = with_typo_candidates(
        distinct_unmatched.select("typed_id").distinct(), "typed_id", "candidate_id"
    )
    # Spark estimates only one candidate per typed ID, so force a sort-merge join to prevent an oversized broadcast.
    candidate_members = materialize(
        candidate_ids.hint("merge").join(member_ages, "candidate_id")
    )
    age_matches = ops.lookup_join(
        distinct_unmatched,
        candidate_members,
        "typed_id",
        where=is_age_in_band(F.col("age")),
    )
    paid_periods = payments.select(
        F.col("member_id").alias("candidate_id"), "period"
    ).distinct()
    candidates = age_matches.join(
        paid_periods, ["candidate_id", "period"], "left_anti"
    ).select(*UNMATCHED_PAYMENT_COLUMNS, "candidate_id")
    candidate_count = (
        F.count("*").over(Window.partitionBy(*UNMATCHED_PAYMENT_COLUMNS)).cast("int")
    )
    return (
        candidates.repartition(*UNMATCHED_PAYMENT_COLUMNS)
        .distinct()
        .withColumn("candidate_count", candidate_count)
    )
