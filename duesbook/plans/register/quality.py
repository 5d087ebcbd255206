"""Data quality reports that show clerks what to fix in the member register."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import DATE_PATTERN, written_date
from duesbook.functions.text import clean_text
from duesbook.plans.ledger.payments import with_payment_totals
from duesbook.plans.register.cleaning import materialize_duplicate_ids
from duesbook.runtime import materialize
from duesbook.schemas import MEMBER_DETAIL_COLUMNS

FREE_TEXT_COLUMNS = [
    "first_name",
    "last_name",
    "gender",
    "member_type",
    "street",
    "city",
]


def birth_date_faults(members: DataFrame, as_of: date) -> DataFrame:
    """Summarize invalid birth dates by ``fault`` and ``shape`` (the raw string with each digit replaced by 9)."""
    raw_date = F.col("birth_date")
    fault = (
        F.when(raw_date.isNull(), "missing")
        .when(~raw_date.rlike(DATE_PATTERN), "format")
        .when(written_date(raw_date).isNull(), "impossible")
        .when(written_date(raw_date) > as_of, "future")
    )
    return (
        ops.key_counts(members.filter(fault.isNotNull()), "birth_date")
        .groupBy(
            fault.alias("fault"),
            F.regexp_replace(raw_date, "[0-9]", "9").alias("shape"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count(raw_date).alias("value_count"),
            F.min(raw_date).alias("example"),
        )
    )


def spelling_variants(members: DataFrame) -> DataFrame:
    """Return normalized values that have multiple raw spellings, with the most frequent spelling for display."""
    unpivoted = members.unpivot(
        [], FREE_TEXT_COLUMNS, "column_name", "spelling"
    ).filter(F.col("spelling").isNotNull())
    spelling_counts = ops.key_counts(unpivoted, ["column_name", "spelling"], "rows")
    return (
        spelling_counts.groupBy(
            "column_name", clean_text("spelling").alias("cleaned_value")
        )
        .agg(
            F.count("*").alias("variant_count"),
            F.sum("rows").alias("row_count"),
            F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias(
                "usual_spelling"
            ),
            F.max("rows").alias("usual_rows"),
        )
        .filter(F.col("variant_count") > 1)
    )


def postcode_city_mismatches(members: DataFrame) -> DataFrame:
    """Return members whose city differs from the one shared by a strict majority of members in their postcode."""
    addresses = ops.known_rows(members, "postcode").filter(F.trim("city") != "")
    addresses = addresses.select(
        "member_id", "postcode", clean_text("city").alias("city")
    )
    majority_cities = (
        ops.key_counts(addresses, ["postcode", "city"], "rows")
        .groupBy("postcode")
        .agg(
            F.max_by("city", "rows").alias("usual_city"),
            F.max("rows").alias("usual_rows"),
            F.sum("rows").alias("postcode_rows"),
        )
        .filter(2 * F.col("usual_rows") > F.col("postcode_rows"))
    )
    return ops.lookup_join(
        addresses,
        materialize(majority_cities),
        "postcode",
        where=F.col("city") != F.col("usual_city"),
    )


def duplicate_member_conflicts(members: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per duplicate member ID with its version count, conflicting columns and held payment totals."""
    duplicate_ids = ops.known_rows(materialize_duplicate_ids(members))
    duplicates = ops.rows_with_keys(members, "member_id", duplicate_ids)
    versions = ops.key_counts(
        ops.normalize_strings(duplicates), ["member_id", *MEMBER_DETAIL_COLUMNS]
    )
    differing_columns = [
        F.when(_has_multiple_values(name), name) for name in MEMBER_DETAIL_COLUMNS
    ]
    conflicts = versions.groupBy("member_id").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    return with_payment_totals(conflicts, payments)


def _has_multiple_values(name: str) -> Column:
    """Build an aggregate that is true if the column has multiple distinct values, counting null as a value."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
