"""Release members from the duplicate quarantine when their records don't conflict."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import is_valid_date, written_date
from duesbook.functions.text import clean_text, empty_to_null
from duesbook.plans.register.cleaning import clean_register, materialize_duplicate_ids
from duesbook.plans.register.quality import FREE_TEXT_COLUMNS
from duesbook.runtime import run_in_parallel, materialize, scratch_scope
from duesbook.schemas import (
    DATED_MEMBERS,
    INT,
    LONG,
    MEMBER_DETAIL_COLUMNS,
    MEMBERS,
    build_schema,
)
from duesbook.sources.batch_tables import AppendLog, KeyedTable

_REGISTER_SCHEMA = build_schema(DATED_MEMBERS, age=INT, row_count=LONG)


def merge_consistent_duplicates(duplicates: DataFrame, as_of: date) -> DataFrame:
    """Merge duplicates into one clean row for each ID with a valid birth date and no conflicting values.

    Missing, empty or invalid values don't count as conflicts and may be filled from another duplicate.
    """
    birth_date = written_date(F.col("birth_date"))
    cleaned_columns = {
        name: empty_to_null(clean_text(name)) for name in FREE_TEXT_COLUMNS
    }
    cleaned_columns["birth_date"] = F.when(is_valid_date(birth_date, as_of), birth_date)
    conflict_flags = F.array(
        *[~F.equal_null(F.min(name), F.max(name)) for name in MEMBER_DETAIL_COLUMNS]
    )
    merged = (
        ops.known_rows(duplicates, "member_id")
        .withColumns(cleaned_columns)
        .groupBy("member_id")
        .agg(
            *[F.min(name).alias(name) for name in MEMBER_DETAIL_COLUMNS],
            F.count("*").alias("row_count"),
            F.array_contains(conflict_flags, True).alias("conflict"),
        )
    )
    return ops.fill_missing(
        ops.known_rows(merged, "birth_date").filter("NOT conflict").drop("conflict")
    )


class ValidatedRegister:
    """Stores the clean ``register``, with each member's source ``row_count``, and the duplicate ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        self.register = AppendLog(spark, f"{folder}/register", _REGISTER_SCHEMA)
        self.quarantine = KeyedTable(
            spark, f"{folder}/duplicate_members", MEMBERS, "member_id"
        )
        self._as_of = as_of

    @scratch_scope()
    def open(self, members: DataFrame) -> None:
        """Split the raw register into the clean and quarantine tables, unless they are already initialized."""
        clean_members = clean_register(members, self._as_of).withColumn(
            "row_count", F.lit(1)
        )
        run_in_parallel(
            members.sparkSession,
            lambda: self.register.append(clean_members, batch=0),
            lambda: self.quarantine.open(
                ops.rows_with_keys(
                    members, "member_id", materialize_duplicate_ids(members)
                )
            ),
        )

    @scratch_scope()
    def release(self) -> None:
        """Merge consistent duplicates into the register, and only then delete them from the quarantine."""
        merged = materialize(
            merge_consistent_duplicates(self.quarantine.read(), self._as_of)
        )
        new_members = merged.join(self.released(), "member_id", "left_anti")
        self.register.append(
            ops.with_age(new_members, "birth_date", "age", self._as_of)
        )
        self.quarantine.withdraw(merged)

    def released(self) -> DataFrame:
        """Return the members in the register that were released from the quarantine."""
        return self.register.read().filter(F.col("row_count") > 1).drop("age")
