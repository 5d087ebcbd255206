"""Clean and validate the member register for downstream jobs."""

from datetime import date

from pyspark.sql import DataFrame

from duesbook import operators as ops
from duesbook.functions.dates import age_on
from duesbook.runtime import materialize
from duesbook.sources.exports import write_quarantine
from duesbook.sources.tables import write_table


def materialize_duplicate_ids(members: DataFrame) -> DataFrame:
    """Materialize the duplicate member IDs so that their size is known before any table is shuffled."""
    return materialize(ops.repeated_keys(members, "member_id"))


def quarantine_duplicate_members(members: DataFrame, folder: str) -> ops.Split:
    """Quarantine all rows with a duplicate ID in ``folder`` as ``duplicate_members``, which is written even if empty.

    Their IDs, including repeats, are written to ``duplicate_numbers`` for use in splitting other tables.
    """
    valid, rejected = ops.split_duplicates(
        members, "member_id", materialize_duplicate_ids(members)
    )
    quarantined = write_quarantine(rejected, f"{folder}/duplicate_members")
    write_table(quarantined.select("member_id"), f"{folder}/duplicate_numbers")
    return ops.Split(valid, quarantined)


def quarantine_birth_dates(
    members: DataFrame, folder: str, as_of: date, skip_if_empty: bool = False
) -> ops.Split:
    """Parse the birth dates, and set aside the rows without a valid one as ``invalid_birth_dates`` in ``folder``."""
    valid, rejected = ops.split_invalid_dates(members, "birth_date", as_of)
    return ops.Split(
        valid,
        write_quarantine(
            rejected, f"{folder}/invalid_birth_dates", skip_if_empty=skip_if_empty
        ),
    )


def clean_register(members: DataFrame, as_of: date) -> DataFrame:
    """Return members with a unique ID and a valid birth date, with normalized values and an ``age`` column.

    Duplicates are detected before dates are validated, so dropping an invalid row can't make its duplicate unique.
    """
    return (
        ops.parse_date(members, "birth_date")
        .transform(ops.unique_rows, "member_id")
        .transform(ops.valid_date_rows, "birth_date", as_of)
        .transform(ops.fill_missing)
        .transform(ops.normalize_strings)
        .transform(ops.with_age, "birth_date", "age", as_of)
    )


def select_unique_members(members: DataFrame, *columns: str) -> DataFrame:
    """Select ``member_id`` and the given raw columns for members whose ID is present and unique."""
    return ops.unique_rows(
        ops.known_rows(members, "member_id").select("member_id", *columns), "member_id"
    )


def valid_members(members: DataFrame, as_of: date, *columns: str) -> DataFrame:
    """Select members with a unique ID and a valid ``birth_date``, with their ``age`` and the given raw columns.

    These are the billable members. Unlike ``clean_register``, this excludes rows with a missing ID.
    """
    unique_members = select_unique_members(
        ops.parse_date(members, "birth_date"), "birth_date", *columns
    )
    return ops.valid_date_rows(unique_members, "birth_date", as_of).withColumn(
        "age", age_on("birth_date", as_of)
    )
