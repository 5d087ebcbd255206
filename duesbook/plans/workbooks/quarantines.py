"""Export the three quarantine tables as workbooks for manual review."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.plans.reconciliation.reconcile import QUARANTINES, Quarantines
from duesbook.sources import files
from duesbook.sources.editions import get_current_version, new_edition
from duesbook.sources.exports import read_parts, require_workbook_name, write_parts
from duesbook.sources.tables import empty_table

_MEMBER_LISTING_COLUMNS = [
    "first_name",
    "last_name",
    "street",
    "birth_text",
    "birth_date",
]
_PAYMENT_LISTING_COLUMNS = ["amount", "period", "paid_date"]


def export_quarantines(
    spark: SparkSession, quarantines: Quarantines, target: str
) -> str:
    """Write a new version of ``target`` with one folder of workbooks per quarantine, and return its path.

    The duplicate quarantines are always written. The invalid birth date quarantine is skipped if empty.
    """
    require_workbook_name(target)
    with new_edition(spark, target) as folder:

        def export_quarantine(name: str, df: DataFrame) -> None:
            write_parts(
                df, f"{folder}/{name}", skip_if_empty=name == "invalid_birth_dates"
            )

        quarantines.write_each(export_quarantine, QUARANTINES)
    return folder


def read_quarantines(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read each quarantine table from the latest export to ``target``."""
    folder = get_current_version(spark, target)
    return {
        name: (
            read_parts(spark, f"{folder}/{name}", schema)
            if files.exists(spark, f"{folder}/{name}")
            else empty_table(spark, schema)
        )
        for name, schema in QUARANTINES.items()
    }


def union_quarantines(quarantines: dict[str, DataFrame]) -> DataFrame:
    """Union the three quarantine tables. Unparsed birth dates are returned in ``birth_text``."""
    duplicate_members = quarantines["duplicate_members"].withColumnRenamed(
        "birth_date", "birth_text"
    )
    tables = quarantines | {"duplicate_members": duplicate_members}
    labelled_dfs = [
        df.withColumn("quarantine", F.lit(name)) for name, df in tables.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(
        "quarantine", "member_id", *_MEMBER_LISTING_COLUMNS, *_PAYMENT_LISTING_COLUMNS
    )
