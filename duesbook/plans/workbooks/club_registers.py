"""Maintain a consolidated table of all clubs' members from their uploaded workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.plans.workbooks.validation import OK, compute_workbook_statuses
from duesbook.runtime import materialize, scratch_scope
from duesbook.schemas import (
    INT,
    LONG,
    MEMBER_SHEET,
    MEMBERS,
    SHEETS,
    TIMESTAMP,
    build_schema,
)
from duesbook.sources.batch_tables import KeyedTable
from duesbook.sources.sheets import decode_uploads, parse_sheet

# Each club also has a marker row with a null sheet_row, which records its workbook even if it has no members.
_STORED_SCHEMA = build_schema(
    build_schema(club_id=LONG, workbook_id=LONG, sheet_row=INT),
    MEMBERS,
    uploaded_at=TIMESTAMP,
)


class ClubRegisters:
    """Stores the member sheet from each club's latest valid workbook, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _STORED_SCHEMA, "club_id")

    @scratch_scope()
    def load(self, uploads: DataFrame) -> None:
        """Ingest a batch of uploads, decoding only those newer than their club's stored workbook."""
        version = F.struct("uploaded_at", "workbook_id")
        stored_versions = self._table.read(where=F.col("sheet_row").isNull()).select(
            "club_id", version.alias("held")
        )
        newer_uploads = ops.lookup_join(
            uploads,
            stored_versions,
            "club_id",
            "left_anti",
            where=F.col("held") >= version,
        )
        blocks = materialize(decode_uploads(newer_uploads, SHEETS))
        valid_uploads = uploads.join(
            compute_workbook_statuses(blocks).filter(F.col("status") == OK),
            "workbook_id",
            "left_semi",
        )
        latest_versions = materialize(
            valid_uploads.groupBy("club_id")
            .agg(F.max(version).alias("won"))
            .select("club_id", "won.*")
        )
        members = parse_sheet(blocks, MEMBER_SHEET, MEMBERS).join(
            latest_versions, "workbook_id"
        )
        self._table.replace(
            members.unionByName(latest_versions, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        return self._table.read(where=F.col("sheet_row").isNotNull()).drop(
            "uploaded_at"
        )
