"""Streaming ingestion and reconciliation of workbooks uploaded by clubs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.money import total
from duesbook.plans.reconciliation.reconcile import OUTPUTS
from duesbook.plans.workbooks.reconcile import reconcile_blocks
from duesbook.runtime import materialize
from duesbook.schemas import LONG, SHEETS, TEXT, TOTAL, build_schema
from duesbook.sources.batch_tables import AppendLog, KeyedTable
from duesbook.sources.sheets import decode_workbooks
from duesbook.streaming.job import StreamJob


class WorkbookIngestion(StreamJob):
    """Appends each upload's rows to the four ``outputs`` tables, then records its outcome in the ingestion log."""

    LOG = build_schema(
        workbook_id=LONG,
        club_id=LONG,
        status=TEXT,
        result_rows=LONG,
        wrong_type_rows=LONG,
        wrong_amount_rows=LONG,
        balance=TOTAL,
    )

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        super().__init__(spark, folder)
        self.outputs = {
            name: AppendLog(
                spark,
                f"{folder}/{name}",
                build_schema(build_schema(workbook_id=LONG), schema),
            )
            for name, schema in OUTPUTS.items()
        }
        self._log = KeyedTable(spark, f"{folder}/log", self.LOG, "workbook_id")
        self._as_of = as_of

    def transform(self, uploads: DataFrame) -> DataFrame:
        """Decode the files without a shuffle. The stream is stateless because the log tracks processed workbooks."""
        keyed_uploads = uploads.withColumn(
            "workbook_id", F.struct("workbook_id", "club_id")
        )
        blocks = decode_workbooks(keyed_uploads, SHEETS)
        return blocks.withColumns(
            {name: F.col("workbook_id")[name] for name in ("workbook_id", "club_id")}
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        blocks = self._first_deliveries(batch_df, batch)
        statuses, reconciliation = reconcile_blocks(blocks, self._as_of)
        reconciliation.write_each(
            lambda name, output_df: self.outputs[name].append(output_df, batch), OUTPUTS
        )
        result = self.outputs["result"].read_batch(batch)
        metrics = result.groupBy("workbook_id").agg(
            F.count("*").alias("result_rows"),
            F.count_if("wrong_type").alias("wrong_type_rows"),
            F.count_if("wrong_amount").alias("wrong_amount_rows"),
            total("balance").alias("balance"),
        )
        log_entries = (
            _uploads(blocks)
            .join(statuses, "workbook_id")
            .join(metrics, "workbook_id", "left")
        )
        self._log.add(log_entries.fillna(0, metrics.columns), batch=batch)

    def read(self) -> DataFrame:
        return self._log.read()

    def _first_deliveries(self, blocks: DataFrame, batch: int) -> DataFrame:
        """Drop blocks from redelivered uploads. The blocks are only shuffled if there are duplicates."""
        incoming_ids = _uploads(blocks).select("workbook_id")
        processed_ids = self._log.read(before=batch, keys=incoming_ids).select(
            "workbook_id"
        )
        if ops.repeated_keys(
            incoming_ids.union(processed_ids), "workbook_id"
        ).isEmpty():
            return blocks
        new_blocks = ops.rows_without_keys(blocks, "workbook_id", processed_ids)
        return materialize(
            new_blocks.dropDuplicates(["workbook_id", "sheet_name", "block"])
        )


def _uploads(blocks: DataFrame) -> DataFrame:
    return blocks.filter(F.col("sheet_name").isNull()).select("workbook_id", "club_id")
