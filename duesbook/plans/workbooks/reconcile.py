"""End-to-end reconciliation of any number of workbooks in one run, with the outputs written as workbooks."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.operators.keys import Key
from duesbook.plans.reconciliation.reconcile import (
    MEMBER_KEY,
    OUTPUTS,
    QUARANTINES,
    Reconciliation,
    reconcile,
)
from duesbook.plans.workbooks.validation import OK, compute_workbook_statuses
from duesbook.runtime import run_in_parallel, materialize, task_count
from duesbook.schemas import (
    FEE_SHEET,
    MEMBER_SHEET,
    PAYMENT_SHEET,
    SHEET_HEADERS,
    SHEETS,
)
from duesbook.sources.cells import render_row_xml
from duesbook.sources.editions import new_edition
from duesbook.sources.exports import write_lines, write_quarantine
from duesbook.sources.sheets import decode_workbooks, parse_sheet
from duesbook.sources.tables import write_table
from duesbook.sources.workbook_files import read_workbook_files

# These outputs are written for each club even when empty. Invalid birth dates are written only if there are any.
_REQUIRED_OUTPUTS = ["result", "duplicate_members", "duplicate_payments"]


class WorkbookRun(NamedTuple):
    folder: str
    result: DataFrame
    refused: DataFrame


def reconcile_blocks(
    blocks: DataFrame, as_of: date | None = None, payment_key: Key = MEMBER_KEY
) -> tuple[DataFrame, Reconciliation]:
    """Return every workbook's status and a reconciliation of the accepted workbooks, scoped by ``workbook_id``.

    ``blocks`` is scanned several times, so it should be materialized. Every output keeps its source ``sheet_row``,
    and the quarantines keep whole rows, as described in ``parse_sheet``.
    """

    def read_accepted_rows(sheet: str) -> DataFrame:
        accepted_blocks = blocks.join(
            statuses.filter(F.col("status") == OK), "workbook_id", "left_semi"
        )
        return materialize(
            parse_sheet(
                accepted_blocks, sheet, SHEETS[sheet], whole_rows=sheet != FEE_SHEET
            )
        )

    statuses = materialize(compute_workbook_statuses(blocks))
    readers = [
        partial(read_accepted_rows, sheet)
        for sheet in (MEMBER_SHEET, FEE_SHEET, PAYMENT_SHEET)
    ]
    members, fees, payments = run_in_parallel(blocks.sparkSession, *readers)
    return statuses, reconcile(
        members,
        fees,
        payments,
        as_of,
        payment_key,
        scope=["workbook_id"],
        carry=["sheet_row"],
    )


def reconcile_workbook_folder(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date | None = None,
    payment_key: Key = MEMBER_KEY,
) -> WorkbookRun:
    """Run ``reconcile_to_workbooks`` on one ``.xlsx`` file or on all such files under a folder."""
    blocks = decode_workbooks(read_workbook_files(spark, source), SHEETS)
    return reconcile_to_workbooks(blocks, target, as_of, payment_key)


def reconcile_to_workbooks(
    blocks: DataFrame,
    target: str,
    as_of: date | None = None,
    payment_key: Key = MEMBER_KEY,
) -> WorkbookRun:
    """Reconcile workbooks and write the outputs to a new version of ``target``.

    Each accepted workbook's result and quarantines are written with Norwegian headers to
    ``accepted/<workbook_id>/``, and ``tables`` holds the same rows for all workbooks combined. Rows keep their source
    sheet order. Quarantined rows also keep the club's extra columns and any cell that doesn't match its column's
    type. Rejected workbooks are listed in the ``refused`` table with their status and any read error.
    """
    spark = blocks.sparkSession
    blocks = materialize(blocks)
    statuses, reconciliation = reconcile_blocks(blocks, as_of, payment_key)
    accepted_ids = statuses.filter(F.col("status") == OK).select("workbook_id")
    errors = blocks.filter("NOT readable").select("workbook_id", "fault")
    rejected = (
        statuses.filter(F.col("status") != OK)
        .select("workbook_id", "status")
        .join(errors, "workbook_id", "left")
    )
    tables = {}
    with new_edition(spark, target) as folder:

        def write_output(name: str, rows: DataFrame) -> None:
            tables[name] = write_table(rows, f"{folder}/tables/{name}")
            _write_club_workbooks(
                name, tables[name], accepted_ids, f"{folder}/accepted"
            )

        reconciliation.write_each(write_output, OUTPUTS)
        rejected = write_quarantine(rejected, f"{folder}/refused")
    return WorkbookRun(folder, tables["result"].drop("sheet_row"), rejected)


def _write_club_workbooks(
    name: str, rows: DataFrame, accepted_ids: DataFrame, folder: str
) -> None:
    """Write one output as ``<workbook_id>/<name>.xlsx``. The sheet row limit bounds the skew from any one workbook."""
    columns = OUTPUTS[name].names
    num_partitions = task_count(rows)
    if name in _REQUIRED_OUTPUTS:
        rows = rows.unionByName(accepted_ids, allowMissingColumns=True)
    # Render the XML after the shuffle, since the raw values are a fraction of its size.
    sort_columns = ["workbook_id", F.asc_nulls_last("sheet_row"), *columns]
    row_xml = render_row_xml(
        rows, columns, F.col("other_cells") if name in QUARANTINES else None
    )
    lines = (
        rows.repartition(num_partitions, "workbook_id")
        .sortWithinPartitions(*sort_columns)
        .withColumn("file", F.concat_ws("/", "workbook_id", F.lit(name)))
        .withColumn("cells", F.when(F.col("sheet_row").isNotNull(), row_xml))
    )
    write_lines(lines, folder, [SHEET_HEADERS[column] for column in columns])
