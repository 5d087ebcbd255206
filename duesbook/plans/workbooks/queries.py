"""Entry points for the workbook jobs. Each reads its input tables from ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators.batches import split_into_batches
from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.reconciliation.reconcile import Quarantines, reconcile
from duesbook.plans.workbooks import quarantines, validation
from duesbook.plans.workbooks.club_registers import ClubRegisters
from duesbook.plans.workbooks.reconcile import reconcile_to_workbooks
from duesbook.runtime import create_scratch_folder
from duesbook.schemas import (
    FEE_SHEET,
    MEMBER_SHEET,
    MEMBERS,
    PAYMENT_SHEET,
    PAYMENTS,
    REPORT,
    SHEETS,
)
from duesbook.sources.exports import read_workbooks, write_workbooks
from duesbook.sources.sheets import profile_columns, decode_uploads, parse_sheet
from duesbook.sources.tables import Tables


def scan_member_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the member sheet of every workbook into one typed table."""
    blocks = decode_uploads(Tables(spark, data_dir).workbooks, [MEMBER_SHEET])
    return parse_sheet(blocks, MEMBER_SHEET, MEMBERS)


def scan_payment_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment sheet of every workbook into one table with decimal amounts and typed dates."""
    blocks = decode_uploads(Tables(spark, data_dir).workbooks, [PAYMENT_SHEET])
    return parse_sheet(blocks, PAYMENT_SHEET, PAYMENTS)


def scan_fee_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every club's fee sheet and flag which age groups can be parsed."""
    return validation.parse_club_fees(
        decode_uploads(Tables(spark, data_dir).workbooks, [FEE_SHEET])
    )


def normalize_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the headers of all workbooks and report collisions."""
    return validation.profile_header_variants(
        decode_uploads(Tables(spark, data_dir).workbooks)
    )


def infer_sheet_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sheet's column types from all cells of all workbooks."""
    return profile_columns(decode_uploads(Tables(spark, data_dir).workbooks)).drop(
        "position"
    )


def validate_workbooks(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Validate every upload and quarantine the invalid ones with their rejection reason."""
    store = store or create_scratch_folder(spark)
    return validation.validate_uploads(Tables(spark, data_dir).workbooks, store)


def workbook_cell_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cells that are silently read as null, such as text in an amount column, so clubs can fix them."""
    return validation.find_invalid_cells(
        decode_uploads(Tables(spark, data_dir).workbooks, SHEETS)
    )


def reconcile_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Reconcile each upload independently and write its result and quarantines as workbooks."""
    store = store or create_scratch_folder(spark)
    blocks = decode_uploads(Tables(spark, data_dir).workbooks, SHEETS)
    return reconcile_to_workbooks(blocks, f"{store}/clubs", as_of).result


def replace_club_registers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Incrementally load the uploads into one table that holds each club's latest valid register."""
    store = store or create_scratch_folder(spark)
    registers = ClubRegisters(spark, f"{store}/club_registers")
    for uploads in split_into_batches(Tables(spark, data_dir).workbooks, "workbook_id"):
        registers.load(uploads)
    return registers.read()


def export_result_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Export the reconciliation result as workbooks and read the exported rows back."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    target = f"{store}/result.xlsx"
    write_workbooks(
        reconcile(tables.members, tables.fees, tables.payments, as_of).result, target
    )
    return read_workbooks(spark, target, REPORT)


def export_quarantine_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Export the three quarantine tables as workbooks for manual review and read the exported rows back."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    target = f"{store}/quarantines.xlsx"
    quarantines.export_quarantines(
        spark, Quarantines(tables.members, tables.payments, as_of), target
    )
    return quarantines.union_quarantines(quarantines.read_quarantines(spark, target))
