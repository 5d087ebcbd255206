"""Entry points that run each operator in isolation on a directory of input tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.bands import parse_age_band
from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.ledger.payments import with_payer_details, get_single_payments
from duesbook.plans.reconciliation import reconcile as rules
from duesbook.runtime import create_scratch_folder
from duesbook.schemas import FEE_SHEET, FEES, PAYMENTS, REPORT, SHEET_HEADERS
from duesbook.sources import exports
from duesbook.sources.sheets import decode_uploads, parse_sheet
from duesbook.sources.tables import Tables

_PAYMENT_KEY = ["member_id", "period", "paid_date"]


def unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return register rows whose member ID occurs exactly once."""
    return ops.unique_rows(Tables(spark, data_dir).members, "member_id")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments for member IDs with more than one payment."""
    return ops.duplicate_rows(Tables(spark, data_dir).payments, "member_id")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's duplicate member IDs, one row per occurrence."""
    return ops.duplicate_keys(Tables(spark, data_dir).members, "member_id")


def rows_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose member ID is duplicated in the register."""
    tables = Tables(spark, data_dir)
    return ops.rows_with_keys(
        tables.payments, "member_id", ops.repeated_keys(tables.members, "member_id")
    )


def split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ledger by whether a member has one or multiple payments in a period."""
    return ops.split_duplicates(
        Tables(spark, data_dir).payments, rules.MEMBER_PERIOD_KEY
    ).labelled()


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the register's birth dates."""
    return ops.parse_date(Tables(spark, data_dir).members, "birth_date")


def valid_date_rows(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return register rows with a valid birth date."""
    return ops.valid_date_rows(Tables(spark, data_dir).members, "birth_date", as_of)


def invalid_date_rows(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return register rows whose birth date is missing, unparseable or in the future."""
    return ops.invalid_date_rows(Tables(spark, data_dir).members, "birth_date", as_of)


def split_invalid_dates(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Split the ledger by whether the payment date is valid."""
    return ops.split_invalid_dates(
        Tables(spark, data_dir).payments, "paid_date", as_of
    ).labelled()


def with_age(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Add each member's age to the raw register, or -1 if it is unknown."""
    return ops.with_age(Tables(spark, data_dir).members, "birth_date", "age", as_of)


def has_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of the three input tables contains any missing values."""
    tables = Tables(spark, data_dir)
    inputs = {
        "members": tables.members,
        "payments": tables.payments,
        "fees": tables.fees,
    }
    results = [
        ops.has_missing(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in inputs.items()
    ]
    return reduce(DataFrame.union, results)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the ledger with -1."""
    return ops.fill_missing(Tables(spark, data_dir).payments)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the register's column names."""
    return ops.normalize_headers(Tables(spark, data_dir).members)


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all string values in the register."""
    return ops.normalize_strings(Tables(spark, data_dir).members)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the register's column names and strings, and fill missing numeric values with -1."""
    return ops.clean_table(Tables(spark, data_dir).members)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the register's columns to the Norwegian headers used in club workbooks."""
    return ops.rename_columns(Tables(spark, data_dir).members, SHEET_HEADERS)


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the raw ledger to the raw register rows that have a unique member ID."""
    tables = Tables(spark, data_dir)
    return ops.enrich_left(
        tables.payments, ops.unique_rows(tables.members, "member_id"), "member_id"
    )


def join_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw payment to every raw fee in the same period."""
    tables = Tables(spark, data_dir)
    return ops.join_period(tables.payments, tables.fees, "period")


def parse_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the age group bounds in all clubs' fee sheets, dropping rows that can't be parsed."""
    fees = parse_sheet(
        decode_uploads(Tables(spark, data_dir).workbooks, [FEE_SHEET]), FEE_SHEET, FEES
    )
    return ops.parse_band(
        fees.filter(parse_age_band("age_group").readable), "age_group"
    )


def band_join(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Join every payment, including duplicates, to the fees matching its period and the payer's age."""
    ledger = _ledger_with_age_bands(Tables(spark, data_dir), as_of)
    return ledger.select(
        *_PAYMENT_KEY, "age", "age_group", "min_age", "max_age", "expected_type", "fee"
    )


def flag_type_mismatch(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Flag ``band_join`` rows where the payer's registered type differs from the expected type."""
    types = _ledger_with_age_bands(Tables(spark, data_dir), as_of).select(
        *_PAYMENT_KEY, "registered_type", "expected_type"
    )
    return ops.flag_type_mismatch(
        types, "registered_type", "expected_type", "wrong_type"
    )


def flag_amount_mismatch(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Flag ``band_join`` rows where the amount paid differs from the fee."""
    amounts = _ledger_with_age_bands(Tables(spark, data_dir), as_of).select(
        *_PAYMENT_KEY, "fee", "amount"
    )
    return ops.flag_amount_mismatch(amounts, "amount", "fee", "wrong_amount")


def with_balance(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute the balance (fee minus amount paid) for each ``band_join`` row."""
    amounts = _ledger_with_age_bands(Tables(spark, data_dir), as_of).select(
        *_PAYMENT_KEY, "fee", "amount"
    )
    return ops.with_balance(amounts, "fee", "amount", "balance")


def project_report(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Project ``band_join`` rows to the report schema, giving the result with duplicate payments included."""
    return ops.project_report(
        rules.with_findings(_ledger_with_age_bands(Tables(spark, data_dir), as_of)),
        REPORT.names,
    )


def reconcile(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the reconciliation result as a single lazy plan, without writing anything."""
    tables = Tables(spark, data_dir)
    return rules.reconcile(tables.members, tables.fees, tables.payments, as_of).result


def write_quarantine(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Quarantine ledger rows that are exact duplicates, and return the written rows."""
    store = store or create_scratch_folder(spark)
    duplicates = ops.duplicate_rows(Tables(spark, data_dir).payments, PAYMENTS.names)
    return exports.write_quarantine(duplicates, f"{store}/entered_twice")


def write_workbooks(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Export the cleaned payments as workbooks and read them back."""
    store = store or create_scratch_folder(spark)
    output_path = f"{store}/payments.xlsx"
    exports.write_workbooks(
        get_single_payments(Tables(spark, data_dir).payments), output_path
    )
    return exports.read_workbooks(spark, output_path, PAYMENTS)


def _ledger_with_age_bands(tables: Tables, as_of: date) -> DataFrame:
    ledger = with_payer_details(tables.payments, tables.members, as_of)
    return ops.FeeSchedule(ops.fill_missing(tables.fees)).with_bands(ledger)
