"""Incremental jobs on a directory of input tables. Each runs an initial load, then processes the backlog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators.batches import split_into_batches
from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.upkeep import type_history
from duesbook.plans.upkeep.corrections import CorrectedRegister
from duesbook.plans.upkeep.ledger import StoredLedger
from duesbook.plans.upkeep.reconciliation import StoredReconciliation
from duesbook.plans.upkeep.register import StoredRegister
from duesbook.plans.upkeep.releases import ValidatedRegister
from duesbook.runtime import create_scratch_folder
from duesbook.sources.tables import Tables


def merge_member_changes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Apply member inserts, updates and deletes to the stored register."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    register = StoredRegister(spark, store)
    register.open(tables.members)
    for changes in split_into_batches(tables.member_changes, "change_id"):
        register.apply(changes)
    return register.read()


def merge_payment_feed(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Append each bank message to the stored ledger exactly once."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    ledger = StoredLedger(spark, store)
    ledger.open(tables.payments)
    for messages in split_into_batches(tables.payment_feed, "message_id"):
        ledger.load(messages)
    return ledger.read()


def incremental_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None
) -> DataFrame:
    """Incrementally update the stored reconciliation result from register changes and new payments."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    reconciliation = StoredReconciliation(spark, store, tables.fees, as_of)
    reconciliation.open(tables.members, tables.payments)
    backlog = zip(
        split_into_batches(tables.member_changes, "change_id"),
        split_into_batches(tables.payment_feed, "message_id"),
    )
    for changes, messages in backlog:
        reconciliation.apply(changes, messages)
    return reconciliation.read()


def correct_member_types(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None
) -> DataFrame:
    """Write the expected membership types back to the stored register and log the changes."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    register = CorrectedRegister(spark, store)
    register.open(tables.members)
    register.correct(tables.fees, tables.payments, as_of)
    return register.read()


def release_duplicate_members(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None
) -> DataFrame:
    """Merge consistent quarantined duplicates into one row per member and release them to the clean register."""
    store = store or create_scratch_folder(spark)
    register = ValidatedRegister(spark, store, as_of)
    register.open(Tables(spark, data_dir).members)
    register.release()
    return register.released()


def member_type_history(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each member's registered type."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    history = type_history.StoredTypeHistory(spark, store)
    history.open(tables.members)
    for changes in split_into_batches(tables.member_changes, "change_id"):
        history.apply(changes)
    return history.read()


def payments_with_type_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new payment with the fee for the payer's membership type at booking time."""
    tables = Tables(spark, data_dir)
    return type_history.payments_with_type_in_force(
        tables.members, tables.member_changes, tables.payment_feed, tables.fees
    )
