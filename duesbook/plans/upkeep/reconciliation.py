"""Incrementally update a stored reconciliation from register changes and new payments."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.plans.reconciliation.reconcile import (
    OUTPUTS,
    Reconciliation,
    equivalent_member_ids,
    reconcile,
)
from duesbook.plans.upkeep.ledger import StoredLedger
from duesbook.plans.upkeep.register import StoredRegister
from duesbook.runtime import run_in_parallel, materialize, scratch_scope
from duesbook.schemas import FEES, LONG, MEMBERS, PAYMENTS, build_schema
from duesbook.sources import files
from duesbook.sources.batch_tables import KeyedTable
from duesbook.sources.tables import conform_to_schema, content_digest, empty_table

# A payment count and one arbitrary payment per payer. This is the only ledger state the result depends on.
_PAYERS_SCHEMA = build_schema(PAYMENTS, row_count=LONG)


class StoredReconciliation:
    """Stores the result and three quarantine tables in ``folder``, alongside the source register and ledger.

    A member's output rows depend only on that member's inputs, so each batch reconciles only the changed IDs
    and never rescans historical payments. Outputs are derived from the *stored* register and ledger batches,
    so the next call completes any work left by a failure, regardless of which batch it is given.

    The fees and as-of date affect every row. Changing either requires a new folder, or ``ValueError`` is raised.
    """

    def __init__(self, spark: SparkSession, folder: str, fees: DataFrame, as_of: date):
        fingerprint = f"as of {as_of} with the fees {content_digest(conform_to_schema(fees, FEES))}"
        if not (stored_fingerprint := files.read_text(spark, f"{folder}/_RULES")):
            files.write_text(spark, f"{folder}/_RULES", fingerprint)
        elif stored_fingerprint != fingerprint:
            raise ValueError(
                f"{folder} is reconciled {stored_fingerprint}, not {fingerprint}"
            )
        self.register = StoredRegister(spark, f"{folder}/register")
        self.ledger = StoredLedger(spark, f"{folder}/ledger")
        self._spark = spark
        self._rules = reconcile(
            empty_table(spark, MEMBERS), fees, empty_table(spark, PAYMENTS), as_of
        )
        self._no_repeats = empty_table(spark, build_schema(member_id=LONG))
        self._payers = KeyedTable(
            spark, f"{folder}/payers", _PAYERS_SCHEMA, "member_id"
        )
        self._outputs = {
            name: KeyedTable(spark, f"{folder}/{name}", schema, "member_id")
            for name, schema in OUTPUTS.items()
        }

    @scratch_scope()
    def open(self, members: DataFrame, payments: DataFrame) -> None:
        """Write the initial inputs and reconciliation outputs, unless they already exist."""
        reconciliation = replace(self._rules, members=members, payments=payments)
        run_in_parallel(
            self._spark,
            partial(
                self._open_outputs,
                reconciliation,
                "duplicate_members",
                "duplicate_payments",
            ),
            partial(self.register.open, members),
            partial(self.ledger.open, payments),
            partial(self._payers.open, ops.one_row_per_key(payments, "member_id")),
        )
        # The remaining outputs reuse the payment counts and duplicate members written above.
        single_payments = self._payers.read(before=1).filter(F.col("row_count") == 1)
        precomputed = replace(
            reconciliation,
            payments=single_payments,
            stored_duplicates=self._outputs["duplicate_members"].read(before=1),
        )
        self._open_outputs(precomputed, "result", "invalid_birth_dates")

    def apply(self, changes: DataFrame, messages: DataFrame) -> None:
        """Ingest a batch of register changes and bank messages, and update the outputs for affected members."""
        batch_id = max(self.register.next_batch(), self.ledger.next_batch())
        run_in_parallel(
            self._spark,
            lambda: self.register.apply(changes, batch_id),
            lambda: self.ledger.load(messages, batch_id),
        )
        update_steps = (
            self._revise_result,
            self._revise_duplicates,
            self._revise_birth_dates,
        )
        for pending_batch_id in range(
            min(output.next_batch() for output in self._outputs.values()), batch_id + 1
        ):
            run_in_parallel(
                self._spark, *[partial(step, pending_batch_id) for step in update_steps]
            )

    def read(self, name: str = "result") -> DataFrame:
        # The result only contains members with a single payment, so it has no hot keys.
        return self._outputs[name].read(
            repeats=self._no_repeats if name == "result" else None
        )

    def _open_outputs(self, reconciliation: Reconciliation, *names: str) -> None:
        if missing_outputs := [
            name for name in names if not self._outputs[name].is_open()
        ]:
            reconciliation.write_each(
                lambda name, df: self._outputs[name].open(df), missing_outputs
            )

    @scratch_scope()
    def _revise_result(self, batch_id: int) -> None:
        new_payments = self.ledger.added_in(batch_id).select(*PAYMENTS.names)
        changed_ids = _expand_equivalent_ids(
            self.register.numbers_changed_in(batch_id).union(
                new_payments.select("member_id")
            )
        )
        stored_payers = self._payers.read(
            batch_id, changed_ids, repeats=self._no_repeats
        )
        partial_counts = stored_payers.union(
            new_payments.withColumn("row_count", F.lit(1))
        )
        payment_aggs = [
            F.first(name).alias(name) for name in PAYMENTS.names if name != "member_id"
        ]
        payers = partial_counts.groupBy("member_id").agg(
            *payment_aggs, F.sum("row_count").alias("row_count")
        )
        self._payers.replace(payers, batch=batch_id)

        updated_payers = self._payers.written_in(batch_id)
        single_payments = updated_payers.filter(F.col("row_count") == 1)
        # No IDs are added to this quarantine later, so its snapshot covers every possible hot key in the register.
        duplicate_members = self._outputs["duplicate_members"].latest_snapshot()
        members = materialize(
            self.register.read(
                batch_id + 1, _expand_equivalent_ids(single_payments), duplicate_members
            )
        )
        result = replace(self._rules, members=members, payments=single_payments).result
        # A changed ID with no payments has no result rows to delete.
        self._outputs["result"].replace(
            result, withdraw=_expand_equivalent_ids(updated_payers), batch=batch_id
        )

    def _revise_duplicates(self, batch_id: int) -> None:
        """Update both duplicate quarantines. A change leaves at most one row per ID, so no ID becomes a duplicate."""
        changed_ids = self.register.numbers_changed_in(batch_id)
        duplicate_members = self._outputs["duplicate_members"]
        duplicate_members.withdraw(changed_ids, batch_id)
        new_payments = self.ledger.added_in(batch_id)
        quarantined_payments = ops.rows_with_keys(
            new_payments,
            "member_id",
            duplicate_members.read(batch_id + 1, near=new_payments),
        )
        self._outputs["duplicate_payments"].add(
            quarantined_payments, withdraw=changed_ids, batch=batch_id
        )

    def _revise_birth_dates(self, batch_id: int) -> None:
        invalid = ops.invalid_date_rows(
            self.register.entered_in(batch_id), "birth_date", self._rules.as_of
        )
        self._outputs["invalid_birth_dates"].replace(
            invalid, self.register.numbers_changed_in(batch_id), batch_id
        )


def _expand_equivalent_ids(df: DataFrame) -> DataFrame:
    """Return the member IDs in ``df``, plus any IDs that map to the same result rows."""
    return df.select(F.explode(equivalent_member_ids("member_id")).alias("member_id"))
