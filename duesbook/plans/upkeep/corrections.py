"""Write the expected membership types from the reconciliation back to the register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.plans.reconciliation.reconcile import reconcile
from duesbook.schemas import BOOLEAN, MEMBERS, MISSING, TEXT, build_schema
from duesbook.sources.batch_tables import AppendLog, KeyedTable

_REGISTER_SCHEMA = build_schema(MEMBERS, previous_type=TEXT, corrected=BOOLEAN)
_LOG_SCHEMA = build_schema(
    member_id=MEMBERS["member_id"].dataType, previous_type=TEXT, new_type=TEXT
)


def find_type_corrections(result: DataFrame) -> DataFrame:
    """Return ``new_type`` for members with a wrong type and exactly one result row, so the fix is unambiguous."""
    unique_results = ops.unique_rows(
        result.select("member_id", "expected_type", "wrong_type"), "member_id"
    )
    mismatches = ops.known_rows(unique_results.filter("wrong_type"), "expected_type")
    return mismatches.select("member_id", F.col("expected_type").alias("new_type"))


class CorrectedRegister:
    """A stored register whose membership types are corrected by reconciliation, with an audit ``log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = AppendLog(spark, f"{folder}/log", _LOG_SCHEMA)
        self._register = KeyedTable(
            spark, f"{folder}/register", _REGISTER_SCHEMA, "member_id"
        )

    def open(self, members: DataFrame) -> None:
        """Write the uncorrected register, unless the table is already initialized."""
        self._register.open(
            members.withColumns(
                {"previous_type": F.lit(None), "corrected": F.lit(False)}
            )
        )

    def correct(self, fees: DataFrame, payments: DataFrame, as_of: date) -> None:
        """Log the corrections, then apply them. After a failure in between, a retry applies the logged ones."""
        batch_id = self._register.next_batch()
        members = self.read().select(*MEMBERS.names)
        corrections = find_type_corrections(
            reconcile(members, fees, payments, as_of).result
        )
        # A result row with ID -1 may belong to a member with a missing ID; members who share ID -1 have no result row.
        duplicate_sentinel_ids = ops.repeated_keys(
            members.filter(F.col("member_id") == MISSING), "member_id"
        )
        previous_types = members.select(
            "member_id", F.col("member_type").alias("previous_type")
        )
        log_entries = ops.lookup_join(
            previous_types,
            corrections.join(duplicate_sentinel_ids, "member_id", "left_anti"),
            "member_id",
        )
        self.log.append(log_entries, batch_id)
        members_to_correct = ops.lookup_join(
            members, self.log.read_batch(batch_id), "member_id"
        )
        updates = members_to_correct.withColumns(
            {"member_type": F.col("new_type"), "corrected": F.lit(True)}
        )
        self._register.replace(updates, batch=batch_id)

    def read(self) -> DataFrame:
        return self._register.read()
