"""Run the reconciliation and write its outputs to a folder, with safe recovery from interruptions."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duesbook.operators.keys import Key
from duesbook.plans.reconciliation.reconcile import MEMBER_KEY, OUTPUTS, reconcile
from duesbook.schemas import FEES, MEMBERS, MONEY, PAYMENTS, TOTAL
from duesbook.sources import files
from duesbook.sources.tables import source_digest, with_standard_columns, write_table

_RUN_RECORD = "_RUN"
_SCHEMA = "_SCHEMA"


class ReconciliationRun:
    """A run that writes the result and three quarantine tables to ``folder``, overwriting any earlier outputs.

    Input tables may use the standard column names or the Norwegian headers. Extra columns in ``members`` and
    ``payments`` are preserved in the quarantine tables.

    The run ID, settings and input digests are recorded in the folder at startup, and in each output once it is
    complete, so ``read_outputs`` never returns a mix of two runs. With ``resume``, an unfinished run with the same
    settings and inputs is continued and its completed outputs are kept. Otherwise a new run is started.
    """

    def __init__(
        self,
        members: DataFrame,
        fees: DataFrame,
        payments: DataFrame,
        folder: str,
        as_of: date | None = None,
        payment_key: Key = MEMBER_KEY,
        resume: bool = False,
    ):
        members = with_standard_columns(members, MEMBERS, "members")
        fees = with_standard_columns(fees, FEES, "fees")
        payments = with_standard_columns(payments, PAYMENTS, "payments")
        self._books = reconcile(members, fees, payments, as_of, payment_key)
        self._spark = members.sparkSession
        self._folder = folder
        self._inputs = [source_digest(table) for table in (members, fees, payments)]
        self._start(resume)

    def store_matches(self) -> None:
        """Materialize the payment-to-member join for any run date to reuse. It has the lifetime of a scratch table."""
        self._books = self._books.with_stored_matches()

    def start_over(self, as_of: date) -> None:
        """Start a new run on the same inputs with run date ``as_of``, resetting all outputs to pending."""
        self._books = replace(self._books, as_of=as_of)
        self._start(resume=False)

    def pending(self) -> list[str]:
        """Return the names of the outputs this run has not written yet."""
        return [
            name
            for name in OUTPUTS
            if _record(self._spark, f"{self._folder}/{name}") != self._record
        ]

    def write(self, output_names: Sequence[str]) -> None:
        """Write the named outputs in parallel."""
        if output_names:
            self._books.write_each(self._store, output_names)

    def finish(self) -> dict[str, DataFrame]:
        """Write any pending outputs and return all four stored outputs."""
        self.write(self.pending())
        return read_outputs(self._spark, self._folder)

    def _start(self, resume: bool) -> None:
        settings = {
            "as_of": self._books.as_of.isoformat(),
            "payment_key": self._books.payment_key,
            "inputs": self._inputs,
        }
        self._record = _record(self._spark, self._folder)
        if not (resume and self._record.get("settings") == settings and self.pending()):
            self._record = {"run": uuid.uuid4().hex, "settings": settings}
            files.write_text(
                self._spark, f"{self._folder}/{_RUN_RECORD}", json.dumps(self._record)
            )

    def _store(self, name: str, df: DataFrame) -> None:
        write_table(df, f"{self._folder}/{name}")
        files.write_text(
            self._spark, f"{self._folder}/{name}/{_SCHEMA}", df.schema.json()
        )
        files.write_text(
            self._spark,
            f"{self._folder}/{name}/{_RUN_RECORD}",
            json.dumps(self._record),
        )


def run_reconciliation(
    members: DataFrame,
    fees: DataFrame,
    payments: DataFrame,
    folder: str,
    as_of: date | None = None,
    payment_key: Key = MEMBER_KEY,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Execute a full ``ReconciliationRun``. Fails before writing if a column is missing or an age group is invalid."""
    return ReconciliationRun(
        members, fees, payments, folder, as_of, payment_key, resume
    ).finish()


def read_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four outputs from ``folder``. Raises ``RuntimeError`` unless the latest run wrote all of them."""
    latest_run = _record(spark, folder)
    if unfinished := [
        name
        for name in OUTPUTS
        if not latest_run or _record(spark, f"{folder}/{name}") != latest_run
    ]:
        raise RuntimeError(
            f"the latest run in {folder} has not written {', '.join(unfinished)}"
        )
    return {name: _read_output(spark, f"{folder}/{name}") for name in OUTPUTS}


def _read_output(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{folder}/{_SCHEMA}"))
    )
    return spark.read.schema(schema).parquet(folder)


def compute_control_totals(output_name: str, df: DataFrame) -> DataFrame:
    """Compute a single row of control totals for a stored output."""
    amount = F.col("amount") if "amount" in df.columns else F.lit(None).cast(MONEY)
    return df.agg(
        F.lit(output_name).alias("output_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("member_id").alias("member_count"),
        F.sum(amount).cast(TOTAL).alias("amount"),
    )


def _record(spark: SparkSession, folder: str) -> dict:
    """Read the run record from ``folder``, returning an empty dict if the file is missing or truncated."""
    try:
        return json.loads(files.read_text(spark, f"{folder}/{_RUN_RECORD}"))
    except json.JSONDecodeError:
        return {}
