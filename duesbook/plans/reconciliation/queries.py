"""Reconciliation jobs and reports that read their input tables from a directory."""

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators.keys import Key
from duesbook.plans import DEFAULT_AS_OF_DATE
from duesbook.plans.reconciliation import findings
from duesbook.plans.reconciliation.job import (
    ReconciliationRun,
    compute_control_totals,
    run_reconciliation,
)
from duesbook.plans.reconciliation.reconcile import (
    MEMBER_KEY,
    MEMBER_PERIOD_KEY,
    Reconciliation,
    reconcile,
)
from duesbook.runtime import create_scratch_folder, scratch_scope
from duesbook.sources.tables import Tables, write_table


def reconcile_fees(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Run the full job and return the expected membership type, fee and balance for members who paid exactly once."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    return run_reconciliation(
        tables.members, tables.fees, tables.payments, store, as_of
    )["result"]


def reconcile_fees_per_period(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Run the full job on a multi-year ledger, allowing one payment per member per period."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    inputs = (tables.members, tables.fees, tables.payments)
    return run_reconciliation(*inputs, store, as_of, MEMBER_PERIOD_KEY)["result"]


def reconcile_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Simulate crash recovery: partially overwrite older outputs, resume the run, and return control totals."""
    store = store or create_scratch_folder(spark)
    tables = Tables(spark, data_dir)
    run_args = (tables.members, tables.fees, tables.payments, store)
    with scratch_scope():
        run = ReconciliationRun(*run_args, _years_before(as_of, 5))
        run.store_matches()
        run.finish()
        run.start_over(as_of)
        run.write(["result"])
    # As after a crash, the scratch tables are gone, so the restart relies only on the inputs and the output folder.
    outputs = run_reconciliation(*run_args, as_of, resume=True)
    return reduce(
        DataFrame.union,
        [compute_control_totals(name, df) for name, df in outputs.items()],
    )


def reconcile_age_in_period(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Reconcile each payment using the member's age in the payment's period rather than on the run date."""
    return _books(
        Tables(spark, data_dir), as_of, MEMBER_PERIOD_KEY
    ).result_by_age_in_period.select(
        "member_id",
        "period",
        "paid_date",
        "age",
        "expected_type",
        "fee",
        "amount",
        "wrong_amount",
        "balance",
    )


def result_changes_between_runs(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the findings that differ from a year earlier solely because of changes in member age."""
    current = _books(Tables(spark, data_dir), as_of)
    previous_year = replace(current, as_of=_years_before(as_of, 1))
    return findings.diff_results(previous_year.result, current.result)


def registered_type_fee_check(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Distinguish incorrect payments caused by an outdated registration from other errors."""
    tables = Tables(spark, data_dir)
    return findings.classify_wrong_amounts(_books(tables, as_of).result, tables.fees)


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    store: str | None = None,
) -> DataFrame:
    """Write the dashboard table: findings by period, expected type and city, with all subtotals."""
    store = store or create_scratch_folder(spark)
    summary = findings.dashboard_summary(_books(Tables(spark, data_dir), as_of).result)
    return write_table(summary, f"{store}/dashboard")


def type_mismatch_matrix(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Report the frequency and cost of each membership type mismatch."""
    return findings.type_mismatch_matrix(_books(Tables(spark, data_dir), as_of).result)


def approx_balance_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Estimate quantiles of each period's under- and overpayments."""
    return findings.balance_quantiles(_books(Tables(spark, data_dir), as_of).result)


def _years_before(day: date, years: int) -> date:
    return date(day.year - years, day.month, 1) + timedelta(days=day.day - 1)


def _books(
    tables: Tables, as_of: date, payment_key: Key = MEMBER_KEY
) -> Reconciliation:
    return reconcile(tables.members, tables.fees, tables.payments, as_of, payment_key)
