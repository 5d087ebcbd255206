"""Reconciliation rules, expressed as lazy query plans over member, fee and payment DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.dates import age_on, is_valid_date, period_start
from duesbook.operators.keys import Key, key_columns
from duesbook.runtime import (
    run_in_parallel,
    is_small,
    materialize,
    scratch_scope,
    repartition_if_small,
)
from duesbook.schemas import DATED_MEMBERS, FEES, MEMBERS, MISSING, PAYMENTS, REPORT

MEMBER_KEY = ("member_id",)
MEMBER_PERIOD_KEY = ("member_id", "period")

QUARANTINES = {
    "duplicate_members": MEMBERS,
    "duplicate_payments": PAYMENTS,
    "invalid_birth_dates": DATED_MEMBERS,
}
OUTPUTS = {"result": REPORT} | QUARANTINES


@dataclass(frozen=True, eq=False)
class Quarantines:
    """Raw rows quarantined for manual review. Each table's query plan is built on first access.

    If precomputed ``duplicate_members`` are passed as ``stored_duplicates``, duplicate IDs and hot keys are detected
    from them instead of from the full members table.
    """

    members: DataFrame
    payments: DataFrame
    as_of: date
    scope: Sequence[str] = ()
    stored_numbers: DataFrame | None = None
    stored_duplicates: DataFrame | None = None

    @property
    def member_key(self) -> list[str]:
        return [*self.scope, "member_id"]

    @property
    def shared_numbers(self) -> DataFrame:
        """Member IDs that occur more than once in the members table."""
        return (
            ops.repeated_keys(self._repeats, self.member_key)
            if self.stored_numbers is None
            else self.stored_numbers
        )

    @cached_property
    def duplicate_members(self) -> DataFrame:
        """All member rows with a duplicate member ID."""
        if self.stored_duplicates is not None:
            return self.stored_duplicates
        return self._by_shared_number(self.members, "left_semi")

    @cached_property
    def duplicate_payments(self) -> DataFrame:
        """All payments whose member ID is duplicated in the members table."""
        return self._by_shared_number(self.payments, "left_semi")

    @cached_property
    def invalid_birth_dates(self) -> DataFrame:
        """Members with a unique ID and a missing, unparseable or future birth date, with the date column parsed."""
        invalid_members = ops.invalid_date_rows(self.members, "birth_date", self.as_of)
        return self._by_shared_number(
            invalid_members, "left_anti", self.stored_duplicates
        )

    def output(self, name: str) -> DataFrame:
        """Return the DataFrame for the given name in ``OUTPUTS``."""
        return getattr(self, name)

    @scratch_scope()
    def write_each(
        self, write_fn: Callable[[str, DataFrame], object], output_names: Iterable[str]
    ) -> None:
        """Call ``write_fn`` on each named output in parallel.

        Unless already materialized, duplicate member IDs are computed once and kept only for the duration of this call.
        """
        outputs = self._with_stored_numbers()

        def write_output(name: str) -> None:
            write_fn(name, outputs.output(name))

        run_in_parallel(
            self.members.sparkSession,
            *[partial(write_output, name) for name in output_names]
        )

    def _with_stored_numbers(self) -> "Quarantines":
        return (
            replace(self, stored_numbers=materialize(self.shared_numbers))
            if self.stored_numbers is None
            else self
        )

    @property
    def _repeats(self) -> DataFrame:
        """The smallest available table that contains all members with a duplicate ID."""
        return (
            self.members if self.stored_duplicates is None else self.stored_duplicates
        )

    def _by_shared_number(
        self, df: DataFrame, how: str, duplicates: DataFrame | None = None
    ) -> DataFrame:
        return ops.lookup_join(
            df,
            self.shared_numbers,
            self.member_key,
            how,
            nulls_match=True,
            repeats=duplicates,
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Reconciliation(Quarantines):
    """The quarantine tables and the reconciliation result. See ``reconcile``."""

    schedule: ops.FeeSchedule
    payment_key: Sequence[str]
    carry: Sequence[str] = ()
    stored_matches: DataFrame | None = None

    def with_stored_matches(self) -> "Reconciliation":
        """Return a copy with the matched payments materialized to scratch storage for reuse with any run date."""
        reconciliation = self._with_stored_numbers()
        reconciliation = replace(
            reconciliation,
            stored_duplicates=materialize(reconciliation.duplicate_members),
        )
        return replace(
            reconciliation, stored_matches=materialize(reconciliation.matched_payments)
        )

    @cached_property
    def matched_payments(self) -> DataFrame:
        """Payments with a unique payment key joined to members with a unique ID, before string normalization.

        Duplicates are detected on the narrow side, so the wide member rows are shuffled only once, in the final join. A
        null ID and a literal -1 are counted separately but match each other. Both counts are therefore kept in one row
        keyed by the cleaned ID, which lets the joins reuse the aggregation's partitioning.
        """
        if self.stored_matches is not None:
            return self.stored_matches
        payments = self.payments.select(*self.scope, *PAYMENTS.names, *self.carry)
        unique_payments = _filter_unique_payments(
            payments, [*self.scope, *self.payment_key]
        ).join(self._sharing(), self.member_key, "left")
        members = self.members.select(
            *self.scope, *MEMBERS.names, F.col("member_id").isNull().alias("is_blank")
        )
        is_duplicate_id = F.when(F.col("is_blank"), F.col("blank_is_shared")).otherwise(
            F.col("typed_is_shared")
        )
        matched = ops.lookup_join(
            _fill_missing_member_id(members),
            unique_payments,
            self.member_key,
            where=~is_duplicate_id.eqNullSafe(True),
            broadcast=is_small(payments),
            repeats=_fill_missing_member_id(self._repeats),
        )
        matched = repartition_if_small(
            matched.drop("is_blank", "blank_is_shared", "typed_is_shared"), like=members
        )
        # Defer date parsing and string cleaning until after the join, since most members have no unique payment.
        parsed = ops.parse_date(ops.fill_missing(matched), "birth_date")
        return ops.rename_columns(parsed, {"member_type": "registered_type"})

    @cached_property
    def result(self) -> DataFrame:
        """One row per matched payment and fee in its period whose age band covers the payer's age on the run date."""
        return self._rate(
            ops.with_age(self.matched_payments, "birth_date", "age", self.as_of)
        )

    @cached_property
    def result_by_age_in_period(self) -> DataFrame:
        """The result using the payer's age on 1 January of the period, which better suits historical payments."""
        valid_birth_date = F.when(
            is_valid_date(F.col("birth_date"), self.as_of), F.col("birth_date")
        )
        age = F.coalesce(
            age_on(valid_birth_date, period_start(F.col("period"))), F.lit(MISSING)
        )
        return self._rate(self.matched_payments.withColumn("age", age))

    def _sharing(self) -> DataFrame:
        """Return duplicate member IDs after cleaning, with separate flags for non-null and null duplicates."""
        df, min_count = (
            (self._repeats, 2)
            if self.stored_numbers is None
            else (self.stored_numbers, 1)
        )
        non_null_count = F.count("member_id")
        return (
            df.groupBy(
                *self.scope, F.coalesce("member_id", F.lit(MISSING)).alias("member_id")
            )
            .agg(
                (non_null_count >= min_count).alias("typed_is_shared"),
                (F.count("*") - non_null_count >= min_count).alias("blank_is_shared"),
            )
            .filter("typed_is_shared OR blank_is_shared")
        )

    def _rate(self, payments_with_age: DataFrame) -> DataFrame:
        """Join to fee bands and build the report. An invalid birth date gives a negative age, which matches no band."""
        return (
            self.schedule.with_bands(payments_with_age)
            .transform(
                ops.normalize_strings, keep=[*self.scope, "expected_type", "age_group"]
            )
            .transform(with_findings)
            .transform(ops.project_report, [*self.scope, *REPORT.names, *self.carry])
        )


def _fill_missing_member_id(df: DataFrame) -> DataFrame:
    return df.fillna(MISSING, ["member_id"])


def _filter_unique_payments(payments: DataFrame, key: list[str]) -> DataFrame:
    """Return payments whose raw ``key`` occurs exactly once, with null member IDs replaced by -1."""
    if "member_id" not in key:
        return _fill_missing_member_id(ops.unique_rows(payments, key))
    return aggregate_by_key(payments, key).filter("rows = 1").drop("rows", "is_blank")


def aggregate_by_key(df: DataFrame, key: Sequence[str] = MEMBER_KEY) -> DataFrame:
    """One row per raw ``key``, under its cleaned number, with its count of ``rows`` and the other columns' maxima.

    ``is_blank`` tells a missing number from a typed -1. The two are counted side by side in one group, so the result
    is partitioned by the cleaned key, and a join on that needn't shuffle it again.
    """
    value_cols = [name for name in df.columns if name not in key]

    def build_aggregate_struct(is_blank: bool) -> Column:
        condition = F.col("is_blank") == is_blank
        max_values = [
            F.max(F.when(condition, F.col(name))).alias(name) for name in value_cols
        ]
        return F.struct(
            F.lit(is_blank).alias("is_blank"),
            F.count_if(condition).alias("rows"),
            *max_values
        )

    flagged = _fill_missing_member_id(
        df.withColumn("is_blank", F.col("member_id").isNull())
    )
    aggregated = flagged.groupBy(*key).agg(
        F.array(build_aggregate_struct(True), build_aggregate_struct(False)).alias(
            "both"
        )
    )
    return aggregated.select(*key, F.inline("both")).filter("rows > 0")


def equivalent_member_ids(id_col: str) -> Column:
    """Return an array of the raw member IDs that equal ``id_col`` after cleaning, where null and -1 are equivalent."""
    cleaned_id = F.coalesce(id_col, F.lit(MISSING))
    return F.when(cleaned_id == MISSING, F.array(cleaned_id, F.lit(None))).otherwise(
        F.array(cleaned_id)
    )


def with_findings(banded: DataFrame) -> DataFrame:
    """Add ``wrong_type``, ``wrong_amount`` and ``balance`` to payments already joined to a fee band."""
    return (
        banded.transform(
            ops.flag_type_mismatch, "registered_type", "expected_type", "wrong_type"
        )
        .transform(ops.flag_amount_mismatch, "amount", "fee", "wrong_amount")
        .transform(ops.with_balance, "fee", "amount", "balance")
    )


def reconcile(
    members: DataFrame,
    fees: DataFrame,
    payments: DataFrame,
    as_of: date | None = None,
    payment_key: Key = MEMBER_KEY,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> Reconciliation:
    """Reconcile payments against the member register and the fee schedule on ``as_of``, which defaults to today.

    1. Exclude members with a duplicate ID and payments with a duplicate ``payment_key``. The default key is
       the member ID alone, so if a member pays twice, both payments are excluded.
    2. Exclude members without a valid birth date.
    3. Fill numeric nulls with -1 and normalize strings.
    4. Join each payment to every fee in its period whose age band covers the payer's age.

    ``scope`` lists non-null columns, present in all three tables, that separate independent datasets. ``carry``
    lists extra payment columns to pass through to the result. Quarantine tables keep all their source columns.
    Raises ``ValueError`` if the schedule contains an unparseable age group.
    """
    schedule = ops.FeeSchedule(
        ops.fill_missing(fees.select(*scope, *FEES.names)), scope
    )
    as_of = as_of or date.today()
    key = key_columns(payment_key)
    return Reconciliation(
        members, payments, as_of, scope, schedule=schedule, payment_key=key, carry=carry
    )
