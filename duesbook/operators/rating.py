"""Look up fees by age and compare them with the registered member type and amount paid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.bands import parse_age_band, is_age_in_band
from duesbook.operators.joins import band_join, is_within_broadcast_limits, lookup_join
from duesbook.operators.standardize import known_rows, normalize_strings

_LAST_DECADE = 7


def parse_band(
    df: DataFrame, col: str, min_col: str = "min_age", max_col: str = "max_age"
) -> DataFrame:
    """Parse the age group in ``col`` into bound columns. An unparseable value fails the job when evaluated."""
    band = parse_age_band(col)
    parse_error = F.raise_error(F.format_string("unreadable age group: '%s'", col))
    bounds = {min_col: band.min_age, max_col: band.max_age}
    return df.withColumns(
        {
            name: F.when(band.readable, bound).otherwise(parse_error)
            for name, bound in bounds.items()
        }
    )


def flag_type_mismatch(
    df: DataFrame, registered: str, expected: str, out: str
) -> DataFrame:
    """Flag rows where the registered and expected types differ. A null on either side is a mismatch."""
    return df.withColumn(out, _differs_or_null(registered, expected))


def flag_amount_mismatch(df: DataFrame, amount: str, fee: str, out: str) -> DataFrame:
    """Flag rows where the amount differs from the fee, with no tolerance, or either is null."""
    return df.withColumn(out, _differs_or_null(amount, fee))


def with_balance(df: DataFrame, fee: str, amount: str, out: str) -> DataFrame:
    """Add the balance as fee minus amount. A positive balance is owed by the member."""
    return df.withColumn(out, F.col(fee) - F.col(amount))


def _differs_or_null(left: str, right: str) -> Column:
    return F.coalesce(F.col(left) != F.col(right), F.lit(True))


class FeeSchedule:
    """A fee table that is validated, normalized and sized for broadcast once, then reused across lookups.

    Lookups require a ``period`` column; a null period matches no fees. ``scope`` lists extra key columns for
    tables with multiple schedules. Raises ``ValueError`` on an unparseable age group, even an unused one.
    """

    def __init__(self, fees: DataFrame, scope: Sequence[str] = ()):
        band = parse_age_band("age_group")
        first_invalid = F.min(F.when(~band.readable, F.struct("age_group")))
        invalid_row, self._small = fees.agg(
            first_invalid, is_within_broadcast_limits(fees.sparkSession)
        ).first()
        if invalid_row:
            raise ValueError(
                f"unreadable age group in the fee schedule: {invalid_row.age_group!r}"
            )
        fees_with_bounds = fees.withColumns(
            {"min_age": band.min_age, "max_age": band.max_age}
        )
        self.bands = normalize_strings(fees_with_bounds, keep=scope)
        self._dated = known_rows(self.bands, "period")
        self._key = [*scope, "period"]

    def with_has_fees(self, df: DataFrame) -> DataFrame:
        """Add ``has_fees``, which is true if the row's period exists in the schedule."""
        fee_periods = (
            self._dated.select(*self._key)
            .distinct()
            .withColumn("has_fees", F.lit(True))
        )
        return lookup_join(
            df, fee_periods, self._key, "left", broadcast=self._small
        ).fillna(False, ["has_fees"])

    def with_bands(
        self, df: DataFrame, age_col: str = "age", how: str = "inner"
    ) -> DataFrame:
        """Join every band covering ``age_col``, adding ``expected_type``, ``fee``, ``age_group`` and bounds."""
        return self._join_by_age(
            df,
            self._dated.withColumnRenamed("member_type", "expected_type"),
            age_col,
            how,
        )

    def with_lowest_fee(self, df: DataFrame, age_col: str = "age") -> DataFrame:
        """Add the lowest non-null ``fee`` and the ``band_count`` of the bands covering ``age_col``.

        Returns exactly one row per input row, even when bands overlap.
        """
        priced = self._join_by_age(df, self._age_spans(), age_col, "left")
        return priced.drop("min_age", "max_age").fillna(0, ["band_count"])

    def with_bands_priced_at(self, df: DataFrame, amount: str) -> DataFrame:
        """Join every band whose fee equals ``amount``, adding the band's bounds."""
        bands = self._dated.select(
            *self._key, F.col("fee").alias(amount), "min_age", "max_age"
        )
        return lookup_join(df, bands, [*self._key, amount], broadcast=self._small)

    def with_type_fee(
        self, df: DataFrame, type_col: str, out: str = "fee"
    ) -> DataFrame:
        """Add the lowest non-null fee for the normalized member type in ``type_col``. Null types get no fee."""
        by_type = self._dated.groupBy(*self._key, F.col("member_type").alias(type_col))
        min_fees = by_type.agg(F.min("fee").alias(out))
        return lookup_join(
            df, min_fees, [*self._key, type_col], "left", broadcast=self._small
        )

    def priced_headcounts(self, members: DataFrame) -> DataFrame:
        """Return ``member_count``, lowest ``fee`` and ``band_count`` per period and ``age`` in ``members``."""
        age_counts = (
            members.groupBy("age")
            .agg(F.count("*").alias("member_count"))
            .withColumn("_decade", _decade("age"))
        )
        # Safe to broadcast: birth years have four digits, so there are fewer than 10,000 distinct ages.
        joined = (
            _explode_decades(self._age_spans())
            .join(F.broadcast(age_counts), "_decade")
            .filter(is_age_in_band(F.col("age")))
        )
        return joined.select(*self._key, "age", "member_count", "fee", "band_count")

    def _join_by_age(
        self, df: DataFrame, bands: DataFrame, age_col: str, how: str
    ) -> DataFrame:
        """Range join on age. Adding the decade to the join key keeps it a hash join even for a single period."""
        join_keys = [*self._key, "_decade"]
        df = df.withColumn("_decade", _decade(age_col))
        return band_join(
            df,
            _explode_decades(bands),
            join_keys,
            age_col,
            how=how,
            broadcast=self._small,
        ).drop("_decade")

    def _age_spans(self) -> DataFrame:
        """Split each period's full age range into non-overlapping intervals at the band boundaries."""
        starts = F.array(F.lit(0), "min_age", F.try_add("max_age", F.lit(1)))
        boundaries = known_rows(
            self._dated.select(*self._key, F.explode(starts).alias("_from")), "_from"
        )
        window = Window.partitionBy(*self._key).orderBy("_from")
        intervals = (
            boundaries.repartition(*self._key)
            .distinct()
            .withColumn("_to", F.lead("_from").over(window) - 1)
        )
        return (
            band_join(
                intervals,
                self._dated,
                self._key,
                "_from",
                how="left",
                broadcast=self._small,
            )
            .groupBy(
                *self._key,
                F.col("_from").alias("min_age"),
                F.col("_to").alias("max_age"),
            )
            .agg(
                F.min("fee").alias("fee"),
                F.count("age_group").cast("int").alias("band_count"),
            )
        )


def _decade(age_col: str) -> Column:
    """Bucket an age by decade, capped at ``_LAST_DECADE``. A null (open-ended) bound maps to the last bucket."""
    return F.least(F.floor(F.col(age_col) / 10).cast("int"), F.lit(_LAST_DECADE))


def _explode_decades(bands: DataFrame) -> DataFrame:
    return bands.withColumn(
        "_decade", F.explode(F.sequence(_decade("min_age"), _decade("max_age")))
    )
