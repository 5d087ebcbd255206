"""Joins that handle skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.functions.bands import is_age_in_band
from duesbook.operators.keys import Key, find_hot_keys, key_fingerprint, key_columns
from duesbook.runtime import is_small
from duesbook.settings import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS

# Size of one 64-bit Bloom filter word when stored as a row of a broadcast table.
_BYTES_PER_WORD = 32


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Key,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    broadcast: bool = False,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup``, which has few rows per key.

    A small ``lookup`` is broadcast. Otherwise hot keys are salted across several tasks, and only the ``lookup`` rows
    for those keys are replicated. If ``df`` is small, such as a single batch, ``lookup`` is first semi-joined to its
    keys to avoid shuffling unmatched rows.

    The result has the columns of ``df``, then the non-key columns of ``lookup``. ``where`` is an extra join condition.
    Pass ``broadcast`` if ``lookup`` has already been measured or is bounded by construction.

    Hot key detection evaluates ``df`` an extra time, unless ``repeats`` is given to scan instead: a cheaper table with
    the rows of every potentially hot key, or an empty one if there are none. It affects partitioning, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup can't keep the unmatched rows of its right side, as {how!r} would"
        )
    key = key_columns(key)
    broadcast = broadcast or is_small(lookup)
    if not broadcast:
        if is_small(df):
            keys_df = df.select(*key).distinct()
            lookup = lookup_join(
                lookup,
                keys_df,
                key,
                "left_semi",
                nulls_match=nulls_match,
                broadcast=True,
            )
        df, lookup, key = _salt_hot_keys(
            df, lookup, key, df if repeats is None else repeats
        )

    key_aliases = {name: f"_other_{name}" for name in key}
    conditions = []
    for name, alias in key_aliases.items():
        # Plain equality can reuse an existing partitioning, so prefer it unless both sides are nullable.
        null_safe = (
            nulls_match and df.schema[name].nullable and lookup.schema[name].nullable
        )
        conditions.append(
            F.equal_null(name, alias) if null_safe else F.col(name) == F.col(alias)
        )
    if where is not None:
        conditions.append(where)
    lookup = lookup.withColumnsRenamed(key_aliases)
    return df.join(F.broadcast(lookup) if broadcast else lookup, conditions, how).drop(
        *key_aliases.values(), "_salt"
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, key: list[str], repeats: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join key, adding a salt column if ``repeats`` shows that ``df`` has hot keys.

    The salt is derived from the input partition id, so it spreads identical rows too and is stable across task retries.
    """
    typed_key = _cast_key_to_common_types(df, lookup, key)
    hot_keys = find_hot_keys(repeats, typed_key)
    if not hot_keys:
        return df, lookup, key
    num_buckets = hot_keys.spread(typed_key)
    return (
        df.withColumn("_salt", F.spark_partition_id() % num_buckets),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        [*key, "_salt"],
    )


def _cast_key_to_common_types(
    df: DataFrame, other: DataFrame, key: list[str]
) -> list[Column]:
    """Cast the key columns to types common to both sides, so that equal keys get equal fingerprints."""
    common_schema = df.select(*key).union(other.select(*key)).schema
    return [F.col(field.name).cast(field.dataType) for field in common_schema]


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast, without fully scanning a large input."""
    spark = df.sparkSession
    return (
        df.limit(int(BROADCAST_MAX_ROWS.of(spark)) + 1)
        .agg(is_within_broadcast_limits(spark))
        .first()[0]
    )


def is_within_broadcast_limits(spark: SparkSession) -> Column:
    """Return an aggregate expression that checks a table against the broadcast row and byte limits."""
    size_bytes = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    return (F.count("*") <= BROADCAST_MAX_ROWS.of(spark)) & (
        size_bytes <= BROADCAST_MAX_BYTES.of(spark)
    )


def rows_with_keys(df: DataFrame, key: Key, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, using a null-safe semi join."""
    return lookup_join(
        df,
        keys_df.select(*key_columns(key)).distinct(),
        key,
        "left_semi",
        nulls_match=True,
    )


def rows_without_keys(df: DataFrame, key: Key, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``keys_df``, using a null-safe anti join."""
    return lookup_join(
        df,
        keys_df.select(*key_columns(key)).distinct(),
        key,
        "left_anti",
        nulls_match=True,
    )


def bloom_filter_by_keys(df: DataFrame, key: Key, keys_df: DataFrame) -> DataFrame:
    """Pre-filter ``df`` for an exact join without shuffling it, keeping ``rows_with_keys`` plus some false positives.

    The keys are broadcast as a Bloom filter, which stays within the byte limit regardless of the key count. More keys
    only raise the false positive rate.
    """
    key_hash = key_fingerprint(_cast_key_to_common_types(df, keys_df, key_columns(key)))
    num_words = max(int(BROADCAST_MAX_BYTES.of(df.sparkSession)) // _BYTES_PER_WORD, 1)
    # The hash's lowest 18 bits select three bit positions in a word, and its remaining bits select the word.
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    word_index = F.shiftrightunsigned(key_hash, 18) % num_words
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bloom_filter), may_match, "left_semi")


def enrich_left(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Enrich ``left`` with the columns of ``right``, using a null-safe left join."""
    return lookup_join(left, right, key, "left", nulls_match=True)


def join_period(df: DataFrame, fees: DataFrame, period: Key = "period") -> DataFrame:
    """Left join each row of ``df`` to every fee for its period. Rows without a fee appear once, with nulls."""
    return lookup_join(
        df, fees, period, "left", nulls_match=True, broadcast=fits_broadcast(fees)
    )


def band_join(
    df: DataFrame,
    bands: DataFrame,
    on: Key,
    value: str,
    min_col: str = "min_age",
    max_col: str = "max_age",
    how: str = "inner",
    *,
    broadcast: bool | None = None,
) -> DataFrame:
    """Range join each row of ``df`` to every band that has the same ``on`` key and contains its ``value``.

    Both bounds are inclusive, and a null ``max_col`` means no upper bound. Overlapping bands give one row per match.
    Unless ``broadcast`` is given, the size of ``bands`` is measured to choose the join strategy.
    """
    if broadcast is None:
        broadcast = fits_broadcast(bands)
    in_band = is_age_in_band(F.col(value), min_col, max_col)
    return lookup_join(
        df, bands, on, how, nulls_match=True, where=in_band, broadcast=broadcast
    )
