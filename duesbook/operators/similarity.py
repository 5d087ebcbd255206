"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are therefore bucketed by segment and compared only
within a bucket. A frequent segment, such as a common first name, produces an oversized bucket. Its strings are
still within ``k`` edits once that segment is removed, so the remainders are split again until the buckets are
small enough or the remainders are too short to be selective.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.operators.duplicates import key_counts
from duesbook.operators.joins import lookup_join
from duesbook.runtime import materialize, materialize_with_metrics


def find_similar_texts(
    texts: DataFrame,
    block_cols: Sequence[str],
    col: str,
    max_edits: int,
    bucket_size: int = 64,
) -> DataFrame:
    """Return the unique pairs of non-identical strings in each block that are within ``max_edits``.

    ``texts`` must be deduplicated and is scanned several times. The result has ``block_cols``, ``text_a``,
    ``text_b`` and their ``distance``. ``bucket_size`` only affects performance.
    """
    entries = texts.select(
        F.struct(*block_cols).alias("block"),
        F.col(col).alias("text"),
        F.col(col).alias("rest"),
    )
    # Indexed strings are segmented by their own length. Probes target that length or up to max_edits shorter.
    lengths = F.sequence(
        F.greatest(F.length("rest") - max_edits, F.lit(0)), F.length("rest")
    )
    bucket = F.xxhash64("block", "length")
    index = entries.withColumn("length", F.length("rest")).withColumn("bucket", bucket)
    probes = entries.withColumn("length", F.explode(lengths)).withColumn(
        "bucket", bucket
    )

    matches = []
    while True:
        # Materialize the index so that joins are planned using its actual size.
        index, probes = materialize(
            _explode_segments(index, max_edits, shifted=False)
        ), _explode_segments(probes, max_edits, shifted=True)
        bucket_counts = key_counts(index.filter(F.col("length") > max_edits), "bucket")
        oversized, metrics = materialize_with_metrics(
            bucket_counts.filter(F.col("row_count") > bucket_size), buckets=F.count("*")
        )
        if not metrics["buckets"]:
            break
        matches.append(
            _match_candidates(
                probes, lookup_join(index, oversized, "bucket", "left_anti"), max_edits
            )
        )
        index, probes = (
            materialize(lookup_join(side, oversized, "bucket", "left_semi"))
            for side in (index, probes)
        )
    pairs = reduce(
        DataFrame.union, matches, _match_candidates(probes, index, max_edits)
    ).distinct()
    return pairs.select("block.*", "text_a", "text_b", "distance")


def _explode_segments(entries: DataFrame, max_edits: int, shifted: bool) -> DataFrame:
    """Explode entries by segment, removing each segment from ``rest`` and hashing it into ``bucket``."""
    segment, length = F.col("piece"), F.col("length")

    def boundary(segment_index: Column) -> Column:
        return F.floor(segment_index * length / (max_edits + 1)).cast("int")

    # Some intact segment i is preceded by exactly i edits, which bounds how far it can shift.
    length_diff = F.length("rest") - length
    edits_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - edits_after),
        F.least(segment, length_diff + edits_after),
    )
    start = boundary(segment) + F.col("shift")
    size = boundary(segment + 1) - boundary(segment)
    return (
        entries.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(shifts) if shifted else F.lit(0))
        .filter((start >= 0) & (start + size <= F.length("rest")))
        .select(
            "block",
            "text",
            F.concat(F.left("rest", start), F.substr("rest", start + size + 1)).alias(
                "rest"
            ),
            (length - size).alias("length"),
            F.xxhash64("bucket", segment, F.substr("rest", start + 1, size)).alias(
                "bucket"
            ),
        )
    )


def _match_candidates(probes: DataFrame, index: DataFrame, max_edits: int) -> DataFrame:
    probes = probes.select("bucket", "block", F.col("text").alias("text_b"))
    index = index.select(
        "bucket", F.col("block").alias("block_a"), F.col("text").alias("text_a")
    )
    is_ordered = F.struct(F.length("text_a"), "text_a") < F.struct(
        F.length("text_b"), "text_b"
    )
    candidates = lookup_join(
        probes, index, "bucket", where=(F.col("block") == F.col("block_a")) & is_ordered
    )
    distance = F.levenshtein("text_a", "text_b", max_edits).alias("distance")
    return candidates.select("block", "text_a", "text_b", distance).filter(
        F.col("distance") > 0
    )
