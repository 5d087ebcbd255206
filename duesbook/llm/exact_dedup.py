"""Exact text deduplication, using a three-step salted aggregation so that large duplicate groups don't cause skew.

1. A partial (map-side) aggregation combines the duplicates within each partition.
2. The final aggregation merges those results by digest and salt. Each salt covers a few adjacent input partitions.
3. A second aggregation merges the per-salt results for each text.

Every step groups by the full text as well as its digest, so hash collisions never merge different texts. Different
digests do imply different texts, so digests are counted first, and a text with a unique digest is kept without
going through these steps.

Texts are duplicates if they are identical after ASCII lowercasing, regardless of length; null is treated as empty.
The row with the largest id is kept, with null ids ordered lowest. If several rows tie, such as fully identical rows,
exactly one is kept. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.llm.expressions import lower_ascii, text_or_empty
from duesbook.llm.lookups import StoredLookup, coalesce_partitions, store
from duesbook.runtime import materialize

Digest = Callable[[Column], Column]

# Number of input partitions per salt. Their row count bounds the size of a salted group, regardless of corpus size.
SALT_PARTITIONS = 4


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = sha256,
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept``, and the text's ``digest``.

    Other columns are ignored. See the module docstring for text equality, null handling and tie-breaking.
    """
    input_df = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    digests, candidate_ids = _count_digests(input_df, digest)
    unique_df = candidate_ids.join(digests, "left_anti").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
        F.lit(True).alias("kept"),
        "digest",
    )

    # Materialize so that both downstream consumers see the same generated salted_group ids.
    salted_df = store(
        _with_digest_and_salt(candidate_ids.join(input_df, "left_semi"), digest)
        .groupBy("digest", "salt", "content")
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id")), asc=False).alias("members")
        )
        .select(
            "digest",
            "content",
            "members",
            F.monotonically_increasing_id().alias("salted_group"),
        )
    )
    group_summaries = (
        salted_df.groupBy("digest", "content")
        .agg(
            F.max(
                F.struct(F.col("members")[0]["doc_id"].alias("doc_id"), "salted_group")
            ).alias("winner"),
            F.sum(F.size("members")).alias("group_size"),
            F.collect_list("salted_group").alias("salted_groups"),
        )
        .select(
            "winner", "group_size", F.explode("salted_groups").alias("salted_group")
        )
    )
    resolved_df = (
        salted_df.join(group_summaries.hint("merge"), "salted_group")
        .select("*", F.posexplode("members").alias("rank", "member"))
        .select(
            "member.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (
                (F.col("salted_group") == F.col("winner.salted_group"))
                & (F.col("rank") == 0)
            ).alias("kept"),
            "digest",
        )
    )
    return coalesce_partitions(resolved_df).unionByName(unique_df)


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = F.xxhash64,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged regardless of their names."""
    input_df = docs.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("row"))
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    _, candidate_ids = _count_digests(input_df.withColumn("text", text), digest)
    max_id_aggs = [
        F.max_by("row", F.struct("doc_id")).alias("row"),
        F.max("doc_id").alias("doc_id"),
    ]
    deduped_df = (
        _with_digest_and_salt(
            candidate_ids.join(input_df, "left_semi").withColumn("text", text), digest
        )
        .groupBy("digest", "salt", "content")
        .agg(*max_id_aggs)
        .groupBy("digest", "content")
        .agg(*max_id_aggs)
    )
    return (
        candidate_ids.join(input_df, "left_anti")
        .select("row.*")
        .union(coalesce_partitions(deduped_df).select("row.*"))
    )


def _count_digests(df: DataFrame, digest: Digest) -> tuple[DataFrame, StoredLookup]:
    """Return each row's id and digest, and a lookup of the ids whose digest occurs more than once."""
    digests = materialize(
        df.select("doc_id", digest(lower_ascii(F.col("text"))).alias("digest"))
    )
    duplicate_digests = StoredLookup.of(
        digests.groupBy("digest").count().filter("count > 1").select("digest"), "digest"
    )
    return digests, StoredLookup.of(
        duplicate_digests.join(digests, "left_semi").select("doc_id").distinct(),
        "doc_id",
    )


def _with_digest_and_salt(df: DataFrame, digest: Digest) -> DataFrame:
    """Add the normalized ``content``, its ``digest``, and a ``salt`` that is stable across task retries."""
    salt = F.floor(F.spark_partition_id() / SALT_PARTITIONS)
    normalized_df = df.withColumn("content", lower_ascii(F.col("text")))
    return normalized_df.withColumns({"digest": digest(F.col("content")), "salt": salt})
