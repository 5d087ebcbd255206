"""Detect near-duplicate documents using SimHash fingerprints and exact search with vantage-point trees.

Text is lowercased (ASCII only) and split on ASCII whitespace. Each shingle of consecutive words is joined with spaces
and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes. Text shorter than a
shingle is treated as a single shingle. Null, empty or blank text has fingerprint zero and is matched like any other.

Fingerprints are deduplicated before the search, so any number of identical copies costs the same to search as one.
Only ids and fingerprints are shuffled.
"""

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from duesbook.llm.batches import apply_batch_defaults
from duesbook.llm.components import with_component_totals
from duesbook.llm.expressions import text_or_empty
from duesbook.llm.lookups import StoredLookup, coalesce_partitions, store
from duesbook.llm.vantage_points import SHARD_SIZE, find_spanning_edges
from duesbook.runtime import materialize

HASH_SEED = 42

# Long text is processed in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of UTF-8 encoded text."""
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if num_shingles:
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
        )
    return xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row to a connected component, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (a long), ``component_id`` (the component's smallest id),
    ``component_size`` and ``leads``, which flags the component's canonical row. Rows with null or duplicate ids are
    treated as separate documents. Null ids sort last and ties are broken by text hash, so a component has multiple
    canonical rows only if they are identical. Other columns are ignored, and empty input produces an empty result.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        unsigned = np.fromiter(
            (compute_simhash(text.as_py(), shingle_words) for text in texts), np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    apply_batch_defaults(docs.sparkSession)
    text = text_or_empty(text_col)
    hashed_docs = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
            simhash_udf(text.cast("binary")).alias("fingerprint"),
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash"
    )
    nodes = store(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("size")
        )
    )
    components = with_component_totals(
        nodes.withColumnRenamed("fingerprint", "node"),
        find_spanning_edges(nodes, max_distance, shard_size),
        leader=F.min("leader"),
        size=F.sum("size"),
    )
    duplicates = StoredLookup.of(
        components.filter("size > 1").withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    canonical_key = F.coalesce("leader", sort_key)
    return duplicates.join(hashed_docs, "left").select(
        *hashed_docs.columns,
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (canonical_key == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one canonical row per ``find_near_duplicates`` component, with all columns regardless of name."""
    join_keys = ["doc_id", "text_hash"]
    components = find_near_duplicates(
        docs, shingle_words, max_distance, shard_size, id_col, text_col
    )
    duplicates = StoredLookup.of(
        components.filter("component_size > 1").select(*join_keys, "leads").distinct(),
        join_keys,
    )
    text_hash = F.xxhash64(text_or_empty(text_col))
    keyed_docs = docs.select(
        F.col(id_col).alias("doc_id"),
        text_hash.alias("text_hash"),
        F.struct("*").alias("row"),
    )
    canonical_docs = coalesce_partitions(
        duplicates.join(keyed_docs, "inner").filter("leads").dropDuplicates(join_keys)
    )
    return (
        duplicates.join(keyed_docs, "left_anti")
        .select("row.*")
        .union(canonical_docs.select("row.*"))
    )
