"""Test SimHash and vantage-point trees against bitwise reference fingerprints and brute-force pair search."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from duesbook.llm import queries, vantage_points
from duesbook.llm.components import (
    EDGES_PER_TASK,
    find_local_components,
    with_component_totals,
)
from duesbook.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from tests.llm.support import (
    make_documents,
    read_input_rows,
    reference_components,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.rows import bag, make_df


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(points, max_distance):
    points = np.array(points, np.uint64)
    return list(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            )
        )
    )


def reference_result(rows):
    hashes = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(len(rows), brute_force_pairs(hashes, 3))
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], f"{h:016x}", min_id, len(group))
        for row, h, min_id, group in zip(rows, hashes, min_ids, groups)
    ], groups


def clustered_points():
    """Return random points, neighbours within Hamming distance 5, and a dense cluster varying only in even bits."""
    rng = np.random.default_rng(0)
    centres = rng.integers(2**64, size=1200, dtype=np.uint64).tolist()
    neighbours = [
        c ^ sum(1 << int(bit) for bit in rng.choice(64, 1 + n % 5, replace=False))
        for n, c in enumerate(centres)
    ]
    dense_cluster = [centres[0] ^ int(f"{n:b}", 4) for n in range(1024)]
    return np.unique(np.array(centres + neighbours + dense_cluster, np.uint64))


def test_shingle_hash_matches_spark_xxhash64(spark):
    spark_hash = spark.range(1).select(F.xxhash64(F.lit("på Å b"))).first()[0]
    assert compute_simhash(" På\tÅ \r\nB".encode()) == spark_hash % 2**64


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(3, 200), (3, 10_000), (1, 300), (4, 300)]
)
def test_find_close_pairs_matches_brute_force(spark, max_distance, shard_size):
    points = clustered_points()
    signed = points.view(np.int64).tolist()
    pairs = vantage_points.find_close_pairs(
        make_df(spark, "fingerprint long", zip(signed)), max_distance, shard_size
    )
    assert bag(pairs) == bag(
        sorted((signed[a], signed[b]))
        for a, b in brute_force_pairs(points, max_distance)
    )


def test_vantage_point_trees_prune_most_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    trees = [
        vantage_points._build_tree(points, metrics, 64)
        for metrics in vantage_points._metrics_by_tree(3)
    ]
    assert (
        sum(len(leaf) ** 2 for tree in trees for _, split, leaf in tree if not split)
        < 0.02 * len(points) ** 2
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_groups_and_drops_near_duplicates_with_edge_case_rows(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        (n, f"{generate_text(n % 10, 400)} {generate_text(n, n % 7)}")
        for n in range(80)
    ] + [(80, "One"), (81, "one two")]
    rows += edge_case_rows()
    docs = with_colliding_columns(make_documents(spark, rows))
    expected, groups = reference_result(rows)
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    assert bag(
        find_near_duplicates(docs).select(
            "doc_id", hex_hash, "component_id", "component_size"
        )
    ) == bag(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    min_ids = {min(group): row[2] for group, row in zip(groups, expected)}
    assert bag(deduped_df.select("doc_id", "fingerprint")) == bag(
        (doc_id, "fingerprint") for doc_id in min_ids.values()
    )


def test_near_duplicate_groups_on_sample_documents(spark, folders):
    expected, _ = reference_result(
        read_input_rows(folders["small"], "documents", "doc_id", "text")
    )
    assert bag(queries.near_duplicate_groups(spark, folders["small"])) == bag(expected)


def test_connected_components_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(EDGES_PER_TASK.name, 40)
    edges = np.random.default_rng(0).integers(200, size=(120, 2))
    min_ids = [min(group) for group in reference_components(200, edges.tolist())]
    nodes = session.range(200).selectExpr("id AS node", "id AS lowest")
    actual = with_component_totals(
        nodes,
        make_df(session, "a long, b long", edges.tolist()),
        lowest=F.min("lowest"),
    )
    assert bag(actual) == bag(enumerate(min_ids))
    node_ids, roots = find_local_components(
        tuple(batch.T) for batch in np.split(edges, 6)
    )
    assert roots.tolist() == [min_ids[node_id] for node_id in node_ids]
