"""Tests for embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from duesbook.llm import queries
from duesbook.llm.cross_polytope import (
    HashTables,
    filter_non_colliding_pairs,
    hadamard_transform,
    l2_normalize,
)
from duesbook.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.support import (
    read_input_rows,
    reference_components,
    with_colliding_columns,
)
from tests.support.rows import bag, make_df

SCHEMA = "vec_id long, embedding array<double>"


def reference_result(ids, vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    min_ids = [
        min(ids[i] for i in component)
        for component in reference_components(
            len(ids), zip(*np.nonzero(np.triu(adjacency, 1)))
        )
    ]
    return [
        (vec_id, n - 1, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, adjacency.sum(axis=1).tolist(), min_ids)
    ]


def make_vectors_at_cosine(rng, vectors, cosines):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize(("length", "tile_rows"), [(64, 4096), (48, 100)])
def test_counts_each_similar_pair_once_on_skewed_data(spark, length, tile_rows):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((250, length)))
    neighbours = make_vectors_at_cosine(
        rng, base_vectors, rng.uniform(0.93, 0.99, (250, 1))
    )
    cluster = make_vectors_at_cosine(
        rng, base_vectors[[0] * 250], rng.uniform(0.96, 0.999, (250, 1))
    )
    vectors = np.vstack(
        [base_vectors, 1e3 * neighbours, cluster, cluster[:5], cluster[:5]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    df = with_colliding_columns(make_df(spark, SCHEMA, zip(ids, vectors.tolist())))
    result = find_embedding_duplicates(df, recall=1 - 1e-7, tile_rows=tile_rows)
    assert bag(result) == bag(reference_result(ids, vectors))


@pytest.mark.parametrize("cells", [1, 10_000])
def test_planned_hash_tables_meet_target_recall_at_threshold(cells):
    rng = np.random.default_rng(1)
    plan = HashTables.planned(64, cells, 0.95, 0.99, probes=8, seed=0)
    vectors = l2_normalize(rng.standard_normal((3000, 64)))
    all_vectors = np.vstack([vectors, make_vectors_at_cosine(rng, vectors, 0.95)])
    missed_pairs = (np.arange(3000), np.arange(3000, 6000))
    for table in range(plan.tables):
        missed_pairs = filter_non_colliding_pairs(
            plan.buckets(all_vectors, table), *missed_pairs
        )
    assert len(missed_pairs[0]) < 45
    assert (
        plan.tables
        < HashTables.planned(64, cells, 0.95, 0.99, probes=1, seed=0).tables / 2
    )


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_handles_edge_case_vectors_and_ids(request, session):
    spark = request.getfixturevalue(session)
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (None, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(23, [0.0, 1.0]), (23, [0.0, 1.0]), (None, [-1.0])]
    expected = [(n, 0, n, True) for n in [*range(12), 22, None]] + [
        (23, 1, 23, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert bag(find_embedding_duplicates(make_df(spark, SCHEMA, rows))) == bag(expected)
    assert find_embedding_duplicates(make_df(spark, SCHEMA)).isEmpty()


def test_matches_reference_on_sample_embeddings(spark, folders):
    ids, vectors = zip(
        *read_input_rows(folders["medium"], "embeddings", "vec_id", "embedding")
    )
    assert bag(queries.embedding_duplicate_groups(spark, folders["medium"])) == bag(
        reference_result(ids, np.array(vectors))
    )
