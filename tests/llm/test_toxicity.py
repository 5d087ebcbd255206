"""Test the toxicity index against dense dot products and scores against held-out labels. The insults are synthetic."""

import os

import numpy as np
import pytest

from duesbook.llm import queries
from duesbook.llm.block_max import BlockMaxIndex, SparseVector
from duesbook.llm.toxicity import THRESHOLD, fit_toxicity
from tests.llm.support import (
    make_documents,
    read_input_rows,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.rows import bag, make_df, physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_vector(vector):
    return SparseVector(np.flatnonzero(vector), vector[vector > 0])


def test_index_returns_exact_top_k_with_stable_tie_breaking():
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 5, (1100, 30)) * (rng.random((1100, 30)) < 0.1) / 4
    index = BlockMaxIndex(
        [to_sparse_vector(vector) for vector in vectors[:1000]], 30, block_size=16
    )
    for query in vectors[1000:]:
        scores = vectors[:1000] @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        rows, actual_scores = index.nearest(to_sparse_vector(query), 7)
        assert (rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        [
            SparseVector(np.array([0, 1 + n // 64]), np.array([0.5, 0.8]))
            for n in range(6400)
        ],
        101,
    )
    scanned, score_blocks = [], index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda query, blocks: scanned.extend(blocks) or score_blocks(query, blocks),
    )
    rows, _ = index.nearest(SparseVector(np.array([0, 50]), np.array([0.5, 0.8])), 3)
    assert rows.tolist() == [3136, 3137, 3138] and len(scanned) <= 4


def test_held_out_accuracy_and_calibration(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = dict(read_input_rows(folder, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, folder)
    held_out = [
        (labels[r.doc_id], r.score, r.predicted)
        for r in scores.collect()
        if r.held_out and r.doc_id in labels
    ]
    toxic, score, predicted = np.array(held_out).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9
    assert (
        np.mean((score - toxic) ** 2) < 0.02 and abs(score.mean() - toxic.mean()) < 0.02
    )
    assert "Exchange" not in physical_plan(scores)


def test_handles_edge_case_rows_and_labels(spark):
    insults = ["blargh", "Snorfling snorfled", "blargh snorfer"]
    examples = [
        (n, f"{generate_text(n)} {insults[n % 3] if n % 4 == 0 else ''}")
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (5000, 1),
    ]
    toxic_suffix_row = (300, generate_text(0, 50_000) + " snorfy blargh" * 800)
    rows = [*examples, *edge_case_rows(), toxic_suffix_row, toxic_suffix_row]
    docs = with_colliding_columns(make_documents(spark, rows))
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels), max_examples=150)

    scored = model.score(docs).collect()
    assert bag(row[:1] for row in scored) == bag(row[:1] for row in rows)
    assert {row.doc_id for row in scored if row.score >= THRESHOLD} == {
        *range(0, 200, 4),
        300,
    }
    prediction = next(row for row in scored if row.doc_id == 300)
    assert {"blargh", "snor*"} <= set(prediction.terms) and prediction.neighbours[
        0
    ].doc_id % 4 == 0

    filtered_df = model.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert bag(filtered_df.select("doc_id", "text")) == bag(
        [row for row in examples if row[0] % 4] + edge_case_rows()
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_handles_empty_or_single_class_labels(spark, labels, is_toxic):
    docs = make_documents(spark, [(1, generate_text(1)), (2, None)])
    scores = (
        fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels)).score(docs).collect()
    )
    assert [row.score >= THRESHOLD for row in scores] == [is_toxic] * 2
