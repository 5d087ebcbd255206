"""Tests for license detection against a naive phrase search."""

import random
import re

import pytest

from duesbook.llm import queries
from duesbook.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from duesbook.llm.licenses import WORD_PATTERN, find_licenses
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    read_input_rows,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.rows import bag

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def reference_scan(text):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return len(words), tuple(matches)


def test_finds_phrases_in_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = "Under the|MIT license|Apache_License|version 2|2.0|CC|by-NC|cc by|nc|é|\n".split(
        "|"
    )
    rows = (
        [(n, " ".join(rng.choices(fragments, k=n % 30))) for n in range(300)]
        + edge_case_rows()
        + [(7, "cc by nc")] * 3
    )
    result = find_licenses(
        with_colliding_columns(make_documents(spark, rows)), BASE_PHRASES
    ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple((span.start, span.label) for span in row.spans))
        for row in result
    ]
    assert bag(actual) == bag((doc_id, *reference_scan(text)) for doc_id, text in rows)
    assert find_licenses(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_documents(spark, folders):
    def build_expected_row(doc_id, text):
        n_words, matches = reference_scan(text)
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    report = queries.license_findings(spark, folders["medium"])
    rows = report.collect()
    expected = [
        build_expected_row(*row)
        for row in read_input_rows(folders["medium"], "documents", "doc_id", "text")
    ]
    assert bag(row[:6] for row in rows) == bag(expected)
    assert {"gpl-3", "all-rights-reserved", *PHRASES} <= {row.labels for row in rows}
    assert all(
        row.score == bool(row.labels) and row.base_labels in row.labels for row in rows
    )
    assert_native_plan(report)


def test_matches_edited_notice_as_one_span_and_ignores_reordered_notice(spark):
    words = re.findall(
        WORD_PATTERN,
        next(notice for notice in NOTICES if notice.label == "mit").text.lower(),
    )
    edited = words[:20] + ["by", "nobody", "at", "all"] + words[20:40] + words[43:]
    reordered = [
        word for start in range(len(words), -1, -4) for word in words[start : start + 4]
    ]
    texts = [
        [generate_text(0, 10), *edited, generate_text(1)],
        words * 2,
        words[:25],
        reordered,
    ]
    result = (
        find_licenses(make_documents(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    n_words = len(words)
    assert [
        [(span.start, span.end, span.label, span.score) for span in row.spans]
        for row in result
    ] == [
        [(10, 10 + n_words + 1, "mit", (n_words - 3) / (n_words + 1))],
        [(0, n_words, "mit", 1.0), (n_words, 2 * n_words, "mit", 1.0)],
        [],
        [],
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(Exception, match="fewer than 3 words: public domain"):
        find_licenses(
            make_documents(spark, [(1, "text")]),
            [LicenseTemplate("free", "public domain")],
        ).collect()
