"""TF-IDF vocabulary: select discriminative terms from labelled texts and compute their IDF over a corpus.

A text's terms are its lower-cased words and their stems. A stem is a fixed-length prefix of a longer word, which groups
rare inflections and compounds together in any language.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.llm.lookups import store

STEM_LENGTH = 4
# Repeats help a rare term reach significance, but are capped so that no single text dominates term selection.
MAX_TERM_FREQUENCY = 3

_WORD_PATTERN = re.compile(r"\w+")
_STEM_MARKER = "*"
# A task flushes its partial counts once it holds more than this many distinct terms.
_MAX_TERMS_IN_MEMORY = 300_000
# Long texts are processed in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(r".{1,262144}\w*", re.DOTALL)


def _count_words(text: str) -> Counter:
    counts = Counter()
    for chunk in _CHUNK_PATTERN.finditer(text):
        counts.update(_WORD_PATTERN.findall(chunk[0].lower()))
    return counts


def _extract_capped_terms(text: str) -> list[str]:
    """Return each term of a text once per occurrence, up to ``MAX_TERM_FREQUENCY`` times."""
    counts = _count_words(text)
    counts.update(
        [
            word[:STEM_LENGTH] + _STEM_MARKER
            for word in counts.elements()
            if len(word) > STEM_LENGTH
        ]
    )
    return [
        term
        for repeat in range(MAX_TERM_FREQUENCY)
        for term, count in counts.items()
        if count > repeat
    ]


class Vocabulary:
    """Selected terms, with ids starting at 1. Term 0 counts all words in a text, so vectors reflect term density."""

    def __init__(self, terms: Sequence[str]):
        self.terms = ["", *terms]
        term_ids = {term: term_id for term_id, term in enumerate(terms, 1)}
        self._words = {
            term: term_id
            for term, term_id in term_ids.items()
            if not term.endswith(_STEM_MARKER)
        }
        self._stems = {
            term[:-1]: term_id
            for term, term_id in term_ids.items()
            if term.endswith(_STEM_MARKER)
        }

    def count(self, text: str) -> tuple[list[int], list[int]]:
        """Return a text's term ids in ascending order and their frequencies. Term 0 is always included."""
        words = _count_words(text)
        counts = Counter(
            {
                self._words[word]: words[word]
                for word in words.keys() & self._words.keys()
            }
        )
        for word in [
            word
            for word in words
            if word[:STEM_LENGTH] in self._stems and len(word) > STEM_LENGTH
        ]:
            counts[self._stems[word[:STEM_LENGTH]]] += words[word]
        counts[0] = words.total() + 1
        term_ids = sorted(counts)
        return term_ids, [counts[term_id] for term_id in term_ids]


def select_discriminative_terms(
    examples: DataFrame, max_terms: int, min_g_statistic: float
) -> Vocabulary:
    """Select by G-test the terms most significantly overrepresented in the ``text`` of examples with ``label`` 1.

    Expected counts use the positive class's share of all term occurrences, which controls for text length. A word is
    dropped if its stem scores higher, since its rare forms would only separate texts with the same meaning.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, positive = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            counts = {
                "term": list(total),
                "uses": list(total.values()),
                "positive": [positive[term] for term in total],
            }
            total.clear()
            positive.clear()
            return pa.record_batch(counts)

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                terms = _extract_capped_terms(text.as_py())
                total.update(terms)
                positive.update(terms if label else ())
                if len(total) > _MAX_TERMS_IN_MEMORY:
                    yield flush()
        if total:
            yield flush()

    def g_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    counts = store(
        examples.select("text", "label")
        .mapInArrow(count_terms, "term string, uses long, positive long")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("positive").alias("positive"))
    )
    base_rate = counts.agg(F.sum("positive") / F.sum("uses")).first()[0] or 0.0
    total, positive = F.col("uses"), F.col("positive")
    g_stat = g_component(positive, total * base_rate) + g_component(
        total - positive, total * (1 - base_rate)
    )
    ranked = counts.filter(
        (positive > total * base_rate) & (g_stat >= min_g_statistic)
    ).orderBy(g_stat.desc(), "term")
    scores = dict(ranked.select("term", g_stat).limit(max_terms).collect())
    stem_scores = {
        term: scores.get(term[:STEM_LENGTH] + _STEM_MARKER, 0)
        for term in scores
        if len(term) > STEM_LENGTH
    }
    return Vocabulary(
        [term for term in scores if scores[term] >= stem_scores.get(term, 0)]
    )


def compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed IDF over the ``text`` column. Each task pre-aggregates to one row per term."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary.terms), np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[vocabulary.count(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"term": np.arange(len(doc_counts)), "documents": doc_counts}
        )

    doc_frequencies = np.zeros(len(vocabulary.terms))
    counts = (
        texts.select("text")
        .mapInArrow(count_docs, "term long, documents long")
        .groupBy("term")
        .sum("documents")
    )
    for term_id, doc_count in counts.collect():
        doc_frequencies[term_id] = doc_count
    return np.log((1 + doc_frequencies[0]) / (1 + doc_frequencies)) + 1
