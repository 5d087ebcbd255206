"""Toxicity scoring by k-nearest neighbours over labelled examples. The neighbours also explain each score.

Texts are TF-IDF vectors over the terms that discriminate between labels. With the full vocabulary, the nearest examples
would be those that share a topic or a few rare words, regardless of tone. The search is exact. Each neighbour's vote is
weighted by its inverse cosine distance, and Platt scaling converts the weighted vote to a probability.

The model's size is bounded by ``max_examples`` and ``max_terms``. It is shipped to the executors, so scoring never
shuffles the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from duesbook.llm.batches import apply_batch_defaults
from duesbook.llm.block_max import BlockMaxIndex, SparseVector
from duesbook.llm.expressions import text_or_empty
from duesbook.llm.lookups import store
from duesbook.llm.terms import Vocabulary, compute_idf, select_discriminative_terms

THRESHOLD = 0.3

# One in this many examples is held out of term selection, so that it behaves like unseen text during calibration.
_CALIBRATION_ONE_IN = 5
# Added to each distance, so that an identical example has a large but finite weight.
_MIN_DISTANCE = 0.001
# The prior intercept and slope for calibration, and the strength of the regularization towards them.
_PRIOR_COEFFICIENTS = (-4.0, 8.0)
_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model fitted by ``fit_toxicity``. Examples with the same vector share one index entry and one vote."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    toxic_shares: np.ndarray
    neighbours: int
    curve: tuple[float, float] = _PRIOR_COEFFICIENTS

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), the matched vocabulary ``terms`` and ``neighbours`` for every row.

        Neighbours are structs of an example's ``doc_id``, its ``cosine`` similarity and the ``toxic_share`` of its
        index entry, nearest first. Ties are broken by index order, which depends only on the examples.

        The score depends only on the full text. A null or empty text scores like any text without vocabulary terms.
        Null and duplicate ids pass through, other columns are ignored, and an empty input gives an empty result.
        """
        scored = docs.select(
            F.col(id_col).alias("doc_id"),
            self._judge(text_or_empty(text_col)).alias("verdict"),
        )
        return scored.select("doc_id", "verdict.*")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and including duplicates."""
        return docs.where(self._judge(text_or_empty(text_col))["score"] < threshold)

    def vote(self, entries: np.ndarray, cosines: np.ndarray) -> float:
        """Return the inverse-distance-weighted mean toxic share of ``entries``, or zero if there are none."""
        weights = 1 / (np.maximum(1 - cosines, 0) + _MIN_DISTANCE)
        return (
            float(weights @ self.toxic_shares[entries] / weights.sum())
            if len(entries)
            else 0.0
        )

    def _judge(self, text: Column) -> Column:
        id_type = from_arrow_type(self.example_ids.type).simpleString()
        neighbour_type = f"struct<doc_id {id_type}, cosine double, toxic_share double>"
        schema = StructType.fromDDL(
            f"score double, terms array<string>, neighbours array<{neighbour_type}>"
        )

        @F.arrow_udf(schema)
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids = self.example_ids.to_pylist()

            def predict(terms: list[int], counts: list[int]) -> tuple:
                entries, cosines = self.index.nearest(
                    tf_idf(terms, counts, self.idf), self.neighbours
                )
                nearest = zip(
                    [ids[entry] for entry in entries],
                    cosines.tolist(),
                    self.toxic_shares[entries].tolist(),
                )
                score = _sigmoid(
                    self.curve[0] + self.curve[1] * self.vote(entries, cosines)
                )
                return (
                    score,
                    [self.vocabulary.terms[term] for term in terms[1:]],
                    list(nearest),
                )

            # All texts without vocabulary terms have the same unit vector, so their prediction is computed once.
            default_prediction = predict([0], [1])
            for texts in batches:
                freqs = (self.vocabulary.count(text.as_py()) for text in texts)
                results = [
                    predict(terms, counts) if len(terms) > 1 else default_prediction
                    for terms, counts in freqs
                ]
                yield pa.array(results, to_arrow_type(schema))

        return score_batches(text)


def tf_idf(terms: list[int], counts: list[int], idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized TF-IDF vector, using log-scaled term frequencies."""
    weights = np.log1p(counts) * idf[terms]
    return SparseVector(np.array(terms), weights / np.sqrt(np.square(weights).sum()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 10,
    max_examples: int = 40_000,
    max_terms: int = 1024,
    min_g_statistic: float = 15.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by hash. IDF uses all of ``docs``.

    The top ``max_terms`` terms with a G-statistic of at least ``min_g_statistic`` are kept. Null labels and labels
    without a matching document are ignored. A text with several labels counts once, and is toxic if any label is.
    With no examples, or no toxic ones, every text scores near zero.
    """
    apply_batch_defaults(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    targets = labels.select(
        F.col(id_col).alias("doc_id"),
        (F.col(label_col).cast("int") > 0).cast("int").alias("label"),
    )
    examples = _sample_examples(texts, targets, max_examples)
    vocabulary = select_discriminative_terms(
        examples.where("NOT calibrates"), max_terms, min_g_statistic
    )
    idf = compute_idf(texts, vocabulary)

    entries = _build_index_entries(examples, vocabulary, idf, max_examples)
    vectors = list(
        map(SparseVector, entries["terms"].to_numpy(), entries["weights"].to_numpy())
    )
    toxic = entries["toxic"].to_numpy()
    total = entries["size"].to_numpy()
    index = BlockMaxIndex(vectors, len(vocabulary.terms))
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        entries["doc_id"].combine_chunks(),
        toxic / total,
        num_neighbours,
    )

    votes, outcomes = [], []
    for entry, entry_labels in enumerate(entries["calibration_labels"].to_pylist()):
        for label in set(entry_labels):
            vote = _leave_one_out_vote(
                model, vectors[entry], entry, toxic[entry] - label, total[entry] - 1
            )
            votes += [vote] * entry_labels.count(label)
            outcomes += [label] * entry_labels.count(label)
    return replace(model, curve=_fit_platt_scaling(np.array(votes), np.array(outcomes)))


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the distinct texts of at most ``limit`` labelled ids, with ``doc_id``, ``label`` and ``calibrates``."""
    sampled_labels = store(
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return store(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .withColumn("calibrates", F.xxhash64("text") % _CALIBRATION_ONE_IN == 0)
    )


def _build_index_entries(
    examples: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, limit: int
) -> pa.Table:
    """Return the distinct example vectors with their aggregated labels, sorted by highest-weighted term."""

    @F.arrow_udf("terms array<long>, weights array<double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        vector_type = pa.struct(
            {"terms": pa.list_(pa.int64()), "weights": pa.list_(pa.float64())}
        )
        return pa.array(
            [tuple(tf_idf(*vocabulary.count(text.as_py()), idf)) for text in texts],
            vector_type,
        )

    top_term = F.array_max(
        F.slice(F.arrays_zip("weights", "terms"), 2, len(vocabulary.terms))
    )
    entries = store(
        examples.withColumn("vector", vectorize("text"))
        .groupBy("vector.terms", "vector.weights")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("size"),
            F.sum("label").alias("toxic"),
            F.collect_list(F.when(F.col("calibrates"), F.col("label"))).alias(
                "calibration_labels"
            ),
        )
    )
    return entries.orderBy(top_term["terms"], "weights", "terms").limit(limit).toArrow()


def _leave_one_out_vote(
    model: ToxicityModel,
    vector: SparseVector,
    entry: int,
    num_toxic: int,
    num_total: int,
) -> float:
    """Return the vote for an example held out of its index ``entry``. Both counts exclude that example."""
    entries, cosines = model.index.nearest(vector, model.neighbours + 1)
    top_k = np.flatnonzero((entries != entry) | (num_total > 0))[: model.neighbours]
    shares = model.toxic_shares.copy()
    shares[entry] = num_toxic / max(num_total, 1)
    return replace(model, toxic_shares=shares).vote(entries[top_k], cosines[top_k])


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logistic intercept and slope that map votes to labels, using damped Newton steps from the prior."""
    inputs = np.column_stack([np.ones(len(votes)), votes])
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior
    for _ in range(100):
        probs = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (labels - probs) - _PRIOR_PRECISION * (
            coefficients - prior
        )
        step = np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + _PRIOR_PRECISION * np.eye(2),
            gradient,
        )
        coefficients = coefficients + step / max(1.0, np.abs(step).max())
    return round(float(coefficients[0]), 9), round(float(coefficients[1]), 9)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
