"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm import (
    embedding_dedup,
    exact_dedup,
    extraction,
    licenses,
    mixing,
    packing,
    pii,
    secret_scan,
    simhash,
    toxicity,
)
from duesbook.llm.license_templates import BASE_PHRASES, TEMPLATES
from duesbook.llm.spans import format_spans


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, top score, and match count and positions for the three base phrases."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{spans_col}.label")), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    return (
        licenses.find_licenses(_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter("spans", lambda span: span["template"].isin(base_template_ids)),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("spans").alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    extracted = extraction.extract_main_text(
        _table(spark, data_dir, "pages"), keep=("page_id", "url")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and connected component (Hamming distance at most 3)."""
    return simhash.find_near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that weights sources by the square root of their size."""
    docs = _table(spark, data_dir, "documents")
    return mixing.schedule_sources(docs, mixing.quotas_from_temperature(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, plus the list of all spans."""
    return _build_span_report(
        secret_scan.find_secrets(_table(spark, data_dir, "documents")),
        secret_scan.BASE_KINDS,
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95), duplicate group, and whether it is kept."""
    return embedding_dedup.find_embedding_duplicates(
        _table(spark, data_dir, "embeddings")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_dedup.find_exact_duplicates(
        _table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, holding out a quarter of the labels for evaluation."""
    train_labels = _table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, with supporting terms and examples."""
    scored = toxicity_model(spark, data_dir).score(_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("evidence_terms"),
        F.array_join(F.col("neighbours.doc_id").cast("array<string>"), ",").alias(
            "evidence_examples"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    return packing.build_piece_manifest(
        packing.pack_sequences(_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the four base kinds, plus the list of all spans."""
    return _build_span_report(
        pii.find_pii(_table(spark, data_dir, "documents")), pii.BASE_KINDS
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
