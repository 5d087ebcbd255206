"""Detect license phrases and notices in documents using diagonal voting.

Each word trigram in a document is joined to its occurrences in the templates. An exact copy of a template puts all
its matches on one diagonal, defined as the document position minus the template offset. An insertion or deletion
shifts later matches to a nearby diagonal. Votes are therefore counted per diagonal, nearby diagonals are merged, and
candidates with enough votes are verified word by word.

Only the matches and one small row per document are shuffled, never the document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesbook.llm.expressions import lower_ascii, text_or_empty
from duesbook.llm.license_templates import TEMPLATES, LicenseTemplate
from duesbook.llm.lookups import coalesce_partitions
from duesbook.operators.joins import fits_broadcast, lookup_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Grouping key for a document. Duplicate rows within an input partition share a key, so they are counted.
_DOCUMENT_COLUMNS = ["part", "doc_id", "text_hash", "n_words"]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` of verified template matches for each row.

    A span is a struct of ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``template`` index, its
    ``label`` and a ``score``: the number of words the span and template share in order, divided by the longer length.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Spans are sorted and may
    overlap. Each template must have at least ``ngram_size`` words.

    Null or empty text has no words or spans, and long text is searched in full. Rows with null or duplicate ids
    each get their own result. Other columns are ignored, and empty input produces an empty result.
    """
    if ngram_size < 2:
        raise ValueError("a gram needs at least two words")
    text = text_or_empty(text_col)
    tokenized_df = docs.select(
        F.spark_partition_id().alias("part"),
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        _words(text).alias("words"),
    )
    template_index = _build_template_index(docs.sparkSession, templates, ngram_size)
    is_same_ngram = F.col("gram") == F.col("template_gram")
    joined_df = lookup_join(
        _explode_ngrams(tokenized_df, ngram_size),
        template_index,
        "gram_hash",
        "left",
        where=is_same_ngram,
        broadcast=fits_broadcast(template_index),
    )
    # A document's last n-gram is incomplete and never matches. Keep it as a sentinel so every document is output.
    is_sentinel = F.col("position").isNull() | (
        F.col("position") == F.col("n_words") - 1
    )
    candidates = _merge_diagonals(
        joined_df.filter(F.col("template").isNotNull() | is_sentinel)
    )
    return coalesce_partitions(
        _verify_candidates(candidates, ngram_size)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.array_sort(F.collect_list("span")).alias("spans"),
            F.sum(F.when(F.col("template").isNull(), F.col("rows"))).alias("copies"),
        )
        .select(
            "doc_id",
            "n_words",
            "spans",
            F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
        )
        .drop("copy")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``words`` into one n-gram row per start position, or one row with a null n-gram if it is empty."""
    shifted_words = [
        F.slice("words", i + 1, F.size("words")).alias(f"word_{i}")
        for i in range(ngram_size)
    ]
    return df.select(
        *[name for name in df.columns if name != "words"],
        F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "gram"),
    ).withColumn("gram_hash", F.xxhash64("gram"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Build a lookup table of every template n-gram and its offset within the template."""
    template_structs = [
        F.struct(
            *[
                F.lit(value).alias(name)
                for name, value in ({"index": index} | vars(template)).items()
            ]
        )
        for index, template in enumerate(templates)
    ]
    too_short_error = F.raise_error(
        F.concat(F.lit(f"a template has fewer than {ngram_size} words: "), "text")
    )
    words = F.when(
        F.size(_words(F.col("text"))) >= ngram_size, _words(F.col("text"))
    ).otherwise(too_short_error)
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*template_structs)))
        .withColumn("words", words)
    )
    return (
        _explode_ngrams(templates_df, ngram_size)
        .filter(F.col("position") + ngram_size <= F.col("n_words"))
        .select(
            "gram_hash",
            F.col("gram").alias("template_gram"),
            F.col("position").alias("offset"),
            F.struct("index", "label", "min_score", "drift", "n_words").alias(
                "template"
            ),
        )
    )


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Merge diagonals within the template's ``drift`` of each other into bands, and collect each band's ``votes``."""
    diagonals = matches.groupBy(
        *_DOCUMENT_COLUMNS,
        "template",
        (F.col("position") - F.col("offset")).alias("diagonal"),
    ).agg(
        F.collect_set(F.struct("position", "offset")).alias("votes"),
        F.count("*").alias("rows"),
    )
    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "template.drift"
    )
    return (
        diagonals.repartition(*_DOCUMENT_COLUMNS)
        .withColumn("band", F.count_if(is_band_start).over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(
            F.array_sort(F.flatten(F.collect_list("votes"))).alias("votes"),
            F.sum("rows").alias("rows"),
        )
    )


def _verify_candidates(candidates: DataFrame, ngram_size: int) -> DataFrame:
    """Add each band's ``span``, or null if the votes in order in both document and template cover too few words."""

    def make_state(position: Column, offset: Column, matched_words: Column) -> Column:
        return F.struct(
            position.alias("position"),
            offset.alias("offset"),
            matched_words.alias("shared"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        new_words = F.least(
            F.lit(ngram_size),
            vote["position"] - acc["position"],
            vote["offset"] - acc["offset"],
        )
        return F.when(
            new_words > 0,
            make_state(vote["position"], vote["offset"], acc["shared"] + new_words),
        ).otherwise(acc)

    template = F.col("template")
    first_vote = F.col("votes")[0]
    has_enough_votes = (
        F.size("votes") * ngram_size >= template["min_score"] * template["n_words"]
    )
    alignment = F.when(
        has_enough_votes,
        F.aggregate(
            "votes",
            make_state(first_vote["position"], first_vote["offset"], F.lit(ngram_size)),
            extend_alignment,
        ),
    )
    start = first_vote["position"]
    end = F.col("walked.position") + ngram_size
    score = F.col("walked.shared") / F.greatest(template["n_words"], end - start)
    span = F.struct(
        start.alias("start"),
        end.alias("end"),
        template["index"].alias("template"),
        template["label"].alias("label"),
        score.alias("score"),
    )
    return candidates.withColumn("walked", alignment).withColumn(
        "span", F.when(score >= template["min_score"], span)
    )
