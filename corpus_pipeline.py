"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last only
select rows of ``docs``, preserving their columns and values. Null text is treated as empty, long text is not truncated,
rows with null or duplicate ids are treated as separate documents, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from duesbook.llm.exact_dedup import drop_exact_duplicates
from duesbook.llm.mixing import mix_sources, quotas_from_temperature
from duesbook.llm.packing import pack_sequences, build_piece_manifest
from duesbook.llm.queries import toxicity_model
from duesbook.llm.simhash import drop_near_duplicates
from duesbook.runtime import create_scratch_folder, scratch_scope
from duesbook.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score 0.3 or more against the labelled examples in ``data_dir``. Does not deduplicate."""
    return toxicity_model(spark, data_dir).drop_toxic(docs)


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources evenly, weighted by the square root of their size, and downsample the large ones.

    A null source is treated as a source of its own.
    """
    return mix_sources(docs, quotas_from_temperature(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's token ids and position in its sequence."""
    return build_piece_manifest(pack_sequences(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result in the shared scratch folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, data_dir), f"{scratch_dir}/{name}")
    return docs
