"""End-to-end tests for the five-stage corpus pipeline."""

import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from duesbook.llm.simhash import compute_simhash
from duesbook.runtime import materialize
from duesbook.sources.tables import write_table
from tests.llm.support import (
    make_documents,
    read_input_rows,
    edge_case_rows,
    with_colliding_columns,
)
from tests.llm.test_packing import assert_manifest_covers
from tests.llm.test_simhash import brute_force_pairs
from tests.support.rows import bag


def results_by_stage(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, folder))
    return results


def test_every_stage_takes_effect(spark, folders, tmp_path):
    """Run the pipeline on the sample documents plus some duplicates that differ only in whitespace."""
    sample = spark.read.parquet(f"{folders['medium']}/documents.parquet")
    folder = str(tmp_path)
    variants = sample.filter("doc_id < 30").withColumn(
        "text", F.regexp_replace("text", " ", "\t")
    )
    docs = write_table(
        sample.union(variants.withColumn("doc_id", -1 - F.col("doc_id"))),
        f"{folder}/documents.parquet",
    )
    shutil.copy(f"{folders['medium']}/labels.parquet", folder)
    *stage_dfs, pieces = results_by_stage(spark, docs, folder).values()
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    raw, non_toxic, deduped, near_deduped, mixed = (
        set(bag(df.select("doc_id", "text"))) for df in [docs, *stage_dfs]
    )
    assert raw > non_toxic > deduped > near_deduped > mixed

    labels = read_input_rows(folder, "labels", "doc_id", "toxic")
    dropped = [toxic for doc_id, toxic in labels if doc_id not in dict(non_toxic)]
    assert sum(dropped) > 0.6 * sum(toxic for _, toxic in labels) and dropped.count(
        0
    ) < 0.01 * len(labels)
    assert len(deduped) == len({text.encode().lower() for _, text in non_toxic})
    assert not brute_force_pairs(
        [compute_simhash(text.encode()) for _, text in near_deduped], 3
    )
    assert assert_manifest_covers(pieces.collect(), dict(mixed)) < 0.001
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()
    } == dict(mixed).keys()


def test_handles_edge_case_rows_and_column_name_collisions(spark, folders):
    docs = with_colliding_columns(make_documents(spark, edge_case_rows())).withColumn(
        "source", F.lit(None).cast("string")
    )
    *stage_dfs, pieces = results_by_stage(spark, docs, folders["small"]).values()
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert [df.count() for df in stage_dfs] == [10, 8, 7, 7]
    assert pieces.filter("start = 0").count() == 7


def test_handles_empty_input(spark, folders):
    assert all(
        df.isEmpty()
        for df in results_by_stage(
            spark, make_documents(spark, []), folders["small"]
        ).values()
    )
