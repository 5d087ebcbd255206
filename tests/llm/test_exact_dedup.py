"""Tests for exact deduplication against Python and SQL reference implementations."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from duesbook.llm import exact_dedup, queries
from duesbook.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from duesbook.specs import spec_sql
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.rows import bag

ROWS = [
    *[(n, generate_text(n % 40)) for n in range(100)],
    *enumerate(["Århus", "århus", "ÅRHUS", "a b", "A B", "a  b", "İ", "i"], 200),
    (None, "alone without an id"),
    *[(None, "twice without an id")] * 2,
    *edge_case_rows(),
]


def reference_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append((doc_id, text))
    return [
        sorted(group, key=lambda row: (row[0] is not None, row[0] or 0))[::-1]
        for group in groups.values()
    ]


def colliding(content):
    return F.length(content) % 3


@pytest.mark.parametrize(
    ("session", "digest"), [("spark", sha256), ("cramped_spark", colliding)]
)
def test_deduplication_is_independent_of_digest_and_plan(request, session, digest):
    docs = with_colliding_columns(
        make_documents(request.getfixturevalue(session), ROWS)
    ).repartition(9)
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in reference_groups()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert bag(find_exact_duplicates(docs, digest=digest).drop("digest")) == bag(
        expected
    )

    deduplicated = drop_exact_duplicates(docs, digest=digest)
    assert deduplicated.dtypes == docs.dtypes
    assert bag(deduplicated.select("doc_id", "text", "digest")) == bag(
        (*group[0], "digest") for group in reference_groups()
    )


def test_salting_splits_hot_key(shuffling_spark):
    text = F.when(F.col("id") % 3 == 0, "The Same").otherwise(
        F.col("id").cast("string")
    )
    docs = shuffling_spark.range(60_000, numPartitions=16).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    duplicate_counts = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert bag(duplicate_counts) == bag(
        [(59_997, 20_000, True, 1), (59_997, 20_000, False, 19_999)]
    )
    assert (
        exact_dedup._with_digest_and_salt(docs, sha256)
        .groupBy("digest", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 5_000
    )


def test_matches_sql_spec_on_sample_documents(spark, folders):
    connection = duckdb.connect()
    connection.read_parquet(f"{folders['medium']}/documents.parquet").create_view(
        "documents"
    )
    duplicate_groups = queries.exact_copies(spark, folders["medium"])
    assert bag(duplicate_groups) == bag(
        connection.sql(spec_sql("exact_copies")).to_arrow_table()
    )
    assert_native_plan(duplicate_groups)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
