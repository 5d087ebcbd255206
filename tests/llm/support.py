"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df, physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
COLLIDING_COLUMNS = """row digest salt content words spans fingerprint text_hash score lane bucket rank position node vector
blocks page verdict leads part template kept component_id _salt""".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu på rø".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, source[0] if source else "web", None)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, generate_text(1)),
        (None, generate_text(2)),
        (903, generate_text(3)),
        (903, generate_text(3)),
        (903, generate_text(4)),
        (-904, "\U0001f600 İ ß Σ   \x00\x07 <|endoftext|>"),
        (905, generate_text(5, 80_000)),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name)
        for name in [*COLLIDING_COLUMNS, "with.dot"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"notes": F.create_map(F.lit("a"), F.lit(1))})


def read_input_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in an undirected graph."""
    neighbours = defaultdict(list)
    components = [None] * num_nodes
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start_node in range(num_nodes):
        component, stack = set(), [start_node]
        while stack:
            if components[node := stack.pop()] is None:
                components[node] = component
                component.add(node)
                stack += neighbours[node]
    return components


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        node in physical_plan(df)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
