"""Pointer chain resolution and connected components, in a logarithmic number of iterations.

Every iteration is materialized to shared storage, so losing an executor costs at most the current iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.operators.joins import lookup_join
from duesbook.runtime import materialize, materialize_with_metrics


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``node -> target`` pointers (one row per node) to their terminal nodes by pointer jumping.

    Returns ``node``, ``final`` and ``hops``. The last two are null if the chain leads to a cycle.
    """
    pointers = materialize(pointers.select("node", "target"))
    non_terminal = pointers.select(
        F.col("node").alias("target"), F.lit(False).alias("done")
    )
    paths = lookup_join(pointers, non_terminal, "target", "left").fillna(True, ["done"])
    paths = paths.withColumn("hops", F.lit(1).cast("long"))
    resolved = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, done=F.count_if("done"), open=F.count_if(~F.col("done"))
        )
        # Each iteration resolves chains up to twice as long as the last. If it resolves none, only cycles remain.
        if not metrics["open"] or not metrics["done"]:
            break
        successors = reduce(DataFrame.unionByName, resolved, paths).select(
            F.col("node").alias("target"),
            F.struct("target", "done", "hops").alias("ahead"),
        )
        resolved.append(paths.filter("done"))
        paths = lookup_join(paths.filter("NOT done"), successors, "target").select(
            "node",
            "ahead.target",
            "ahead.done",
            (F.col("hops") + F.col("ahead.hops")).alias("hops"),
        )
    return reduce(DataFrame.unionByName, resolved, paths).select(
        "node",
        F.when(F.col("done"), F.col("target")).alias("final"),
        F.when(F.col("done"), F.col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)``.

    Returns every ``node`` connected to another node, with the smallest node in its component as ``component``.

    Each iteration contracts nodes into their smallest neighbour, then repeats on the edges that remain between the
    resulting groups. Every group merges at least once in two iterations.
    """
    contractions = []
    while True:
        ordered = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            ordered.filter("a <> b").distinct(), rows=F.count("*")
        )
        if not metrics["rows"]:
            break
        roots = resolve_pointer_chains(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("target"))
        )
        contractions.append(roots.select("node", "final"))
        edges = _relabel(_relabel(edges, "b", roots), "a", roots)

    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("final"))
    for roots in reversed(contractions):
        labels = materialize(_relabel(roots, "final", labels).unionByName(labels))
    root_labels = labels.select(F.col("final").alias("node"), "final").distinct()
    return labels.unionByName(root_labels).withColumnRenamed("final", "component")


def _relabel(df: DataFrame, col: str, roots: DataFrame) -> DataFrame:
    labels = roots.select(F.col("node").alias(col), F.col("final").alias("_label"))
    return (
        lookup_join(df, labels, col, "left")
        .withColumn(col, F.coalesce("_label", col))
        .drop("_label")
    )
