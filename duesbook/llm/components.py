"""Connected components. Tasks reduce their edges to a spanning forest to avoid shuffling all pairs of a dense group."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.llm.lookups import StoredLookup, coalesce_partitions
from duesbook.operators.graphs import connected_components
from duesbook.runtime import materialize_with_metrics
from duesbook.settings import Setting

# Number of edges (16 bytes each) that one task contracts in memory.
EDGES_PER_TASK = Setting("spark.duesbook.llm.linksPerTask", 1_000_000)

_MAX_PENDING_EDGES = 2**20

Edges = tuple[np.ndarray, np.ndarray]


def find_local_components(batches: Iterable[Edges]) -> Edges:
    """Return the nodes of the edge batches in ascending order, and the smallest node in each one's component.

    Memory usage scales with the number of nodes, not edges.
    """
    pending = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    num_pending = 0
    for edges in batches:
        pending.append(edges)
        num_pending += len(edges[0])
        if num_pending > max(_MAX_PENDING_EDGES, len(pending[0][0])):
            pending = [_contract_edges(pending)]
            num_pending = 0
    return _contract_edges(pending)


def _contract_edges(batches: list[Edges]) -> Edges:
    nodes, endpoints = np.unique(
        np.concatenate([a for a, _ in batches] + [b for _, b in batches]),
        return_inverse=True,
    )
    a, b = endpoints.reshape(2, len(endpoints) // 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a, b = parent[a[roots_differ]], parent[b[roots_differ]]
    return nodes, nodes[parent]


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, **totals: Column
) -> DataFrame:
    """Replace columns of ``nodes`` with their ``totals`` over each connected component of ``edges`` (``a``, ``b``).

    ``nodes`` has one row per ``node`` and is scanned twice. Isolated nodes keep their original values.
    """
    membership = StoredLookup.of(_compute_components(edges), "node")
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    component_totals = (
        membership.join(nodes, "inner")
        .groupBy("component")
        .agg(F.struct(*agg_exprs).alias("totals"))
    )
    joined = StoredLookup.of(component_totals, "component").join(
        membership.join(nodes, "left"), "left"
    )
    merged_cols = {
        name: F.coalesce(F.col("totals")[name], F.col(name)) for name in totals
    }
    return joined.withColumns(merged_cols).select(*nodes.columns)


def _compute_components(edges: DataFrame) -> DataFrame:
    """Contract the edges in partitions sized by ``EDGES_PER_TASK``, then merge components that span partitions."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes, roots = find_local_components(
            (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
        )
        yield pa.record_batch({"a": nodes, "b": roots})

    edges, metrics = materialize_with_metrics(
        coalesce_partitions(edges.filter("a <> b").select("a", "b").distinct()),
        rows=F.count("*"),
    )
    num_tasks = math.ceil(metrics["rows"] / EDGES_PER_TASK.of(edges.sparkSession))
    if num_tasks <= 1:
        return (
            edges.coalesce(1)
            .mapInArrow(contract_partition, edges.schema)
            .toDF("node", "component")
        )
    return connected_components(
        edges.repartition(num_tasks, "a").mapInArrow(contract_partition, edges.schema)
    )
