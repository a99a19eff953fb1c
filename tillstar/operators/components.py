"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour and drops the resulting self-loops.
The graph shrinks by a constant factor in expectation, so even a long chain needs a logarithmic
number of iterations, each cheaper than the last. The edges of a high-degree node are only
aggregated or joined, never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, greatest, least

from tillstar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges between ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes that have only self-loops are excluded.
    """
    graph = materialize(_normalize_edges(edges), "graph")
    labels = graph.select(col("a").alias("node"), col("a").alias("component")).limit(0)
    mappings = []
    while not graph.isEmpty():
        mappings.append(_merge_targets(graph, seed=len(mappings)))
        contracted = _relabel_nodes(
            _relabel_nodes(graph, "a", mappings[-1]), "b", mappings[-1]
        )
        graph = materialize(_normalize_edges(contracted), "graph")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    """Point each node at its lowest-hash neighbour (itself included), then follow two more hops."""
    endpoints = [
        expr(f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS id)")
        for endpoint in "ab"
    ]
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    parents = candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))
    parents = materialize(parents, "pointers")
    targets = _relabel_nodes(
        _relabel_nodes(parents, "component", parents), "component", parents
    )
    return materialize(targets, "merges")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component from ``labels``, if they have one."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
