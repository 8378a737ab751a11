"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.workspace import checkpoint, materialize_to_parquet

STAR_EDGE_SCHEMA = "node LONG, component LONG"

# Approximate number of edges contracted per task.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest reachable node id.

    The root of each component is omitted from the output. In each iteration, every task first contracts a bounded
    subset of the edges into stars. Each node then follows its smallest neighbour one more hop (pointer jumping) and
    reassigns its other edges to that neighbour, which halves long paths. Adjacency lists are never collected: minima
    use partial aggregation, and both joins read plain shuffles, so adaptive query execution can split skewed keys.
    """
    while True:
        edges = checkpoint(edges)
        star_edges = checkpoint(
            edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
                _contract_partition, STAR_EDGE_SCHEMA
            )
        )
        if _is_star_forest(star_edges):
            return star_edges
        min_neighbours = materialize_to_parquet(
            star_edges.groupBy("node").agg(F.min("component").alias("lowest"))
        )
        joined = star_edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("component", "beyond"), "component", "left"
        )
        edges = joined.selectExpr(
            "if(component = lowest, node, lowest) AS a", "nvl(beyond, component) AS b"
        ).distinct()


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract the ``(src, dst)`` edges into a star forest with the same connectivity, in ``STAR_EDGE_SCHEMA``."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while not np.array_equal(*roots[endpoints]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    is_leaf = nodes[roots] != nodes
    return pa.table({"node": nodes[is_leaf], "component": nodes[roots][is_leaf]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        yield from contract_edges(
            *(ids.to_numpy() for ids in pa.Table.from_batches(batch_list).columns)
        ).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has more than one parent edge or appears as both a leaf and a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, is_attached)"
    )
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_attached) AND count(*) > 1").alias("unsettled")
    )
    return node_status.where("unsettled").count() == 0
