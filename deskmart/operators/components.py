"""Connected components of a graph of any size and diameter.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Before each iteration, every task collapses its local edges, which
shortens paths without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskmart.operators.joins import join_lookup
from deskmart.sources import scratch


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with the smallest node of its `component`, omitting those root nodes."""
    directed_df = edges_df.where(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS lower",
    )
    while True:
        directed_df = scratch.materialize(_collapse_batches(directed_df).distinct())
        if _is_star_forest(directed_df):
            return directed_df.withColumnRenamed("lower", "component")
        directed_df = _small_star(_large_star(directed_df))


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Map each non-root `node` to the smallest node of its component (`lower`), in memory."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "lower": nodes[root[is_non_root]]}
    )


def _collapse_batches(edges_df: DataFrame) -> DataFrame:
    """Within each Arrow batch, connect every node directly to the smallest reachable node."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (local_connected_components(*batch.columns) for batch in batches)

    return edges_df.mapInArrow(collapse, "node bigint, lower bigint")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, lower, 0) AS (node, links_out)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("sum(links_out) > 0 AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its lower endpoint and that endpoint's neighbours."""
    min_neighbour_df = edges_df.groupBy(expr("node AS lower")).agg(
        expr("min(lower) AS lowest")
    )
    return join_lookup(
        edges_df, min_neighbour_df, ["lower"], spread_by=["node"]
    ).selectExpr("node", "coalesce(lowest, lower) AS lower")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges_df = scratch.materialize(edges_df.distinct())
    min_neighbour_df = edges_df.groupBy("node").agg(expr("min(lower) AS lowest"))
    return join_lookup(
        edges_df, min_neighbour_df, ["node"], spread_by=["lower"]
    ).selectExpr("if(lower = lowest, node, lower) AS node", "lowest AS lower")
