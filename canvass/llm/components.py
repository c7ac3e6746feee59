"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from canvass.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with non-null columns ``a`` and ``b``. The number of iterations is
    logarithmic in the component size. Adjacency lists are never collected: each step uses min
    aggregations, which are partially aggregated map-side, and joins materialized tables, so adaptive
    query execution can split the skewed partitions of high-degree nodes. Each step is materialized,
    so losing an executor reruns only that executor's tasks.
    """
    edges = materialize(_orient_edges(pairs, "a", "b").distinct())
    while True:
        endpoints = edges.select(
            "node", "root", lit(1).alias("parents"), lit(0).alias("children")
        ).union(edges.select("root", "root", lit(0), lit(1)))
        is_unconverged = F.sum("parents") + F.max("children") > 1
        min_neighbors = materialize(
            endpoints.groupBy("node").agg(
                F.min("root").alias("lowest"), is_unconverged.alias("unsettled")
            )
        )
        if min_neighbors.filter("unsettled").isEmpty():
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges, min_neighbors))))


def _large_star(edges: DataFrame, min_neighbors: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbors."""
    min_by_root = min_neighbors.select(col("node").alias("root"), "lowest")
    return edges.join(min_by_root, "root").select("node", col("lowest").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbor_edges = _orient_edges(edges.join(min_neighbors, "node"), "root", "lowest")
    return neighbor_edges.union(min_neighbors).distinct()


def _orient_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    without_self_loops = pairs.filter(col(src_col) != col(dst_col))
    return without_self_loops.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
