"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, which is partially aggregated before the shuffle, and a join that adaptive query
execution can split. Components of any size therefore stay distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from foliotrace.operators.skew import lookup_join
from foliotrace.sources.workspace import Materializer


def roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. ``materialize`` truncates the lineage after every iteration.
    """
    oriented_edges = materialize(_orient_edges(edges, *edges.columns))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return oriented_edges.filter(col("node") != col("root")).distinct()


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "root"), ["root"], "left")
    return _orient_edges(joined, "node", coalesce("lowest", "root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _orient_edges(
        lookup_join(edges, _get_min_neighbours(edges, "node"), ["node"]), src, "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one root and that no root points to another node."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return (
        endpoints.groupBy("node").count().agg(count_if(col("count") > 1)).first()[0]
        == 0
    )
