"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves the
length of every path and never increases the edge count. Nodes exchange only their minimum neighbour, which is
partially aggregated before the shuffle, so no task holds a high-degree node's neighbours or a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from martkit.operators.frames import stack_rows
from martkit.operators.joins import salted_lookup
from martkit.session import checkpoint, release_checkpoint, scratch_scope


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` in `links` to its `root`, the minimum ID in its connected component."""
    directed = links.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = checkpoint(directed.where("node != root").distinct())
    while not _has_converged(edges):
        with scratch_scope() as scratch:
            next_edges = scratch.keep(
                checkpoint(_small_star(_large_star(edges), origin=edges))
            )
        release_checkpoint(edges)
        edges = next_edges
    return edges


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_alias)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = salted_lookup(edges, _min_neighbours(edges, "root"), "root")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and connect its other smaller neighbours to that minimum."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = salted_lookup(edges, _min_neighbours(edges, "node"), "node", origin=origin)
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    endpoints = edges.select(
        stack_rows(
            {"id": "node", "is_leaf": lit(True)}, {"id": "root", "is_leaf": lit(False)}
        )
    )
    nodes = endpoints.groupBy("id").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("is_unsettled")
    )
    return nodes.where("is_unsettled").isEmpty()
