"""Connected components of a graph given as edges ``(a, b)`` between integer nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import join_skewed
from pixverdict.sources.scratch import Scratch
from pixverdict.sources.tables import empty_table

# Stars contract quickly under a fixed node ordering, while long chains contract quickly when the ordering changes.
PASSES_PER_ORDERING = 4


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each node to the smallest node in its component. Runs within a task."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    (a, b), roots = endpoints.reshape(2, len(a)), np.arange(len(nodes))
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the minimum of the node and its neighbours in the ordering given by ``seed``."""

    def sort_key(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed)) if seed else F.col(column)

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", sort_key("leader")).alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = join_skewed(
        df, leaders.selectExpr(f"node AS {column}", "leader AS onward"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("onward", column)).drop("onward")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each connected ``node`` with the ``leader`` that represents its component.

    Each pass contracts the graph by merging each node into a neighbour (Bögeholz, Brand and Todor, 2020). High-degree
    nodes only go through partial aggregations and splittable joins, so no task holds a node's full adjacency list.
    """
    leaders_by_pass: list[DataFrame] = []
    while not (edges := scratch.keep(_deduplicate_edges(edges))).isEmpty():
        leaders = scratch.keep(
            _select_leaders(edges, len(leaders_by_pass) // PASSES_PER_ORDERING)
        )
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders), "b", leaders
        )
        leaders_by_pass.append(leaders)
    components = (
        leaders_by_pass.pop()
        if leaders_by_pass
        else empty_table(edges.sparkSession, "node long, leader long")
    )
    for leaders in reversed(leaders_by_pass):
        components = _replace_with_leaders(leaders, "leader", components)
    return components.select("node", "leader")
