"""Connected components and chain resolution, with iteration counts logarithmic in path length.

Each iteration is written to the checkpoint directory to truncate lineage, so losing an executor
requires recomputing at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    when,
)

from vialmark.operators.groups import attach_aggregates
from vialmark.operators.joins import lookup_join
from vialmark.scratch import materialize


def connected_components(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Label each member with its ``component``, identified by the component's minimum member.

    Members are connected if they share a non-null ``group_col`` value. The algorithm alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the number of edges.
    """
    pairs = materialize(memberships.select(member_col, group_col).distinct())
    group_members = (
        pairs.filter(isnotnull(group_col))
        .select(group_col, member_col)
        .toDF("node", "neighbor")
    )
    # Connecting each member to its group's minimum gives the same components as all-pairs edges.
    edges = materialize(
        _deduplicate_edges(
            _with_min_neighbor(group_members).select("neighbor", "least")
        )
    )
    while True:
        converged, max_degree = _check_convergence(edges)
        if converged:
            break
        edges = materialize(_small_star(_large_star(edges, max_degree), max_degree))
    self_edges = pairs.select(
        col(member_col).alias("node"), col(member_col).alias("neighbor")
    )
    components = self_edges.unionByName(edges).groupBy("node").agg(F.min("neighbor"))
    return components.toDF(member_col, "component")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow (``start``, ``end``) edges to each chain's terminal ``end``, counting the ``hops``.

    Requires an acyclic graph with at most one outgoing edge per node. Uses pointer jumping.
    """
    paths = materialize(edges.select("start", "end", lit(1).cast("long").alias("hops")))
    while True:
        next_paths = paths.toDF("end", "next_end", "next_hops")
        extended = materialize(lookup_join(paths, next_paths, ["end"]))
        if extended.filter(isnotnull("next_end")).isEmpty():
            return paths
        paths = extended.select(
            "start",
            coalesce("next_end", "end").alias("end"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        )


def _large_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    neighborhoods = _with_min_neighbor(_symmetrize_edges(edges), max_degree)
    larger_neighbors = neighborhoods.filter(col("neighbor") > col("node"))
    return larger_neighbors.select("neighbor", least("node", "least")).toDF(
        "node", "neighbor"
    )


def _small_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    is_min_neighbor = col("neighbor") == col("least")
    source_node = when(is_min_neighbor, col("node")).otherwise(col("neighbor"))
    return _deduplicate_edges(
        _with_min_neighbor(edges, max_degree).select(source_node, "least")
    )


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every component is a star centered on its minimum node, and the max degree."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbor").alias("least"))
    )
    is_unconverged = (col("least") < col("node")) & (col("degree") > 1)
    unconverged_count, max_degree = nodes.agg(
        count_if(is_unconverged), F.max("degree")
    ).first()
    return unconverged_count == 0, max_degree or 0


def _with_min_neighbor(edges: DataFrame, max_degree: int | None = None) -> DataFrame:
    return attach_aggregates(edges, ["node"], max_degree, least=F.min("neighbor"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbor", "node"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicates and self-loops. Edges always point from ``node`` to a smaller ``neighbor``."""
    return (
        edges.toDF("node", "neighbor").filter(col("node") != col("neighbor")).distinct()
    )
