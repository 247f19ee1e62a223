"""Graph algorithms on DataFrames that converge in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import materialize, materialize_counting


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow links from ``node`` to ``next`` to a terminal node. Each node must have at most one outgoing link.

    Returns each linked ``node`` with its ``end`` and the number of ``hops`` to it. Both are null if the chain
    leads into a cycle. Uses pointer jumping: each iteration replaces a node's target with its target's target,
    doubling the distance covered. If an iteration resolves no chain, only cycles remain.
    """
    pointers = links.select(
        "node",
        col("next").alias("target"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    previous_unresolved_count = None
    while True:
        successors = pointers.select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        is_terminal = col("onward").isNull()
        advanced = skew_safe_join(
            pointers.filter(~col("ended")), successors, ["target"]
        ).select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            (is_terminal | col("onward.ended")).alias("ended"),
        )
        pointers, unresolved_count = materialize_counting(
            pointers.filter("ended").unionByName(advanced), "chains", ~col("ended")
        )
        if unresolved_count in (0, previous_unresolved_count):
            break
        previous_unresolved_count = unresolved_count
    is_resolved = col("ended")
    return pointers.select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def _canonicalize_edges(edges: DataFrame, node: Column, other: Column) -> DataFrame:
    return (
        edges.filter(node != other)
        .select(greatest(node, other).alias("high"), least(node, other).alias("low"))
        .distinct()
    )


def _relabel_nodes(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        rows.join(lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given ``left`` and ``right`` edge columns.

    Roots and isolated nodes are omitted. In each iteration, every node with a smaller neighbour links to its
    smallest one, the resulting trees are contracted to their roots, and only edges between different trees
    carry over to the next iteration.
    """
    remaining_edges, edge_count = materialize_counting(
        _canonicalize_edges(edges, col("left"), col("right")), "edges"
    )
    contractions = []
    while edge_count:
        links = remaining_edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("next")
        )
        roots = resolve_chains(links).select("node", col("end").alias("root"))
        contractions.append(roots)
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges, "high", roots), "low", roots
        )
        remaining_edges, edge_count = materialize_counting(
            _canonicalize_edges(contracted, col("high"), col("low")), "edges"
        )
    if not contractions:
        return remaining_edges.toDF("node", "root")
    components = contractions.pop()
    for roots in reversed(contractions):
        components = materialize(
            _relabel_nodes(roots, "root", components).unionByName(components),
            "components",
        )
    return components
