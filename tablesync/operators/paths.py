"""Shortest paths in a directed graph that consists mostly of long chains.

Traversing a chain takes one Spark job per edge. Instead, pointer jumping resolves each node with a single predecessor
to its anchor: the nearest ancestor that is a source or a merge node (a node with several predecessors). This takes a
number of passes logarithmic in the chain length and keeps one row per node. The anchors form a much smaller graph,
without the loops, detours and dead-end branches, which is solved recursively.

If that fails to halve the number of merge nodes, the graph is contracted instead: each pass removes a fraction of the
low-degree nodes and replaces them with weighted shortcuts, as in contraction hierarchies (Geisberger, Sanders,
Schultes and Delling, 2008). For a sparse graph this also takes a logarithmic number of passes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tablesync.operators.dedupe import least_per_key
from tablesync.operators.skew import lookup_join
from tablesync.storage.folders import Scratch

JUMPS_PER_PASS = 4
_HEAD_LABEL_EXPRS = ("head AS node", "hops + steps AS hops", "origin")


def shortest_paths(edges: DataFrame, sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, hops, origin)`` for nodes reachable from ``sources (node, origin)`` via ``edges (tail, head)``.

    Ties between equidistant sources go to the smallest ``origin``. The result reads from ``scratch``.
    """
    return _label_nodes(
        edges.withColumn("steps", lit(1).cast("bigint")), sources, scratch, math.inf
    )


def _label_nodes(
    edges: DataFrame, sources: DataFrame, scratch: Scratch, prev_num_merge_nodes: float
) -> DataFrame:
    edges = edges.filter("tail != head")
    nodes, num_merge_nodes = scratch.keep_and_count(
        _classify_nodes(edges, sources), col("is_meeting")
    )
    labels = nodes.filter("origin IS NOT NULL").selectExpr(
        "node", "0L AS hops", "origin"
    )
    if 2 * num_merge_nodes > prev_num_merge_nodes:
        return _contract(labels, edges, scratch)

    anchor_edges = _find_anchors(nodes, scratch)
    if num_merge_nodes:
        in_edges = edges.join(
            nodes.filter("is_meeting").selectExpr("node AS head"), "head", "left_semi"
        )
        shortcuts = in_edges.join(
            anchor_edges.toDF("anchor", "tail", "steps_before"), "tail"
        ).selectExpr("anchor AS tail", "head", "steps_before + steps AS steps")
        labels = _label_nodes(
            scratch.keep(shortcuts), sources, scratch, num_merge_nodes
        )
    return _propagate_labels(labels, anchor_edges)


def _classify_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Classify each node as a source (with ``origin``), a merge node, or a chain node (with ``parent``, ``steps``)."""
    incoming = edges.withColumnRenamed("head", "node").unionByName(
        sources, allowMissingColumns=True
    )
    is_non_source = count("origin") == 0
    has_single_parent = F.min("tail") == F.max("tail")
    return incoming.groupBy("node").agg(
        F.min("origin").alias("origin"),
        (is_non_source & ~has_single_parent).alias("is_meeting"),
        when(is_non_source & has_single_parent, F.min("tail")).alias("parent"),
        F.min("steps").alias("steps"),
    )


def _find_anchors(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return an edge ``(tail, head, steps)`` to each node from its anchor, omitting unanchored chains and cycles."""
    pointers = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS anchor",
        "if(parent IS NULL, 0L, steps) AS steps",
        "parent IS NULL AS settled",
    )
    prev_num_unsettled, num_unsettled = None, -1
    while num_unsettled not in (0, prev_num_unsettled):
        targets = pointers.toDF("via", "next_anchor", "next_steps", "next_settled")
        active = pointers.filter("NOT settled")
        for _ in range(JUMPS_PER_PASS):
            # All nodes in a chain share one anchor. Settled nodes join on their own id to avoid a hot join key.
            with_join_key = active.withColumn("via", expr("if(settled, node, anchor)"))
            active = with_join_key.join(targets, "via").selectExpr(
                "node",
                "if(settled, anchor, next_anchor) AS anchor",
                "if(settled, steps, steps + next_steps) AS steps",
                "settled OR next_settled AS settled",
            )
        prev_num_unsettled = num_unsettled
        pointers, num_unsettled = scratch.keep_and_count(
            pointers.filter("settled").union(active), ~col("settled")
        )
    return pointers.filter("settled").selectExpr(
        "anchor AS tail", "node AS head", "steps"
    )


def _contract(labels: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Contract all nodes except the labelled sources, then label them in reverse order from their incoming edges."""

    def materialize_shortest_edges(candidates: DataFrame) -> tuple[DataFrame, int]:
        shortest_edges = (
            candidates.filter("tail != head")
            .groupBy("tail", "head")
            .agg(F.min("steps").alias("steps"))
        )
        return scratch.keep_and_count(shortest_edges)

    edges, num_edges = materialize_shortest_edges(
        edges.join(labels.selectExpr("node AS head"), "head", "left_anti")
    )
    in_edges_by_pass = []
    while num_edges:
        removed_nodes = scratch.keep(
            _find_independent_set(edges, labels, seed=len(in_edges_by_pass))
        )
        removed_heads = removed_nodes.toDF("head")
        removed_tails = removed_nodes.toDF("tail")
        in_edges = edges.join(removed_heads, "head", "left_semi")
        out_edges = edges.selectExpr(
            "tail AS head", "head AS beyond", "steps AS further"
        )
        shortcuts = in_edges.join(out_edges, "head").selectExpr(
            "tail", "beyond AS head", "steps + further AS steps"
        )
        retained_edges = edges.join(removed_heads, "head", "left_anti").join(
            removed_tails, "tail", "left_anti"
        )
        edges, num_edges = materialize_shortest_edges(
            retained_edges.unionByName(shortcuts)
        )
        in_edges_by_pass.append(in_edges)

    for in_edges in reversed(in_edges_by_pass):
        candidate_labels = in_edges.join(
            labels.withColumnRenamed("node", "tail"), "tail"
        ).selectExpr(*_HEAD_LABEL_EXPRS)
        labels = labels.union(
            scratch.keep(least_per_key(candidate_labels, ["node"], ["hops", "origin"]))
        )
    return labels


def _find_independent_set(edges: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return the nodes that rank below all their neighbours, by approximate shortcut count and then by hash."""
    endpoints = edges.select(
        posexplode(array("tail", "head")).alias("is_inflow", "node")
    )
    num_shortcuts = F.sum("is_inflow") * F.sum(1 - col("is_inflow"))
    rank = struct(
        floor(log(8.0, num_shortcuts + 1)), xxhash64(lit(seed), "node"), "node"
    ).alias("rank")
    ranks = endpoints.groupBy("node").agg(rank).join(sources, "node", "left_anti")
    ranked_edges = edges.join(ranks.toDF("tail", "tail_rank"), "tail").join(
        ranks.toDF("head", "head_rank"), "head"
    )
    excluded_nodes = ranked_edges.selectExpr(
        "if(tail_rank > head_rank, tail, head) AS node"
    )
    return ranks.join(excluded_nodes, "node", "left_anti").select("node")


def _propagate_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate labels along each edge from tail to head, adding the edge length to ``hops``."""
    labelled_edges = lookup_join(
        edges, labels.withColumnRenamed("node", "tail"), ["tail"]
    )
    return labelled_edges.selectExpr(*_HEAD_LABEL_EXPRS)
