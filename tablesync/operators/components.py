"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into its lowest-ranked neighbour (its leader) and relabels the edges with those leaders,
until no edges remain. The graph shrinks by a constant fraction per pass for any topology, and adjacency lists are
never collected. All joins are between materialized tables, so AQE can split a high-degree node's skewed partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tablesync.storage.folders import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges (a, b)``, excluding nodes that only have self-loops.

    Node ids are bigints, and each component is identified by one of its nodes. The result reads from ``scratch``.
    """
    levels = []
    edges, num_edges = _materialize_distinct_edges(edges, scratch)
    while num_edges:
        leaders = scratch.keep(_elect_leaders(edges, pass_no=len(levels)))
        levels.append(leaders)
        edges, num_edges = _materialize_distinct_edges(
            _relabel_endpoint(_relabel_endpoint(edges, "a", leaders), "b", leaders),
            scratch,
        )

    components = (levels.pop() if levels else edges).toDF("node", "component")
    for leaders in reversed(levels):
        joined = leaders.join(components.toDF("leader", "component"), "leader", "left")
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return scratch.keep(components) if levels else components


def _materialize_distinct_edges(
    edges: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    canonical_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return scratch.keep_and_count(canonical_edges)


def _elect_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Choose each node's leader: the lowest-ranked node among itself and its neighbours.

    Even passes rank by id, which collapses a star centered on its minimum id in one pass. Odd passes rank by hash to
    shorten chains.
    """

    def rank(node_col: str) -> Column:
        return xxhash64(lit(pass_no), node_col) if pass_no % 2 else col(node_col)

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("leader")
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF(endpoint, "leader"), endpoint)
        .drop(endpoint)
        .withColumnRenamed("leader", endpoint)
    )
