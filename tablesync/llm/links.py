"""Aggregate per-task similarity links into one row per item, without materializing all pairs within a group.

Each task summarizes its links as two values per item: the link count and the minimum reachable id. Counts can be
summed across tasks because each pair is compared in exactly one task. The minimum ids form star graphs with the same
connectivity as the original links, so connected components runs on at most one edge per summary row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tablesync.operators.components import connected_components
from tablesync.storage.folders import Scratch

LINK_COUNTS_SCHEMA = "id bigint, links bigint, reaches bigint"


class DisjointSets:
    """Vectorized union-find over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each ``(left[i], right[i])`` pair."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


class LinkCounter:
    """Accumulate links between the items of one tile, weighting each item by its number of exact ``copies``."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._sets = DisjointSets(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the items at the given indices. Each pair must be passed only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._sets.unite(left, right)

    def rows(self) -> pa.Table:
        """Return one ``LINK_COUNTS_SCHEMA`` row for each item with at least one link."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._sets.roots, self._ids)
        link_counts = pa.table(
            {
                "id": self._ids,
                "links": self._links,
                "reaches": min_ids[self._sets.roots],
            }
        )
        return link_counts.filter(self._links > 0)


def cluster_linked_items(link_counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(id, links, class_id)`` for each linked item, where ``class_id`` is the minimum id in its cluster."""
    link_counts = scratch.keep(link_counts)
    components = connected_components(
        link_counts.selectExpr("id AS a", "reaches AS b"), scratch
    )
    cluster_ids = scratch.keep(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    clusters = components.join(cluster_ids, "component").selectExpr(
        "node AS id", "class_id"
    )
    return (
        link_counts.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(clusters, "id")
    )


def propagate_to_duplicates(
    items: DataFrame, canonical: DataFrame, clusters: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` to ``items (id, digest, ...)``.

    ``canonical (id, digest, copies)`` has one representative per digest, and ``clusters`` is the output of
    :func:`cluster_linked_items` for those rows. An item whose digest has no representative forms a singleton cluster.
    """
    matched = canonical.join(clusters, "id", "left").filter("copies > 1 OR links > 0")
    digest_clusters = matched.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(class_id, id) AS class_id",
    )
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "class_id": coalesce("class_id", "id"),
    }
    # Both join sides are plain scans, so AQE can split a partition skewed by a large group of duplicates.
    return items.join(scratch.keep(digest_clusters), "digest", "left").withColumns(
        defaults
    )
