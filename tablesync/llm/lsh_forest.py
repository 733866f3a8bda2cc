"""Candidate search in an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a prefix trie over a separate slice of the signatures, stored in sorted order. Each document is compared
with its neighbours at increasing offsets in that order, so the common prefix gets progressively shorter. The scan
stops at the prefix length that achieves the target recall, or once all documents with that prefix are in one group.
Near-duplicate clusters therefore converge in a few steps, and only subtrees with multiple groups are fully scanned.

Spark partitions the tries by the shortest prefix and drops single-leaf subtrees. If a subtree is too large for one
task, the leaves similar to its minimum-id leaf form its core and are grouped without further comparison. Only the
remaining leaves (the fringe) are compared with the rest of the subtree, partition by partition. Even if a third of
the corpus consists of near-duplicates, those rows are shuffled only about once per tree.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tablesync.llm.links import DisjointSets
from tablesync.llm.texts import mix64
from tablesync.llm.tiles import map_tiles
from tablesync.storage.folders import Scratch


@dataclass(frozen=True)
class LSHForest:
    """Configuration for an LSH forest of ``trees`` tries with ``depth`` levels each.

    A pair exactly at the similarity threshold is found with probability ``recall``, and more similar pairs with
    higher probability. Each task holds about ``2 * part_rows`` leaves of a subtree.
    """

    trees: int = 32
    depth: int = 8
    recall: float = 0.9999
    part_rows: int = 8_192

    @property
    def signature_length(self) -> int:
        return self.trees * self.depth

    def shortest_prefix(self, threshold: float) -> int:
        """Return the prefix length to search down to: the longest that meets the target recall at ``threshold``."""
        for length in range(self.depth, 0, -1):
            if self._miss_rate(threshold, length) < 1 - self.recall:
                return length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at a similarity of {threshold}"
        )

    def least_agreement(self, threshold: float) -> int:
        """Return how many signature positions must match, staying within the remaining false-negative budget."""
        length = self.signature_length
        miss_budget = (
            1
            - self.recall
            - self._miss_rate(threshold, self.shortest_prefix(threshold))
        )
        pmf = (
            math.comb(length, n) * threshold**n * (1 - threshold) ** (length - n)
            for n in range(length + 1)
        )
        return sum(cdf <= miss_budget for cdf in accumulate(pmf))

    def _miss_rate(self, similarity: float, prefix_length: int) -> float:
        return (1 - similarity**prefix_length) ** self.trees


def find_candidate_groups(
    signatures: DataFrame, forest: LSHForest, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return ``(group, least_id, id)`` for ``signatures (id, signature)``. Every candidate pair shares a group."""
    prefix_length = forest.shortest_prefix(threshold)
    min_matches = forest.least_agreement(threshold)

    def tree_prefix(length: int) -> Column:
        return col("signature").substr(col("tree") * forest.depth + 1, lit(length))

    trees = signatures.withColumn("tree", explode(lit(list(range(forest.trees)))))
    # Encode the tree index as the subtree id modulo the tree count, which saves a column in the largest shuffle.
    subtree_id = shiftrightunsigned(
        xxhash64(tree_prefix(prefix_length)), 12
    ) * forest.trees + col("tree")
    leaves = trees.select(subtree_id.alias("subtree"), "id")
    subtree_sizes = leaves.groupBy("subtree").agg(
        count("*").alias("leaves"), F.min("id").alias("least_id")
    )
    is_oversized = col("leaves") > forest.part_rows
    candidate_subtrees, num_oversized = scratch.keep_and_count(
        subtree_sizes.filter("leaves > 1"), is_oversized
    )
    members = leaves.join(candidate_subtrees, "subtree").join(
        signatures.select("id", "signature"), "id"
    )

    def group_leaves(rows: pa.Table, offsets: np.ndarray) -> pa.Table:
        return _group_sorted_leaves(rows, offsets, min_matches)

    def find_tile_groups(tiles: DataFrame) -> DataFrame:
        with_tree = tiles.withColumn("tree", col("subtree") % forest.trees)
        paths = with_tree.select(
            "subtree",
            "tile",
            tree_prefix(forest.depth).alias("path"),
            "id",
            "signature",
        )
        return map_tiles(
            paths,
            ["subtree", "tile"],
            ["path"],
            group_leaves,
            "group bigint, least_id bigint, id bigint",
        )

    groups = find_tile_groups(members.filter(~is_oversized).withColumn("tile", lit(0)))
    if num_oversized:
        oversized = scratch.keep(
            _flag_core_members(members.filter(is_oversized), signatures, min_matches)
        )
        cores = oversized.filter("is_core").select(
            xxhash64("subtree"), "least_id", "id"
        )
        groups = groups.union(cores).union(
            find_tile_groups(_build_fringe_tiles(oversized, forest.part_rows, scratch))
        )
    return groups.distinct()


def _flag_core_members(
    leaves: DataFrame, signatures: DataFrame, min_matches: int
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_as_matrix(left) == _as_matrix(right)).sum(axis=1) >= min_matches
        )

    joined = leaves.join(
        signatures.selectExpr("id AS least_id", "signature AS of_least"), "least_id"
    )
    return joined.withColumn("is_core", is_similar("signature", "of_least")).drop(
        "of_least"
    )


def _build_fringe_tiles(
    leaves: DataFrame, part_rows: int, scratch: Scratch
) -> DataFrame:
    """Hash-partition each subtree, fringe first, and build a tile for each partition pair that involves the fringe."""
    partition_counts = leaves.groupBy("subtree").agg(
        ceil(count_if(~col("is_core")) / part_rows).alias("fringe"),
        ceil(count_if("is_core") / part_rows).alias("core"),
    )
    return (
        leaves.join(scratch.keep(partition_counts.filter("fringe > 0")), "subtree")
        .withColumn(
            "part",
            expr(
                "if(is_core, fringe + pmod(xxhash64(id), core), pmod(xxhash64(id), fringe))"
            ),
        )
        .withColumn(
            "other", expr("explode(sequence(0, fringe + if(is_core, 0, core) - 1))")
        )
        .withColumn(
            "tile", expr("least(part, other) * (fringe + core) + greatest(part, other)")
        )
    )


def _as_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )


def _group_sorted_leaves(
    leaves: pa.Table, offsets: np.ndarray, min_matches: int
) -> pa.Table:
    """Group the sorted leaves of a batch of subtrees. Each group id depends only on the group's members."""
    ids = leaves["id"].to_numpy()
    signatures = _as_matrix(leaves["signature"])
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    sets = DisjointSets(len(ids))
    active = np.arange(len(ids))
    distance = 1
    while len(active := active[active + distance < ends[active]]):
        unmerged = active[sets.roots[active] != sets.roots[active + distance]]
        match_counts = (signatures[unmerged] == signatures[unmerged + distance]).sum(
            axis=1, dtype=np.uint16
        )
        if len(similar := unmerged[match_counts >= min_matches]):
            sets.unite(similar, similar + distance)
            has_multiple_groups = (
                np.bincount(starts, sets.roots != starts, len(ids)) > 0
            )
            active = active[has_multiple_groups[starts[active]]]
        distance += 1

    group_ids = np.zeros(len(ids), np.uint64)
    min_ids = ids.copy()
    np.add.at(group_ids, sets.roots, mix64(~ids.view(np.uint64)))
    np.minimum.at(min_ids, sets.roots, ids)
    members = pa.table(
        {
            "group": group_ids.view(np.int64)[sets.roots],
            "least_id": min_ids[sets.roots],
            "id": ids,
        }
    )
    return members.filter(np.bincount(sets.roots)[sets.roots] > 1)
