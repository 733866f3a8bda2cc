"""Compute exact Jaccard similarities within candidate groups, using tiles of bounded size.

Each candidate is assigned a ``home`` bucket: the minimum id it shares a group with. Texts in a bucket mostly belong to
the same groups, so they are partitioned into the same blocks, and a text is compared only with the blocks of buckets
that its groups overlap. A tile is a pair of blocks, so two texts are compared in at most one tile, regardless of how
many trees matched them.

Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance of their home text
are linked to each other. In a multi-block bucket they form a core, whose blocks need no pairwise comparison.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, explode, expr, lit

from tablesync.llm.links import LINK_COUNTS_SCHEMA, LinkCounter
from tablesync.llm.shingles import count_shared_shingles, shingle_hashes
from tablesync.llm.tiles import map_tiles
from tablesync.storage.folders import Scratch

# Target number of shingles per block. Each text adds a fixed overhead, which also bounds the texts per block.
BLOCK_SHINGLES = 600_000
_SHINGLES_PER_TEXT = 400
_ROWS_PER_BATCH = 128
_ROUNDING_TOLERANCE = 1e-9


def verify_candidate_links(
    groups: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Count the verified links in ``groups (group, least_id, id)``, given ``texts (id, copies, shingles, text)``."""
    home_ids = groups.groupBy("id").agg(F.min("least_id").alias("home"))
    texts = scratch.keep(texts.join(home_ids, "id").withColumn("is_core", lit(False)))
    block_counts, num_large_buckets = scratch.keep_and_count(
        _compute_block_counts(texts), col("parts") > 1
    )
    if not num_large_buckets:
        return _count_links_by_tile(
            groups, texts, block_counts, threshold, shingle_size, scratch
        )

    core = scratch.keep(
        _find_core_members(
            texts,
            block_counts.filter("parts > 1"),
            (1 + threshold) / 2 + _ROUNDING_TOLERANCE,
            shingle_size,
        )
    )
    core_totals = scratch.keep(
        core.groupBy("home").agg(
            F.sum("copies").alias("total"), F.min("id").alias("reaches")
        )
    )
    core_links = (
        core.join(core_totals, "home")
        .selectExpr("id", "total - copies AS links", "reaches")
        .filter("links > 0")
    )
    flagged_texts = texts.drop("is_core").join(
        core.selectExpr("id", "true AS is_core"), "id", "left"
    )
    texts = scratch.keep(flagged_texts.fillna({"is_core": False}))
    return core_links.union(
        _count_links_by_tile(
            groups,
            texts,
            scratch.keep(_compute_block_counts(texts)),
            threshold,
            shingle_size,
            scratch,
        )
    )


def _compute_block_counts(texts: DataFrame) -> DataFrame:
    """Compute the number of blocks needed for the core and non-core texts of each home bucket."""
    num_blocks = ceil(F.sum(col("shingles") + _SHINGLES_PER_TEXT) / BLOCK_SHINGLES)
    return texts.groupBy("home", "is_core").agg(num_blocks.alias("parts"))


def _find_core_members(
    texts: DataFrame, crowded: DataFrame, min_similarity: float, shingle_size: int
) -> DataFrame:
    """Return ``(home, id, copies)`` for texts in ``crowded`` buckets that meet ``min_similarity`` to the home text."""

    def filter_similar_texts(block: pa.Table) -> pa.Table:
        block = block.sort_by("copies")
        center, *others = _shingle_sets(block, shingle_size)
        intersection_sizes = np.array(
            [len(np.intersect1d(center, other, assume_unique=True)) for other in others]
        )
        union_sizes = (
            len(center)
            + np.array([len(other) for other in others])
            - intersection_sizes
        )
        return (
            block.slice(1)
            .select(["home", "id", "copies"])
            .filter(intersection_sizes >= min_similarity * union_sizes)
        )

    buckets = crowded.select("home", "parts")
    members = texts.join(buckets, "home").selectExpr(
        "home", "pmod(xxhash64(id), parts) AS part", "id", "copies", "text"
    )
    centers = texts.withColumn("home", col("id")).join(buckets, "home")
    replicated_centers = centers.selectExpr(
        "home", "explode(sequence(0, parts - 1))", "id", "0L", "text"
    )
    blocks = members.union(replicated_centers).groupBy("home", "part")
    return blocks.applyInArrow(
        filter_similar_texts, "home bigint, id bigint, copies bigint"
    )


def _count_links_by_tile(
    groups: DataFrame,
    texts: DataFrame,
    block_counts: DataFrame,
    threshold: float,
    shingle_size: int,
    scratch: Scratch,
) -> DataFrame:
    def verify_batch(rows: pa.Table, offsets: np.ndarray) -> pa.Table:
        tiles = (rows.slice(start, end - start) for start, end in pairwise(offsets))
        return pa.concat_tables(
            _verify_tile(tile, threshold, shingle_size) for tile in tiles
        )

    assignments = texts.select("id", "home", "is_core").join(
        block_counts, ["home", "is_core"]
    )
    members = scratch.keep(
        groups.join(assignments, "id").selectExpr(
            "group", "id", "struct(home, is_core, parts) AS own"
        )
    )
    group_buckets = scratch.keep(members.selectExpr("group", "own AS other").distinct())
    comparisons = members.join(group_buckets, "group").filter(
        "own != other OR NOT own.is_core"
    )
    tiles = (
        texts.join(
            comparisons.groupBy("id", "own").agg(collect_set("other").alias("others")),
            "id",
        )
        .withColumn("block", expr("xxhash64(own, pmod(xxhash64(id), own.parts))"))
        .withColumn("other", explode("others"))
        .withColumn(
            "met",
            expr(
                "explode(transform(sequence(0, other.parts - 1), part -> xxhash64(other, part)))"
            ),
        )
        .selectExpr(
            "least(block, met) AS left",
            "greatest(block, met) AS right",
            "block",
            "id",
            "copies",
            "text",
        )
    )
    return map_tiles(
        tiles, ["left", "right"], ["block"], verify_batch, LINK_COUNTS_SCHEMA
    )


def _verify_tile(tile: pa.Table, threshold: float, shingle_size: int) -> pa.Table:
    """Count the links that meet the Jaccard threshold between two blocks, or within a single block."""
    shingle_sets = _shingle_sets(tile, shingle_size)
    block_ids = tile["block"].to_numpy()
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
    left = slice(0, block_ids.searchsorted(tile["left"][0].as_py(), "right"))
    right = slice(block_ids.searchsorted(tile["right"][0].as_py()), len(shingle_sets))
    overlap = count_shared_shingles(shingle_sets, left, right)
    link_counter = LinkCounter(tile["id"].to_numpy(), tile["copies"].to_numpy())
    for start in range(0, left.stop, _ROWS_PER_BATCH):
        batch = slice(start, min(start + _ROWS_PER_BATCH, left.stop))
        rows, columns = np.nonzero(
            overlap[batch] / (sizes[batch, None] + sizes[right] - overlap[batch])
            >= threshold
        )
        a, b = rows + start, columns + right.start
        link_counter.add(a[a < b], b[a < b])
    return link_counter.rows()


def _shingle_sets(rows: pa.Table, shingle_size: int) -> list[np.ndarray]:
    return [
        np.unique(shingle_hashes(text.as_py(), shingle_size)) for text in rows["text"]
    ]
