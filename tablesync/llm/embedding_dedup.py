"""Find near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001).

Unit vectors with cosine similarity of at least ``t`` are within ``epsilon = sqrt(2 - 2t)`` of each other on every axis.
On a grid of that width over the leading principal axes, their cells therefore differ by at most one per dimension.
Vectors are sorted by cell, and two intervals of the sorted sequence are joined by splitting them recursively and
pruning pairs of subintervals that are two or more cells apart in any dimension. Pruning never drops a match.

Spark runs the upper levels of the recursion using only the interval bounds. Each remaining block pair becomes a tile
of bounded size, within which a task continues the recursion down to small leaves.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tablesync.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    propagate_to_duplicates,
    cluster_linked_items,
)
from tablesync.llm.vectors import (
    as_matrix,
    cosine_similarities,
    is_valid_vector,
    normalize_rows,
)
from tablesync.operators.skew import get_shuffle_partitions
from tablesync.storage.folders import Scratch, materialize

GRID_DIMENSIONS = 16
PARTS_PER_SPLIT = 32
LEAF_ROWS = 256

# Larger than the rounding error from projecting a unit vector.
_ROUNDING_TOLERANCE = 1e-9
# monotonically_increasing_id() stores the row's position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    block_values: int = 1 << 21,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``(vec_id, n_links, component_id, kept)`` for each id.

    Vectors with the same label are linked if their double-precision cosine similarity is at least ``threshold``. Each
    connected component is identified by its minimum id, which is the one marked as kept.

    A vector is never linked if its label is null, or if it is null, empty, zero or contains a null or non-finite
    element. Vectors of different lengths are never linked. With ``label=None``, all vectors are compared. Rows with a
    null id are dropped, and duplicate ids resolve to the maximum ``(label, vector)``. Other columns are ignored, and
    empty input returns an empty result. The result is written to the shared folder. Each task holds two blocks of
    about ``block_values`` vector elements each.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with Scratch(vectors.sparkSession) as scratch:
        fingerprints = scratch.keep(
            _fingerprint_vectors(
                vectors, id_col, vector, col(label) if label else lit(0)
            )
        )
        duplicate_groups = fingerprints.filter("digest IS NOT NULL").groupBy(
            "digest", "label", "vector"
        )
        distinct_vectors = scratch.keep(
            duplicate_groups.agg(F.min("id").alias("id"), count("*").alias("copies"))
        )

        epsilon = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
        axes = _compute_principal_axes(distinct_vectors)
        sorted_vectors = scratch.keep(
            _sort_by_grid_cell(distinct_vectors, axes, epsilon)
        )
        blocks, max_block_id = _assign_blocks(
            sorted_vectors, math.ceil(block_values / max(axes, default=1))
        )
        tiles = _find_adjacent_blocks(blocks, max_block_id, scratch)

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold)

        tile_keys = ("scope", "left", "right")
        tile_blocks = tiles.withColumn(
            "block", explode(array_distinct(array("left", "right")))
        )
        tile_rows = blocks.join(tile_blocks, ["scope", "block"]).repartition(
            get_shuffle_partitions(vectors), *tile_keys
        )
        clusters = cluster_linked_items(
            tile_rows.groupBy(*tile_keys).applyInArrow(join_tile, LINK_COUNTS_SCHEMA),
            scratch,
        )
        result = propagate_to_duplicates(
            fingerprints.select("id", "digest"), distinct_vectors, clusters, scratch
        )
        columns = (
            "id AS vec_id",
            "n_links",
            "class_id AS component_id",
            "id = class_id AS kept",
        )
        return materialize(result.selectExpr(*columns), "vector-components")


def _fingerprint_vectors(
    vectors: DataFrame, id_col: str, vector: str, label: Column
) -> DataFrame:
    """Return one row per id with a digest of its label and vector. The digest is null if the row cannot be linked."""
    rows = vectors.select(
        col(id_col).cast("bigint").alias("id"),
        label.alias("label"),
        col(vector).alias("vector"),
    )
    content = when(
        isnotnull("label") & is_valid_vector("vector"), struct("label", "vector")
    )
    deduplicated = (
        rows.filter("id IS NOT NULL").groupBy("id").agg(F.max(content).alias("content"))
    )
    digest = array(xxhash64(lit(0), "content"), xxhash64(lit(1), "content"))
    return deduplicated.select(
        "id", "content.*", when(isnotnull("content"), digest).alias("digest")
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, normalize_rows(as_matrix(vectors.take(rows)))


def _compute_principal_axes(distinct_vectors: DataFrame) -> dict[int, np.ndarray]:
    """Return the leading principal axes of the unit vectors, keyed by length. Only summed moments are collected."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for _, unit_vectors in _group_by_dimension(batch["vector"]):
                augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
                sums[unit_vectors.shape[1]] = (
                    sums.get(unit_vectors.shape[1], 0) + augmented.T @ augmented
                )
        for dims, moments in sums.items():
            entries = np.arange(moments.size)
            yield pa.record_batch(
                {
                    "dims": np.full_like(entries, dims),
                    "entry": entries,
                    "part": moments.ravel(),
                }
            )

    partial_sums = distinct_vectors.select("vector").mapInArrow(
        compute_moments, "dims bigint, entry bigint, part double"
    )
    totals = (
        partial_sums.groupBy("dims", "entry")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    axes = {}
    for dims in totals["dims"].unique().to_pylist():
        moments = (
            totals.filter(pc.field("dims") == dims)["total"]
            .to_numpy()
            .reshape(dims + 1, dims + 1)
        )
        mean = moments[-1, :-1] / moments[-1, -1]
        eigenvectors = np.linalg.eigh(
            moments[:-1, :-1] / moments[-1, -1] - np.outer(mean, mean)
        ).eigenvectors
        axes[dims] = np.pad(eigenvectors[:, ::-1], ((0, 0), (0, GRID_DIMENSIONS)))[
            :, :GRID_DIMENSIONS
        ]
    return axes


def _sort_by_grid_cell(
    distinct_vectors: DataFrame, axes: dict[int, np.ndarray], epsilon: float
) -> DataFrame:
    """Sort vectors by scope (label and length) and cell. Also sorting by id spreads skewed cells across partitions."""

    @arrow_udf("array<int>")
    def grid_cell(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), GRID_DIMENSIONS), np.int32)
        for rows, unit_vectors in _group_by_dimension(vectors):
            cells[rows] = np.floor(unit_vectors @ axes[unit_vectors.shape[1]] / epsilon)
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), GRID_DIMENSIONS).cast(
            pa.list_(pa.int32())
        )

    scope = struct("label", size("vector").alias("dims")).alias("scope")
    vectors_with_cells = distinct_vectors.select(
        scope, grid_cell("vector").alias("cell"), "id", "copies", "vector"
    )
    return vectors_with_cells.orderBy("scope", "cell", "id").withColumn(
        "place", monotonically_increasing_id()
    )


def _assign_blocks(sorted_vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Assign a block id to each run of up to ``block_rows`` consecutive vectors. Also return an upper bound on the ids."""
    partition_id = shiftright("place", _POSITION_BITS)
    block_in_partition = floor(col("place") % (1 << _POSITION_BITS) / block_rows)
    num_partitions, stride = (
        (max_idx or 0) + 1
        for max_idx in sorted_vectors.agg(
            F.max(partition_id), F.max(block_in_partition)
        ).first()
    )
    return (
        sorted_vectors.withColumn("block", partition_id * stride + block_in_partition),
        num_partitions * stride - 1,
    )


def _find_adjacent_blocks(
    blocks: DataFrame, max_block_id: int, scratch: Scratch
) -> DataFrame:
    """Return the block pairs that remain after recursive pruning as ``(scope, left, right)``, with ``left <= right``."""

    def compute_bounds(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("scope", interval.alias("interval")).agg(
            array(
                *(F.min(col(low_col)[axis]) for axis in range(GRID_DIMENSIONS))
            ).alias("low"),
            array(
                *(F.max(col(high_col)[axis]) for axis in range(GRID_DIMENSIONS))
            ).alias("high"),
        )

    def has_cell_gap(low_col: str, high_col: str) -> Column:
        return (
            array_max(zip_with(low_col, high_col, lambda start, end: start - end)) > 1
        )

    block_bounds = scratch.keep(compute_bounds(blocks, col("block"), "cell", "cell"))
    spans = [1]
    while spans[0] * PARTS_PER_SPLIT <= max_block_id:
        spans.insert(0, spans[0] * PARTS_PER_SPLIT)

    pairs = block_bounds.selectExpr("scope", "0L AS left", "0L AS right").distinct()
    for span in spans:
        interval_bounds = compute_bounds(
            block_bounds, floor(col("interval") / span), "low", "high"
        )
        interval_bounds = interval_bounds.withColumn(
            "whole", floor(col("interval") / PARTS_PER_SPLIT)
        )
        for side in ("left", "right"):
            side_bounds = interval_bounds.toDF(
                "scope", f"{side}_part", f"{side}_low", f"{side}_high", side
            )
            pairs = pairs.join(side_bounds, ["scope", side])
        is_distant = has_cell_gap("left_low", "right_high") | has_cell_gap(
            "right_low", "left_high"
        )
        adjacent_pairs = pairs.filter(
            (col("left_part") <= col("right_part")) & ~is_distant
        )
        pairs = scratch.keep(
            adjacent_pairs.selectExpr(
                "scope", "left_part AS left", "right_part AS right"
            )
        )
    return pairs


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count a tile's links, comparing leaves in single precision and rechecking borderline pairs in double precision."""
    tile = tile.sort_by("place")
    matrix = as_matrix(tile["vector"])
    unit_vectors = normalize_rows(matrix).astype(np.float32)
    tolerance = (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
    cells = pc.list_flatten(tile["cell"]).to_numpy().reshape(len(tile), -1)
    left_block = range(pc.sum(pc.equal(tile["block"], tile["left"])).as_py())
    link_counter = LinkCounter(tile["id"].to_numpy(), tile["copies"].to_numpy())
    for left, right in _find_adjacent_leaves(
        cells, left_block, range(left_block.stop, len(tile)) or left_block
    ):
        similarities = (
            unit_vectors[left.start : left.stop]
            @ unit_vectors[right.start : right.stop].T
        )
        if similarities.max() < threshold - tolerance:
            continue
        is_candidate = similarities >= threshold - tolerance
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left == right else is_candidate
        )
        left_idx = rows + left.start
        right_idx = columns + right.start
        is_link = similarities[rows, columns] > threshold + tolerance
        is_link[~is_link] = (
            cosine_similarities(matrix, left_idx[~is_link], matrix, right_idx[~is_link])
            >= threshold
        )
        link_counter.add(left_idx[is_link], right_idx[is_link])
    return link_counter.rows()


def _find_adjacent_leaves(
    cells: np.ndarray, left: range, right: range
) -> Iterator[tuple[range, range]]:
    """Yield leaf pairs that may contain vectors within epsilon. The two intervals must be equal or disjoint."""
    a = cells[left.start : left.stop]
    b = cells[right.start : right.stop]
    if (a.min(axis=0) - b.max(axis=0) > 1).any() or (
        b.min(axis=0) - a.max(axis=0) > 1
    ).any():
        return
    shorter, longer = sorted((left, right), key=len)
    if len(longer) <= LEAF_ROWS:
        yield left, right
        return
    lower = longer[: len(longer) // 2]
    upper = longer[len(longer) // 2 :]
    for pair in (
        [(lower, lower), (lower, upper), (upper, upper)]
        if left == right
        else [(lower, shorter), (upper, shorter)]
    ):
        yield from _find_adjacent_leaves(cells, *pair)
