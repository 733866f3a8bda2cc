"""Approximate nearest neighbour search by cosine similarity, merging the results of one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so label skew and large groups of duplicates cannot
overload a shard. Each (query block, shard) pair is searched independently. Nothing is broadcast or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tablesync.llm.hnsw import Graph, assign_levels
from tablesync.llm.vectors import (
    as_matrix,
    cosine_similarities,
    is_valid_vector,
    normalize_rows,
)
from tablesync.operators.skew import get_shuffle_partitions
from tablesync.storage.folders import materialize


@dataclass(frozen=True)
class ShardedIndex:
    """A sharded HNSW index.

    ``nodes`` has one row per graph node: ``dims, shard, node, ids, vector`` and a flattened ``neighbours`` array.
    Identical vectors in a shard share one node that lists all their ``ids``. It can be saved and loaded like any table.
    """

    nodes: DataFrame
    shards: int
    links: int


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 8_192,
    links: int = 16,
    beam: int = 64,
    id_col: str = "vec_id",
    vector: str = "embedding",
) -> ShardedIndex:
    """Build an HNSW graph for each shard of about ``shard_rows`` rows and materialize the graphs to shared storage.

    Rows are skipped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the maximum vector. Empty input produces an empty index.
    """
    if not 2 <= links <= beam // 2:
        raise ValueError("links must be between 2 and half the beam")
    valid_df = _filter_searchable_vectors(vectors, id_col, vector)
    num_shards = _num_partitions(vectors, shard_rows)

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, links, beam)

    sharded_df = valid_df.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).repartition(_num_tasks(valid_df, num_shards), "dims", "shard")
    vector_type = valid_df.schema["vector"].dataType.simpleString()
    schema = f"dims int, shard int, vector {vector_type}, node int, ids array<bigint>, neighbours array<int>"
    nodes = sharded_df.groupBy("dims", "shard").applyInArrow(build_shard, schema)
    return ShardedIndex(materialize(nodes, "hnsw"), num_shards, links)


def search(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    *,
    beam: int | None = 160,
    block_rows: int = 8_192,
    id_col: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` neighbours found, excluding its own id.

    ``score`` is the double-precision cosine similarity of the original vectors, with ties broken by ascending id.
    A query returns fewer than ``k`` rows if there are too few candidates, and none if :func:`build_index` would skip
    it. Only vectors of the same dimension are compared. A wider ``beam`` improves recall, and None runs a brute-force
    scan of every shard. Other input columns are ignored.
    """
    num_blocks = _num_partitions(queries, block_rows)
    links = index.links
    query_df = _filter_searchable_vectors(queries, id_col, vector).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    query_df = query_df.withColumn(
        "shard", explode(sequence(lit(0), lit(index.shards - 1)))
    )
    graph_df = index.nodes.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, links, k, beam and max(beam, 2 * k + 2))

    keys = ("dims", "shard", "block")
    num_tasks = _num_tasks(query_df, index.shards * num_blocks)
    cogrouped = (
        graph_df.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .cogroup(query_df.repartition(num_tasks, *keys).groupBy(*keys))
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(index: ShardedIndex, queries: DataFrame, k: int, **options) -> float:
    """Return the recall@k of :func:`search` with the given options, or 1 if exact search finds no neighbours."""
    approximate = search(index, queries, k, **options).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    joined = search(index, queries, k, **options | {"beam": None}).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[
        0
    ]


def _filter_searchable_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    deduped = (
        df.filter(isnotnull("id") & is_valid_vector("vector"))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    return deduped.withColumn("dims", size("vector"))


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(math.ceil(df.count() / rows_per_partition), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _num_tasks(df: DataFrame, num_groups: int) -> int:
    """Return an explicit task count to avoid size-based coalescing, as graph work is CPU-heavy for its data size."""
    return max(
        min(4 * num_groups, get_shuffle_partitions(df)), math.ceil(num_groups / 16)
    )


def _build_shard(shard: pa.Table, links: int, beam: int) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    matrix = as_matrix(shard["vector"])
    _, unique_idx, inverse_idx = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    levels = assign_levels(ids[unique_idx], links)

    # Randomize the order within each level so that similar rows with adjacent ids are not inserted in the same batch.
    order = np.lexsort((np.random.default_rng(0).permutation(len(unique_idx)), -levels))
    graph = Graph.build(
        normalize_rows(matrix[unique_idx[order]]).astype(np.float32),
        levels[order],
        links,
        beam,
    )
    row_to_node = order.argsort()[inverse_idx]
    id_offsets = np.cumulative_sum(
        np.bincount(row_to_node), include_initial=True, dtype=np.int32
    )
    return (
        shard.select(["dims", "shard", "vector"])
        .take(unique_idx[order])
        .append_column("node", pa.array(np.arange(len(order), dtype=np.int32)))
        .append_column(
            "ids",
            pa.ListArray.from_arrays(
                id_offsets, ids[row_to_node.argsort(kind="stable")]
            ),
        )
        .append_column("neighbours", pa.ListArray.from_arrays(*graph.flat()))
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, links: int, k: int, beam: int | None
) -> pa.Table:
    """Return the top ``k`` neighbours in ``shard`` for each query in ``block``."""
    if not (len(shard) and len(block)):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    shard = shard.sort_by("node")
    block = block.sort_by("id")
    vectors = as_matrix(shard["vector"])
    queries = as_matrix(block["vector"])
    unit_vectors = normalize_rows(vectors).astype(np.float32)
    unit_queries = normalize_rows(queries).astype(np.float32)
    if beam:
        adjacency = shard["neighbours"].combine_chunks()
        graph = Graph.from_flat(
            unit_vectors,
            adjacency.offsets.to_numpy(),
            adjacency.values.to_numpy(),
            links,
        )
        results = zip(*graph.search(unit_queries, beam))
    else:
        results = (
            (np.arange(len(unit_vectors)), unit_vectors @ query)
            for query in unit_queries
        )

    candidates = [
        _select_rerank_candidates(nodes, approx_scores, k + 1)
        for nodes, approx_scores in results
    ]
    query_idx = np.repeat(np.arange(len(block)), list(map(len, candidates)))
    nodes = np.concatenate(candidates)
    ids = pc.list_slice(shard["ids"], 0, k + 1).take(nodes)
    pair_idx = pc.list_parent_indices(ids).to_numpy()
    query_ids = block["id"].to_numpy()[query_idx][pair_idx]
    ids = pc.list_flatten(ids).to_numpy()
    scores = cosine_similarities(queries, query_idx, vectors, nodes)[pair_idx]

    order = np.lexsort((ids, -scores, query_ids))
    order = order[(ids != query_ids)[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
    )


def _select_rerank_candidates(
    nodes: np.ndarray, approx_scores: np.ndarray, top_n: int
) -> np.ndarray:
    """Return the nodes whose float32 scores could place them in the ``top_n`` after rescoring in float64."""
    cutoff_idx = max(len(nodes) - top_n, 0)
    return nodes[
        (nodes >= 0)
        & (approx_scores >= np.partition(approx_scores, cutoff_idx)[cutoff_idx] - 1e-5)
    ]
