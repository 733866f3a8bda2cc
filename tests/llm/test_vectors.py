"""Tests for nearest-neighbour search and near-duplicate detection against a brute-force all-pairs reference."""

from itertools import combinations, product

import numpy as np
import pytest

from tablesync.llm import embedding_dedup, queries
from tablesync.llm.embedding_dedup import find_near_duplicate_vectors
from tablesync.llm.hnsw import Graph, assign_levels
from tablesync.llm.neighbours import build_index, measure_recall, search
from tablesync.llm.vectors import normalize_rows
from tests.llm.corpus import (
    reference_connected_components,
    cosine_similarity,
    make_embeddings_df,
    with_clashing_columns,
)
from tests.support import read_rows, values

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, float("nan"), 1.0],
    [1.0, float("-inf"), 1.0],
]


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    rows = sorted(
        read_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    unit_vectors = normalize_rows(np.array([row["embedding"] for row in rows]))
    scores = unit_vectors @ unit_vectors.T - 9 * np.eye(len(rows))
    expected = {
        (query_id, ids[neighbour_idx]): scores[query_idx, neighbour_idx]
        for query_idx, query_id in enumerate(ids)
        if query_id % 50 == 0
        for neighbour_idx in np.argsort(-scores[query_idx])[:5]
    }
    result = values(queries.nearest_embeddings(spark, large_sample_dir))
    actual = {(query_id, vec_id): score for query_id, _, vec_id, score in result}
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.97 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )


def test_hnsw_graph_with_dense_cluster_keeps_recall_after_serialization():
    rng = np.random.default_rng(15)
    points = rng.normal(size=(3_000, 32))
    points[::3] = points[0] + 0.05 * points[::3]
    points = normalize_rows(points).astype(np.float32)
    original = Graph.build(
        points, np.sort(assign_levels(np.arange(3_000), 12))[::-1], links=12, beam=48
    )
    restored = Graph.from_flat(points, *original.flat(), links=12)
    assert len(restored.layers) > 2 and all(
        map(np.array_equal, restored.layers, original.layers)
    )

    query_vectors = points[::10]
    expected, (actual, _) = np.argsort(-(query_vectors @ points.T))[
        :, :5
    ], restored.search(query_vectors, 64)
    assert (
        np.mean([len(np.intersect1d(a, b)) for a, b in zip(expected, actual[:, :5])])
        > 0.93 * 5
    )


def test_shard_results_merge_exactly_with_ties_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(16)
    vectors = [
        *rng.normal(size=(40, 3)).tolist(),
        *25 * [[1.0, 2.0, 3.0]],
        *INVALID_VECTORS,
        [1.0, 2.0],
        [2.0, 1.0],
        [5.0],
    ]
    vectors_by_id = dict(
        enumerate([*vectors, [1e200, -3e200, 0.0], [1e-200, 0.0, 2e-200]], -5)
    )
    rows = [*vectors_by_id.items(), (0, vectors_by_id[0]), (None, [1.0, 1.0, 1.0])]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, rows), "rank", "shard"
    )
    actual = values(
        search(
            build_index(embeddings_df, shard_rows=20), embeddings_df, 3, block_rows=30
        )
    )

    expected = []
    for query_id in sorted(vectors_by_id):
        scores = {
            vec_id: cosine_similarity(vectors_by_id[query_id], vector)
            for vec_id, vector in vectors_by_id.items()
            if vec_id != query_id
        }
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if score is not None
        )[:3]
        expected += [
            (query_id, rank, vec_id, pytest.approx(-score))
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert actual == expected


def test_measured_recall_matches_brute_force_and_increases_with_beam_width(spark):
    unit_vectors = normalize_rows(np.random.default_rng(20).normal(size=(1_500, 48)))
    embeddings_df = make_embeddings_df(spark, enumerate(unit_vectors.tolist()))
    index = build_index(embeddings_df, links=4, beam=16)
    queries_df = embeddings_df.filter("vec_id < 40")
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(40)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    hits = ground_truth & set(
        values(search(index, queries_df, 5, beam=12), "query_id", "vec_id")
    )
    assert (
        len(hits) / len(ground_truth)
        == measure_recall(index, queries_df, 5, beam=12)
        < measure_recall(index, queries_df, 5)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        search(
            build_index(empty_df), make_embeddings_df(spark, [(1, [1.0])]), 5
        ).collect()
        == []
    )
    assert find_near_duplicate_vectors(empty_df).collect() == []


@pytest.mark.parametrize(("label", "block_values"), [("label", 28), (None, 4_096)])
def test_edges_and_connected_components_match_brute_force(
    spark, monkeypatch, label, block_values
):
    monkeypatch.setattr(embedding_dedup, "PARTS_PER_SPLIT", 8)
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 3)
    rng = np.random.default_rng(17)
    arc = [[np.cos(angle), np.sin(angle), 0.0, 0.0] for angle in np.arange(0, 3, 0.15)]
    cluster = (np.array([1.0, 2.0, 3.0]) + 0.4 * rng.normal(size=(50, 3))).tolist()
    rows = [
        (vector, 1)
        for vector in [
            *arc,
            *cluster,
            *70 * [[1.0, 2.0, 3.0]],
            [2e200, 4e200, 6e200],
            *2 * INVALID_VECTORS,
        ]
    ]
    rows += [
        (vector, i % 3 or None)
        for i, vector in enumerate(rng.normal(size=(90, 3)).tolist())
    ]
    rows += [*2 * [([1.0, 2.0, 3.0], None)], ([1.0, 2.0, 3.0], 2)]
    rows_by_id = dict(zip(rng.permutation(len(rows)).tolist(), rows))

    def is_near_duplicate(a, b):
        is_candidate = not label or (a[1] is not None and a[1] == b[1])
        return is_candidate and (cosine_similarity(a[0], b[0]) or 0) >= 0.98

    edges = [
        (a, b)
        for a, b in combinations(rows_by_id, 2)
        if is_near_duplicate(rows_by_id[a], rows_by_id[b])
    ]
    input_rows = [(vec_id, *row) for vec_id, row in rows_by_id.items()]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, [*input_rows, *input_rows[:30], (None, *rows[0])]),
        "cell",
        "block",
        "kept",
    )
    assert values(
        find_near_duplicate_vectors(
            embeddings_df, block_values=block_values, label=label
        )
    ) == [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, component_id, degree in reference_connected_components(
            rows_by_id, edges
        )
    ]


def test_cosine_similarity_matches_at_threshold_but_not_below(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.000000001], 0)]
    )
    assert values(find_near_duplicate_vectors(embeddings_df, 0.8)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_prunes_distant_leaves_without_missing_adjacent_pairs(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 4)
    cells = np.array(
        sorted(np.random.default_rng(18).integers(20, size=(300, 2)).tolist())
    )
    leaf_pairs = embedding_dedup._find_adjacent_leaves(cells, range(300), range(300))
    candidate_pairs = [
        tuple(sorted(pair))
        for a, b in leaf_pairs
        for pair in (combinations(a, 2) if a == b else product(a, b))
    ]
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 0.15 * 300 * 299 / 2
    assert {
        (a, b)
        for a, b in combinations(range(300), 2)
        if np.abs(cells[a] - cells[b]).max() <= 1
    } <= set(candidate_pairs)
