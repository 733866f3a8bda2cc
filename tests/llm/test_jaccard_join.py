"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tablesync.llm import lsh_forest, queries, shingles, verification
from tablesync.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tablesync.llm.lsh_forest import LSHForest
from tablesync.llm.tiles import map_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support import read_rows, settings, values


def brute_force_clusters(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        if words := (text or "").encode().split():
            shingle_sets[doc_id] = {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0.7 < len(shingle_sets[a]) / len(shingle_sets[b]) < 1.4
    )
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in candidate_pairs
    )
    return reference_connected_components(
        texts,
        [
            (a, b)
            for a, b, n in overlaps
            if 5 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        ],
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build a corpus in which about a third of the documents are exact duplicates.

    It also has near-duplicates on both sides of the threshold, a chain of overlapping texts, and edge cases.
    """
    rng = random.Random(12)
    base, chain, passage, long_text = (
        random_text(rng, num_words) for num_words in (150, 400, 60, 30_000)
    )
    at_threshold = [
        " ".join(f"w{n}" for n in range(num_words)) for num_words in (43, 44, 54)
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a\n b ",
        "A b",
        *at_threshold,
        *90 * [base],
        long_text,
    ]
    corpus += [apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(80)]
    corpus += [
        " ".join(chain.split()[start : start + 100]) for start in range(0, 300, 8)
    ]
    corpus += [f"{passage} {random_text(rng, 20)}" for _ in range(40)]
    corpus += [
        apply_random_edits(rng, long_text, 100),
        f"{long_text[:100_000]} {random_text(rng, 15_000)}",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    )
    assert values(queries.similar_documents(spark, sample_dir)) == expected


def test_clusters_spanning_many_tiles_count_each_edge_once(
    spark, texts, as_if_large, monkeypatch
):
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 8_000)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with settings(spark, conf_overrides):
        clusters_df = cluster_by_jaccard(
            make_documents_df(spark, texts.items()), forest=LSHForest(part_rows=10)
        )
    assert values(clusters_df) == brute_force_clusters(texts)


def test_near_duplicate_cluster_is_not_shuffled_once_per_block(spark, monkeypatch):
    rng, shuffled_row_counts = random.Random(19), []
    base = random_text(rng, 200)
    near_duplicates = dict(
        enumerate(
            [
                base,
                *(apply_random_edits(rng, base, 1) for _ in range(200)),
                apply_random_edits(rng, base, 4),
            ]
        )
    )

    def map_tiles_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return map_tiles(df, *args)

    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 6_000)
    monkeypatch.setattr(verification, "map_tiles", map_tiles_spy)
    monkeypatch.setattr(lsh_forest, "map_tiles", map_tiles_spy)
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, near_duplicates.items()),
        forest=LSHForest(part_rows=10),
    )
    assert values(clusters_df) == brute_force_clusters(near_duplicates)
    assert max(shuffled_row_counts) < 5 * len(near_duplicates)


def test_keeps_one_row_per_cluster_with_duplicate_ids_and_texts(spark):
    text = random_text(random.Random(13), 100)
    rows = [*2 * [(1, text)], (2, text), (3, f"{text} more"), *2 * [(4, None)], (5, "")]
    rows += [(None, text), (6, "a"), (6, "b")]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "class_id", "n_links", "signature"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "class_id") == [
        (doc_id, "extra") for doc_id in (None, 1, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_shortest_prefix_meets_target_recall_at_threshold():
    forest = LSHForest(recall=0.95)
    assert (
        LSHForest().shortest_prefix(0.5)
        < LSHForest().shortest_prefix(0.8)
        < forest.shortest_prefix(0.8)
    )
    hasher = shingles.MinHasher(forest.signature_length)
    rng = np.random.default_rng(14)
    hits = 0
    for _ in range(1_000):
        union = rng.integers(1 << 64, size=100, dtype=np.uint64)
        a, b = (
            np.frombuffer(hasher.signature(subset), np.uint8)
            for subset in (union[:80], union[20:])
        )
        has_prefix_match = (
            (a == b)
            .reshape(forest.trees, -1)[:, : forest.shortest_prefix(0.6)]
            .all(axis=1)
            .any()
        )
        hits += has_prefix_match and (a == b).sum() >= forest.least_agreement(0.6)
    assert hits >= 930
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).shortest_prefix(0.5)


def test_shared_shingle_counts_are_exact_across_chunks(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 20)
    shingle_sets = [
        np.unique(np.random.default_rng(seed).integers(40, size=25))
        for seed in range(6)
    ]
    expected = [
        [len(np.intersect1d(a, b)) for b in shingle_sets[2:]] for a in shingle_sets[:2]
    ]
    assert (
        shingles.count_shared_shingles(
            shingle_sets, slice(0, 2), slice(2, None)
        ).tolist()
        == expected
    )
