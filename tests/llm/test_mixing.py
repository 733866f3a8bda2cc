"""Tests for mixture targets against a reference implementation, and sampling thresholds against a full sort."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tablesync.llm import mixing, queries
from tablesync.llm.texts import word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns
from tests.support import collect_dicts, read_rows, values


def reference_targets(sizes, weight_cycle=(5, 2, 1), budget_ratio=1.5, max_epochs=2):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }, {}
    while weights:
        budget_per_weight = (
            budget_ratio * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        caps = {source: max_epochs * sizes[source] for source in weights}
        capped_targets = {
            source: cap
            for source, cap in caps.items()
            if budget_per_weight * weights[source] > cap
        }
        targets |= capped_targets or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_matches_mixture_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert max(row["copies"] for row in source_rows) <= min(
            2, 1 + min(row["copies"] for row in source_rows)
        )
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_sample_documents_meet_targets_without_python_udfs(spark, sample_dir, capsys):
    mixed_df = queries.mixed_documents(spark, sample_dir)
    assert_matches_mixture_targets(collect_dicts(mixed_df))
    word_counts = sorted(
        (row["doc_id"], len(row["text"].encode().split()))
        for row in read_rows(sample_dir, "documents")
    )
    assert (
        values(mixed_df.filter("taken = size * copies"), "doc_id", "size")
        == word_counts
    )
    mixed_df.explain()
    assert not re.search("Python|Arrow|ExistingRDD|Sort", capsys.readouterr().out)


def test_handles_edge_case_texts_and_sources(spark):
    sources = ["b", "B", "é", "\U0001f600", "Ａ", "", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 7])
        for doc_id, text in enumerate(9 * EDGE_CASE_TEXTS)
    ]
    rows += [
        (500, "long " * 200, None, "b"),
        (501, None, None, "nothing"),
        *2 * [(None, "one", None, "B")],
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "size", "copies", "threshold", "seed", "weight"
    )
    sizes_df, plan = queries.plan_word_mix(docs_df)
    planned_rows = collect_dicts(mixing.with_copy_counts(sizes_df, plan))
    assert len(planned_rows) == len(rows)
    assert_matches_mixture_targets(planned_rows)

    mixed_df = mixing.apply_mix(docs_df, plan)
    assert mixed_df.schema == docs_df.schema
    expected = Counter(
        (row["doc_id"],) for row in planned_rows for _ in range(row["copies"])
    )
    assert Counter(values(mixed_df, "doc_id")) == expected


def test_refined_thresholds_match_full_sort_and_yield_nested_samples(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BITS_PER_HISTOGRAM", 4)
    rng = random.Random(6)
    docs_df = make_documents_df(
        spark,
        [(doc_id, "w " * rng.randrange(1, 40), None, "only") for doc_id in range(600)],
    )
    sizes_df = mixing.measure_documents(docs_df, word_count("text"))
    hash_ordered_rows = sizes_df.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    ).collect()
    for budget_ratio in (0.3, 0.7):
        targets = mixing.compute_source_targets(
            sizes_df, mixing.assign_cyclic_weights(sizes_df, [1]), budget_ratio, 1
        )
        remaining_budget = budget_ratio * sum(row.size for row in hash_ordered_rows)
        expected = []
        for row in hash_ordered_rows:
            if 2 * remaining_budget < row.size:
                break
            remaining_budget -= row.size
            expected.append((row.doc_id,))
        mixed_df = mixing.apply_mix(
            docs_df.repartition(3), mixing.plan_mix(sizes_df, targets)
        )
        assert values(mixed_df, "doc_id") == sorted(expected)


def test_excludes_unweighted_source_and_caps_reallocated_budget(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b", None, "wanted"), (2, "c d e f g h", None, "other")]
    )
    sizes_df = mixing.measure_documents(docs_df, word_count("text"))
    weights_df = spark.sql(
        "VALUES ('wanted', 1), ('absent', 9) AS weights(source, weight)"
    )
    plan = mixing.plan_mix(
        sizes_df, mixing.compute_source_targets(sizes_df, weights_df, 1, 3)
    )
    assert values(
        mixing.with_copy_counts(docs_df, plan), "doc_id", "copies", "target"
    ) == [(1, 3, 6.0), (2, 0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert mixing.apply_mix(docs_df, queries.plan_word_mix(docs_df)[1]).collect() == []
