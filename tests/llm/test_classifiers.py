"""Tests for the language, toxicity and quality classifiers: held-out accuracy, full-text scoring and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tablesync.llm import quality, queries
from tablesync.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
    filter_by_language,
)
from tablesync.llm.quality import fit_quality_network, score_quality
from tablesync.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tablesync.llm.training import SampleLimit, sample_per_label
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, values

# Nonsense words used as placeholders for real insults.
INSULTS = ["grubwart", "snivelpox", "fizzlewick"]


def random_toxic_text(rng, num_words):
    return " ".join(
        f"{random_text(rng, num_words // 4)} {rng.choice(INSULTS)}" for _ in range(4)
    )


def held_out_balanced_accuracy(
    spark, data_dir, scored_df, label_col, num_folds, test_fold
):
    """Return the mean per-class accuracy on the held-out fold."""
    assert scored_df.filter(
        col("held_out") != (expr(f"crc32(string(doc_id)) % {num_folds}") == test_fold)
    ).isEmpty()
    labelled_df = scored_df.filter("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    accuracy_df = labelled_df.groupBy(label_col).agg(
        avg((col("predicted") == col(label_col)).cast("int"))
    )
    return np.mean([accuracy for _, accuracy in accuracy_df.collect()])


def assert_scores_edge_cases(spark, score_fn):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), *2 * [(None, "same " * 60_000)]]
        ),
        "score",
    )
    rows = collect_dicts(score_fn(docs))
    assert [row["text"] for row in rows[:-2]] == EDGE_CASE_TEXTS
    assert all(0 <= row["score"] <= 1 and row["a.b"] == "extra" for row in rows)
    assert (rows[0]["score"], rows[1]["score"], rows[-2]) == (0, 0, rows[-1])
    assert score_fn(make_documents_df(spark, [])).collect() == []


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, f"{doc_id:05d}" * 4, None, None, 0 if doc_id % 50 else 1)
        for doc_id in range(1_000)
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            *rows[:100],
            (None, "no id", None, None, 1),
            (2_000, "x" * 999, None, None, 1),
        ],
    )

    def collect_sample(df, limit):
        return values(
            sample_per_label(df, df, "label", limit, "doc_id", "text").drop("lot")
        )

    by_rows = collect_sample(docs, SampleLimit(rows=30, text_bytes=900))
    assert [(label, population) for label, _, population in by_rows] == 30 * [
        (0, 980)
    ] + 20 * [(1, 21)]
    by_bytes = collect_sample(docs.repartition(5), SampleLimit(rows=30, text_bytes=100))
    assert len(by_bytes) == 10 and set(by_bytes) < set(by_rows)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang_pred = lang)")))
        .first()[0]
        > 0.99
    )


def test_language_identification_supports_more_than_eight_languages_and_uses_full_text(
    spark,
):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyzäéñж"
    syllables = {
        f"l{n:02d}": ["".join(rng.choices(letters, k=2)) for _ in range(8)]
        for n in range(11)
    }
    rows = [
        (doc_id, random_text(rng, 80, syllables[lang]), lang)
        for doc_id, lang in enumerate(5 * list(syllables))
    ]
    docs = make_documents_df(
        spark,
        [*rows, (900, None, "l00"), (901, "unlabelled", None), (902, "", "silent")],
    )
    filters = fit_language_filters(docs, docs)

    texts = {
        lang: random_text(rng, 12, lang_syllables).upper()
        for lang, lang_syllables in syllables.items()
    }
    texts["l10"] = (
        f"{random_text(rng, 25_000, syllables['l00'])} {random_text(rng, 40_000, syllables['l10'])}"
    )
    unknown = [None, "", "12 -- ½ 😀", "ภาษาที่ไม่รู้จัก"]
    test_df = make_documents_df(
        spark,
        [(0, text, lang) for lang, text in texts.items()]
        + [(1, text) for text in unknown],
    )
    predictions_df = identify_language(test_df, filters)
    assert values(predictions_df.filter("doc_id = 0"), "lang", "lang_pred") == [
        (lang, lang) for lang in syllables
    ]
    assert values(predictions_df.filter("lang_pred = 'und'"), "text", "score") == [
        (text, 0.0) for text in unknown[:3]
    ]
    assert values(filter_by_language(test_df, filters)) == values(
        test_df.filter("doc_id = 0")
    )
    assert values(filter_by_language(test_df, filters, ["l09"]), "lang") == [("l09",)]
    assert_scores_edge_cases(spark, lambda df: identify_language(df, filters))


def test_hit_counts_are_corrected_for_false_positives_in_saturated_filter():
    ngrams = np.random.default_rng(8).integers(1 << 48, size=700_000, dtype=np.uint64)
    filters = LanguageFilters.of(
        {"crowded": ngrams[:600_000], "sparse": ngrams[-5_000:]}
    )
    assert filters.false_positive_rates[0] > 0.5
    assert filters.hits(ngrams[600_000:]) == pytest.approx([0, 5_000], abs=1_200)


def test_toxicity_accuracy_on_held_out_documents(spark, large_sample_dir):
    scored_df = queries.document_toxicity(spark, large_sample_dir)
    assert (
        held_out_balanced_accuracy(spark, large_sample_dir, scored_df, "toxic", 3, 1)
        > 0.9
    )


def test_detects_toxic_passage_at_end_of_long_text(spark):
    rng = random.Random(9)
    rows = []
    for doc_id in range(400):
        text = random_text(rng, rng.choice([20, 100, 1_000]))
        rows.append(
            (
                doc_id,
                f"{text} {random_toxic_text(rng, 80)}" if doc_id % 4 == 0 else text,
                None,
                None,
                int(doc_id % 4 == 0),
            )
        )
    docs = make_documents_df(
        spark, [*rows, (900, None, None, None, 0), (901, "unlabelled")]
    )
    model = fit_toxicity_model(docs, docs, label="label")

    long_text = random_text(rng, 20_000)
    texts = [None, "", random_text(rng, 80), long_text]
    texts += [
        random_toxic_text(rng, 80).title(),
        f"{long_text} {random_toxic_text(rng, 80)}",
    ]
    assert values(
        drop_toxic(make_documents_df(spark, enumerate(texts)), model), "doc_id"
    ) == [(0,), (1,), (2,), (3,)]
    assert_scores_edge_cases(spark, lambda df: score_toxicity(df, model))


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    assert (
        held_out_balanced_accuracy(
            spark,
            sample_dir,
            queries.document_quality(spark, sample_dir),
            "quality",
            4,
            2,
        )
        > 0.95
    )


def test_quality_score_is_low_when_junk_follows_clean_prefix(spark):
    rng = random.Random(10)

    def make_junk_text(num_words):
        return random_text(rng, num_words).replace(" ", " $$ ")

    docs = make_documents_df(
        spark,
        [
            (
                n,
                random_text(rng, 60) if n % 2 else make_junk_text(60),
                None,
                None,
                n % 2,
            )
            for n in range(80)
        ],
    )
    network = fit_quality_network(docs, docs, steps=100, label="label")
    assert network.probability(random_text(rng, 5_000).encode()) > 0.9
    assert (
        network.probability(
            f"{random_text(rng, 2_000)} {make_junk_text(20_000)}".encode()
        )
        < 0.1
    )
    assert_scores_edge_cases(spark, lambda df: score_quality(df, network))


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    shapes = [
        (quality.FILTER_WIDTH, 257, quality.FILTERS),
        (quality.FILTERS + 2, quality.HIDDEN_UNITS),
    ]
    weights = [rng.normal(0, 0.2, shape) for shape in (*shapes, quality.HIDDEN_UNITS)]
    network = quality.QualityNetwork(*weights, 0.0)
    text = rng.bytes(2 * quality.CHUNK_STRIDE)
    for weight, gradient in zip(
        weights, network.gradients(*quality._split_into_chunks(text), np.array([1]))
    ):
        loss = -np.log(network.probability(text))
        perturbation = rng.normal(0, 1e-7, weight.shape)
        weight += perturbation
        assert -np.log(network.probability(text)) - loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([1, 1, 1], 0.875)])
def test_models_fall_back_to_class_prior_when_a_class_is_missing(spark, labels, share):
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"text {doc_id}", None, None, label)
            for doc_id, label in enumerate(labels)
        ],
    )
    assert fit_toxicity_model(docs, docs, label="label").probability(
        b"any text"
    ) == pytest.approx(share)
    assert fit_quality_network(docs, docs, label="label").probability(
        b"any text"
    ) == pytest.approx(share)
    assert fit_language_filters(docs, docs).identify(b"any text") == ("und", 0)


def test_training_handles_texts_too_short_to_segment(spark):
    docs = make_documents_df(spark, [(1, "a", None, None, 0), (2, None, None, None, 1)])
    assert fit_toxicity_model(docs, docs, label="label").probability(
        b"any text"
    ) == pytest.approx(0.5)
