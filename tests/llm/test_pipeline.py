"""End-to-end test that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tablesync.llm import queries
from tests.llm.corpus import load_tiktoken_encoding
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support import collect_dicts, read_rows


def test_pipeline_stages_on_sample_documents(
    spark, sample_dir, tokenizer_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            collect_dicts(docs)
        ) or stage(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = collect_dicts(corpus_pipeline.run(spark, sample_dir))
    raw, language_filtered, toxicity_filtered, deduplicated, mixed = stage_inputs
    raw_by_id = {row["doc_id"]: row for row in raw}
    assert all(row == raw_by_id[row["doc_id"]] for rows in stage_inputs for row in rows)
    assert len(language_filtered) == len(raw)

    retained_texts = {row["doc_id"]: row["text"] for row in toxicity_filtered}
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in retained_texts)
        for row in read_rows(sample_dir, "labels")
    )
    assert (
        confusion_matrix[1, False] > 2 * confusion_matrix[1, True]
        and confusion_matrix[0, False] < 0.02 * confusion_matrix[0, True]
    )

    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {cluster_id for _, cluster_id, _ in brute_force_clusters(retained_texts)}
    )

    copy_counts = Counter(row["doc_id"] for row in mixed)
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert 1.45 < words_after / words_before < 1.55
    assert max(copy_counts.values()) == 2 and copy_counts.keys() < {
        row["doc_id"] for row in deduplicated
    }

    reference_tokenizer = load_tiktoken_encoding(
        f"{tokenizer_dir}/{queries.BYTE_BPE_FILE}"
    )
    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    assert all(
        row["token_ids"]
        == reference_tokenizer.encode_ordinary(retained_texts[row["doc_id"]])
        for row in encoded
    )
