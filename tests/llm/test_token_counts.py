"""Tests for prefix token counts against the tokenizers library, which encodes each prefix from scratch."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablesync.llm import queries, token_counts
from tablesync.llm.token_counts import (
    PrefixCounter,
    WordBpe,
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_rows, values

FRAGMENTS = [
    *"abehilnrstAE'!<|>19 \n.é語İΣ",
    "the",
    "ing",
    "'re",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    return WordBpe.from_file(f"{tokenizer_dir}/{queries.WORD_BPE_FILE}")


@pytest.fixture(scope="module")
def counter(bpe):
    return PrefixCounter(bpe)


@pytest.fixture(scope="module")
def tokens_of(tokenizer_dir):
    reference_tokenizer = Tokenizer.from_file(
        f"{tokenizer_dir}/{queries.WORD_BPE_FILE}"
    )
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_prefix_counts_match_encoding_each_prefix_separately(counter, tokens_of, text):
    assert counter.counts(text).tolist() == [
        tokens_of(text[:end]) for end in range(len(text) + 1)
    ]


def test_prefix_count_is_equal_before_and_after_combining_accent(counter, tokens_of):
    counts = counter.counts("café x").tolist()
    assert counts[3:] == [
        tokens_of("caf"),
        *3 * [tokens_of("café")],
        tokens_of("café x"),
    ]


def test_cache_eviction_does_not_change_counts(bpe, counter, monkeypatch):
    text = random_text(random.Random(2), 500)
    expected = counter.counts(text).tolist()
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED", 3)
    assert PrefixCounter(bpe).counts(text).tolist() == expected


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, bpe, tokens_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 30_000,
        " " * 300_000,
        random_text(random.Random(3), 200_000),
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *2 * [(None, "again")]]
    ).coalesce(1)
    counts_df = count_prefix_tokens(
        with_clashing_columns(docs_df, "prefix_tokens", "n_tokens"), bpe
    )
    rows = collect_dicts(
        counts_df.selectExpr("text", "n_tokens", "size(prefix_tokens)", "`a.b`")
    )
    assert [tuple(row.values())[1:] for row in rows] == [
        (tokens_of(text), len(text or "") + 1, "extra")
        for text in [*texts, "again", "again"]
    ]
    assert count_prefix_tokens(make_documents_df(spark, []), bpe).collect() == []


def test_prefix_lookup_and_truncation_use_precomputed_counts(spark, bpe, tokens_of):
    text = "Unbelievably, we're internationalising everything!"
    counts_df = count_prefix_tokens(
        make_documents_df(spark, [(1, text), (2, None)]), bpe
    ).orderBy("doc_id")
    budgets = range(tokens_of(text) + 2)
    columns = [
        tokens_in_prefix(9),
        tokens_in_prefix(999),
        *map(truncate_to_budget, budgets),
    ]
    text_row, null_row = counts_df.select(columns).collect()
    longest_prefixes = [
        max(
            (text[:end] for end in range(99) if tokens_of(text[:end]) <= budget),
            key=len,
        )
        for budget in budgets
    ]
    assert tuple(text_row) == (tokens_of(text[:9]), tokens_of(text), *longest_prefixes)
    assert tuple(null_row) == (0, 0, *len(budgets) * [None])


def test_sample_document_counts_match_reference_tokenizer(
    spark, sample_dir, tokenizer_dir, tokens_of
):
    rows = read_rows(sample_dir, "documents")
    counts = {
        (row["doc_id"], len(row["text"].encode())): tokens_of(row["text"])
        for row in rows
    }
    expected = sorted(
        (*id_and_size, num_tokens, num_tokens > 2_048)
        for id_and_size, num_tokens in counts.items()
    )
    assert (
        values(queries.document_token_counts(spark, sample_dir, tokenizer_dir))
        == expected
    )


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="end-of-word suffix"):
        WordBpe.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
