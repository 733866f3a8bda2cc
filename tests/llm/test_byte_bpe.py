"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import random
import string
from hashlib import sha256

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from tablesync.llm import queries
from tablesync.llm.byte_bpe import ByteVocabulary, decode, encode
from tablesync.llm.word_split import SPLIT_PATTERN, WordSplitter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_tiktoken_encoding,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_rows, values

FRAGMENTS = [*"''strevmldS  \n\t\u00a0\x1c7½!é語😀\u0301", "'re", "'ll", "'s", "  "]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return queries.byte_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def splitter():
    return WordSplitter()


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join) | st.text(),
        max_size=4,
    )
)
def test_word_splitter_matches_split_pattern(splitter, texts):
    assert splitter.split(texts).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_long_and_duplicate_texts_match_tiktoken_and_round_trip(
    spark, tokenizer_dir, file
):
    rng = random.Random(1)
    long_words = ["a" * 20_001, " " * 999 + "x", "ab" * 777, "-" * 130, "語言" * 200]
    long_words += [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in [*range(28, 38), 3_000]
    ]
    texts = [*EDGE_CASE_TEXTS, *long_words, random_text(rng, 20_000)]
    docs = with_clashing_columns(
        make_documents_df(spark, 2 * list(enumerate(texts))),
        "token_ids",
        "word",
        "decoded",
    )
    vocabulary = ByteVocabulary.from_rank_file(f"{tokenizer_dir}/{file}")
    rows = collect_dicts(
        decode(encode(docs, vocabulary, frequent_words=50), vocabulary)
    )

    reference_encoding = load_tiktoken_encoding(f"{tokenizer_dir}/{file}")
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row["token_ids"] == reference_encoding.encode_ordinary(
            row["text"] or ""
        ), row["text"][:80]
        assert (row["decoded"], row["word"], row["a.b"]) == (
            (row["text"] or "").encode(),
            "extra",
            "extra",
        )


def test_sample_document_digests_match_tiktoken(spark, sample_dir, tokenizer_dir):
    reference_encoding = load_tiktoken_encoding(
        f"{tokenizer_dir}/{queries.BYTE_BPE_FILE}"
    )
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = reference_encoding.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert values(
        queries.encoded_documents(spark, sample_dir, tokenizer_dir)
    ) == sorted(expected)


def test_encode_returns_no_rows_for_empty_input(spark, vocabulary):
    assert (
        encode(make_documents_df(spark, []), vocabulary, frequent_words=4).collect()
        == []
    )


def test_decode_reassembles_multibyte_characters_and_rejects_unknown_ids(
    spark, vocabulary
):
    token_ids = [vocabulary.pieces.index(bytes([byte])) for byte in "€".encode()]
    decoded = [
        vocabulary.decode(lit(ids).cast("array<int>"))
        for ids in (token_ids, token_ids[:1], None)
    ]
    assert tuple(spark.range(1).select(array(*decoded).alias("all")).first().all) == (
        "€".encode(),
        b"\xe2",
        None,
    )
    with pytest.raises(Exception, match="outside the vocabulary"):
        spark.range(1).select(
            vocabulary.decode(lit([len(vocabulary.pieces)])).alias("text")
        ).collect()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteVocabulary([b"a", b"b", b"ab"])
