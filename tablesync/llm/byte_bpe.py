"""Byte-level BPE encoding and decoding using Spark higher-order functions.

Each text is split into words with a regex, and each word's bytes are merged with ``aggregate``: the adjacent tokens
whose concatenation has the lowest rank in a literal map are merged until no ranked pair remains. The rank of each
resulting token is its token id. Decoding concatenates the tokens.

The most frequent distinct words in the corpus are encoded once and broadcast as a size-limited lookup table, so only
words missing from that table are encoded per text. Python splits the texts and performs the lookups, but all ids are
computed by the Spark expression. Texts are never shuffled.
"""

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    desc,
    flatten,
    get,
    left,
    length,
    lit,
    lpad,
    octet_length,
    pmod,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from tablesync.llm.literals import evaluate_once, table_literal
from tablesync.llm.texts import (
    limit_arrow_batch_size,
    iter_text_batches,
    release_memory,
    temp_column_name,
    utf8_bytes,
    with_large_column,
)
from tablesync.llm.word_split import WordSplitter
from tablesync.storage.folders import Scratch

# Maximum length of a short word. The lookup table only stores short words, which keeps each entry under 200 bytes.
SHORT_WORD_BYTES = 32
MAX_FREQUENT_WORDS = 750_000
_KNOWN_WORDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_LOOKUP_RESULT_SCHEMA = (
    "struct<known_runs: array<array<int>>, rare_words: array<string>>"
)

# Spark map lookups are linear scans, so a large map is stored as an array of small maps, bucketed by key hash.
_KEYS_PER_BUCKET = 3
_RANK_DIGITS = 8

RankLookup = Callable[[Column], Column]


@dataclass(frozen=True)
class ByteVocabulary:
    """A trained byte-level BPE vocabulary. ``pieces`` lists the tokens by rank and must include all 256 single bytes."""

    pieces: list[bytes]

    def __post_init__(self):
        if len({token for token in self.pieces if len(token) == 1}) != 256:
            raise ValueError(
                "a byte-level vocabulary needs a piece for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str | os.PathLike) -> "ByteVocabulary":
        """Load a ``.tiktoken``-style file with one Base64 token and rank per line. Executors do not need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode_word(self, word: Column) -> Column:
        """Return the token ids of a non-empty word."""

        def apply_merges(rank_map: Column, word_bytes: Column) -> Column:
            def get_rank(token: Column) -> Column:
                return evaluate_once(
                    token, lambda key: rank_map[crc32(key) % self._buckets][F.hex(key)]
                )

            is_short = length(word_bytes) <= SHORT_WORD_BYTES
            short_word_ids = self._merge_best_pairs(word_bytes, get_rank)
            return when(is_short, short_word_ids).otherwise(
                self._replace_in_rank_order(word_bytes, get_rank)
            )

        return evaluate_once(
            self._rank_map,
            lambda rank_map: evaluate_once(
                word.cast("binary"),
                lambda word_bytes: apply_merges(rank_map, word_bytes),
            ),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to binary. Null input returns null, and an unknown id raises an error."""
        # Casting to strings lets the tokens be joined byte for byte in one step, even if they are not valid UTF-8.
        tokens = self._pieces.cast("array<string>")
        unknown_id_error = raise_error("a token id is null or outside the vocabulary")
        return array_join(
            transform(ids, lambda id_: coalesce(get(tokens, id_), unknown_id_error)), ""
        ).cast("binary")

    def _merge_best_pairs(self, word: Column, get_rank: RankLookup) -> Column:
        """Merge the leftmost lowest-ranked pair at each step, recomputing ranks only for the two adjacent pairs.

        Token ``i`` spans ``cuts[i]`` to ``cuts[i + 1]``, and ``ranks[i]`` is the rank of the merge across ``cuts[i]``.
        """

        def get_span_rank(cuts: Column, start: Column, end: Column) -> Column:
            return get_rank(
                word.substr(get(cuts, start), get(cuts, end) - get(cuts, start))
            )

        def merge_pair(cuts: Column, ranks: Column, idx: Column) -> Column:
            adjacent_ranks = array(
                get_span_rank(cuts, idx - 2, idx + 1),
                get_span_rank(cuts, idx - 1, idx + 2),
            )
            return struct(
                array_remove(cuts, cuts[idx]).alias("cuts"),
                concat(
                    F.slice(ranks, 1, idx - 1),
                    adjacent_ranks,
                    F.slice(ranks, idx + 3, SHORT_WORD_BYTES),
                ).alias("ranks"),
            )

        def merge_step(state: Column, _: Column) -> Column:
            best_idx = (
                array_position(state.ranks, array_min(state.ranks)).cast("int") - 1
            )
            return evaluate_once(
                best_idx,
                lambda idx: when(idx.isNull(), state).otherwise(
                    merge_pair(state.cuts, state.ranks, idx)
                ),
            )

        def to_token_ids(state: Column) -> Column:
            ends = sequence(lit(1), size(state.cuts) - 1)
            return transform(ends, lambda end: get_span_rank(state.cuts, end - 1, end))

        cuts = sequence(lit(1), length(word) + 1)
        ranks = transform(
            cuts,
            lambda cut: when(
                (cut > 1) & (cut <= length(word)),
                get_rank(word.substr(cut - 1, lit(2))),
            ),
        )
        initial_state = struct(cuts.alias("cuts"), ranks.alias("ranks"))
        return aggregate(
            sequence(lit(2), length(word)), initial_state, merge_step, to_token_ids
        )

    def _replace_in_rank_order(self, word: Column, get_rank: RankLookup) -> Column:
        """Merge all occurrences of each token at once. Matches :meth:`_merge_best_pairs`, but is linear in word length.

        The state stores the current tokens as ``<hex><hex>...``. In a trained vocabulary, a merge never enables a
        lower-ranked merge, so a single pass in rank order is sufficient.
        """

        def to_sort_key(token: Column) -> Column:
            return concat(
                lpad(get_rank(token).cast("string"), _RANK_DIGITS, "0"), F.hex(token)
            )

        def find_tokens_at(start: Column) -> Column:
            max_length = coalesce(
                get(self._longest_pieces, _bytes_to_int(word.substr(start, lit(2)))),
                lit(2),
            )
            return array_compact(
                transform(
                    sequence(lit(2), max_length),
                    lambda n: to_sort_key(word.substr(start, n)),
                )
            )

        def merge_occurrences(state: Column, token_hex: Column) -> Column:
            def merge_at(acc: Column, cut: Column) -> Column:
                pair = concat(
                    lit("<"),
                    left(token_hex, cut),
                    lit("><"),
                    substr(token_hex, cut + 1),
                    lit(">"),
                )
                return replace(acc, pair, concat(lit("<"), token_hex, lit(">")))

            return aggregate(
                sequence(lit(2), length(token_hex) - 2, lit(2)), state, merge_at
            )

        starts = sequence(lit(1), length(word) - 1)
        merged = aggregate(
            sort_array(array_distinct(flatten(transform(starts, find_tokens_at)))),
            regexp_replace(F.hex(word), "..", "<$0>"),
            lambda state, sort_key: evaluate_once(
                substr(sort_key, lit(_RANK_DIGITS + 1)),
                partial(merge_occurrences, state),
            ),
        )
        return transform(
            regexp_extract_all(merged, lit(r"\w+"), 0),
            lambda token_hex: get_rank(unhex(token_hex)),
        )

    @property
    def _buckets(self) -> int:
        return len(self.pieces) // _KEYS_PER_BUCKET

    @cached_property
    def _rank_map(self) -> Column:
        buckets = [{} for _ in range(self._buckets)]
        for rank, token in enumerate(self.pieces):
            buckets[zlib.crc32(token) % self._buckets][token.hex().upper()] = rank
        return table_literal(buckets, "array<map<string,int>>")

    @cached_property
    def _pieces(self) -> Column:
        return table_literal(
            [base64.b64encode(token).decode() for token in self.pieces], "array<binary>"
        )

    @cached_property
    def _longest_pieces(self) -> Column:
        """Maximum token length (at least 2) for each two-byte prefix, indexed by the prefix's integer value."""
        lengths = [2] * (1 << 16)
        for token in self.pieces:
            prefix = int.from_bytes(token[:2])
            lengths[prefix] = max(lengths[prefix], len(token))
        return table_literal(lengths, "array<int>")


def encode(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    text: str = "text",
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Add or replace a ``token_ids`` column with the ids of each full text, without special tokens.

    Null and empty texts produce no ids, and duplicate rows are preserved. Among pairs of equal rank, the leftmost is
    merged first. Texts and words may be of any length. ``frequent_words`` caps the lookup table of words that are
    encoded once for the whole corpus; it trades memory for speed and does not affect the ids.
    """
    encoded_words = _encode_frequent_words(
        _word_counts(docs.select(utf8_bytes(text))), vocabulary, frequent_words
    )
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(encoded_words)

    def init_task() -> Callable[[list[str]], pa.Array]:
        splitter = WordSplitter()
        lookup_table = pa.Table.from_batches(
            chain.from_iterable(map(pa.ipc.open_stream, lookup_broadcast.value)),
            _KNOWN_WORDS_SCHEMA,
        )
        return lambda texts: _look_up_words(splitter.split(texts), lookup_table)

    def append_encoded_word(known_ids: Column, word: Column) -> Column:
        return array(
            known_ids,
            when(word.isNull(), array()).otherwise(vocabulary.encode_word(word)),
        )

    lookup_col = temp_column_name()
    ids = flatten(
        flatten(
            zip_with(
                f"{lookup_col}.known_runs",
                f"{lookup_col}.rare_words",
                append_encoded_word,
            )
        )
    )
    return (
        with_large_column(docs, text, lookup_col, _LOOKUP_RESULT_SCHEMA, init_task)
        .withColumn("token_ids", ids)
        .drop(lookup_col)
    )


def decode(
    encoded: DataFrame, vocabulary: ByteVocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column with the bytes decoded from the token ids. Null input returns null."""
    return encoded.withColumn("decoded", vocabulary.decode(col(ids)))


def _word_counts(texts: DataFrame) -> DataFrame:
    """Count each short word across all texts. Counts are pre-aggregated in each task before the shuffle."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in batches:
            for text_batch in iter_text_batches(batch.column(0)):
                yield pa.record_batch(
                    splitter.split(text_batch).values.value_counts().flatten(),
                    ["word", "n"],
                )
                release_memory()

    partial_counts = limit_arrow_batch_size(texts).mapInArrow(
        count_words, "word string, n bigint"
    )
    return (
        partial_counts.filter(octet_length("word") <= SHORT_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _encode_frequent_words(
    counts: DataFrame, vocabulary: ByteVocabulary, limit: int
) -> list[bytes]:
    """Return up to ``limit`` of the most frequent words and their token ids as compressed Arrow streams."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                stream,
                _KNOWN_WORDS_SCHEMA,
                options=pa.ipc.IpcWriteOptions(compression="zstd"),
            ) as writer:
                writer.write(batch.sort_by("word").cast(_KNOWN_WORDS_SCHEMA))
            yield pa.record_batch({"stream": [stream.getvalue().to_pybytes()]})

    # Break ties with a hash-based fraction, so the many words sharing a low count are not all kept or all dropped.
    priority = (col("n") + pmod(F.hash("word"), lit(8)) / 8).alias("priority")
    cumulative_count = F.sum("count").over(Window.orderBy(desc("priority")))
    with Scratch(counts.sparkSession) as scratch:
        repeated_words = scratch.keep(counts.filter("n > 1").select("word", priority))
        histogram = (
            repeated_words.groupBy("priority")
            .count()
            .withColumn("so_far", cumulative_count)
        )
        (min_priority,) = histogram.agg(
            F.min(when(col("so_far") <= limit, col("priority")))
        ).first()
        parallelism = counts.sparkSession.sparkContext.defaultParallelism
        # Materialize so the plan containing the rank map has no shuffle and its description isn't rebuilt every stage.
        top_words = scratch.keep(
            repeated_words.filter(col("priority") >= min_priority)
            .select("word")
            .repartition(parallelism)
        )
        encoded_words = top_words.select(
            "word", vocabulary.encode_word(col("word")).alias("ids")
        )
        return [
            bytes(stream)
            for (stream,) in encoded_words.mapInArrow(
                compress, "stream binary"
            ).collect()
        ]


def _look_up_words(word_lists: pa.ListArray, lookup_table: pa.Table) -> pa.StructArray:
    """For each word list, return the lookup misses and the runs of known ids before each miss and after the last."""
    words = word_lists.values.dictionary_encode()
    # Filter the lookup table first, so hash tables are only built over the distinct words in this batch.
    lookup_table = lookup_table.filter(pc.is_in(lookup_table["word"], words.dictionary))
    ids = (
        lookup_table["ids"]
        .take(pc.index_in(words.dictionary, lookup_table["word"]).take(words.indices))
        .combine_chunks()
    )
    rare_indices = np.flatnonzero(ids.is_null())
    word_offsets = word_lists.offsets.to_numpy()
    runs = pa.ListArray.from_arrays(
        ids.offsets.take(np.sort(np.append(rare_indices, word_offsets))), ids.values
    )
    rare_offsets = rare_indices.searchsorted(word_offsets)
    known_runs = pa.ListArray.from_arrays(
        rare_offsets + np.arange(len(word_offsets)), runs
    )
    rare_words = pa.ListArray.from_arrays(
        rare_offsets, word_lists.values.take(rare_indices)
    )
    return pa.StructArray.from_arrays(
        [known_runs, rare_words], ["known_runs", "rare_words"]
    )


def _bytes_to_int(binary_col: Column) -> Column:
    return conv(F.hex(binary_col), 16, 10).cast("int")
