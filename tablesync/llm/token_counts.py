"""The exact token count of every prefix of a text, by dynamic programming, for BPE with an end-of-word suffix.

Dropping the last token of an encoding leaves the encoding of the shorter prefix. So it is enough to know the last
token at each position of a word: ``count[i] = count[i - length(last[i])] + 1``. That token is found by letting the new
byte absorb its left neighbour for as long as BPE would. Each position has two last tokens, one for a word that goes
on and one for a word that is cut there and so takes the suffix.

The stored counts answer what a prefix costs and where a budget runs out, without encoding anything again.
"""

import json
import os
import unicodedata
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    lit,
    size,
    transform,
    when,
)
from tokenizers import normalizers

from tablesync.llm.texts import SPAN_BYTES, with_large_column

# Each per-task cache is cleared when it reaches this many entries. This does not affect the counts.
MAX_REMEMBERED = 500_000
_MAX_CONTRACTION_LENGTH = 3
_MAX_CACHED_WORD_LENGTH = 64

# Normalizers that the tokenizer file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class WordBpe:
    """A byte-level BPE model with an end-of-word suffix.

    Tokens 0-255 are bytes, 256-511 are word-final bytes, and token ``512 + n`` is the merge of the pair ``merges[n]``.
    """

    merges: np.ndarray
    word_pattern: str
    special_strings: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "WordBpe":
        """Load a lowercasing byte-level BPE with an end-of-word suffix from JSON. Executors do not need the file."""
        spec = json.loads(Path(path).read_bytes())
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS:
            raise ValueError(
                f"{path} is not a lower-casing BPE with an end-of-word suffix"
            )
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        vocab = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        vocab |= {symbol + suffix: 256 + byte for symbol, byte in vocab.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        vocab |= {left + right: 512 + rank for rank, (left, right) in enumerate(pairs)}
        return cls(
            np.array([(vocab[left], vocab[right]) for left, right in pairs], np.int32),
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            tuple(token["content"] for token in spec["added_tokens"]),
        )


class _BoundedCache(dict):
    """A memoization cache that computes values on first access and evicts all entries when full."""

    def __init__(self, compute: Callable, should_cache: Callable = lambda key: True):
        self._compute = compute
        self._is_worth_keeping = should_cache

    def __missing__(self, key):
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        value = self._compute(key)
        if self._is_worth_keeping(key):
            self[key] = value
        return value


class PrefixCounter:
    """Computes prefix token counts within one task, caching results for words and token pairs."""

    def __init__(self, bpe: WordBpe):
        self._merged = {}
        self._length = [1] * 512
        self._right_part = [None] * 512
        for token, (left, right) in enumerate(bpe.merges.tolist(), 512):
            self._merged[left, right] = token
            self._length.append(self._length[left] + self._length[right])
            self._right_part.append(right)
        self._spaced_word = regex.compile(rf"\s*+(?:{bpe.word_pattern})|\s+")
        self._spaces = regex.compile(r"\s*")
        self._special = regex.compile(
            "|".join(map(regex.escape, bpe.special_strings)) or "(?!)"
        )
        self._absorbed = _BoundedCache(self._absorb)
        self._word_steps = _BoundedCache(
            self._steps, lambda word: len(word) <= _MAX_CACHED_WORD_LENGTH
        )

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose element ``i`` is the token count of ``text[:i]``."""
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for special in self._special.finditer(text):
            # An incomplete special token is tokenized as regular text.
            counts[start : special.end()] = counts[start] + self._ordinary_counts(
                text[start : special.end() - 1]
            )
            start = special.end()
            counts[start] = counts[special.start()] + 1
        counts[start:] = counts[start] + self._ordinary_counts(text[start:])
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        normalized, offsets = _normalize(text)
        deltas, start = [b"\0"], 0
        while start < len(normalized):
            end = normalized.find(" ", start + SPAN_BYTES) % (len(normalized) + 1)
            deltas.append(
                b"".join(
                    map(
                        self._word_steps.__getitem__,
                        self._spaced_word.findall(normalized, start, end),
                    )
                )
            )
            start = end
        return np.frombuffer(b"".join(deltas), np.int8).cumsum(dtype=np.int32)[offsets]

    def _steps(self, spaced_word: str) -> bytes:
        """Return the per-character token count deltas for a word and its leading whitespace, as signed bytes."""
        num_spaces = self._spaces.match(spaced_word).end()
        word = spaced_word[num_spaces:]
        counts = self._word_counts(word)
        if len(word) <= _MAX_CONTRACTION_LENGTH:
            # When truncated, a contraction such as 're is pre-tokenized as two words.
            for end in range(2, len(word)):
                counts[end] = sum(
                    self._word_counts(part)[-1]
                    for part in self._spaced_word.findall(word[:end])
                )
        return (
            bytes(num_spaces)
            + array(
                "b", [after - before for before, after in pairwise(counts)]
            ).tobytes()
        )

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count of each prefix ``word[:i]``, encoded as a complete word."""
        merge_cache = self._absorbed
        token_lengths = self._length
        last_tokens = [None]
        mid_word_counts = [0]
        word_end_counts = [0]

        def merge_left(token: int) -> tuple[int, int]:
            start = len(last_tokens) - 1
            while start and (merged := merge_cache[last_tokens[start] << 32 | token]):
                token = merged
                start = len(last_tokens) - token_lengths[merged]
            return token, mid_word_counts[start] + 1

        for character in word:
            for byte in character.encode():
                _, word_end_count = merge_left(256 + byte)
                token, count = merge_left(byte)
                last_tokens.append(token)
                mid_word_counts.append(count)
            word_end_counts.append(word_end_count)
        return word_end_counts

    def _absorb(self, packed_pair: int) -> int | None:
        """Return the token produced by a BPE merge across the boundary of a token pair, or None if there is none.

        Candidates are the left token and, recursively, its right child, since each was at the boundary at some point.
        A candidate merges with the right token if that merge ranks before the one that forms the candidate's parent.
        The earliest such merge takes precedence.
        """
        left, right = divmod(packed_pair, 1 << 32)
        earliest_merge = None
        parent_merge = len(self._length)
        while left is not None:
            if (
                boundary_merge := self._merged.get((left, right), parent_merge)
            ) < parent_merge:
                earliest_merge = boundary_merge
            left, parent_merge = self._right_part[left], left
        return earliest_merge


def count_prefix_tokens(docs: DataFrame, bpe: WordBpe, text: str = "text") -> DataFrame:
    """Add the ``prefix_tokens`` and ``n_tokens`` columns, replacing any existing ones.

    ``prefix_tokens[i]`` (zero-based) is the token count of the first ``i`` characters, and ``n_tokens`` is its last
    element. No BOS or EOS token is added, and a special token in the text counts as one token.

    Null or empty text yields ``[0]``. Texts and words may be of any length. A prefix that ends inside a sequence that
    normalization composes into one character has the same count as one that ends after it. Duplicate rows are preserved.
    """

    def make_transform() -> Callable[[list[str]], pa.Array]:
        counter = PrefixCounter(bpe)
        return lambda texts: pa.array(
            list(map(counter.counts, texts)), pa.list_(pa.int32())
        )

    counts_df = with_large_column(
        docs, text, "prefix_tokens", "array<int>", make_transform
    )
    return counts_df.withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("bigint")
    )


def tokens_in_prefix(num_chars: Column | int, counts: str = "prefix_tokens") -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the full text if it is shorter."""
    return get(counts, least(lit(num_chars), size(counts) - 1).cast("int"))


def longest_prefix_within(
    budget: Column | int, counts: str = "prefix_tokens"
) -> Column:
    """Return the length in characters of the longest prefix that encodes to at most ``budget`` tokens.

    Counts are not monotonic: extending a word can reduce its token count.
    """
    return array_max(
        transform(counts, lambda count, num_chars: when(count <= budget, num_chars))
    )


def truncate_to_budget(
    budget: Column | int, text: str = "text", counts: str = "prefix_tokens"
) -> Column:
    """Truncate the text to its longest prefix that encodes to at most ``budget`` tokens. Nulls are preserved."""
    return F.left(text, longest_prefix_within(budget, counts))


def _normalize(text: str) -> tuple[str, np.ndarray | slice]:
    """Return the NFC-normalized, lowercased text and a mapping from original to normalized prefix lengths."""
    if unicodedata.is_normalized("NFC", text) and len(lowered := _lower(text)) == len(
        text
    ):
        return lowered, slice(None)
    normalize_nfc = normalizers.NFC().normalize_str
    parts, lengths = [], [0]
    for cluster in regex.findall(r"\X", text):
        composed = (
            cluster
            if unicodedata.is_normalized("NFC", cluster)
            else normalize_nfc(cluster)
        )
        parts.append(_lower(composed))
        if composed == cluster:
            lengths += [len(_lower(character)) for character in cluster]
        else:
            lengths += [len(parts[-1])] + [0] * (len(cluster) - 1)
    return "".join(parts), np.cumsum(lengths)


def _lower(text: str) -> str:
    """Lowercase each character independently, bypassing the Greek final-sigma rule."""
    return text.replace("Σ", "σ").lower()
