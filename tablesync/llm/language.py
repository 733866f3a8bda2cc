"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
bit-sliced: each cell holds one bit per language, so the AND of an n-gram's cells is a bitmask of the languages that
contain it. Counting each bit over a text gives the hits per language. Expected false positives, based on each filter's
fill ratio, are subtracted, and the language with the most remaining hits is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tablesync.llm.texts import (
    byte_ngrams,
    filter_by_text,
    normalize_words,
    release_memory,
    mix64,
    with_text_predictions,
)
from tablesync.llm.training import SampleLimit, sample_per_label

UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=2_000, text_bytes=8 << 20)

NGRAM_LENGTHS = (3, 4, 6)
NUM_PROBES = 3
CELL_BITS = 20

# An n-gram is characteristic of a language if it reaches this relative frequency, which caps each filter at
# 200,000 entries, and if its frequency in every other language is at most this many times as high.
MIN_NGRAM_FREQUENCY = 5e-6
MAX_OTHER_LANGUAGE_RATIO = 4

# N-grams are counted one partition at a time to limit the memory needed for sorting.
_COUNT_PARTITIONS = 7
_LETTER_PATTERN = regex.compile(r"\p{L}")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``slices[i // 8]`` holds the filter for ``languages[i]``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams_by_language: dict[str, np.ndarray]) -> "LanguageFilters":
        """Build one Bloom filter per language from the given n-grams."""
        languages = sorted(ngrams_by_language)
        filters = np.zeros((len(languages), 1 << CELL_BITS), bool)
        for cells, language in zip(filters, languages):
            cells[np.concatenate(_probe_positions(ngrams_by_language[language]))] = True
        return cls(
            languages,
            np.packbits(filters, axis=0, bitorder="little"),
            filters.mean(axis=1) ** NUM_PROBES,
        )

    def hits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return an unbiased estimate of how many of the n-grams were inserted into each language's filter."""
        probes = _probe_positions(ngrams)
        masks = (
            np.bitwise_and.reduce([cells.take(probe) for probe in probes])
            for cells in self.slices
        )
        popcounts = np.concatenate(
            [np.bincount(mask, minlength=256) @ _BITS_OF_BYTE for mask in masks]
        )
        fp_rates = self.false_positive_rates
        return (popcounts[: len(self.languages)] - len(ngrams) * fp_rates) / (
            1 - fp_rates
        )

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the full text's predicted language and the fraction of its n-grams characteristic of that language."""
        if not self.languages or not _LETTER_PATTERN.search(
            text.decode(errors="replace")
        ):
            return UNDETERMINED, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for ngrams in _extract_ngrams(text):
            hits += self.hits(ngrams)
            total += len(ngrams)
        return self.languages[hits.argmax()], min(max(hits.max() / total, 0.0), 1.0)


def fit_language_filters(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    *,
    label: str = "lang",
    id_col: str = "doc_id",
    text: str = "text",
) -> LanguageFilters:
    """Fit one filter per non-null ``label`` on a sample of full texts, capped at ``sample_limit`` per language.

    ``labels`` holds the ids and labels of the training documents, and may be ``docs`` itself. One task per language
    counts the n-grams in its sample. N-grams from an occasional foreign-language quote are too rare to be included.
    """
    sample = sample_per_label(docs, labels, label, sample_limit, id_col, text).select(
        col("label").cast("string"), "text"
    )
    frequencies = sample.groupBy("label").applyInArrow(
        _find_frequent_ngrams, "label string, gram bigint, share double"
    )
    max_frequency = F.max("share").over(Window.partitionBy("gram"))
    characteristic_ngrams = frequencies.withColumn("best", max_frequency).filter(
        col("share") * MAX_OTHER_LANGUAGE_RATIO >= col("best")
    )
    ngrams_by_label = (
        characteristic_ngrams.groupBy("label")
        .agg(collect_list("gram").alias("grams"))
        .toArrow()
    )
    ngrams = (
        ngram_list.values.to_numpy().view(np.uint64)
        for ngram_list in ngrams_by_label["grams"]
    )
    return LanguageFilters.of(dict(zip(ngrams_by_label["label"].to_pylist(), ngrams)))


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), using only each row's full text and without a shuffle.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the filters contain no languages. Ties
    resolve to the language that sorts first. Duplicate rows are preserved.
    """
    return with_text_predictions(
        docs, text, filters.identify, lang_pred=pa.string(), score=pa.float64()
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all fitted languages. Rows are returned unchanged.
    """
    allowed_languages = set(filters.languages if languages is None else languages) - {
        UNDETERMINED
    }

    def is_allowed(content: bytes) -> bool:
        language, score = filters.identify(content)
        return language in allowed_languages and score >= min_score

    return filter_by_text(docs, text, is_allowed)


def _extract_ngrams(text: bytes) -> Iterator[np.ndarray]:
    words = normalize_words(text)
    for length in NGRAM_LENGTHS:
        yield from byte_ngrams(words, length)


def _probe_positions(ngrams: np.ndarray) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        (hashes >> (probe * CELL_BITS)) & ((1 << CELL_BITS) - 1)
        for probe in range(NUM_PROBES)
    ]


def _find_frequent_ngrams(sample: pa.Table) -> pa.Table:
    """Return the n-grams that reach ``MIN_NGRAM_FREQUENCY`` in one language's size-limited sample."""
    words = b"".join(normalize_words(value.as_py()) for value in sample["text"])
    tables = []
    for length, partition in product(NGRAM_LENGTHS, range(_COUNT_PARTITIONS)):
        partition_ngrams = [
            ngrams[ngrams % _COUNT_PARTITIONS == partition]
            for ngrams in byte_ngrams(words, length)
        ]
        ngrams, counts = np.unique_counts(
            np.concatenate([np.empty(0, np.uint64), *partition_ngrams])
        )
        frequencies = counts / (len(NGRAM_LENGTHS) * len(words))
        tables.append(
            pa.table({"gram": ngrams.view(np.int64), "share": frequencies}).filter(
                frequencies >= MIN_NGRAM_FREQUENCY
            )
        )
    release_memory()
    frequent_ngrams = pa.concat_tables(tables)
    return frequent_ngrams.add_column(
        0, "label", pa.repeat(sample["label"][0], len(frequent_ngrams))
    )
