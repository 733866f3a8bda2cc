"""Compression-based toxicity classifier: toxic text compresses better with a toxic dictionary than a non-toxic one.

One zstandard dictionary is trained per class. Each text is split into overlapping windows, which are compressed with
both dictionaries. A window is flagged if the toxic dictionary saves at least a calibrated number of bytes. A logistic
regression, fitted on texts held out from dictionary training, converts the flags into a probability.

Most of a toxic document is non-toxic language, so zstandard's built-in trainer, which selects the most frequent
segments, produces nearly identical dictionaries for both classes. This trainer also uses a greedy cover algorithm, but
only selects segments that are much rarer in the other class.
"""

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tablesync.llm.texts import (
    byte_ngrams,
    filter_by_text,
    normalize_words,
    with_text_predictions,
)
from tablesync.llm.training import (
    BinarySample,
    SampleLimit,
    fit_on_binary_sample,
    sigmoid,
)

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=3_000, text_bytes=5 << 20)

SEGMENT_BYTES = 7
MAX_SEGMENTS = 2_000
WINDOW_STRIDE = 32
WINDOWS_PER_PASSAGE = 32
CALIBRATION_FOLDS = 3

# Minimum frequency ratio (target class to other class) and log-likelihood gain for a segment to be selected.
_MIN_CONTRAST, _MIN_EVIDENCE = 6, 6
# A text's weight decays by this factor each time a selected segment covers it, so duplicates cannot fill a dictionary.
_COVERED_DISCOUNT = 0.7
_RIDGE_PENALTY = 0.05
# Build the index in partitions to limit the memory needed for sorting.
_INDEX_PARTITIONS = 11

# Literals are not entropy-coded, so compressed size reflects dictionary matches rather than character frequencies.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": SEGMENT_BYTES,
    "hash_log": 16,
    "window_log": 17,
}
# zstandard skips matching in the last bytes of its input, and stores a window raw unless compression saves a few bytes.
_PADDING = bytes(32)


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of the non-toxic (``ordinary``) and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, text: bytes) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the non-toxic one."""
        compress_non_toxic, compress_toxic = self._compressors
        starts = range(0, len(text), WINDOW_STRIDE)
        windows = (
            text[start : start + WINDOW_STRIDE + SEGMENT_BYTES - 1] + _PADDING
            for start in starts
        )
        return np.fromiter(
            (
                len(compress_non_toxic(window)) - len(compress_toxic(window))
                for window in windows
            ),
            np.int16,
            len(starts),
        )

    @cached_property
    def _compressors(self) -> list[Callable[[bytes], bytes]]:
        parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        compressors = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                ).compress
            )
        return compressors

    def __reduce__(self):
        """Pickle only the dictionary contents. Compressors are not serializable, so each task rebuilds them."""
        return type(self), (self.ordinary, self.toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the savings threshold for flagging a window, and the logistic regression weights."""

    dictionaries: DictionaryPair
    min_saving: int
    weights: np.ndarray
    prior_log_odds: float

    def probability(self, text: bytes) -> float:
        """Return the probability that the full text is toxic, or 0 if it contains no words."""
        normalized = normalize_words(text)
        if normalized.isspace():
            return 0.0
        features = _extract_features(
            self.dictionaries.savings(normalized), self.min_saving
        )
        return float(sigmoid(self.weights @ features + self.prior_log_odds))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    *,
    label: str = "toxic",
    id_col: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train and calibrate a model on a sample capped at ``limit`` for each of the labels 0 and 1.

    Rows with a null label are ignored. If either class has no texts, the model predicts the prior probability of
    label 1 for every text that contains words. Training is deterministic.
    """
    dict_contents, *calibration = fit_on_binary_sample(
        _train, docs, labels, label, limit, id_col, text
    )
    return ToxicityModel(DictionaryPair(*dict_contents), *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the toxicity probability of each row's text, without a shuffle.

    Null and empty texts score 0. Long texts are scored in full, without truncation. Identical texts get identical
    scores, and duplicate rows are preserved.
    """
    return with_text_predictions(
        docs, text, lambda content: (model.probability(content),), score=pa.float64()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, leaving all columns unchanged. Null and empty texts are kept."""
    return filter_by_text(
        docs, text, lambda content: model.probability(content) < threshold
    )


class _DictionaryTrainer:
    """Trains dictionaries on any subset of a sample, using an inverted index from segments to texts."""

    def __init__(self, texts: Sequence[bytes], is_toxic: np.ndarray):
        self._is_toxic = is_toxic
        self._sizes = np.zeros(len(texts), np.int64)
        partitions = [
            self._index(texts, partition) for partition in range(_INDEX_PARTITIONS)
        ]
        self._segments, counts, self._holders = map(np.concatenate, zip(*partitions))
        self._offsets = np.cumulative_sum(counts, include_initial=True)

    def train(self, train_mask: np.ndarray) -> DictionaryPair:
        """Train both dictionaries on the texts selected by ``train_mask``."""
        non_toxic = train_mask & ~self._is_toxic
        toxic = train_mask & self._is_toxic
        return DictionaryPair(
            _build_dictionary_content(self._cover(non_toxic, toxic)),
            _build_dictionary_content(self._cover(toxic, non_toxic)),
        )

    def _index(
        self, texts: Sequence[bytes], partition: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build one index partition: the segments found in multiple texts, their document frequencies and postings."""
        segments_per_text = []
        for text in texts:
            segments = np.concatenate(
                [np.empty(0, np.uint64), *byte_ngrams(text, SEGMENT_BYTES)]
            )
            segments_per_text.append(
                np.unique(segments[segments % _INDEX_PARTITIONS == partition])
            )
        sizes = list(map(len, segments_per_text))
        segments = np.concatenate(segments_per_text)
        self._sizes += sizes
        postings = np.repeat(
            np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), sizes
        )[segments.argsort()]
        segments, counts = np.unique_counts(segments)
        return (
            segments[counts > 1],
            counts[counts > 1],
            postings[np.repeat(counts > 1, counts)],
        )

    def _cover(self, target_mask: np.ndarray, other_mask: np.ndarray) -> list[bytes]:
        """Select segments for one class by lazy greedy cover, maximizing gain while down-weighting covered texts."""
        starts = self._offsets[:-1]
        target_freq, other_freq = (
            np.add.reduceat(mask[self._holders], starts, dtype=np.int32)
            for mask in (target_mask, other_mask)
        )
        expected_freq = (
            (other_freq + 0.5)
            * (self._sizes[target_mask].sum() + 1)
            / (self._sizes[other_mask].sum() + 1)
        )
        candidates = np.flatnonzero(
            (target_freq > 1) & (target_freq >= _MIN_CONTRAST * expected_freq)
        )
        log_ratios = np.log(target_freq[candidates] / expected_freq[candidates])
        heap = sorted(
            zip(
                (-target_freq[candidates] * log_ratios).tolist(),
                candidates.tolist(),
                log_ratios.tolist(),
            )
        )
        text_weights = target_mask.astype(float)
        selected = []
        while heap and len(selected) < MAX_SEGMENTS:
            _, segment_id, log_ratio = heapq.heappop(heap)
            postings = self._holders[
                self._offsets[segment_id] : self._offsets[segment_id + 1]
            ]
            gain = text_weights[postings].sum() * log_ratio
            if gain < _MIN_EVIDENCE:
                continue
            if heap and gain < -heap[0][0]:
                heapq.heappush(heap, (-gain, segment_id, log_ratio))
            else:
                selected.append(
                    int(self._segments[segment_id]).to_bytes(SEGMENT_BYTES, "little")
                )
                text_weights[postings] *= _COVERED_DISCOUNT
        return selected


def _build_dictionary_content(segments: list[bytes]) -> bytes:
    """Concatenate segments with the best ones last, where matches are cheapest to encode.

    Newlines are used as separators because they never occur in normalized text.
    """
    padding = b"\n" * 8
    return padding + b"\n".join(reversed(segments)) + padding


def _train(sample: BinarySample) -> tuple:
    """Train on the sample and return the :class:`ToxicityModel` fields, with the dictionaries as raw bytes."""
    if not (sample.negatives and sample.positives):
        return (
            (_build_dictionary_content([]), _build_dictionary_content([])),
            1,
            np.zeros(4),
            sample.prior_log_odds,
        )
    texts = [normalize_words(text) for text in sample.negatives + sample.positives]
    is_toxic = np.arange(len(texts)) >= len(sample.negatives)
    trainer = _DictionaryTrainer(texts, is_toxic)

    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    fold_dictionaries = [
        trainer.train(folds != fold) for fold in range(CALIBRATION_FOLDS)
    ]
    savings = [
        fold_dictionaries[fold].savings(text) for fold, text in zip(folds, texts)
    ]

    # Augment the data with a copy of each example followed by a non-toxic text, which should not change its label.
    savings += [
        np.concatenate(pair)
        for pair in zip(savings, cycle(reversed(savings[: len(sample.negatives)])))
    ]
    labels = np.tile(is_toxic, 2)
    fits = {
        threshold: _fit_logistic(
            np.array(
                [_extract_features(text_savings, threshold) for text_savings in savings]
            ),
            labels,
        )
        for threshold in range(1, SEGMENT_BYTES)
    }
    min_saving = min(fits, key=lambda threshold: fits[threshold][1])
    dictionaries = trainer.train(folds >= 0)
    return (
        (dictionaries.ordinary, dictionaries.toxic),
        min_saving,
        fits[min_saving][0],
        sample.prior_log_odds,
    )


def _extract_features(savings: np.ndarray, min_saving: int) -> list[float]:
    """Return an intercept and features for peak flagged savings per passage, flagged fraction and total window count."""
    flagged = savings >= min_saving
    max_passage_savings = (
        np.convolve(savings * flagged, np.ones(WINDOWS_PER_PASSAGE)).max()
        / SEGMENT_BYTES
    )
    return [
        1.0,
        np.log1p(max_passage_savings),
        np.sqrt(flagged.mean()),
        np.log(len(flagged)),
    ]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a class-balanced, L2-regularized logistic regression by Newton's method and return its weights and loss."""
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels))
            + _RIDGE_PENALTY * weights
        )
        hessian = features.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    log_odds = features @ weights
    return weights, float(
        sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
    )
