"""Text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks that cover its full length. Every chunk passes through a convolution,
max pooling and a hidden layer to produce a logit. The mean of the chunk logits, weighted by byte count, determines
the text's probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tablesync.llm.texts import with_text_predictions
from tablesync.llm.training import (
    BinarySample,
    SampleLimit,
    fit_on_binary_sample,
    sigmoid,
)

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=3_000, text_bytes=12 << 20)

FILTERS, FILTER_WIDTH, HIDDEN_UNITS = 32, 4, 24
CHUNK_STRIDE = 128
# Chunks overlap just enough for every window of FILTER_WIDTH bytes to fall entirely within one chunk.
CHUNK_BYTES = CHUNK_STRIDE + FILTER_WIDTH - 1

_PADDING = 256
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class QualityNetwork:
    """Byte-level CNN. Convolving one-hot bytes reduces to summing lookups in ``filters[tap, byte, filter]``."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    prior_log_odds: float

    def probability(self, text: bytes) -> float:
        """Return the probability of label 1 using all chunks of the text. Empty text scores 0."""
        if not text:
            return 0.0
        chunks, fill_ratios = _split_into_chunks(text)
        weighted_sum = 0.0
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            _, activations = self._head(
                self._convolve(chunks[batch]).max(axis=0), fill_ratios[batch]
            )
            weighted_sum += float(fill_ratios[batch] @ activations @ self.output)
        return float(
            sigmoid(weighted_sum / float(fill_ratios.sum()) + self.prior_log_odds)
        )

    def gradients(
        self, chunks: np.ndarray, fill_ratios: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the filter, hidden and output weights.

        Every text must contribute the same number of chunks.
        """
        feature_maps = self._convolve(chunks)
        inputs, activations = self._head(feature_maps.max(axis=0), fill_ratios)
        log_odds = (activations @ self.output).reshape(len(labels), -1).mean(axis=1)

        grad_logits = np.repeat(
            sigmoid(log_odds) - labels, len(chunks) // len(labels)
        ) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = (grad_hidden @ self.hidden[:FILTERS].T).ravel()
        max_idx = feature_maps.argmax(axis=0)
        bytes_at_max = np.stack(
            [
                np.take_along_axis(chunks, max_idx + tap, 1)
                for tap in range(FILTER_WIDTH)
            ]
        )
        weight_idx = bytes_at_max.astype(np.intp) * FILTERS + np.arange(FILTERS)
        grad_filters = np.stack(
            [
                np.bincount(idx.ravel(), grad_pooled, self.filters[0].size)
                for idx in weight_idx
            ]
        )
        return [
            grad_filters.reshape(self.filters.shape),
            inputs.T @ grad_hidden,
            grad_logits @ activations,
        ]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution's feature maps, indexed by position, chunk and filter."""
        bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
        feature_maps = self.filters[0].take(bytes_by_position[:CHUNK_STRIDE], axis=0)
        for tap in range(1, FILTER_WIDTH):
            feature_maps += self.filters[tap].take(
                bytes_by_position[tap : tap + CHUNK_STRIDE], axis=0
            )
        return feature_maps

    def _head(
        self, pooled: np.ndarray, fill_ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hidden layer inputs and activations. Fill ratios distinguish short chunks from repetitive ones."""
        inputs = np.column_stack([pooled, fill_ratios, np.ones_like(fill_ratios)])
        return inputs, np.maximum(inputs @ self.hidden, 0)


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    *,
    steps: int = 1_000,
    label: str = "quality",
    id_col: str = "doc_id",
    text: str = "text",
) -> QualityNetwork:
    """Train the network on a sample capped at ``sample_limit`` per label (0 and 1). Training is deterministic.

    Rows with a null label or empty text are not trained on. If either class has no texts, the network predicts the
    proportion of label 1 for every non-empty text.
    """
    train = partial(_train, steps=steps)
    return QualityNetwork(
        *fit_on_binary_sample(train, docs, labels, label, sample_limit, id_col, text)
    )


def score_quality(
    docs: DataFrame, network: QualityNetwork, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of good quality, computed from each row's full text alone without a shuffle.

    Null and empty texts score 0. Texts of any length are processed in small batches of chunks. Identical texts get
    the same score, duplicate rows are preserved, and an existing ``score`` column is overwritten.
    """
    return with_text_predictions(
        docs, text, lambda content: (network.probability(content),), score=pa.float64()
    )


def _split_into_chunks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's overlapping chunks, padded at the end, and the non-padding fraction of each stride."""
    starts = np.arange(0, len(text), CHUNK_STRIDE)
    padded = np.full(starts[-1] + CHUNK_BYTES, _PADDING, np.int16)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    fill_ratios = np.minimum((len(text) - starts) / CHUNK_STRIDE, 1).astype(np.float32)
    return sliding_window_view(padded, CHUNK_BYTES)[::CHUNK_STRIDE], fill_ratios


def _train(sample: BinarySample, steps: int) -> tuple:
    """Train with Adam on class-balanced batches and return the :class:`QualityNetwork` fields.

    Chunks are sampled in proportion to their byte counts to estimate each text's mean logit.
    """
    rng = np.random.default_rng(0)
    shapes = [
        (FILTER_WIDTH, _PADDING + 1, FILTERS),
        (FILTERS + 2, HIDDEN_UNITS),
        HIDDEN_UNITS,
    ]
    weights = [
        rng.normal(0, scale, shape).astype(np.float32)
        for shape, scale in zip(shapes, (0.1, 0.2, 0))
    ]
    network = QualityNetwork(*weights, sample.prior_log_odds)
    negatives = list(filter(None, sample.negatives))
    positives = list(filter(None, sample.positives))
    if not (negatives and positives):
        return (*weights, sample.prior_log_odds)

    lengths = np.array([len(text) for text in negatives + positives])
    chunks, fill_ratios = map(
        np.concatenate, zip(*map(_split_into_chunks, negatives + positives))
    )
    chunk_offsets = np.cumulative_sum(-(-lengths // CHUNK_STRIDE), include_initial=True)
    labels = np.arange(_TEXTS_PER_STEP) % 2
    moments = [np.zeros((2, *weight.shape), np.float32) for weight in weights]
    for step in range(1, steps + 1):
        text_idx = rng.integers(
            labels * len(negatives), len(negatives) + labels * len(positives)
        )
        text_idx = text_idx.repeat(_CHUNKS_PER_TEXT)
        chunk_idx = (
            chunk_offsets[text_idx] + rng.integers(lengths[text_idx]) // CHUNK_STRIDE
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(chunks[chunk_idx], fill_ratios[chunk_idx], labels)
        for weight, (first_moment, second_moment), gradient in zip(
            weights, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return (*weights, sample.prior_log_odds)
