"""Executor-side helpers for word n-gram shingles: hashing, MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tablesync.llm.texts import mix64

_ODD_64 = np.uint64(0x9E3779B97F4A7C15)
_ODD_32 = np.uint32(0x9E3779B1)
_SHINGLES_PER_BATCH = 512
_MATRIX_CELLS = 1 << 21


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return a 64-bit hash for each word n-gram, including duplicates.

    A text with fewer than ``words_per_shingle`` words yields one shingle, or none if it has no words.
    """
    words = text.split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_size = min(words_per_shingle, len(words))
    hashes = word_hashes[: len(words) - shingle_size + 1]
    for offset in range(1, shingle_size):
        hashes = hashes * _ODD_64 + word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


class MinHasher:
    """Computes MinHash signatures with one byte per hash function.

    The probability that two signatures match at a given position approximates the Jaccard similarity of their sets.
    """

    def __init__(self, num_hashes: int):
        self._multipliers = np.random.default_rng(0).integers(
            1 << 32, size=num_hashes, dtype=np.uint32
        ) | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature of a non-empty array of shingle hashes."""
        keys = shingles.astype(np.uint32)[:, None]
        minima = (keys[:_SHINGLES_PER_BATCH] * self._multipliers).min(axis=0)
        for start in range(_SHINGLES_PER_BATCH, len(keys), _SHINGLES_PER_BATCH):
            np.minimum(
                minima,
                (keys[start : start + _SHINGLES_PER_BATCH] * self._multipliers).min(
                    axis=0
                ),
                out=minima,
            )
        return (minima * _ODD_32 >> np.uint32(24)).astype(np.uint8).tobytes()


def count_shared_shingles(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes between the shingle sets in ``sets[left]`` and ``sets[right]``.

    Computed as a blockwise product of incidence matrices, restricted to shingles that occur in more than one set.
    """
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    _, sets_per_shingle = np.unique_counts(shingles[order])
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    set_ids = set_ids[np.repeat(sets_per_shingle > 1, sets_per_shingle)]
    shared_counts = sets_per_shingle[sets_per_shingle > 1]

    intersection_sizes = np.zeros((len(sets[left]), len(sets[right])), np.int32)
    block_size = max(_MATRIX_CELLS // len(sets), 1)
    offset = 0
    for start in range(0, len(shared_counts), block_size):
        columns = np.repeat(
            np.arange(len(counts := shared_counts[start : start + block_size])), counts
        )
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[set_ids[offset : offset + len(columns)], columns] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int32)
        offset += len(columns)
    return intersection_sizes
