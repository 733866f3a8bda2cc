"""Embedding validation and executor-side matrix helpers for cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall

_PAIRS_PER_BATCH = 4_096


def is_valid_vector(vector: str) -> Column:
    """Return false for vectors that are null, empty or all zeros, or that contain a null, infinite or NaN component."""
    is_finite = forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix.

    Each row is scaled losslessly by a power of two so that its norm cannot overflow or underflow.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarities(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the cosine similarity of each indexed pair of rows.

    Identical inputs give bitwise-identical results, regardless of the task or batch they are in.
    """
    similarities = np.empty(len(left_indices))
    for start in range(0, len(similarities), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        a = left[left_indices[batch]]
        b = right[right_indices[batch]]
        similarities[batch] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    return similarities
