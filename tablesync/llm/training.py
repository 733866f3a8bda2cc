"""Deterministic, size-limited sampling of labeled texts for classifier training."""

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tablesync.llm.literals import table_literal
from tablesync.llm.texts import release_memory, utf8_bytes

# Together with the per-label limit, this caps the total sample size.
MAX_LABELS = 1_000


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of rows and bytes of text to sample per label."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class BinarySample:
    """Sampled texts for labels 0 and 1, with the prior log-odds of label 1 in the full labeled dataset."""

    negatives: list[bytes]
    positives: list[bytes]
    prior_log_odds: float


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the stringified ID, modulo ``num_folds``, equals ``fold``. False for null IDs."""
    return (crc32(col(id_col).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_per_label(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limit: SampleLimit,
    id_col: str,
    text: str,
) -> DataFrame:
    """Draw a stratified sample of distinct, untruncated texts, taking the lowest ID hashes for each label.

    Returns ``(label, text, population, lot)``, where ``population`` is the label's total ID count and ``lot`` is the ID
    hash scaled to [0, 1). Rows with a null ID or label are excluded, as is any text that exceeds the byte limit on its
    own. IDs are sampled without reading any text, and only the sampled texts are shuffled.
    """
    ids = (
        labels.select(col(id_col).alias("id"), col(label).alias("label"))
        .dropna()
        .distinct()
    )
    label_counts = dict(
        ids.groupBy(col("label").cast("string")).count().take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"{label} has more than {MAX_LABELS} values, which is too many for a label"
        )
    label_count = table_literal(label_counts, "map<string,bigint>")[
        col("label").cast("string")
    ]
    label_window = Window.partitionBy("label").orderBy("lot")

    # Pre-filter to about twice the required rows so the window never has to sort all rows of a large label.
    sampled_ids = (
        ids.withColumn("lot", shiftrightunsigned(xxhash64("id"), 11) / float(1 << 53))
        .withColumn("population", label_count)
        .filter(col("lot") * col("population") < 2 * limit.rows)
        .withColumn("place", row_number().over(label_window))
        .filter(col("place") <= limit.rows)
    )
    return (
        docs.select(col(id_col).alias("id"), utf8_bytes(text).alias("text"))
        .join(broadcast(sampled_ids), "id")
        .filter(length("text") <= limit.text_bytes)
        .groupBy("label", "population", "text")
        .agg(F.min("lot").alias("lot"))
        .withColumn("bytes_so_far", F.sum(length("text")).over(label_window))
        .filter(col("bytes_so_far") <= limit.text_bytes)
        .select("label", "text", "population", "lot")
    )


def fit_on_binary_sample(
    train_fn: Callable[[BinarySample], tuple],
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limit: SampleLimit,
    id_col: str,
    text: str,
) -> tuple:
    """Sample labels 0 and 1 with :func:`sample_per_label` and run ``train_fn`` on an executor. Other labels are ignored.

    Only the returned parameters are collected to the driver. They must be plain values and arrays.
    """

    def fit(sample: pa.Table) -> pa.Table:
        texts_by_label, label_counts = ([], []), [0, 0]
        for row in sample.sort_by("lot").to_pylist():
            texts_by_label[row["label"]].append(row["text"])
            label_counts[row["label"]] = row["population"]
        parameters = train_fn(
            BinarySample(
                *texts_by_label,
                math.log((label_counts[1] + 0.5) / (label_counts[0] + 0.5)),
            )
        )
        release_memory()
        return pa.table({"parameters": [pickle.dumps(parameters)]})

    binary_labels = labels.withColumn(label, col(label).cast("int")).filter(
        col(label).isin(0, 1)
    )
    sample = sample_per_label(docs, binary_labels, label, limit, id_col, text)
    result_rows = sample.groupBy().applyInArrow(fit, "parameters binary").collect()
    return (
        pickle.loads(result_rows[0].parameters)
        if result_rows
        else train_fn(BinarySample([], [], 0.0))
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))
