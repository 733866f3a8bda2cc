"""Stateful operators that track keys across micro-batches.

``dropDuplicates`` would shuffle every duplicate of a key to one task and keep an arbitrary row. These operators use
streaming aggregations instead, which combine duplicates before the shuffle and control which row is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def aggregate_key_state(
    stream_df: DataFrame, keys: Sequence[str | Column], **agg_exprs: Column
) -> DataFrame:
    """Return running aggregates for each key in a batch, with ``is_new`` set if no earlier batch contained the key."""
    # In a streaming query, current_timestamp() is the batch timestamp, which stays the same when a batch is replayed.
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(*keys)
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(
        is_new.alias("is_new"), *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it."""
    return (
        aggregate_key_state(stream_df, stream_df.columns)
        .filter("is_new")
        .drop("is_new")
    )


def add_first_record_markers(
    records: DataFrame, keyed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``records`` with a ``first_record_no`` marker row for each new key in ``keyed_df``, a view of ``records``.

    State stores only keys and record numbers. Use :func:`select_first_records` to get the marked records from a batch.
    """
    markers_df = (
        aggregate_key_state(keyed_df, keys, first_record_no=F.min("record_no"))
        .filter("is_new")
        .select("first_record_no")
    )
    return records.unionByName(markers_df, allowMissingColumns=True)


def select_first_records(batch_df: DataFrame) -> DataFrame:
    """Return the first record per key in a batch from :func:`add_first_record_markers`. Record numbers are unique."""
    markers_df = batch_df.filter("first_record_no IS NOT NULL").selectExpr(
        "first_record_no AS record_no"
    )
    return batch_df.drop("first_record_no").join(markers_df, "record_no", "left_semi")
