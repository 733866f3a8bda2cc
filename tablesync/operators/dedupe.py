"""Deduplicate to one complete row per key.

These operators use aggregations instead of window functions to benefit from map-side partial aggregation: even a
heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's greatest row by ``order_by`` (nulls lowest), along with the named aggregates of its group.

    Ties are broken by the greatest values in the remaining columns, so the result never depends on input order.
    """
    return _select_row_per_key(rows, keys, order_by, F.max, aggregates)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`greatest_per_key`, but return the least row for each key."""
    return _select_row_per_key(rows, keys, order_by, F.min, aggregates)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("winner"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return deduplicated.select(
        *[name if name in keys else f"winner.{name}" for name in rows.columns],
        *aggregates,
    )
