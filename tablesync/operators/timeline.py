"""Skew-aware window operations over each key's time-ordered rows.

A window partitioned by key sorts all rows of a key in one task, so it is used only for non-skewed keys. Rows of hot
keys are split by time quantile into segments that are processed in parallel. A small table of each segment's first
and last values then corrects the results at segment boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    unix_micros,
    when,
)

from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.skew import get_shuffle_partitions, split_by_hot_keys
from tablesync.storage.folders import checkpointed

SEGMENT = "segment"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """A time series with at most one row per key and timestamp. ``hot`` is None if there are no hot keys."""

    key: str
    time: str
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        records: DataFrame,
        key: str,
        time_col: str,
        tiebreaker: str,
        parse: Transform = lambda df: df,
    ) -> "Timeline":
        """Build a timeline, dropping null keys and timestamps and deduplicating by the greatest ``tiebreaker``.

        ``parse`` is a row-wise transform that runs once, before the shuffle by key. Put Python UDFs there: Spark
        loses partitioning information when rows pass through Python.
        """
        hot_df, ordinary_df = split_by_hot_keys(
            records.filter(isnotnull(key) & isnotnull(time_col)), key
        )
        next_time = lead(time_col).over(
            Window.partitionBy(key).orderBy(time_col, tiebreaker)
        )
        ordinary_df = parse(ordinary_df).withColumn(
            "is_last", ~next_time.eqNullSafe(col(time_col))
        )
        if hot_df is not None:
            hot_df = _with_segments(
                checkpointed(
                    parse(greatest_per_key(hot_df, [key, time_col], [tiebreaker]))
                ),
                time_col,
            )
        return cls(key, time_col, ordinary_df.filter("is_last").drop("is_last"), hot_df)

    def transform(self, func: Transform) -> "Timeline":
        """Apply a row-wise transform that filters rows or adds rows and columns."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def with_previous(self, name: str, value: Column) -> "Timeline":
        """Add column ``name`` with ``value`` from the key's previous row, or null for its first row."""
        ordinary_df = self.ordinary.withColumn(
            name, lag(value).over(Window.partitionBy(self.key).orderBy(self.time))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)

        segment_keys = [self.key, SEGMENT]
        segment_window = Window.partitionBy(*segment_keys).orderBy(self.time)
        cross_segment_window = Window.partitionBy(self.key).orderBy(SEGMENT)
        last_values_df = self.hot.groupBy(*segment_keys).agg(
            max_by(value, self.time).alias("closing")
        )
        boundaries_df = last_values_df.select(
            *segment_keys, lag("closing").over(cross_segment_window).alias("carried")
        )
        previous_value = when(
            row_number().over(segment_window) == 1, col("carried")
        ).otherwise(lag(value).over(segment_window))
        hot_df = (
            self.hot.join(boundaries_df, segment_keys, "left")
            .withColumn(name, previous_value)
            .drop("carried")
        )
        return replace(self, ordinary=ordinary_df, hot=hot_df)

    def with_periods(self, *group_cols: str) -> "Timeline":
        """Treat each row as the start of a validity period for its key and ``group_cols``.

        Adds a 1-based ``period_no`` and ``valid_to``, which is the next row's timestamp or null for the last row.
        """
        series_keys = [self.key, *group_cols]

        def add_period_columns(df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(self.time)
            period_cols = {
                "period_no": row_number().over(window),
                "valid_to": lead(self.time).over(window),
            }
            return df.withColumns(period_cols)

        ordinary_df = add_period_columns(self.ordinary, *series_keys)
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)

        segment_keys = [*series_keys, SEGMENT]
        cross_segment_window = Window.partitionBy(*series_keys).orderBy(SEGMENT)
        segment_stats_df = self.hot.groupBy(*segment_keys).agg(
            count("*").alias("periods"), F.min(self.time).alias("opening")
        )
        boundaries_df = segment_stats_df.select(
            *segment_keys,
            (F.sum("periods").over(cross_segment_window) - col("periods"))
            .cast("int")
            .alias("periods_before"),
            lead("opening").over(cross_segment_window).alias("next_opening"),
        )
        hot_df = (
            add_period_columns(self.hot, *segment_keys)
            .join(boundaries_df, segment_keys, "left")
            .withColumn("period_no", col("period_no") + col("periods_before"))
            .withColumn("valid_to", coalesce("valid_to", "next_opening"))
            .drop("periods_before", "next_opening")
        )
        return replace(self, ordinary=ordinary_df, hot=hot_df)

    def rows(self) -> DataFrame:
        """Return the union of the rows of ordinary and hot keys."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(SEGMENT))
        )


def _with_segments(df: DataFrame, time_col: str) -> DataFrame:
    """Bucket rows into segments of roughly equal size. Segment numbers are non-decreasing over time."""
    num_buckets = 4 * get_shuffle_partitions(df)
    micros_df = df.withColumn("micros", unix_micros(time_col).cast("double"))
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        relativeError=0.25 / num_buckets,
        inputCol="micros",
        outputCol=SEGMENT,
    )
    return discretizer.fit(micros_df).transform(micros_df).drop("micros")
