"""Diff full snapshots against a table, and consecutive snapshots against each other.

Change detection uses only the timestamp column. A row is unchanged only if both timestamps are non-null and equal,
so a timestamp that moves backwards counts as an update, as do two null timestamps.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from tablesync.functions.instants import date_array, day_position
from tablesync.operators.changes import DELETE, INSERT, OP, UNCHANGED, UPDATE
from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.skew import split_by_hot_keys

STEP = "step"


def diff_snapshot(
    target_df: DataFrame,
    snapshot_df: DataFrame,
    key: str = "id",
    stamp: str | None = "updated_at",
) -> DataFrame:
    """Return one row per key on either side, with its ``op`` and the ``old`` and ``new`` rows as structs.

    Keys must be unique on both sides. If ``stamp`` is None, entire rows are compared using null-safe equality.
    """
    old, new = col("old"), col("new")
    op = (
        when(isnull("is_stored"), INSERT)
        .when(isnull("is_listed"), DELETE)
        .when(old[stamp] == new[stamp] if stamp else old == new, UNCHANGED)
        .otherwise(UPDATE)
    )
    left = target_df.select(key, lit(True).alias("is_stored"), struct("*").alias("old"))
    right = snapshot_df.select(
        key, lit(True).alias("is_listed"), struct("*").alias("new")
    )
    return left.join(right, key, "full").select(key, op.alias(OP), old, new)


def compute_sync_changes(
    target_df: DataFrame,
    snapshot_df: DataFrame,
    key: str = "id",
    stamp: str | None = "updated_at",
) -> DataFrame:
    """Return the changes needed to sync the target table with a snapshot.

    If ``stamp`` is set, only the key and timestamp columns are read from the target.
    """
    if stamp:
        target_df = target_df.select(key, stamp)
    else:
        snapshot_df = snapshot_df.select(*target_df.columns)
    snapshot_cols = [
        name if name == key else f"new.{name}" for name in snapshot_df.columns
    ]
    return diff_snapshot(target_df, snapshot_df, key, stamp).select(*snapshot_cols, OP)


def find_missing_rows(
    target_df: DataFrame, snapshot_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Return target rows whose key is missing from the snapshot. The snapshot may contain duplicate and null keys."""
    return target_df.join(snapshot_df.select(key).distinct(), key, "left_anti")


class SnapshotSeries:
    """Consecutive snapshots, indexed by a 1-based ``step`` and compared using per-key windows.

    All snapshots are compared in a single shuffle by key instead of one join per pair. Each key keeps one row per
    snapshot, so window partitions stay small; hot keys are deduplicated before the shuffle.
    """

    def __init__(
        self,
        days: Sequence[date],
        day_column: str,
        key: str = "id",
        stamp: str = "updated_at",
    ):
        self.days = list(days)
        self.day_column = day_column
        self.key = key
        self.stamp = stamp
        self.by_step = Window.partitionBy(key).orderBy(STEP)
        self._calendar = date_array(days)

    def day(self, step: Column) -> Column:
        """Return the snapshot date for a step, or null if the step is out of range."""
        return get(self._calendar, step - 1)

    def rows(
        self,
        records: DataFrame,
        order_by: Sequence[str],
        start: DataFrame | None = None,
    ) -> DataFrame:
        """Keep the last record by ``order_by`` per snapshot and non-null key. The baseline ``start`` is step 0."""
        key, step = col(self.key), col(STEP)
        snapshots_df = records.filter(
            key.isNotNull() & col(self.day_column).isin(self.days)
        )
        df = snapshots_df.withColumn(
            STEP, day_position(self.day_column, self.days)
        ).drop(self.day_column)
        hot_df, df = split_by_hot_keys(df, self.key)
        if hot_df is not None:
            df = df.unionByName(greatest_per_key(hot_df, [self.key, STEP], order_by))
        if start is not None:
            df = df.unionByName(
                start.withColumn(STEP, lit(0)), allowMissingColumns=True
            )
        next_step = lead(step).over(Window.partitionBy(key).orderBy(step, *order_by))
        return (
            df.withColumn("is_last", ~next_step.eqNullSafe(step))
            .filter("is_last")
            .drop("is_last", *order_by)
        )

    def was_listed(self) -> Column:
        """Return whether the key also exists in the previous step. Applies to the output of :meth:`rows`."""
        return lag(STEP).over(self.by_step).eqNullSafe(col(STEP) - 1)

    def stays_listed(self) -> Column:
        """Return whether the key also exists in the next step. Applies to the output of :meth:`rows`."""
        return lead(STEP).over(self.by_step).eqNullSafe(col(STEP) + 1)

    def changes(self, df: DataFrame) -> DataFrame:
        """Derive dated change events per key from the output of :meth:`rows`. Deletes carry the last known row."""
        columns = [name for name in df.columns if name != STEP]
        same_timestamp = lag(self.stamp).over(self.by_step) == col(self.stamp)
        classified_df = df.withColumns(
            {
                "arrival": when(~self.was_listed(), INSERT)
                .when(same_timestamp, UNCHANGED)
                .otherwise(UPDATE),
                "vanishes": ~self.stays_listed(),
            }
        )
        # A row missing from the next snapshot also emits a delete event at the next step.
        ops = when(col("vanishes"), array("arrival", lit(DELETE))).otherwise(
            array("arrival")
        )
        events_df = classified_df.select(
            *columns, STEP, posexplode(ops).alias("steps_later", OP)
        )
        event_date = self.day(col(STEP) + col("steps_later"))
        return events_df.filter(event_date.isNotNull()).select(
            event_date.alias(self.day_column), OP, *columns
        )
