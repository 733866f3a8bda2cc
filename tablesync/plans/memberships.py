"""Load the memberships table from full snapshots.

Rows missing from a snapshot are deleted, so a snapshot with no valid id is rejected: it would empty the table.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    when,
)

from tablesync.operators import snapshots
from tablesync.operators.changes import (
    DELETE,
    INSERT,
    OP,
    UNCHANGED,
    UPDATE,
    has_op,
    with_op,
)
from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.skew import lookup_join
from tablesync.plans.organizations import get_current_names
from tablesync.schemas import BIGINT, BOOLEAN, DATE, INT, MEMBERSHIPS, schema_of
from tablesync.sources.inputs import get_latest_date, read_input, create_small_df
from tablesync.storage.folders import materialize
from tablesync.storage.table import (
    MAX_DAYS_PER_WRITE,
    PendingIncrement,
    Table,
    TableVersion,
)
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CONTENT_COLUMNS = [
    name for name in MEMBERSHIPS.names if name not in ("id", "updated_at")
]
_COUNTED_OPS = {
    "inserted": INSERT,
    "updated": UPDATE,
    "deleted": DELETE,
    "unchanged": UNCHANGED,
}


@dataclass(frozen=True)
class ReplayedSnapshot:
    """The change counts of a replayed snapshot and the table version that was current after it."""

    snapshot_date: date
    counts: dict[str, int]
    published: bool
    version: TableVersion


def get_latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the records with the latest ``snapshot_date``."""
    return snapshots_df.filter(
        col("snapshot_date") == get_latest_date(snapshots_df, "snapshot_date")
    ).drop("snapshot_date")


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest membership snapshot from a data directory. See :func:`get_latest_snapshot`."""
    return get_latest_snapshot(read_input(spark, data_dir, "membership_snapshots"))


def get_last_records(records: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the record with the highest ``record_no`` and dropping null ids."""
    return greatest_per_key(records.filter("id IS NOT NULL"), ["id"], ["record_no"])


def load_snapshot(
    table: Table, snapshot: DataFrame, *, by_content: bool = False
) -> dict[str, int] | None:
    """Sync the table to a snapshot in one version. Return the count per operation, or None if the snapshot is rejected.

    A row is updated if its ``updated_at`` differs or is null, or, with ``by_content``, if any of its columns differs.
    """
    if _is_rejected(table, snapshot):
        return None
    timestamp_col = None if by_content else "updated_at"
    return table.apply(
        snapshots.compute_sync_changes(
            table.read(), get_last_records(snapshot), stamp=timestamp_col
        )
    ).counts


def delete_missing_rows(table: Table, snapshot: DataFrame) -> DataFrame:
    """Delete the rows whose id is missing from the snapshot, and return them."""
    if _is_rejected(table, snapshot):
        return table.read().limit(0)
    return table.read_draft(
        table.apply(
            with_op(snapshots.find_missing_rows(table.read(), snapshot), DELETE)
        )
    )


def stage_delta(staging: Table, stored: DataFrame, snapshot: DataFrame) -> int:
    """Overwrite the staging table with the snapshot's new and changed rows, and return the row count."""
    return staging.replace(
        snapshots.compute_sync_changes(stored, get_last_records(snapshot)).filter(
            has_op(INSERT, UPDATE)
        )
    )


def merge_staged(table: Table, staging: Table) -> int:
    """Upsert the last staged row for each id, then clear the staging table.

    The target rows are not read. The merge is idempotent, so a failure between the two steps is safe to retry.
    """
    merged_count = table.apply(
        with_op(get_last_records(staging.read()), UPDATE)
    ).counts[UPDATE]
    staging.clear()
    return merged_count


def refresh_names(table: Table, organizations: DataFrame) -> DataFrame:
    """Refresh the denormalized organization names in memberships, and return the corrections."""
    names = get_current_names(organizations).selectExpr(
        "id AS organization_id", "name AS new_name"
    )
    joined = lookup_join(
        table.read(), names.filter("new_name IS NOT NULL"), ["organization_id"]
    )
    stale = joined.withColumnRenamed("organization_name", "old_name").filter(
        "NOT old_name <=> new_name"
    )
    corrections = materialize(stale, "corrected-names")
    table.apply(
        with_op(corrections.withColumnRenamed("new_name", "organization_name"), UPDATE)
    )
    return corrections.select("id", "organization_id", "old_name", "new_name")


def plan_sync_operations(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the operation a sync would apply to each id in the table or the snapshot."""
    columns = ["id", "organization_id", "updated_at"]
    diff = snapshots.diff_snapshot(
        stored.select(*columns),
        get_last_records(snapshot.select(*columns, "record_no")),
    )
    organization_id = when(has_op(DELETE), col("old.organization_id")).otherwise(
        col("new.organization_id")
    )
    return diff.select(
        "id",
        OP,
        organization_id.alias("organization_id"),
        col("old.updated_at").alias("old_updated_at"),
        col("new.updated_at").alias("new_updated_at"),
    )


def diff_content(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the changed columns per row. ``silent`` flags changes the sync misses because ``updated_at`` is equal."""
    joined = stored.alias("old").join(get_last_records(snapshot).alias("new"), "id")
    diff_exprs = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in CONTENT_COLUMNS
    ]
    return joined.filter(coalesce(*diff_exprs).isNotNull()).select(
        "id",
        array_compact(array(*diff_exprs)).alias("changed_columns"),
        expr("coalesce(old.updated_at = new.updated_at, false)").alias("silent"),
    )


def replay_snapshots(table: Table, snapshots_df: DataFrame) -> list[ReplayedSnapshot]:
    """Replay the snapshots after the last committed one, publishing a version for each that changes the table.

    After a sync the table has that snapshot's ids and timestamps, so each snapshot is diffed against the previous one.
    This lets many versions be computed in one shuffle and written in one job; they are then committed in order.
    """
    if last_committed_date := table.current.progress.get("snapshot_date"):
        snapshots_df = snapshots_df.filter(
            col("snapshot_date") > date.fromisoformat(last_committed_date)
        )
    valid_id_counts = dict(
        snapshots_df.groupBy("snapshot_date").agg(count("id")).collect()
    )
    metrics = {name: has_op(op) for name, op in _COUNTED_OPS.items()}
    replayed = []
    for days in batched(sorted(valid_id_counts), MAX_DAYS_PER_WRITE):
        table.compact_if_due()
        increments = {}
        if valid_days := [day for day in days if valid_id_counts[day]]:
            series = snapshots.SnapshotSeries(valid_days, "snapshot_date")
            rows = series.rows(
                snapshots_df,
                ["record_no"],
                start=table.read().select("id", "updated_at"),
            )
            increments = table.draft_days(
                series.changes(rows), "snapshot_date", valid_days, metrics
            )
        for day in days:
            increment = increments.get(
                day, PendingIncrement(None, dict.fromkeys(metrics, 0))
            )
            if not valid_id_counts[day]:
                log.warning("listing of %s refused: it has no usable id", day)
            if increment.part:
                table.commit(increment, {"snapshot_date": day.isoformat()})
            replayed.append(
                ReplayedSnapshot(
                    day, increment.counts, increment.part is not None, table.current
                )
            )
    return replayed


def describe_versions(table: Table, replayed: list[ReplayedSnapshot]) -> DataFrame:
    """Return each snapshot's change counts, with its version's total and ``is_default`` row counts from storage."""
    reports = [
        {
            "snapshot_date": run.snapshot_date,
            **run.counts,
            "published": run.published,
            "version": run.version.number,
        }
        for run in replayed
    ]
    schema = schema_of(
        snapshot_date=DATE,
        **dict.fromkeys(_COUNTED_OPS, BIGINT),
        published=BOOLEAN,
        version=INT,
    )
    versions = {
        version.number: version
        for version in (table.current, *(run.version for run in replayed))
    }
    version_dfs = [
        table.read(versions[number]).selectExpr("is_default", f"{number} AS version")
        for number in versions
    ]
    count_exprs = count("*").alias("row_count"), count_if("is_default").alias(
        "default_rows"
    )
    row_counts = (
        reduce(DataFrame.union, version_dfs).groupBy("version").agg(*count_exprs)
    )
    return (
        create_small_df(table.spark, reports, schema)
        .join(row_counts, "version", "left")
        .drop("version")
        .fillna(0)
    )


def _is_rejected(table: Table, snapshot: DataFrame) -> bool:
    if rejected := snapshot.filter("id IS NOT NULL").isEmpty():
        log.warning(
            "listing refused: it has no usable id, so %s stays as it is", table.path
        )
    return rejected


def load_memberships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sync the stored memberships to the latest snapshot, and return the table.

    A row whose ``updated_at`` matches the snapshot is left unchanged, even if other columns differ.
    """
    table = Warehouse(spark, warehouse_dir, data_dir).table("org_memberships")
    load_snapshot(table, read_latest_snapshot(spark, data_dir))
    return table.read()


def load_memberships_by_content(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sync the stored memberships to the latest snapshot, writing only rows that differ, and return the table.

    This picks up changes that did not update ``updated_at``, and does not rewrite rows just because it is null.
    """
    table = Warehouse(spark, warehouse_dir, data_dir).table("org_memberships")
    load_snapshot(table, read_latest_snapshot(spark, data_dir), by_content=True)
    return table.read()


def delete_vanished_memberships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the stored memberships that are missing from the latest snapshot, and return the deleted rows."""
    table = Warehouse(spark, warehouse_dir, data_dir).table("org_memberships")
    return delete_missing_rows(table, read_latest_snapshot(spark, data_dir))


def membership_delta(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the latest snapshot's new and changed memberships, and return them."""
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    staging = warehouse.table("membership_staging")
    stage_delta(
        staging,
        warehouse.read("org_memberships"),
        read_latest_snapshot(spark, data_dir),
    )
    return staging.read().drop("record_no")


def merge_staged_memberships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the rows that interrupted merges left in the staging table, and return the memberships."""
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    table = warehouse.table("org_memberships")
    merge_staged(table, warehouse.table("membership_staging"))
    return table.read()


def refresh_membership_org_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh organization names that a rename left stale in stored memberships, and return the corrections."""
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    return refresh_names(
        warehouse.table("org_memberships"), warehouse.read("organizations")
    )


def diff_memberships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run a sync: report whether each membership would be inserted, updated, deleted or left unchanged."""
    stored = Warehouse(spark, warehouse_dir, data_dir).read("org_memberships")
    return plan_sync_operations(stored, read_latest_snapshot(spark, data_dir))


def diff_memberships_by_content(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find memberships whose content differs from the stored row, even if ``updated_at`` is unchanged."""
    stored = Warehouse(spark, warehouse_dir, data_dir).read("org_memberships")
    return diff_content(stored, read_latest_snapshot(spark, data_dir))


def publish_membership_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the retained snapshots as versions of the memberships table, and summarize each version from storage."""
    table = Warehouse(spark, warehouse_dir, data_dir).table("org_memberships")
    return describe_versions(
        table,
        replay_snapshots(table, read_input(spark, data_dir, "membership_snapshots")),
    )
