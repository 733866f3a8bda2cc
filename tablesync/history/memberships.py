"""Membership history derived from consecutive full snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    collect_set,
    explode,
    isnull,
    lag,
    lead,
    sort_array,
    transform,
    when,
)

from tablesync.functions.instants import date_array, ceil_to_date
from tablesync.operators.changes import UNCHANGED, has_op
from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.skew import lookup_join
from tablesync.operators.snapshots import STEP, SnapshotSeries
from tablesync.sources.inputs import get_distinct_dates, read_input
from tablesync.storage.warehouse import Warehouse

_USER_ORGANIZATION_COLUMNS = (
    "snapshot_date",
    "record_no",
    "id",
    "user_id",
    "organization_id",
)


def build_change_feed(snapshots_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots, starting from an empty table."""
    series = _build_snapshot_series(snapshots_df)
    return series.changes(series.rows(snapshots_df, ["record_no"])).filter(
        ~has_op(UNCHANGED)
    )


def build_membership_intervals(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per membership and interval of consecutive snapshots containing it, with its last values."""
    series = _build_snapshot_series(snapshots_df)
    step = col(STEP)
    memberships_df = series.rows(
        snapshots_df.select(*_USER_ORGANIZATION_COLUMNS), ["record_no"]
    )
    flagged_df = memberships_df.withColumns(
        {"opens": ~series.was_listed(), "closes": ~series.stays_listed()}
    )
    first_step = when(col("opens"), step).otherwise(lag(step).over(series.by_step))
    boundaries_df = flagged_df.filter("opens OR closes").withColumn(
        "first_step", first_step
    )
    return boundaries_df.filter("closes").select(
        "id",
        series.day(col("first_step")).alias("first_seen"),
        series.day(step).alias("last_seen"),
        series.day(step + 1).alias("removed_on"),
        (step - col("first_step") + 1).alias("snapshots"),
        "user_id",
        "organization_id",
    )


def compute_churn(snapshots_df: DataFrame) -> DataFrame:
    """Count distinct previous, current, joined and departed users per organization for each snapshot after the first.

    Rows are first grouped by organization and user, which spreads large organizations across tasks to avoid skew.
    Each pair is aggregated to the set of snapshots that contain it.
    """
    series = _build_snapshot_series(snapshots_df)
    memberships_df = series.rows(
        snapshots_df.select(*_USER_ORGANIZATION_COLUMNS), ["record_no"]
    ).dropna(subset=["organization_id", "user_id"])
    org_users_df = memberships_df.groupBy("organization_id", "user_id").agg(
        sort_array(collect_set(STEP)).alias("steps")
    )
    presence_counts_df = org_users_df.groupBy("organization_id", "steps").count()

    step = col(STEP)
    affected_steps = array_union(
        "steps", transform("steps", lambda step_no: step_no + 1)
    )
    is_member = array_contains("steps", step)
    was_member = array_contains("steps", step - 1)
    metrics = {
        "users_before": was_member,
        "users_now": is_member,
        "joined": is_member & ~was_member,
        "departed": was_member & ~is_member,
    }
    return (
        presence_counts_df.withColumn(STEP, explode(affected_steps))
        .filter(step.between(2, len(series.days)))
        .groupBy(series.day(step).alias("snapshot_date"), "organization_id")
        .agg(
            *[
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            ]
        )
    )


def with_organization_as_of(
    snapshots_df: DataFrame, org_changes_df: DataFrame
) -> DataFrame:
    """Join each snapshot record to the organization version in effect at the start of its snapshot date.

    The change feed is first reduced to one version per organization and snapshot date. This turns the as-of join into
    an equi-join and avoids a many-to-many join between an organization's members and its versions.
    """
    valid_df = org_changes_df.select(
        "id", "record_no", "updated_at", "name", "group_id"
    ).dropna(subset=["id", "updated_at"])
    versions_df = valid_df.withColumn("from_day", ceil_to_date("updated_at"))
    daily_latest_df = greatest_per_key(
        versions_df, ["id", "from_day"], ["updated_at", "record_no"]
    )
    intervals_df = daily_latest_df.withColumn(
        "until_day", lead("from_day").over(Window.partitionBy("id").orderBy("from_day"))
    )
    effective_dates = F.filter(
        date_array(get_distinct_dates(snapshots_df, "snapshot_date")),
        lambda day: (day >= col("from_day"))
        & (isnull("until_day") | (day < col("until_day"))),
    )
    org_columns = [
        col(name).alias(f"org_{name}")
        for name in ("record_no", "updated_at", "name", "group_id")
    ]
    join_keys = [
        col("id").alias("organization_id"),
        explode(effective_dates).alias("snapshot_date"),
    ]
    lookup_df = intervals_df.select(*join_keys, *org_columns)

    memberships_df = snapshots_df.select(
        "record_no", "snapshot_date", "id", "organization_id"
    )
    joined_df = lookup_join(
        memberships_df, lookup_df, ["organization_id", "snapshot_date"], "left"
    )
    return joined_df.select(*memberships_df.columns, *lookup_df.columns[2:])


def _build_snapshot_series(snapshots_df: DataFrame) -> SnapshotSeries:
    return SnapshotSeries(
        get_distinct_dates(snapshots_df, "snapshot_date"), "snapshot_date"
    )


def membership_change_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive inserts, updates and deletes from consecutive snapshots and save them as ``membership_changes``."""
    changes_df = build_change_feed(read_input(spark, data_dir, "membership_snapshots"))
    return Warehouse(spark, warehouse_dir).save("membership_changes", changes_df)


def membership_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each membership was present in the snapshots.

    ``removed_on`` is the date of the first snapshot that no longer contains it. A membership that reappears after
    missing even one snapshot starts a new interval.
    """
    return build_membership_intervals(
        read_input(spark, data_dir, "membership_snapshots")
    )


def membership_churn_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who joined and left each organization between consecutive snapshots.

    This reveals mass removals that an overall delete count would hide. A user with several memberships counts once.
    """
    return compute_churn(read_input(spark, data_dir, "membership_snapshots"))


def memberships_with_org_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each membership record to its organization as of the snapshot date.

    Uses the change record with the latest ``updated_at`` at or before 00:00 UTC on the snapshot date. If there is
    none, the four ``org_`` columns are null.
    """
    snapshots_df = read_input(spark, data_dir, "membership_snapshots")
    return with_organization_as_of(
        snapshots_df, read_input(spark, data_dir, "org_changes")
    )
