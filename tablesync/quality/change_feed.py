"""Change feed audits: lookback overlap, coverage gaps and the expected effects of a merge.

Each audit first reduces the feed to at most one row per run and key, so window partition sizes are bounded by the
number of runs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    row_number,
    try_divide,
    when,
)

from tablesync.functions.instants import lookback_start, seconds_between
from tablesync.operators.dedupe import greatest_per_key
from tablesync.quality.completeness import check_run_completeness
from tablesync.sources.feeds import CHANGE_FEED, add_pagination_metadata
from tablesync.sources.inputs import read_input
from tablesync.storage.warehouse import Warehouse


def compute_merge_metrics(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Count each run's rejected, duplicate, inserted and updated records, and the table's rows after the merge.

    The target table is treated as a run with a null date, which sorts first.
    """
    all_ids = changes.select("run_date", "id").unionByName(
        target.select("id"), allowMissingColumns=True
    )
    has_id = isnotnull("id")
    record_count = col("count")
    runs = (
        all_ids.groupBy("run_date", "id")
        .count()
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("id").orderBy("run_date")) == 1,
        )
        .groupBy("run_date")
        .agg(
            F.sum(record_count).alias("records"),
            F.sum(when(has_id, 0).otherwise(record_count)).alias("null_ids"),
            F.sum(when(has_id, record_count - 1).otherwise(0)).alias("repeats"),
            count_if(has_id & col("is_first")).alias("inserted"),
            count_if(has_id & ~col("is_first")).alias("updated"),
        )
    )
    row_delta = when(isnull("run_date"), col("records")).otherwise(col("inserted"))
    return runs.withColumn(
        "table_rows", F.sum(row_delta).over(Window.orderBy("run_date"))
    ).filter("run_date IS NOT NULL")


def compute_run_overlap(changes: DataFrame) -> DataFrame:
    """Count each run's ``(id, updated_at)`` versions: total, previously seen, and new but older than the lookback."""
    is_new = col("run_date") == col("first_run")
    versions = (
        changes.dropna(subset=["id", "updated_at"])
        .groupBy("id", "updated_at")
        .agg(
            collect_set("run_date").alias("runs"), F.min("run_date").alias("first_run")
        )
        .withColumn("run_date", explode("runs"))
        .groupBy("run_date")
        .agg(
            count("*").alias("versions"),
            count_if(~is_new).alias("seen_before"),
            count_if(is_new & (col("updated_at") < lookback_start("run_date"))).alias(
                "late"
            ),
        )
    )
    runs = (
        changes.groupBy("run_date")
        .agg(count("*").alias("records"))
        .join(versions, "run_date", "left")
        .fillna(0)
    )
    return runs.withColumn("overlap_share", try_divide("seen_before", "versions"))


def find_coverage_gaps(changes: DataFrame, pages: DataFrame) -> DataFrame:
    """Find uncovered time ranges between successful runs. A run's landed pages count only if they are complete."""

    def get_coverage_end(df: DataFrame) -> DataFrame:
        return df.groupBy("run_date").agg(F.max("fetched_at").alias("covered_to"))

    complete_runs = check_run_completeness(
        add_pagination_metadata(pages, CHANGE_FEED)
    ).filter("complete")
    runs = get_coverage_end(changes).unionByName(
        get_coverage_end(pages).join(complete_runs, "run_date", "left_semi")
    )
    intervals = runs.withColumn("covered_from", lookback_start("run_date")).filter(
        "covered_from <= covered_to"
    )
    preceding_window = Window.orderBy("covered_from", "covered_to").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gaps = intervals.select(
        F.max("covered_to").over(preceding_window).alias("gap_start"),
        col("covered_from").alias("gap_end"),
    )
    return gaps.filter("gap_start < gap_end").withColumn(
        "gap_seconds", seconds_between("gap_start", "gap_end")
    )


def stale_overwrites(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Return records a run would merge even though the target or an earlier run has a newer timestamp for the id."""
    versions = changes.select("run_date", "id", "record_no", "updated_at").unionByName(
        target.select("id", "updated_at"), allowMissingColumns=True
    )
    latest_per_run = greatest_per_key(
        versions.filter("id IS NOT NULL"),
        ["run_date", "id"],
        ["updated_at", "record_no"],
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_max = latest_per_run.withColumn(
        "known_updated_at", F.max("updated_at").over(preceding_window)
    )
    return with_prior_max.filter(
        "known_updated_at IS NOT NULL AND (updated_at IS NULL OR updated_at < known_updated_at)"
    )


def org_merge_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report merge metrics per run, as if the runs were merged into the organizations table in date order."""
    target = Warehouse(spark, warehouse_dir, data_dir).read("organizations")
    return compute_merge_metrics(read_input(spark, data_dir, "org_changes"), target)


def feed_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many record versions the one-day lookback refetches and how many arrive too late for it."""
    return compute_run_overlap(read_input(spark, data_dir, "org_changes"))


def lookback_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges that need a backfill because runs were missed or failed.

    A run covers the time from 00:00 UTC on the previous day to its last fetch.
    """
    return find_coverage_gaps(
        read_input(spark, data_dir, "org_changes"),
        read_input(spark, data_dir, "org_pages"),
    )


def find_stale_overwrites(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find where an unconditional merge would overwrite an organization with an older version."""
    target = Warehouse(spark, warehouse_dir, data_dir).read("organizations")
    return stale_overwrites(read_input(spark, data_dir, "org_changes"), target)
