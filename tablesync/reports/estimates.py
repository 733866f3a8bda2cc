"""Low-cost estimates for load sizing and alerting. These shuffle fixed-size sketches instead of keys."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tablesync.functions.instants import seconds_between
from tablesync.sources.inputs import read_input
from tablesync.storage.folders import materialize

# A theta sketch with 2**lg_k entries is exact up to that many ids. Above that, its standard error is 2**(-lg_k / 2).
COUNT_SKETCH_LG_K = 14
TURNOVER_SKETCH_LG_K = 16
SKETCH_MERGE_BUCKETS = 64
LAG_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
LAG_ACCURACY = 2_000
HEAVY_HITTER_SHARE = 0.005


def estimate_distinct_ids_by_run(changes: DataFrame) -> DataFrame:
    """Count records per run and estimate per-run and cumulative distinct ids, with a standard error of 0.8%."""
    sketches = _build_id_sketches(changes, "run_date", COUNT_SKETCH_LG_K)
    cumulative_sketch = theta_union_agg("ids", COUNT_SKETCH_LG_K).over(
        Window.orderBy("run_date")
    )
    return sketches.select(
        "run_date",
        "records",
        _estimate_cardinality(col("ids")).alias("run_ids"),
        _estimate_cardinality(cumulative_sketch).alias("ids_so_far"),
    )


def estimate_lag_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate per-run quantiles of the update-to-fetch lag in seconds, with a rank error of at most 0.05%."""
    lag = seconds_between("updated_at", "fetched_at")
    quantiles = percentile_approx(lag, list(LAG_QUANTILES.values()), LAG_ACCURACY)
    return (
        changes.filter("updated_at IS NOT NULL")
        .groupBy("run_date")
        .agg(
            count("*").alias("records"),
            *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
            F.max(lag).alias("max_lag"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column's non-null rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, including every heavy hitter. A second scan
    counts each candidate, and all other values as one group. Returns ``value``, ``records`` and ``total_records``.
    """
    values = df.select(col(column).alias("value")).filter("value IS NOT NULL")
    # Merge sketches in two stages so that no single task receives one from every scan task.
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    bucketed_values = values.withColumn(
        "merger", spark_partition_id() % SKETCH_MERGE_BUCKETS
    )
    partial_sketches = bucketed_values.groupBy("merger").agg(
        expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch")
    )
    # Spark cannot combine zero sketches. Grouping by a constant avoids that case for empty partitions.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch")
    )
    candidates = [
        row.item
        for row in merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))"
        ).collect()
    ]
    candidate = when(col("value").isin(candidates), col("value"))
    counts = values.groupBy(candidate.alias("value")).agg(count("*").alias("records"))
    with_total = counts.withColumn(
        "total_records", F.sum("records").over(Window.partitionBy())
    )
    return with_total.filter(
        isnotnull("value") & (col("records") / col("total_records") >= min_share)
    )


def estimate_turnover(snapshots: DataFrame) -> DataFrame:
    """Estimate how many ids a sync from each snapshot to every later one would keep, delete and insert.

    The standard error is at most 0.4% of the pair's union. The self-join uses one sketch per snapshot, not records.
    """
    following_window = Window.orderBy("snapshot_date").rowsBetween(
        1, Window.unboundedFollowing
    )
    sketches = materialize(
        _build_id_sketches(snapshots, "snapshot_date", TURNOVER_SKETCH_LG_K),
        "listing-sketches",
    )
    with_later_dates = sketches.withColumn(
        "later_dates", collect_list("snapshot_date").over(following_window)
    )
    from_sketches = with_later_dates.selectExpr(
        "snapshot_date AS from_date", "ids AS before", "explode(later_dates) AS to_date"
    )
    pairs = from_sketches.join(
        sketches.selectExpr("snapshot_date AS to_date", "ids AS after"), "to_date"
    )
    return pairs.select(
        "from_date",
        "to_date",
        _estimate_cardinality(theta_intersection("before", "after")).alias("kept"),
        _estimate_cardinality(theta_difference("before", "after")).alias("deleted"),
        _estimate_cardinality(theta_difference("after", "before")).alias("inserted"),
    )


def _build_id_sketches(df: DataFrame, date_col: str, lg_k: int) -> DataFrame:
    """Return the record count (``records``) and a theta sketch of the ids (``ids``) for each date.

    Sketches are merged in two stages so that no single task receives one from every scan task.
    """
    merge_bucket = (spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("merger")
    partial_sketches = (
        df.select(date_col, "id", merge_bucket)
        .groupBy(date_col, "merger")
        .agg(count("*").alias("records"), theta_sketch_agg("id", lg_k).alias("ids"))
    )
    return partial_sketches.groupBy(date_col).agg(
        F.sum("records").alias("records"), theta_union_agg("ids", lg_k).alias("ids")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    return theta_sketch_estimate(sketch)


def approx_distinct_org_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct organizations per run and cumulatively across runs.

    Use this to size a merge without storing or shuffling the keys.
    """
    return estimate_distinct_ids_by_run(read_input(spark, data_dir, "org_changes"))


def approx_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's median and tail lag between a source update and its fetch.

    Lag is measured in whole seconds. A daily run can miss changes whose lag exceeds the lookback window.
    """
    return estimate_lag_quantiles(read_input(spark, data_dir, "org_changes"))


def approx_hot_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organizations that are hot keys in the change feed or the membership snapshots.

    Each accounts for at least 0.5% of the records, which causes data skew during loads.
    """
    reports = [
        find_heavy_hitters(read_input(spark, data_dir, name), column).selectExpr(
            f"'{name}' AS table_name",
            "value AS organization_id",
            "records AS estimated_records",
            "total_records",
        )
        for name, column in (
            ("org_changes", "id"),
            ("membership_snapshots", "organization_id"),
        )
    ]
    return reduce(DataFrame.unionByName, reports)


def approx_snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many memberships a sync would insert and delete for each pair of snapshots.

    This scans the ids once and never joins the full snapshots, making it a cheap check for mass deletes.
    """
    return estimate_turnover(read_input(spark, data_dir, "membership_snapshots"))
