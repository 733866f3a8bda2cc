"""Skew handling: a key holding a third of the rows gives the same results and is spread across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tablesync.operators.changes import MAX_BROADCAST_KEYS, apply_changes, with_op
from tablesync.operators.skew import (
    find_hot_keys,
    lookup_join,
    repeat_rows,
    split_by_hot_keys,
    anti_join_keys,
)
from tablesync.operators.timeline import Timeline
from tests.support import settings, values

ROW_COUNT = 90_000
HOT_KEY = -1


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame where a third of the rows share one key, with auto-broadcast and AQE disabled."""
    key = when(col("id") % 3 == 0, HOT_KEY).when(
        col("id") % 100 != 1, col("id") % 5_000
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield spark.range(ROW_COUNT, numPartitions=8).select(
            col("id").alias("row_no"), key.alias("key")
        )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_the_skewed_key(lopsided):
    assert values(find_hot_keys(lopsided, "key"), "key") == [(HOT_KEY,)]


def test_split_by_hot_keys_handles_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("tablesync.operators.skew.HOT_KEY_ROWS", 20)
    hot_df, regular_df = split_by_hot_keys(
        spark.range(31_000).selectExpr("if(id < 30000, id % 1500, id) AS key"), "key"
    )
    assert (hot_df.count(), regular_df.count()) == (30_000, 1_000)


def test_anti_join_is_exact_with_saturated_key_filter(spark, as_if_large):
    df = spark.range(-200, 200).selectExpr("nullif(id, 0) AS key")
    delete_keys_df = spark.range(1, 60).selectExpr("int(id) AS key")
    assert values(anti_join_keys(df, delete_keys_df, "key")) == values(
        df.join(delete_keys_df, "key", "left_anti")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, lopsided, how):
    lookup_df = spark.range(HOT_KEY, 4_000).selectExpr("id AS key", "id * 2 AS found")
    salted_df = lookup_join(lopsided, lookup_df, ["key"], how)
    plain_df = lopsided.join(lookup_df, "key", how)
    assert values(salted_df) == values(plain_df)
    assert (
        largest_partition_share(salted_df)
        < 0.25
        < 1 / 3
        < largest_partition_share(plain_df)
    )


def test_apply_changes_balances_hot_key_above_broadcast_limit(spark, lopsided):
    deletes_df = with_op(spark.range(100).toDF("key"), "delete")
    remaining_df = apply_changes(
        lopsided.select("key"), deletes_df, "key", removals=MAX_BROADCAST_KEYS + 1
    )
    assert values(remaining_df) == values(
        lopsided.select("key").join(deletes_df, "key", "left_anti")
    )
    assert largest_partition_share(remaining_df) < 0.25


def test_repeat_rows_spreads_large_repeat_count_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(3), when(col("id") == 2, 1_000_001).otherwise(col("id"))
    )
    assert values(repeated_df.groupBy("id").count()) == [(1, 1), (2, 1_000_001)]
    assert largest_partition_share(repeated_df) < 0.25


def test_timeline_matches_window_by_key_and_balances_partitions(lopsided):
    records_df = lopsided.withColumn(
        "time", timestamp_seconds(floor(col("row_no") / 4))
    )
    timeline = Timeline.of(records_df, "key", "time", "row_no")
    actual_df = timeline.with_previous("before", col("row_no")).with_periods().rows()

    window = Window.partitionBy("key").orderBy("time")
    versions_df = (
        records_df.dropna().groupBy("key", "time").agg(F.max("row_no").alias("row_no"))
    )
    expected_df = versions_df.withColumns(
        {
            "before": lag("row_no").over(window),
            "period_no": row_number().over(window),
            "valid_to": lead("time").over(window),
        }
    )
    assert values(actual_df, *expected_df.columns) == values(expected_df)
    assert (
        largest_partition_share(
            timeline.with_previous("before", col("row_no")).hot.filter(
                "before IS NOT NULL"
            )
        )
        < 1 / 3
    )


def test_hot_key_with_only_duplicates_has_one_period(lopsided):
    duplicates_df = lopsided.filter(col("key") == HOT_KEY).withColumn(
        "time", timestamp_seconds(lit(0))
    )
    periods_df = (
        Timeline.of(duplicates_df, "key", "time", "row_no").with_periods().rows()
    )
    assert values(periods_df, "row_no", "period_no", "valid_to") == [
        (ROW_COUNT - 3, 1, None)
    ]
