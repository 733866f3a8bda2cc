"""Compare approximate aggregates with exact results, on dirty data and at cardinalities above sketch capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tablesync.reports import estimates
from tests.support import day, collect_dicts, read_rows, settings, values


@pytest.fixture(params=["rough_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_day(rows, day_column, value_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[row[day_column]].append(value_fn(row))
    return dict(sorted(groups.items()))


def test_approx_distinct_ids_within_tolerance(spark, data_dir):
    runs = group_by_day(
        read_rows(data_dir, "org_changes"), "run_date", lambda row: row["id"]
    )
    estimated = values(estimates.approx_distinct_org_keys(spark, data_dir))
    assert [(run_date, record_count) for run_date, record_count, _, _ in estimated] == [
        (run, len(runs[run])) for run in runs
    ]
    seen_ids = set()
    for run_date, _, run_estimate, cumulative_estimate in estimated:
        ids = set(runs[run_date]) - {None}
        seen_ids |= ids
        assert (run_estimate, cumulative_estimate) == pytest.approx(
            (len(ids), len(seen_ids)), rel=0.05
        )


def test_lag_quantiles_within_rank_tolerance(spark, data_dir):
    timestamped_rows = [
        row for row in read_rows(data_dir, "org_changes") if row["updated_at"]
    ]
    runs = group_by_day(
        timestamped_rows,
        "run_date",
        lambda row: math.floor((row["fetched_at"] - row["updated_at"]).total_seconds()),
    )
    estimated = collect_dicts(estimates.approx_sync_lag(spark, data_dir))
    assert sorted(row["run_date"] for row in estimated) == list(runs)
    for row in estimated:
        lags = sorted(runs[row["run_date"]])
        assert (row["records"], row["max_lag"]) == (len(lags), lags[-1])
        rank_tolerance = 0.005 * len(lags) + 1
        for name, quantile in estimates.LAG_QUANTILES.items():
            min_rank = bisect_left(lags, row[name]) + 1
            max_rank = bisect_right(lags, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(lags)
                <= max_rank + rank_tolerance
            )


def test_hot_organizations_match_exact_counts(spark, data_dir):
    expected = []
    for table, column in (
        ("org_changes", "id"),
        ("membership_snapshots", "organization_id"),
    ):
        counts = Counter(
            row[column] for row in read_rows(data_dir, table) if row[column] is not None
        )
        total = counts.total()
        expected += [
            (table, key, count, total)
            for key, count in counts.items()
            if count >= 0.005 * total
        ]
    assert values(estimates.approx_hot_organizations(spark, data_dir)) == sorted(
        expected
    )


def test_snapshot_turnover_within_tolerance(spark, data_dir):
    ids_by_date = group_by_day(
        read_rows(data_dir, "membership_snapshots"),
        "snapshot_date",
        lambda row: row["id"],
    )
    estimated = values(estimates.approx_snapshot_turnover(spark, data_dir))
    assert [row[:2] for row in estimated] == list(combinations(ids_by_date, 2))
    for from_date, to_date, *counts in estimated:
        before = set(ids_by_date[from_date]) - {None}
        after = set(ids_by_date[to_date]) - {None}
        exact = [len(before & after), len(before - after), len(after - before)]
        assert counts == pytest.approx(exact, abs=0.02 * len(before | after))


def test_saturated_sketches_stay_within_error_bounds(spark):
    def make_snapshot_df(day_number, id_range):
        return spark.range(*id_range).withColumn("snapshot_date", lit(day(day_number)))

    snapshots_df = (
        make_snapshot_df(1, (0, 1_000_000))
        .union(make_snapshot_df(2, (300_000, 1_100_000)))
        .union(make_snapshot_df(2, (300_000, 400_000)))
    )
    ((_, _, *counts),) = values(estimates.estimate_turnover(snapshots_df))
    assert counts == pytest.approx([700_000, 300_000, 100_000], abs=0.02 * 1_100_000)
    runs_df = estimates.estimate_distinct_ids_by_run(
        snapshots_df.withColumnRenamed("snapshot_date", "run_date")
    )
    assert values(runs_df)[1][1:] == pytest.approx(
        (900_000, 800_000, 1_100_000), rel=0.05
    )


def test_heavy_hitters_with_empty_input_and_empty_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert values(estimates.find_heavy_hitters(spark.range(0), "id")) == []
        assert values(
            estimates.find_heavy_hitters(spark.range(1, numPartitions=4), "id")
        ) == [(0, 1, 1)]
