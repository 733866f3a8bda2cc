"""Check physical plans for performance properties that run times on small datasets would not reveal."""

import re

import pytest
from pyspark.sql.functions import col

from tablesync.catalog import JOBS
from tablesync.operators import snapshots
from tablesync.operators.changes import with_op, upsert, upsert_newer
from tablesync.sources.feeds import CHANGE_FEED, deduplicate_pages
from tablesync.sources.inputs import read_input
from tablesync.sources.landing import read_landing, write_landing
from tablesync.sources.records import parse_typed_records
from tablesync.storage.folders import Scratch
from tablesync.storage.warehouse import Warehouse
from tests.support import day, make_input_df, make_page, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan, name):
    """Return the detail blocks of all operators with the given name in a formatted plan."""
    return [
        block
        for block in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {name}\b", block)
    ]


def get_scanned_columns(plan, table):
    scans = [scan for scan in operators(plan, "Scan") if f"/{table}.parquet" in scan]
    return {
        name
        for scan in scans
        for name in re.findall(r"\b([a-z]\w*):", scan.split("ReadSchema: ")[1])
    }


def test_lookback_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "GreaterThanOrEqual(updated_at," in plan_of(
        JOBS["changed_since_yesterday"](spark, sample_dir)
    )


def test_latest_snapshot_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(snapshot_date," in plan_of(
        JOBS["diff_memberships"](spark, sample_dir)
    )


def test_run_date_filter_prunes_landing_partitions(spark, tmp_path, plan_of):
    write_landing(
        make_input_df(spark, "org_pages", [make_page(1, {})]),
        CHANGE_FEED,
        str(tmp_path),
    )
    plan = plan_of(
        read_landing(spark, str(tmp_path), CHANGE_FEED).filter(col("run_date") > day(1))
    )
    assert re.search(r"PartitionFilters: .*run_date#\d+ > 2025-03-01", plan)


def test_upsert_and_sync_scan_only_target_keys_and_timestamps(
    spark, sample_dir, plan_of
):
    target_df = read_input(spark, sample_dir, "org_memberships")
    source_df = read_input(spark, sample_dir, "membership_staging").drop("record_no")
    assert get_scanned_columns(
        plan_of(upsert(target_df, source_df)), "org_memberships"
    ) == {"id"}
    assert get_scanned_columns(
        plan_of(snapshots.compute_sync_changes(target_df, source_df)), "org_memberships"
    ) == {"id", "updated_at"}


def test_upsert_newer_selects_duplicate_keys_before_shuffling_full_rows(
    spark, sample_dir, plan_of
):
    target_df = read_input(spark, sample_dir, "organizations")
    source_df = read_input(spark, sample_dir, "org_changes").select(*target_df.columns)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), Scratch(
        spark
    ) as scratch:
        assert "BroadcastHashJoin LeftSemi" in plan_of(
            upsert_newer(target_df, source_df, scratch)
        )


def test_small_increments_add_no_joins_or_shuffles_to_read(
    spark, large_sample_dir, plan_of
):
    table = Warehouse(spark, seed_dir=large_sample_dir).table("org_memberships")
    for key in range(3):
        table.apply(
            with_op(make_input_df(spark, "org_memberships", [{"id": key}]), "update")
        )
        plan = plan_of(table.read().filter(col("user_id") == 5))
        # Expect one filtered scan and one join for the base, plus one of each for all increments combined.
        assert (
            plan.count("EqualTo(user_id,5)"),
            len(operators(plan, "BroadcastHashJoin")),
        ) == (2, 2)
        assert not operators(plan, "Exchange")


def test_read_avoids_shuffle_regardless_of_delete_count(
    spark, rough_dir, as_if_large, plan_of, monkeypatch
):
    monkeypatch.setattr("tablesync.storage.table.REWRITE_SHARE", 1e9)
    table = Warehouse(spark, seed_dir=rough_dir).table("organizations")
    for keys in (range(2), range(2, 4), range(4, 12), range(1)):
        table.apply(
            with_op(
                make_input_df(spark, "organizations", [{"id": key} for key in keys]),
                "delete",
            )
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for version in table.history():
            plan = plan_of(
                table.read(version).filter(col("group_id") == 2).select("id")
            )
            assert "EqualTo(group_id,2)" in plan and "notes" not in plan
            assert not operators(plan, "Exchange")


def test_bodies_are_shuffled_only_for_duplicate_pages(spark, sample_dir, plan_of):
    pages_df = read_input(spark, sample_dir, "org_pages")
    assert (
        deduplicate_pages(pages_df).count()
        == pages_df.select("page_no").distinct().count()
        < pages_df.count()
    )
    for name in ("extract_organizations", "extract_memberships", "detect_schema_drift"):
        plan = plan_of(JOBS[name](spark, sample_dir))
        shuffles = operators(plan, "Exchange")
        body_shuffle_ids = [
            shuffle.split()[0]
            for shuffle in shuffles
            if re.search("body#|first#", shuffle)
        ]
        assert body_shuffle_ids
        for operator_id in body_shuffle_ids:
            assert (
                "BroadcastHashJoin LeftSemi"
                in plan.split(f" Exchange {operator_id}")[1].split("Scan")[0]
            )


def test_fields_and_attributes_are_parsed_in_one_pass(spark, sample_dir, plan_of):
    records_df = parse_typed_records(
        read_input(spark, sample_dir, "org_pages"),
        CHANGE_FEED,
        ["id", "organization_fields"],
    )
    record_types = set(
        re.findall(
            r"StructField\(organizations,ArrayType\(StructType\((.*?)\)\),",
            plan_of(records_df),
        )
    )
    assert [
        record_type for record_type in record_types if "StringType" in record_type
    ] == [
        "StructField(id,VariantType,true),StructField(organization_fields,StringType,true"
    ]


@pytest.mark.parametrize(
    "name",
    ["check_feed_completeness", "list_pages_to_refetch", "lookback_coverage_gaps"],
)
def test_landing_checks_do_not_shuffle_page_bodies(spark, sample_dir, plan_of, name):
    shuffles = operators(plan_of(JOBS[name](spark, sample_dir)), "Exchange")
    assert shuffles
    assert not any("body#" in shuffle for shuffle in shuffles)


@pytest.mark.parametrize(
    "name",
    ["dedupe_first_org_record", "dedupe_latest_org_record", "organizations_as_of"],
)
def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert re.search(r"partial_(max|min)\(struct", plan)
    assert (len(operators(plan, "Exchange")), operators(plan, "Window")) == (1, [])


@pytest.mark.parametrize(
    "name", ["membership_intervals", "org_column_change_log", "extra_field_history"]
)
def test_history_jobs_use_one_shuffle(spark, sample_dir, plan_of, name):
    assert len(operators(plan_of(JOBS[name](spark, sample_dir)), "Exchange")) == 1


@pytest.mark.parametrize(
    "name",
    [
        "extract_organizations",
        "memberships_with_org_as_of",
        "approx_snapshot_turnover",
        "infer_extra_field_types",
    ],
)
def test_jobs_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin",
        plan_of(JOBS[name](spark, sample_dir)),
    )
