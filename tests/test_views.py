"""Tests for querying the synced tables through SQL temp views."""

from tablesync.cli import main
from tablesync.plans.sync import sync_memberships
from tablesync.reports.views import query_synced_tables
from tablesync.schemas import STORED_TABLES
from tests.support import (
    timestamp_on_day,
    make_membership_record,
    listing_run,
    values,
    write_data_folder,
)


def test_report_counts_distinct_organizations_and_views_refresh_after_sync(
    spark, tmp_path
):
    org_groups = [(1, 7), (1, 7), (2, 7), (2, None), (None, 7)]
    plan_rows = [
        (1, "plan", "free"),
        (1, "plan", "free"),
        (1, "plan", "None"),
        (2, "Plan", "other"),
    ]
    memberships = [
        make_membership_record(1),
        make_membership_record(2),
        make_membership_record(3, user_id=None, updated_at="2025-03-02T00:00:00Z"),
    ]
    tables = {
        "organizations": [
            {"id": org_id, "group_id": group_id} for org_id, group_id in org_groups
        ],
        "org_extra_fields": [
            dict(zip(STORED_TABLES["org_extra_fields"].names, row)) for row in plan_rows
        ],
        "membership_pages": listing_run(1, memberships),
    }
    data_dir = write_data_folder(tmp_path, **tables)
    warehouse_dir = str(tmp_path / "warehouse")
    assert values(query_synced_tables(spark, data_dir, warehouse_dir)) == [
        (None, None, 1, 0, 0, None),
        (7, None, 1, 0, 0, None),
        (7, "None", 1, 3, 1, timestamp_on_day(2)),
        (7, "free", 1, 3, 1, timestamp_on_day(2)),
    ]
    assert {
        name: spark.table(f"synced_{name}").schema for name in STORED_TABLES
    } == STORED_TABLES

    tables["membership_pages"] += listing_run(2, [make_membership_record(9)])
    sync_memberships(spark, write_data_folder(tmp_path, **tables))
    assert values(spark.table("synced_org_memberships"), "id") == [(1,), (2,), (3,)]
    sync_memberships(spark, data_dir, warehouse_dir)
    assert values(spark.table("synced_org_memberships"), "id") == [(9,)]

    spark.catalog.dropTempView("synced_org_memberships")
    output_dir = str(tmp_path / "answer")
    assert (
        main(
            [
                "sql",
                "SELECT id FROM synced_org_memberships",
                "--warehouse",
                warehouse_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_dir)) == [(9,)]
