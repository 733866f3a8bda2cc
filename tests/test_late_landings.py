"""Test that incremental syncs with late-arriving data match a full rebuild from the same pages."""

from dataclasses import astuple
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tablesync.plans import sync
from tablesync.plans.daily import MembershipsJob, OrganizationsJob
from tablesync.plans.sync import RULES_WITH_RETRIES, create_page_reader, sync_warehouse
from tablesync.schemas import REJECTS, STORED_TABLES
from tablesync.storage.warehouse import Warehouse
from tests.daily_model import reference_best_attempts, reference_sync
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    timestamp_on_day,
    change_run,
    day,
    collect_dicts,
    make_membership_record,
    listing_run,
    make_page,
    read_rows,
    values,
    write_data_folder,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path))


@pytest.fixture
def start(spark, tmp_path, warehouse):
    """Return a function that syncs the existing warehouse once, using the given tables as the full landed input."""

    def run_sync(tables, *jobs_and_rules, **options):
        read_pages = create_page_reader(spark, write_data_folder(tmp_path, **tables))
        return sync_warehouse(
            warehouse, read_pages, *jobs_and_rules, keep_going=False, **options
        )

    return run_sync


def organization(org_id, name):
    return {"id": org_id, "name": name, "organization_fields": {"plan": name}}


def get_run_statuses(outcomes, job):
    return [
        (run.run_date.day, run.status, run.judged) for run in outcomes if run.job == job
    ]


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.path).rglob("*"))


def reference_retried_pages(data_dir, cutoff=None):
    tables = [
        read_rows(data_dir, name)
        for name in ("org_pages_retried", "membership_pages_retried")
    ]
    change_pages, listing_pages = (
        [row for row in rows if not cutoff or row["fetched_at"] <= cutoff]
        for rows in tables
    )
    return reference_best_attempts(change_pages, True), reference_best_attempts(
        listing_pages, False
    )


def test_sync_ingests_late_data_and_rolls_back_invalidated_run(
    start, warehouse, tmp_path
):
    first_page, late_page = change_run(
        1, [organization(1, "first")], [organization(2, "first"), {"id": "x"}]
    )
    tables = {
        "org_memberships": [
            {"id": key, "updated_at": timestamp_on_day(1), "url": "stored"}
            for key in (1, 2)
        ],
        "org_pages": [
            first_page,
            *change_run(3, [organization(1, "third"), {"id": "y"}]),
        ],
        "membership_pages": [
            *listing_run(1, [make_membership_record(1)]),
            *listing_run(3, [make_membership_record(1), make_membership_record(2)]),
        ],
    }
    tables["org_pages"] += change_run(4, [organization(4, "voided")])
    start(tables)

    tables["org_pages"] += [
        late_page,
        *change_run(2, [organization(1, "second")]),
        make_page(4_500, "busy", 4, status=503),
    ]
    tables["membership_pages"] += listing_run(
        1, [make_membership_record(2)], first_page=100
    )
    outcomes = start(tables)
    expected_outcomes, expected_tables = reference_sync(tmp_path)
    assert [astuple(run)[:6] for run in outcomes] == expected_outcomes
    assert get_run_statuses(outcomes, "memberships") == [
        (1, "no_change", "again"),
        (2, "failed", "now"),
        (3, "no_change", "again"),
        (4, "failed", "earlier"),
    ]
    for name in STORED_TABLES:
        assert_same_rows(collect_dicts(warehouse.read(name)), expected_tables[name])
    assert values(
        warehouse.side_table("organizations_rejects", REJECTS).read(), "run_date"
    ) == [(day(1),), (day(3),)]

    files_before = list_warehouse_files(warehouse)
    tables["org_pages"].append(late_page)
    assert get_run_statuses(start(tables), "organizations") == [
        (2, "skipped", "earlier"),
        (4, "failed", "earlier"),
    ]
    assert list_warehouse_files(warehouse) == files_before


def test_late_page_triggers_no_replay_when_run_is_still_invalid(start, warehouse):
    pages = [make_page(1, "busy", start=True, status=429), *change_run(2, [{"id": 2}])]
    start({"org_pages": pages}, [OrganizationsJob])
    version = warehouse.table("organizations").current
    outcomes = start(
        {"org_pages": [*pages, make_page(2, "busy", status=503)]}, [OrganizationsJob]
    )
    assert get_run_statuses(outcomes, "organizations") == [(1, "failed", "again")]
    assert warehouse.table("organizations").current == version


def test_resumed_replay_reprocesses_previous_noop_run(start, warehouse):
    def crash_on_second_day(run):
        if run.run_date == day(2):
            raise SimulatedCrash

    tables = {
        "org_memberships": [{"id": 1, "updated_at": timestamp_on_day(1)}],
        "membership_pages": listing_run(2, [make_membership_record(1)]),
    }
    assert get_run_statuses(start(tables, [MembershipsJob]), "memberships") == [
        (2, "no_change", "now")
    ]
    tables["membership_pages"] += listing_run(1, [make_membership_record(7)])
    with pytest.raises(SimulatedCrash):
        start(tables, [MembershipsJob], approve=crash_on_second_day)
    assert values(warehouse.read("org_memberships"), "id") == [(7,)]
    assert get_run_statuses(start(tables, [MembershipsJob]), "memberships") == [
        (2, "applied", "again")
    ]
    assert values(warehouse.read("org_memberships"), "id") == [(1,)]


def test_late_run_reports_error_when_subsequent_pages_have_expired(start, warehouse):
    start({"org_pages": change_run(2, [{"id": 2}])}, [OrganizationsJob])
    late_run, newest_run = start(
        {"org_pages": change_run(1, [{"id": 1}]) + change_run(3, [{"id": 3}])},
        [OrganizationsJob],
    )
    assert (late_run.error, newest_run.status) == (
        "too late: the run of 2025-03-02 follows it, and its pages are gone",
        "applied",
    )
    assert values(warehouse.read("organizations"), "id") == [(2,), (3,)]


def test_retried_request_uses_last_successful_response(start, warehouse):
    def make_response(page_no, org_id):
        return make_page(
            page_no,
            {"organizations": [{"id": org_id}], "end_of_stream": True},
            url="first",
            start=True,
        )

    failed_pages = [
        make_page(page_no, "busy", url="first", start=True, status=429)
        for page_no in (1, 4)
    ]
    tables = {
        "org_pages": [*failed_pages, make_response(2, 2), *2 * [make_response(3, 3)]]
    }
    assert get_run_statuses(start(tables, [OrganizationsJob]), "organizations") == [
        (1, "failed", "now")
    ]
    (outcome,) = start(tables, [OrganizationsJob], RULES_WITH_RETRIES)
    assert (outcome.status, outcome.details) == (
        "applied",
        {"superseded_pages": 3, "recovered_requests": 1},
    )
    assert values(warehouse.read("organizations"), "id") == [(3,)]


def test_sync_with_retried_pages_matches_reference(spark, sample_dir):
    best_attempts = reference_retried_pages(sample_dir)
    rows = collect_dicts(sync.sync_with_retried_pages(spark, sample_dir))
    assert [tuple(row.values())[:6] for row in rows] == reference_sync(
        sample_dir, best_attempts
    )[0]
    landed_page_numbers = {
        row["page_no"] for row in read_rows(sample_dir, "membership_pages_retried")
    }
    assert sum(
        row["superseded_pages"] for row in rows if row["job"] == "memberships"
    ) == len(landed_page_numbers) - len(best_attempts[1])


def test_resync_late_landings_matches_full_rebuild_after_each_sync(spark, sample_dir):
    states_df = sync.resync_late_landings(spark, sample_dir)
    for start_no, cutoff in ((1, sync.EARLY_START), (2, None)):
        _, expected_tables = reference_sync(
            sample_dir, reference_retried_pages(sample_dir, cutoff)
        )
        for name, schema in STORED_TABLES.items():
            state_df = states_df.filter(
                (col("start_no") == start_no) & (col("table_name") == name)
            )
            assert_same_rows(
                collect_dicts(state_df.select(*schema.names)), expected_tables[name]
            )


def test_guarded_sync_respects_max_delete_share_on_existing_warehouse(
    spark, sample_dir, warehouse
):
    landed_pages = ([], read_rows(sample_dir, "membership_pages_retried"))
    statuses = set()
    for max_delete_share in (0.25, 0.25, 1):
        outcomes, expected_tables = reference_sync(
            sample_dir, landed_pages, max_delete_share
        )
        outcomes = [outcome for outcome in outcomes if outcome[1] == "memberships"]
        rows = collect_dicts(
            sync.sync_memberships_guarded(
                spark, sample_dir, warehouse.path, max_delete_share=max_delete_share
            )
        )
        stored_rows = len(read_rows(sample_dir, "org_memberships"))
        for row, (run_date, _, status, written, deleted, table_rows) in zip(
            rows, outcomes, strict=True
        ):
            expected = (
                run_date,
                status.replace("failed", "invalid"),
                stored_rows,
                table_rows,
            )
            assert (
                row["run_date"],
                row["status"],
                row["stored_rows"],
                row["table_rows"],
            ) == expected
            assert (row["deletes"] is None) == (status == "failed")
            assert status != "applied" or (
                row["inserts"] + row["updates"],
                row["deletes"],
            ) == (written, deleted)
            stored_rows = table_rows
            statuses.add(row["status"])
        assert_same_rows(
            collect_dicts(warehouse.read("org_memberships")),
            expected_tables["org_memberships"],
        )
    assert statuses == {"invalid", "blocked", "applied"}
