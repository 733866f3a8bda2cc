"""Tests for the daily sync: run outcomes, validation failures, and recovery from errors and crashes."""

from dataclasses import astuple
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablesync.plans.daily import ExtraFieldsJob, MembershipsJob, OrganizationsJob
from tablesync.plans.runs import ValidationRules
from tablesync.plans.sync import (
    create_page_reader,
    sync_all,
    sync_all_restart,
    sync_warehouse,
)
from tablesync.schemas import REJECTS, STORED_TABLES
from tablesync.storage.folders import get_shared_root
from tablesync.storage.warehouse import Warehouse
from tests.daily_model import reference_sync
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    timestamp_on_day,
    change_run,
    day,
    collect_dicts,
    make_membership_record,
    listing_run,
    values,
    write_data_folder,
)

TABLE_BY_JOB = {
    "organizations": "organizations",
    "extra_fields": "org_extra_fields",
    "memberships": "org_memberships",
}


@pytest.fixture
def site(spark, tmp_path):
    """Return a factory that writes the given input tables and returns a seeded warehouse and a page reader."""

    def build(**tables):
        data_dir = write_data_folder(tmp_path, **tables)
        return Warehouse(
            spark, str(tmp_path / "warehouse"), data_dir
        ), create_page_reader(spark, data_dir)

    return build


def summarize_outcomes(outcomes):
    return [astuple(outcome)[:6] for outcome in outcomes]


def get_applied_run_dates(table):
    return [
        version.report["run_date"]
        for version in table.history()
        if "run_date" in version.report
    ]


def test_outcomes_match_reference_on_sample_data(spark, sample_dir):
    rows = collect_dicts(sync_all(spark, sample_dir))
    assert [tuple(row.values())[:6] for row in rows] == reference_sync(sample_dir)[0]
    assert all(
        (row["error"] is not None) == (row["status"] == "failed") for row in rows
    )


def test_sync_resumes_after_crash_and_matches_reference_tables(
    spark, rough_dir, as_if_large
):
    expected_outcomes, expected_tables = reference_sync(rough_dir)
    applied = [outcome for outcome in expected_outcomes if outcome[2] == "applied"]
    warehouse = Warehouse(spark, seed_dir=rough_dir)
    read_pages = create_page_reader(spark, rough_dir)
    approved = []

    def crash_before_fifth_commit(outcome):
        if len(approved) == 4:
            raise SimulatedCrash
        approved.append(outcome)

    with pytest.raises(SimulatedCrash):
        sync_warehouse(warehouse, read_pages, approve=crash_before_fifth_commit)
    for job, outcome in {outcome.job: outcome for outcome in approved}.items():
        assert warehouse.read(TABLE_BY_JOB[job]).count() == outcome.table_rows

    resumed_outcomes = sync_warehouse(
        warehouse, read_pages, approve=approved.append, days_per_write=8
    )
    assert summarize_outcomes(approved) == applied
    assert {
        outcome
        for outcome in summarize_outcomes(resumed_outcomes)
        if outcome[2] != "skipped"
    } <= set(expected_outcomes)
    assert "applied" not in {
        outcome.status for outcome in sync_warehouse(warehouse, read_pages)
    }
    for job, table_name in TABLE_BY_JOB.items():
        assert_same_rows(
            collect_dicts(warehouse.read(table_name)), expected_tables[table_name]
        )
        assert get_applied_run_dates(warehouse.table(table_name)) == [
            run[0].isoformat() for run in applied if run[1] == job
        ]


def test_sync_all_restart_matches_uninterrupted_sync(spark, rough_dir, caplog):
    outcomes, tables = reference_sync(rough_dir)
    expected = []
    for job, table_name in TABLE_BY_JOB.items():
        run_dates = [
            run_date
            for run_date, outcome_job, status, *_ in outcomes
            if (outcome_job, status) == (job, "applied")
        ]
        ids = {row["id"] for row in tables[table_name]} - {None}
        expected.append(
            (
                table_name,
                len(tables[table_name]),
                len(ids),
                len(run_dates),
                max(run_dates),
            )
        )
    with caplog.at_level("INFO", "tablesync"):
        assert values(sync_all_restart(spark, rough_dir)) == sorted(expected)
    assert caplog.text.count("stopping before") == 1


def test_invalid_listings_fail_with_reason_and_delete_nothing(site):
    record_without_url = {
        name: value
        for name, value in make_membership_record(1).items()
        if name != "url"
    }
    warehouse, read_pages = site(
        org_memberships=[{"id": 1}, {"id": 2}],
        membership_pages=[
            *listing_run(1, [make_membership_record(1)], [make_membership_record(2)])[
                :1
            ],
            *listing_run(2, []),
            *listing_run(3, [make_membership_record(None)]),
            *listing_run(4, [record_without_url]),
            *listing_run(
                5,
                [
                    make_membership_record(1),
                    make_membership_record(None, created_at="soon"),
                ],
            ),
        ],
    )
    outcomes = sync_warehouse(warehouse, read_pages, [MembershipsJob])
    assert [outcome.error for outcome in outcomes] == [
        "incomplete: 0 bad pages, 1 links to pages that never landed, 1 slices started and 0 ended",
        "empty: no record has a usable id",
        "empty: no record has a usable id",
        "malformed: no record has url",
        "malformed: a timestamp is not ISO-8601",
    ]
    assert warehouse.table("org_memberships").current.number == 1


def test_noop_runs_create_no_version_but_persist_rejects(spark, site):
    warehouse, read_pages = site(
        org_memberships=[{"id": 1, "updated_at": timestamp_on_day(1)}],
        org_pages=2 * change_run(1, [{"id": "abc", "name": "junk"}]),
        membership_pages=listing_run(1, [make_membership_record(1)]),
    )
    outcomes = sync_warehouse(warehouse, read_pages)
    assert [(outcome.job, outcome.status) for outcome in outcomes] == [
        (job, "no_change") for job in TABLE_BY_JOB
    ]
    assert outcomes[0].details == {"rejected": 1}
    assert [warehouse.table(name).current.number for name in STORED_TABLES] == [1, 1, 1]
    rejects_df = warehouse.side_table("organizations_rejects", REJECTS).read()
    assert values(rejects_df) == [
        (day(1), 1000, 0, "bad_id", '{"id":"abc","name":"junk"}')
    ]
    assert not list(Path(get_shared_root(spark)).glob("tablesync-scratch-*"))


def test_missing_table_gets_full_load(spark, site):
    records = [
        {"id": 1, "organization_fields": {"plan": "free", "seats": 2}},
        {"id": 2},
    ]
    _, read_pages = site(org_pages=change_run(1, records))
    warehouse = Warehouse(spark)
    (outcome,) = sync_warehouse(warehouse, read_pages, [ExtraFieldsJob])
    assert (outcome.rows_written, outcome.table_rows, outcome.details) == (
        2,
        2,
        {"organizations_seen": 2},
    )
    assert values(warehouse.read("org_extra_fields")) == [
        (1, "plan", "free"),
        (1, "seats", "2"),
    ]


def test_unreadable_feed_fails_only_its_own_job(site, tmp_path):
    warehouse, read_pages = site(org_pages=change_run(1, [{"id": 1}]))
    # Simulate a corrupt feed with a file that is not valid Parquet.
    (tmp_path / "membership_pages.parquet").write_text("not a table")
    jobs = [MembershipsJob, OrganizationsJob]
    outcomes = sync_warehouse(warehouse, read_pages, jobs)
    assert [(outcome.status, outcome.table_rows) for outcome in outcomes] == [
        ("failed", 0),
        ("applied", 1),
    ]
    with pytest.raises(Exception, match="membership_pages"):
        sync_warehouse(warehouse, read_pages, jobs)


def test_failure_on_one_backlog_day_does_not_affect_other_days(site):
    class FailingOrganizationsJob(OrganizationsJob):
        def changes(self, records, days):
            if day(1) in days:
                raise OSError("disk full")
            return super().changes(records, days)

    warehouse, read_pages = site(
        org_pages=change_run(1, [{"id": 1}]) + change_run(2, [{"id": 2}])
    )
    outcomes = sync_warehouse(warehouse, read_pages, [FailingOrganizationsJob])
    assert [(run.status, run.error) for run in outcomes] == [
        ("failed", "OSError: disk full"),
        ("applied", None),
    ]
    assert values(warehouse.read("organizations"), "id") == [(2,)]


def test_mass_delete_is_blocked_and_next_run_uses_unchanged_table(site):
    warehouse, read_pages = site(
        org_memberships=[
            {"id": key, "updated_at": timestamp_on_day(1), "url": "stored"}
            for key in range(10)
        ],
        membership_pages=[
            *listing_run(1, [make_membership_record(0)]),
            *listing_run(2, [make_membership_record(key) for key in range(9)]),
        ],
    )
    outcomes = sync_warehouse(
        warehouse, read_pages, [MembershipsJob], ValidationRules(max_delete_share=0.5)
    )
    assert summarize_outcomes(outcomes) == [
        (day(1), "memberships", "blocked", 0, 0, 10),
        (day(2), "memberships", "applied", 0, 1, 9),
    ]
    assert "would delete 9 of 10" in outcomes[0].error
    assert values(warehouse.read("org_memberships"), "id", "url") == [
        (key, "stored") for key in range(9)
    ]
    assert not [
        folder
        for folder in warehouse.table("org_memberships").unused_folders(9)
        if has_parquet_files(folder)
    ]


def has_parquet_files(folder_uri):
    return any(Path(urlparse(folder_uri).path).rglob("*.parquet"))


def test_delete_threshold_counts_only_existing_rows_and_is_inclusive(site):
    def make_listing(run, keys):
        return listing_run(run, [make_membership_record(key) for key in keys])

    warehouse, read_pages = site(
        org_memberships=[
            {"id": key, "updated_at": timestamp_on_day(1)} for key in range(100)
        ],
        membership_pages=[
            *make_listing(1, range(70, 1_000)),
            *make_listing(2, range(70)),
            *make_listing(3, range(71)),
        ],
    )
    outcomes = sync_warehouse(
        warehouse, read_pages, [MembershipsJob], ValidationRules(max_delete_share=0.29)
    )
    actual = [(run.status, run.details["deletes"]) for run in outcomes]
    assert actual == [("blocked", 70), ("blocked", 30), ("applied", 29)]


def test_sync_all_restart_simulates_crash_even_with_single_commit(
    spark, tmp_path, caplog
):
    data_dir = write_data_folder(tmp_path, org_pages=change_run(1, [{"id": 1}]))
    with caplog.at_level("INFO", "tablesync"):
        assert ("organizations", 1, 1, 1, day(1)) in values(
            sync_all_restart(spark, data_dir)
        )
    assert caplog.text.count("stopping before") == 1
