"""Test the history, audit and report jobs against hand-computed results on small datasets and check their invariants."""

from datetime import date

import pytest

from tablesync.catalog import JOBS
from tests.support import (
    timestamp_on_day,
    change_run,
    day,
    collect_dicts,
    make_page,
    read_rows,
    values,
    write_data_folder,
)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


ORGANIZATIONS = table(
    "id name updated_at domain_names tags external_id",
    (1, "stored", timestamp_on_day(1), ["a.example"], [], "x"),
    (1, "older", None, [], [], None),
    (2, "two", timestamp_on_day(6), [" A.example "], [], " "),
    (4, "four", None, ["x"], [], " "),
    (None, "no id", timestamp_on_day(1), ["x"], [], "x"),
)
CHANGES = table(
    "record_no run_date fetched_at id updated_at name tags organization_fields",
    (
        1,
        day(3),
        timestamp_on_day(3, hours=3),
        1,
        timestamp_on_day(2),
        "A",
        None,
        '{"plan": "free", "seats": 1}',
    ),
    (
        2,
        day(3),
        timestamp_on_day(3, hours=3),
        3,
        timestamp_on_day(2),
        "new",
        None,
        "[]",
    ),
    (
        3,
        day(3),
        timestamp_on_day(3, hours=3),
        None,
        timestamp_on_day(2),
        "no id",
        None,
        '{"seats": 2.0}',
    ),
    (
        4,
        day(4),
        timestamp_on_day(4, hours=3),
        1,
        timestamp_on_day(2),
        "A",
        [],
        '{"seats": 1, "plan": "free"}',
    ),
    (
        5,
        day(4),
        timestamp_on_day(4, hours=3),
        1,
        timestamp_on_day(4),
        "A",
        [],
        '{"plan": "free"}',
    ),
    (
        6,
        day(20),
        timestamp_on_day(20, hours=3),
        1,
        timestamp_on_day(3),
        "B",
        ["t"],
        '{"plan": null, "seats": 1}',
    ),
    (
        7,
        day(20),
        timestamp_on_day(20, hours=3),
        2,
        timestamp_on_day(19),
        "two",
        None,
        None,
    ),
)
SNAPSHOTS = table(
    "record_no snapshot_date id user_id organization_id updated_at",
    (1, day(2), 10, 1, 1, timestamp_on_day(1)),
    (2, day(2), 11, 2, 1, timestamp_on_day(1)),
    (3, day(5), 10, 1, 1, timestamp_on_day(1)),
    (4, day(5), 10, 3, 1, timestamp_on_day(4)),
    (5, day(8), 10, 3, 1, timestamp_on_day(4)),
    (6, day(8), 11, 2, 2, timestamp_on_day(1)),
    (7, day(8), None, 9, None, None),
)
MEMBERSHIPS = table(
    "id user_id organization_id is_default view_tickets updated_at",
    (10, 1, 1, True, True, timestamp_on_day(7)),
    (11, 1, 1, True, None, None),
    (12, 2, 3, None, True, timestamp_on_day(9)),
    (13, 3, 8, True, True, None),
    (14, None, 1, False, True, None),
)
EXTRA_FIELDS = table(
    "id nombre_atributo valor_atributo",
    (1, "plan", "free"),
    (1, "plan", "gold"),
    (1, "seats", "None"),
    (1, "Region", "north"),
    (3, "seats", "-7"),
    (3, "annual_value", "1."),
    (3, "renewal_date", "2025-02-28"),
)
PAGES = [
    *2 * change_run(21, [], []),
    *change_run(25, [], [], [])[::2],
    make_page(25_009, "busy", 25, url="other", start=True, status=429),
]

# Maps each job name to the columns to compare, followed by the expected rows.
EXPECTED = {
    "org_version_history": (
        "id version_no valid_from valid_to name",
        (1, 1, timestamp_on_day(2), timestamp_on_day(3), "A"),
        (1, 2, timestamp_on_day(3), timestamp_on_day(4), "B"),
        (1, 3, timestamp_on_day(4), None, "A"),
        (2, 1, timestamp_on_day(19), None, "two"),
        (3, 1, timestamp_on_day(2), None, "new"),
    ),
    "organizations_as_of": (
        "id name record_no",
        (1, "A", 5),
        (2, "two", None),
        (3, "new", 2),
    ),
    "org_column_change_log": (
        "id updated_at column_name old_value new_value",
        (1, timestamp_on_day(3), "name", "A", "B"),
        (1, timestamp_on_day(3), "tags", "", "t"),
        (1, timestamp_on_day(4), "name", "B", "A"),
        (1, timestamp_on_day(4), "tags", "t", ""),
    ),
    "extra_field_history": (
        "id nombre_atributo valid_from valid_to valor_atributo",
        (1, "plan", timestamp_on_day(2), timestamp_on_day(3), "free"),
        (1, "plan", timestamp_on_day(3), timestamp_on_day(4), "None"),
        (1, "plan", timestamp_on_day(4), None, "free"),
        (1, "seats", timestamp_on_day(2), timestamp_on_day(4), "1"),
    ),
    "membership_change_feed": (
        "snapshot_date id op user_id",
        (day(2), 10, "insert", 1),
        (day(2), 11, "insert", 2),
        (day(5), 10, "update", 3),
        (day(5), 11, "delete", 2),
        (day(8), 11, "insert", 2),
    ),
    "membership_intervals": (
        "id first_seen last_seen removed_on snapshots user_id organization_id",
        (10, day(2), day(8), None, 3, 3, 1),
        (11, day(2), day(2), day(5), 1, 2, 1),
        (11, day(8), day(8), None, 1, 2, 2),
    ),
    "membership_churn_by_org": (
        "snapshot_date organization_id users_before users_now joined departed",
        (day(5), 1, 2, 1, 1, 2),
        (day(8), 1, 1, 1, 0, 0),
        (day(8), 2, 0, 1, 1, 0),
    ),
    "memberships_with_org_as_of": (
        "record_no org_record_no",
        *[(1, 4), (2, 4), (3, 5), (4, 5), (5, 5), (6, None), (7, None)],
    ),
    "feed_overlap_report": (
        "run_date records versions seen_before late overlap_share",
        (day(3), 3, 2, 0, 0, 0.0),
        (day(4), 2, 2, 1, 0, 0.5),
        (day(20), 2, 2, 0, 1, 0.0),
    ),
    "lookback_coverage_gaps": (
        "gap_start gap_end gap_seconds",
        (timestamp_on_day(4, hours=3), timestamp_on_day(19), (15 * 24 - 3) * 3_600),
    ),
    "find_stale_overwrites": (
        "run_date id record_no updated_at known_updated_at",
        (day(20), 1, 6, timestamp_on_day(3), timestamp_on_day(4)),
    ),
    "org_merge_metrics": (
        "run_date records null_ids repeats inserted updated table_rows",
        (day(3), 3, 1, 0, 1, 1, 6),
        (day(4), 2, 0, 1, 0, 1, 6),
        (day(20), 2, 0, 0, 0, 2, 6),
    ),
    "infer_extra_field_types": (
        "nombre_atributo nulls integers decimals strings inferred_type first_run_date",
        ("plan", 1, 0, 0, 3, "string", day(3)),
        ("seats", 0, 3, 1, 0, "double", day(3)),
    ),
    "find_orphan_rows": (
        "table_name organization_id orphan_rows first_feed_run",
        ("org_extra_fields", 3, 3, day(3)),
        ("org_memberships", 3, 1, day(3)),
        ("org_memberships", 8, 1, None),
    ),
    "default_membership_conflicts": (
        "user_id memberships defaults problem default_ids",
        (1, 2, 2, "many_defaults", [10, 11]),
        (2, 1, 0, "no_default", []),
    ),
    "link_duplicate_organizations": (
        "id cluster_id cluster_size",
        (1, 1, 2),
        (2, 1, 2),
        (4, 4, 1),
    ),
    "check_feed_completeness": (
        "run_date pages bad_pages start_pages last_pages dangling_links complete",
        (day(21), 2, 0, 1, 1, 0, True),
        (day(25), 3, 1, 2, 1, 1, False),
    ),
    "list_pages_to_refetch": (
        "run_date url attempts reason",
        (day(25), "other", 1, "http_error"),
        (day(25), "page/25001", 0, "not_landed"),
    ),
    "walk_page_chains": (
        "page_no start_page_no hops",
        *[
            (21_000, 21_000, 0),
            (21_001, 21_000, 1),
            (25_000, 25_000, 0),
            (25_002, None, None),
            (25_009, 25_009, 0),
        ],
    ),
    "extra_fields_wide": (
        "id plan region seats annual_value renewal_date other_attributes",
        (1, "gold", None, None, None, None, 1),
        (3, None, None, -7, None, date(2025, 2, 28), 0),
    ),
    "org_overview": (
        "id name memberships users ticket_viewers attribute_names last_changed_at",
        (1, "stored", 3, 1, 1, ["Region", "plan"], timestamp_on_day(7)),
        (2, "two", 0, 0, 0, [], timestamp_on_day(6)),
        (4, "four", 0, 0, 0, [], None),
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("examples"),
        organizations=ORGANIZATIONS,
        org_changes=CHANGES,
        membership_snapshots=SNAPSHOTS,
        org_memberships=MEMBERSHIPS,
        org_extra_fields=EXTRA_FIELDS,
        org_pages=PAGES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, example_dir, name):
    columns, *expected_rows = EXPECTED[name]
    assert values(JOBS[name](spark, example_dir), *columns.split()) == expected_rows


def test_schema_drift_flags_unknown_and_missing_fields(spark, tmp_path):
    pages = 2 * change_run(
        1, [{"id": 1, "name": None, "Name": "x"}, {"id": 2}, "no record"]
    )
    drift_df = JOBS["detect_schema_drift"](
        spark, write_data_folder(tmp_path, org_pages=pages)
    )
    assert values(
        drift_df.filter("present > 0 OR field = 'url'").drop("feed", "run_date")
    ) == [
        ("Name", 2, 1, 1, "unknown"),
        ("id", 2, 2, 2, "ok"),
        ("name", 2, 1, 0, "ok"),
        ("url", 2, 0, 0, "missing"),
    ]


def test_replaying_membership_change_feed_reconstructs_every_snapshot(spark, rough_dir):
    events = collect_dicts(JOBS["membership_change_feed"](spark, rough_dir))
    replayed_state = {}
    records = sorted(
        read_rows(rough_dir, "membership_snapshots"), key=lambda row: row["record_no"]
    )
    for snapshot_date in sorted({row["snapshot_date"] for row in records}):
        for event in [
            event for event in events if event["snapshot_date"] == snapshot_date
        ]:
            assert (event["id"] in replayed_state) == (event["op"] != "insert")
            replayed_state[event["id"]] = event["updated_at"]
            if event["op"] == "delete":
                del replayed_state[event["id"]]
        snapshot_rows = [
            row
            for row in records
            if row["snapshot_date"] == snapshot_date and row["id"] is not None
        ]
        assert replayed_state == {row["id"]: row["updated_at"] for row in snapshot_rows}


def test_churn_overlap_and_merge_counts_reconcile(spark, rough_dir):
    churn_rows = collect_dicts(JOBS["membership_churn_by_org"](spark, rough_dir))
    assert churn_rows and all(
        row["users_now"] == row["users_before"] + row["joined"] - row["departed"]
        for row in churn_rows
    )

    version_keys = {
        (row["id"], row["updated_at"]) for row in read_rows(rough_dir, "org_changes")
    }
    overlap_rows = collect_dicts(JOBS["feed_overlap_report"](spark, rough_dir))
    assert sum(row["versions"] - row["seen_before"] for row in overlap_rows) == sum(
        None not in key for key in version_keys
    )

    merge_metrics = values(
        JOBS["org_merge_metrics"](spark, rough_dir).drop("run_date", "table_rows")
    )
    assert merge_metrics and all(
        total == sum(outcome_counts) for total, *outcome_counts in merge_metrics
    )
