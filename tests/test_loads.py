"""Test load metrics, validation and side effects. Load results are compared with SQL in ``test_statements``."""

import pytest

from tablesync.plans import extra_fields, memberships, organizations
from tablesync.quality.integrity import delete_unknown_ids
from tablesync.reports.organizations import org_overview
from tablesync.statements import statement
from tablesync.storage.table import Table
from tablesync.storage.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    timestamp_on_day,
    day,
    collect_dicts,
    make_input_df,
    read_rows,
    run_sql,
    values,
    write_data_folder,
)


@pytest.fixture
def warehouse_of(spark, tmp_path):
    return lambda **tables: Warehouse(
        spark, seed_dir=write_data_folder(tmp_path, **tables)
    )


def feed(spark, *records):
    rows = [
        {"record_no": record_no, "run_date": day(1)} | record
        for record_no, record in enumerate(records)
    ]
    return make_input_df(spark, "org_changes", rows)


def make_listing_df(spark, *records):
    rows = [
        {"record_no": record_no} | record for record_no, record in enumerate(records)
    ]
    return make_input_df(spark, "membership_staging", rows)


def kill(*arguments, **options):
    raise SimulatedCrash


def test_merge_reports_counts_and_skips_write_when_all_ids_are_null(
    spark, warehouse_of
):
    table = warehouse_of(organizations=[{"id": 1}, {"id": 1}]).table("organizations")
    assert organizations.merge_runs(table, feed(spark, {})) == {
        "inserted": 0,
        "updated": 0,
        "null_ids": 1,
    }
    assert table.current.number == 1
    counts = organizations.merge_runs(
        table, feed(spark, {"id": 1}, {"id": 2}, {"id": 2}, {})
    )
    assert counts == {"inserted": 1, "updated": 1, "null_ids": 1}


def test_strict_merge_rejects_duplicate_keys_before_writing(spark, warehouse_of):
    table = warehouse_of().table("organizations")
    with pytest.raises(organizations.AmbiguousMergeError, match="holds id 2 2 times"):
        organizations.merge_runs_strict(
            table, feed(spark, {"id": 1}, {"id": 2}, {"id": 2})
        )
    assert table.current.number == 1
    organizations.merge_runs_strict(
        table, feed(spark, {"id": 2}, {"id": 2, "run_date": day(2)}, {}, {})
    )
    assert values(table.read(), "id", "tags") == [(2, [])]


def test_merge_newer_reports_counts_by_outcome(spark, warehouse_of):
    target_rows = [
        {"id": key, "updated_at": timestamp_on_day(day_number)}
        for key, day_number in [(1, 1), (2, 9), (3, 1), (3, 9)]
    ]
    table = warehouse_of(organizations=target_rows).table("organizations")
    source_df = feed(
        spark, *[{"id": key, "updated_at": timestamp_on_day(5)} for key in (1, 2, 3, 4)]
    )
    assert organizations.merge_newer(table, source_df) == {
        "inserted": 1,
        "updated": 2,
        "not_newer": 1,
    }
    merged_version = table.current
    assert organizations.merge_newer(table, source_df) == {
        "inserted": 0,
        "updated": 0,
        "not_newer": 4,
    }
    assert table.current == merged_version


def test_interrupted_key_repair_does_not_lose_or_duplicate_rows(
    spark, rough_dir, monkeypatch
):
    warehouse = Warehouse(spark, seed_dir=rough_dir)
    table = warehouse.table("organizations")
    quarantine = warehouse.side_table("quarantine", organizations.QUARANTINE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "replace", kill)
        organizations.repair_keys(table, quarantine)
    removed_df = organizations.repair_keys(table, quarantine)
    assert_same_rows(
        collect_dicts(table.read()) + collect_dicts(removed_df),
        read_rows(rough_dir, "organizations"),
    )
    repaired_version = table.current
    assert organizations.repair_keys(table, quarantine).isEmpty()
    assert table.current == repaired_version


def test_batch_without_attributes_is_noop(spark, warehouse_of):
    target_rows = [{"id": 1, "nombre_atributo": "plan", "valor_atributo": "free"}]
    table = warehouse_of(org_extra_fields=target_rows).table("org_extra_fields")
    source_df = feed(
        spark,
        {"id": 1, "organization_fields": "{}"},
        {"id": 1, "organization_fields": '{"late": 1}'},
    )
    assert (extra_fields.load_runs(table, source_df), table.current.number) == (0, 1)


def test_missing_and_empty_attribute_tables_load_identically(spark, warehouse_of):
    source_df = feed(
        spark, {"id": 1, "organization_fields": '{"plan": null, "seats": 2}'}, {"id": 2}
    )
    for warehouse in (Warehouse(spark), warehouse_of()):
        assert (
            extra_fields.load_backlog(warehouse.table("org_extra_fields"), source_df)
            == 2
        )
        assert values(warehouse.read("org_extra_fields")) == [
            (1, "plan", "None"),
            (1, "seats", "2"),
        ]


def test_source_without_ids_deletes_nothing(spark, warehouse_of):
    table = warehouse_of(org_memberships=[{"id": 1}]).table("org_memberships")
    null_ids_df = make_listing_df(spark, {"user_id": 1})
    assert memberships.load_snapshot(table, null_ids_df) is None
    assert memberships.delete_missing_rows(table, null_ids_df).isEmpty()
    assert delete_unknown_ids(table, null_ids_df, null_ids_df) == 0
    assert table.current.number == 1


def test_snapshot_load_commits_one_version_and_is_idempotent(spark, warehouse_of):
    target_rows = [{"id": key, "updated_at": timestamp_on_day(1)} for key in (1, 2, 3)]
    table = warehouse_of(org_memberships=target_rows).table("org_memberships")
    source_df = make_listing_df(
        spark,
        *[
            {"id": key, "updated_at": timestamp_on_day(day_number)}
            for key, day_number in [(2, 1), (3, 2), (4, 2)]
        ]
    )
    counts = memberships.load_snapshot(table, source_df)
    assert [counts[op] for op in ("insert", "update", "delete", "unchanged")] == [
        1,
        1,
        1,
        1,
    ]
    assert values(table.read(table.version(2)), "id", "updated_at") == [
        (2, timestamp_on_day(1)),
        (3, timestamp_on_day(2)),
        (4, timestamp_on_day(2)),
    ]
    synced_version = table.current
    assert memberships.load_snapshot(table, source_df)["unchanged"] == 3
    assert memberships.delete_missing_rows(table, source_df).isEmpty()
    assert table.current == synced_version


def test_staging_is_cleared_only_after_merge_commits(warehouse_of, monkeypatch):
    warehouse = warehouse_of(
        membership_staging=[
            {"record_no": 1, "id": 5},
            {"record_no": 2, "id": 5, "url": "last"},
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "commit", kill)
        memberships.merge_staged(
            warehouse.table("org_memberships"), warehouse.table("membership_staging")
        )
    assert warehouse.read("membership_staging").count() == 2
    assert (
        memberships.merge_staged(
            warehouse.table("org_memberships"), warehouse.table("membership_staging")
        )
        == 1
    )
    assert values(warehouse.read("org_memberships"), "id", "url") == [(5, "last")]
    assert warehouse.read("membership_staging").isEmpty()


def test_stage_merge_and_delete_steps_match_single_load(spark, rough_dir, tmp_path):
    for job in (memberships.membership_delta, memberships.merge_staged_memberships):
        job(spark, rough_dir, str(tmp_path))
    memberships.delete_vanished_memberships(spark, rough_dir, str(tmp_path))
    expected = run_sql(rough_dir, statement("load_memberships")).to_pylist()
    assert_same_rows(
        collect_dicts(Warehouse(spark, str(tmp_path)).read("org_memberships")), expected
    )


def test_name_refresh_updates_only_names_and_reports_read_from_warehouse(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path,
        organizations=[{"id": 1, "name": "old"}],
        org_changes=[{"record_no": 1, "run_date": day(1), "id": 1, "name": "new"}],
        org_memberships=[
            {
                "id": 5,
                "organization_id": 1,
                "organization_name": "old",
                "updated_at": timestamp_on_day(1),
            },
            {"id": 6},
        ],
    )
    warehouse = Warehouse(spark, seed_dir=data_dir)
    organizations.load_organizations(spark, data_dir, warehouse.path)
    assert values(
        org_overview(spark, data_dir, warehouse.path), "name", "memberships"
    ) == [("new", 1)]
    assert values(
        memberships.refresh_membership_org_names(spark, data_dir, warehouse.path)
    ) == [(5, 1, "old", "new")]
    first, second = read_rows(data_dir, "org_memberships")
    assert_same_rows(
        collect_dicts(warehouse.read("org_memberships")),
        [first | {"organization_name": "new"}, second],
    )
    assert memberships.refresh_membership_org_names(
        spark, data_dir, warehouse.path
    ).isEmpty()


def test_batched_replay_matches_sql_and_is_idempotent(
    spark, rough_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(memberships, "MAX_DAYS_PER_WRITE", 3)
    versions_df = memberships.publish_membership_versions(
        spark, rough_dir, str(tmp_path)
    )
    assert_same_rows(
        collect_dicts(versions_df),
        run_sql(rough_dir, statement("publish_membership_versions")).to_pylist(),
    )
    assert memberships.publish_membership_versions(
        spark, rough_dir, str(tmp_path)
    ).isEmpty()


def test_unchanged_snapshot_publishes_no_version(spark, warehouse_of):
    table = warehouse_of().table("org_memberships")
    records = [
        {
            "record_no": n,
            "snapshot_date": day(n),
            "id": 1,
            "updated_at": timestamp_on_day(1),
        }
        for n in (1, 2)
    ]
    first, second = memberships.replay_snapshots(
        table, make_input_df(spark, "membership_snapshots", records)
    )
    assert (first.published, second.published, second.version) == (
        True,
        False,
        first.version,
    )
