"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import random
import re
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablesync.catalog import JOBS
from tablesync.schemas import REJECTS, STORED_TABLES
from tablesync.statements import statement
from tablesync.storage.folders import Folder
from tablesync.storage.warehouse import Warehouse
from tablesync.streaming import feeds, runner, sync
from tests.support import (
    assert_same_rows,
    timestamp_on_day,
    change_run,
    day,
    collect_dicts,
    make_membership_record,
    listing_run,
    make_page,
    read_rows,
    run_sql,
    settings,
    values,
    write_rows,
)

# Each stream's source tables, and the columns that define the required arrival order of their rows.
STREAM_INPUTS = {
    "stream_sync_organizations": (["org_pages"], []),
    "stream_sync_extra_fields": (["org_changes"], ["run_date", "record_no"]),
    "stream_sync_memberships": (["membership_pages"], ["run_date"]),
    "stream_dedupe_org_records": (["org_changes"], ["record_no"]),
    "stream_feed_progress": (["org_pages", "membership_pages"], []),
    "stream_org_change_counts": (["org_changes"], []),
}


def land_file(data_dir, table_name, rows):
    """Write the rows to a new Parquet file in the table's directory."""
    folder = Path(data_dir, f"{table_name}.parquet")
    folder.mkdir(exist_ok=True)
    write_rows(folder / f"{len(list(folder.iterdir()))}.parquet", table_name, rows)


def drain_and_crash(stream, checkpoint, take):
    """Fail after a micro-batch is written to its tables but before Spark commits it to the checkpoint."""

    def process_batch_and_crash(batch_df, progress):
        take(batch_df, progress)
        raise OSError("the cluster went away")

    runner.drain(stream, checkpoint, process_batch_and_crash)


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_result_is_unaffected_by_batch_boundaries_and_crash(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    source_tables, sort_columns = STREAM_INPUTS[name]
    batches_by_table = {}
    for table_name in source_tables:
        rows = read_rows(rough_dir, table_name)
        random.Random(2).shuffle(rows)
        rows.sort(key=lambda row: [row[column] for column in sort_columns])
        split_index = len(rows) * 3 // 5
        batches_by_table[table_name] = rows[:split_index], rows[split_index:]
    for table_name in STORED_TABLES:
        write_rows(
            tmp_path / f"{table_name}.parquet",
            table_name,
            read_rows(rough_dir, table_name),
        )

    def land_batch_and_run(batch_index):
        for table_name in source_tables:
            land_file(tmp_path, table_name, batches_by_table[table_name][batch_index])
        options = (
            {"input_ended": batch_index == 1}
            if name == "stream_sync_memberships"
            else {}
        )
        return JOBS[name](spark, str(tmp_path), str(tmp_path / "warehouse"), **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(feeds, "drain", drain_and_crash)
        patch.setattr(sync, "drain", drain_and_crash)
        land_batch_and_run(0)
    assert_same_rows(
        collect_dicts(land_batch_and_run(1)),
        run_sql(rough_dir, statement(name)).to_pylist(),
    )


def test_late_page_does_not_overwrite_newer_run_and_rejects_are_deduplicated(
    spark, tmp_path
):
    later_run = change_run(
        2, [{"id": 1, "name": "later"}, {"id": None}, {"id": 2, "updated_at": "soon"}]
    )
    failed_page = make_page(5, "busy", status=503)
    land_file(tmp_path, "org_pages", [*later_run, failed_page])
    land_file(tmp_path, "org_pages", [*later_run, failed_page])
    land_file(
        tmp_path,
        "org_pages",
        change_run(
            1, [{"id": 1, "name": "earlier", "updated_at": "2030-01-01T00:00:00Z"}]
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    synced_df = sync.stream_sync_organizations(
        spark, str(tmp_path), warehouse.path, batch_bytes=1
    )
    assert values(synced_df, "id", "name") == [(1, "later")]
    assert (
        len(list(Path(warehouse.checkpoint("organizations"), "commits").glob("[0-9]")))
        == 3
    )
    assert values(
        warehouse.side_table("organizations_rejects", REJECTS).read(),
        "page_no",
        "record_pos",
        "reason",
    ) == [
        (5, None, "http_error"),
        (2000, 1, "bad_id"),
        (2000, 2, "bad_timestamp"),
    ]
    # The third batch contains only a superseded record, so it writes nothing.
    assert list(warehouse.table("organizations").current.progress.values()) == [1]
    with settings(spark, runner.STREAM_DEFAULTS):
        state = str(
            spark.read.format("statestore")
            .load(warehouse.checkpoint("organizations"))
            .collect()
        )
    assert "page_no=2000" in state and not any(
        content in state for content in ("later", "soon", "busy")
    )


def test_extra_fields_stream_matches_daily_load_with_late_data(spark, tmp_path):
    seed_rows = [{"id": 4, "nombre_atributo": "plan", "valor_atributo": "stored"}]
    write_rows(tmp_path / "org_extra_fields.parquet", "org_extra_fields", seed_rows)

    def make_record(run, position, key, attributes=None):
        fields = attributes or f'{{"plan": "{run}.{position}"}}'
        return {
            "record_no": 100 * run + position,
            "run_date": day(run),
            "id": key,
            "organization_fields": fields,
        }

    ordered_batches = [
        [make_record(10, 5, 1), make_record(10, 6, 4)],
        [make_record(11, 5, 2)],
        [make_record(14, 5, 5, "{}")],
    ]
    late_batches = [
        [make_record(12, 1, 6)],
        [
            make_record(5, 1, 3),
            make_record(5, 2, 1),
            make_record(10, 1, 4, "{}"),
            make_record(11, 1, 2),
        ],
    ]
    for records in ordered_batches + late_batches:
        land_file(tmp_path, "org_changes", records)
        synced_df = sync.stream_sync_extra_fields(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        )
    assert values(synced_df, "id", "valor_atributo") == [
        (1, "10.5"),
        (2, "11.1"),
        (3, "5.1"),
        (4, "stored"),
        (6, "12.1"),
    ]
    assert values(synced_df) == values(JOBS["load_extra_fields"](spark, str(tmp_path)))


def test_single_slice_is_not_treated_as_full_listing_and_late_pages_are_applied(
    spark, tmp_path
):
    data_dir = tmp_path / "landed 100% + more"
    data_dir.mkdir()
    write_rows(
        data_dir / "org_memberships.parquet",
        "org_memberships",
        [{"id": 1}, {"id": 2}, {"id": 3}],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def sync_and_get_ids(pages, **options):
        land_file(data_dir, "membership_pages", pages)
        synced_df = sync.stream_sync_memberships(
            spark, str(data_dir), warehouse.path, **options
        )
        return [key for (key,) in values(synced_df, "id")]

    def get_run_statuses():
        return [
            status
            for _, status in values(
                sync.ListingStream(warehouse).outcomes(), "run_date", "status"
            )
        ]

    assert sync_and_get_ids(listing_run(1, [make_membership_record(1)])) == [1, 2, 3]
    initial_page, late_page = listing_run(
        2, [make_membership_record(1)], [make_membership_record(8)]
    )
    assert sync_and_get_ids(
        [*listing_run(1, [make_membership_record(2)], first_page=100), initial_page],
        input_ended=True,
    ) == [1, 2]
    assert sync_and_get_ids(
        listing_run(2, [make_membership_record(9)], first_page=100), input_ended=True
    ) == [1, 2]
    assert get_run_statuses() == ["applied", "failed"]
    assert (sync_and_get_ids([late_page]), get_run_statuses()) == (
        [1, 8, 9],
        ["applied", "applied"],
    )
    assert not any(
        b"next_page" in file.read_bytes()
        for file in Path(warehouse.path).rglob("*.parquet")
    )


def test_listing_outcomes_are_unaffected_by_crash_after_each_commit(
    spark, tmp_path, monkeypatch
):
    incomplete_run = listing_run(1, [make_membership_record(1)], [])[:1]
    complete_run = listing_run(
        2, [make_membership_record(2), make_membership_record(None)]
    )
    land_file(
        tmp_path,
        "membership_pages",
        [*incomplete_run, *complete_run, *listing_run(3, [make_membership_record(2)])],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    create_text = Folder.create_text
    crash_points = set()

    def create_text_and_crash(folder, name, text):
        create_text(folder, name, text)
        if (
            crash_point := (folder.uri, *re.findall(r"2025-03-\d\d", text)[:1])
        ) not in crash_points:
            crash_points.add(crash_point)
            raise OSError("the cluster went away")

    monkeypatch.setattr(Folder, "create_text", create_text_and_crash)
    for _ in range(8):
        with suppress(OSError, StreamingQueryException):
            synced_df = sync.stream_sync_memberships(
                spark, str(tmp_path), warehouse.path, input_ended=True
            )
    assert (len(crash_points), values(synced_df, "id")) == (7, [(2,)])
    outcomes = values(
        sync.ListingStream(warehouse).outcomes(), "run_date", "status", "rows_written"
    )
    assert outcomes == [
        (day(1), "failed", 0),
        (day(2), "applied", 1),
        (day(3), "no_change", 0),
    ]
    assert warehouse.side_table("org_memberships_rejects", REJECTS).read().count() == 1


def test_records_missing_id_or_timestamp_are_rejected_and_session_conf_is_restored(
    spark, tmp_path
):
    records = [
        {"id": 1, "updated_at": timestamp_on_day(1)},
        {"id": 1},
        {"updated_at": timestamp_on_day(1)},
    ]
    land_file(
        tmp_path,
        "org_changes",
        [{"record_no": record_no} | record for record_no, record in enumerate(records)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert values(
        feeds.stream_dedupe_org_records(spark, str(tmp_path), warehouse.path),
        "record_no",
    ) == [(0,)]
    rejects_table = warehouse.side_table(
        "first_deliveries_rejects", feeds.DELIVERIES_SCHEMA
    )
    assert values(rejects_table.read(), "record_no") == [(1,), (2,)]
    assert not any(spark.conf.get(key, None) for key in runner.STREAM_DEFAULTS)
