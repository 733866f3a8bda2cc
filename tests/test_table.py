"""Tests that tables commit atomically, retain version history, and never modify files they did not create."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, date_add, lit, upper

from tablesync.operators.changes import with_op
from tablesync.schemas import BIGINT, STRING, schema_of
from tablesync.sources.inputs import create_small_df
from tablesync.storage import table as table_module
from tablesync.storage.folders import Folder, Scratch, get_shared_root
from tablesync.storage.table import Table
from tablesync.storage.warehouse import Warehouse
from tests.support import day, values, write_data_folder

SCHEMA = schema_of(id=BIGINT, text=STRING)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(
        spark, [dict(zip(SCHEMA.names, pair)) for pair in pairs], SCHEMA
    ).coalesce(1)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "a table"), SCHEMA)


@pytest.fixture
def never_rewritten(monkeypatch):
    monkeypatch.setattr(table_module, "REWRITE_SHARE", 1e9)


def test_missing_table_reads_as_empty_with_schema(reopen):
    assert not reopen().exists()
    assert (reopen().read().schema, reopen().count()) == (SCHEMA, 0)


def test_versions_remain_readable_and_restorable_after_compaction(
    reopen, rows, never_rewritten, monkeypatch
):
    monkeypatch.setattr("tablesync.operators.changes.MAX_BROADCAST_KEYS", 6)
    rng, table = random.Random(5), reopen()
    snapshot = [(None, "no key"), (1, "base"), (1, "base"), (2, "base")]
    table.replace(rows(*snapshot))
    snapshots = {table.current.number: snapshot}
    for step, op in enumerate(["update", "insert", "delete"] * 3):
        changed_rows = [
            (key, f"step {step}") for key in rng.sample(range(6), rng.randrange(1, 5))
        ]
        table.apply(with_op(rows(*changed_rows), op))
        unchanged_rows = [
            row
            for row in snapshot
            if op == "insert" or row[0] not in dict(changed_rows)
        ]
        snapshots[table.current.number] = snapshot = unchanged_rows + (
            [] if op == "delete" else changed_rows
        )
    assert 0 < max(version.removals for version in table.history()) <= 6
    table.compact()
    snapshots[table.current.number] = snapshot

    table = reopen()
    assert not table.current.increments
    for version_number, expected in snapshots.items():
        assert Counter(values(table.read(table.version(version_number)))) == Counter(
            expected
        )
    table.restore(3)
    assert Counter(values(reopen().read())) == Counter(snapshots[3])


def test_small_change_does_not_rewrite_large_table(spark, reopen, rows):
    table = reopen()
    table.replace(spark.range(20_000).selectExpr("id", "md5(string(id)) AS text"))
    original_base = table.current.base
    table.apply(with_op(rows((1, "changed")), "update"))
    assert (table.current.base, len(table.current.increments)) == (original_base, 1)
    table.apply(with_op(table.read().withColumn("text", upper("text")), "update"))
    assert table.current.base != original_base
    assert (table.count(), table.current.increments) == (20_000, [])


def test_failed_write_leaves_table_unchanged(spark, reopen, rows):
    reopen().replace(rows((1, "kept")))
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, 'x', raise_error('lost')) AS text"
    )
    with pytest.raises(Exception, match="lost"):
        reopen().replace(failing_df)
    assert values(reopen().read()) == [(1, "kept")]


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, reopen):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    source_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id", "md5(string(id)) AS text"
    )
    assert (
        reopen().append(source_df.mapInArrow(fail_first_attempt, source_df.schema))
        == 100_000
    )
    assert reopen().read().count() == 100_000


def test_drafts_are_invisible_until_committed_and_must_commit_in_order(reopen, rows):
    table = reopen()
    changes_df = with_op(rows((1, "first"), (2, "second")), "insert")
    daily_changes_df = changes_df.withColumn(
        "day", date_add(lit(day(0)), col("id").cast("int"))
    )
    drafts = table.draft_days(
        daily_changes_df, "day", [day(1), day(2), day(3)], {"ids": col("id")}
    )
    assert [draft.counts for draft in drafts.values()] == [
        {"ids": 1},
        {"ids": 2},
        {"ids": 0},
    ]
    assert drafts[day(3)].part is None
    assert not reopen().exists()
    table.commit(drafts[day(2)], {"run_date": "2025-03-02"})
    with pytest.raises(ValueError, match="moved past"):
        table.commit(drafts[day(1)])
    assert values(reopen().read()) == [(2, "second")]
    assert [
        reopen().has_taken({"run_date": f"2025-03-0{day_number}"})
        for day_number in (1, 2, 3)
    ] == [True, True, False]


def test_unused_folders_exclude_those_referenced_by_retained_versions(reopen, rows):
    table = reopen()
    table.replace(rows((1, "old")))
    old_base = f"{table.path}/{table.current.base[0].folder}"
    table.replace(rows((1, "new")))
    daily_changes_df = with_op(rows((2, "added")), "insert").withColumn(
        "day", lit(day(1))
    )
    table.commit(
        table.draft_days(daily_changes_df, "day", [day(1), day(2)], {})[day(1)]
    )
    assert [
        table.unused_folders(retained_versions) for retained_versions in (1, 2, 3, 99)
    ] == [[old_base], [old_base], [], []]


def test_noop_write_creates_no_version_or_data_files(reopen, rows, tmp_path):
    table = reopen()
    assert table.append(rows()) == 0
    assert table.apply(with_op(rows((1, "same")), "unchanged")).counts["unchanged"] == 1
    assert not table.exists()
    assert not list(tmp_path.rglob("*.parquet"))


def test_replace_with_empty_dataframe_clears_table(reopen, rows):
    reopen().replace(rows((1, "old")))
    assert reopen().replace(rows()) == 0
    assert values(reopen().read()) == []


def test_schema_mismatch_is_rejected_before_write(spark, reopen):
    with pytest.raises(TypeError, match="id is int instead of bigint; text is missing"):
        reopen().replace(spark.range(1).selectExpr("int(id) AS id"))


def test_concurrent_writer_cannot_overwrite_version(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace(rows((1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows((2, "second")))
    assert values(reopen().read()) == [(1, "first")]


def test_seed_files_are_never_modified(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, org_memberships=[{"id": 1}, {"id": 2}])
    seed_bytes = (tmp_path / "org_memberships.parquet").read_bytes()
    warehouse = Warehouse(spark, seed_dir=data_dir)
    table = warehouse.table("org_memberships")
    table.apply(with_op(table.read().filter("id = 1"), "delete"))
    assert values(warehouse.read("org_memberships"), "id") == [(2,)]
    table.clear()
    assert values(warehouse.read("org_memberships")) == []
    assert (tmp_path / "org_memberships.parquet").read_bytes() == seed_bytes


def test_folder_discard_rejects_unmanaged_paths(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    with pytest.raises(ValueError, match="left alone"):
        Folder(spark, str(tmp_path)).discard("foreign")
    assert (tmp_path / "foreign").exists()


def test_scratch_data_is_written_under_shared_root_and_deleted_on_exit(spark):
    assert get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    with Scratch(spark) as scratch:
        (uri,) = scratch.keep(spark.range(3).coalesce(1)).inputFiles()
        file = Path(urlparse(uri).path)
        assert file.exists() and file.is_relative_to(get_shared_root(spark))
    assert not file.exists()
