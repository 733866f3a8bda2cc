"""Tests for the upsert, replace, delete and snapshot sync DataFrame operators."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count, expr

from tablesync.operators import snapshots
from tablesync.operators.changes import (
    apply_changes,
    delete_keys,
    replace_groups,
    upsert,
    upsert_newer,
)
from tablesync.operators.dedupe import greatest_per_key, least_per_key
from tablesync.schemas import BIGINT, STRING, schema_of
from tablesync.sources.inputs import create_small_df
from tablesync.storage.folders import Scratch
from tests.support import values

SCHEMA = schema_of(id=BIGINT, updated_at=BIGINT, text=STRING)
STORED_ROWS = [
    (None, 1, "no key"),
    (1, 5, "one"),
    (2, None, "two a"),
    (2, 5, "two b"),
    (2, 9, "two c"),
    (3, 5, "three"),
]


@pytest.fixture
def table(spark):
    return lambda rows: create_small_df(
        spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


def test_upsert_updates_all_matching_rows_and_inserts_new_keys_once(table):
    target_df = table(STORED_ROWS)
    source_df = table([(1, 0, None), (2, 7, "new"), (4, None, "new")])
    expected = [
        (None, 1, "no key"),
        (1, 0, None),
        *3 * [(2, 7, "new")],
        (3, 5, "three"),
        (4, None, "new"),
    ]
    assert values(apply_changes(target_df, upsert(target_df, source_df))) == expected
    assert (
        values(apply_changes(table(expected), upsert(table(expected), source_df)))
        == expected
    )
    assert values(apply_changes(target_df, upsert(target_df, table([])))) == STORED_ROWS


@pytest.mark.parametrize("keys", [[4, 1, 4], [1, None]])
def test_upsert_rejects_duplicate_or_null_source_keys(table, keys):
    with pytest.raises(
        SparkRuntimeException, match=f"null or repeated id: {keys[-1] or 'null'}"
    ):
        upsert(table(STORED_ROWS), table([(key,) for key in keys])).select(
            "op"
        ).collect()


def test_upsert_newer_compares_timestamps_per_target_row(table):
    target_df = table(STORED_ROWS)
    source_df = table(
        [(1, 5, "same stamp"), (2, 7, "new"), (3, None, "unstamped"), (4, None, "new")]
    )
    with Scratch(target_df.sparkSession) as scratch:
        merged = values(
            apply_changes(target_df, upsert_newer(target_df, source_df, scratch))
        )
    assert merged == [
        (None, 1, "no key"),
        (1, 5, "one"),
        *2 * [(2, 7, "new")],
        (2, 9, "two c"),
        (3, 5, "three"),
        (4, None, "new"),
    ]


def test_replace_groups_overwrites_entire_group_and_deletes_empty_groups(table):
    groups_df = table([(1, 0, None), (2, 2, None), (4, 1, None)]).selectExpr(
        "id", "int(updated_at) AS size"
    )
    members = expr("array_repeat(named_struct('updated_at', 0L, 'text', 'new'), size)")
    assert values(
        apply_changes(table(STORED_ROWS), replace_groups(groups_df, members))
    ) == [
        (None, 1, "no key"),
        *2 * [(2, 0, "new")],
        (3, 5, "three"),
        (4, 0, "new"),
    ]


def test_delete_keys_ignores_null_keys(table):
    target_df = table(STORED_ROWS)
    keys_df = table([(2,), (2,), (None,), (8,)])
    assert values(apply_changes(target_df, delete_keys(target_df, keys_df)), "id") == [
        (None,),
        (1,),
        (3,),
    ]


def test_timestamp_sync_treats_only_equal_non_null_timestamps_as_unchanged(table):
    target_df = table(
        [
            (1, 5, "old"),
            (2, 5, "old"),
            (3, None, "old"),
            (4, 5, "old"),
            (5, None, "same"),
            (6, 5, "old"),
        ]
    )
    snapshot_df = table(
        [
            (1, 5, "new"),
            (2, 4, "new"),
            (3, 5, "new"),
            (4, None, "new"),
            (5, None, "same"),
            (7, 5, "new"),
        ]
    )
    timestamp_diff_df = snapshots.compute_sync_changes(target_df, snapshot_df)
    content_diff_df = snapshots.compute_sync_changes(target_df, snapshot_df, stamp=None)
    assert [op for _, op in values(timestamp_diff_df, "id", "op")] == [
        "unchanged",
        *4 * ["update"],
        "delete",
        "insert",
    ]
    assert [op for _, op in values(content_diff_df, "id", "op")] == [
        *4 * ["update"],
        "unchanged",
        "delete",
        "insert",
    ]
    assert values(apply_changes(target_df, timestamp_diff_df)) == [
        (1, 5, "old"),
        *values(snapshot_df)[1:],
    ]
    assert values(apply_changes(target_df, content_diff_df)) == values(snapshot_df)


def test_deduplication_selects_whole_rows_regardless_of_input_order(table):
    rows = [(1, None, "z"), (1, 5, None), (1, 5, "b"), (1, 5, "a"), (2, None, None)]
    for input_df in (table(rows), table(rows[::-1])):
        latest_df = greatest_per_key(
            input_df, ["id"], ["updated_at"], copies=count("*")
        )
        assert values(latest_df) == [(1, 5, "b", 4), (2, None, None, 1)]
        assert values(least_per_key(input_df, ["id"], ["updated_at"])) == [
            (1, None, "z"),
            (2, None, None),
        ]
