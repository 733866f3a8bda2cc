"""Tests for page landing, pagination metadata and record parsing. The corrupt bodies are synthetic."""

import json

from pyspark.sql.functions import inline

from tablesync.plans.extract import (
    filter_changed_since,
    read_landing_folder,
    find_runs_with_missing_fields,
    validate_organization_records,
)
from tablesync.schemas import REJECTS
from tablesync.sources.feeds import CHANGE_FEED, LISTING_FEED, add_pagination_metadata
from tablesync.sources.landing import read_landing, write_landing
from tablesync.sources.records import parse_typed_records
from tablesync.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    timestamp_on_day,
    change_run,
    day,
    collect_dicts,
    make_input_df,
    make_membership_record,
    listing_run,
    make_page,
    values,
    write_data_folder,
)

READABLE_BODIES = [
    "{}",
    ' \n{"organizations": 5}\n ',
    '{"next_page": {"a": [1]}}',
    '{"sentinel": true}',
    '{"a": 1, "a": 2}',
]
CORRUPT_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "7",
    '"{}"',
    "<html>",
    '{"a": [1',
    "{'a': 1}",
]
CORRUPT_BODIES += [
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    '{},{"sentinel":1}]} <html>junk',
    '{},{"sentinel":true}]}',
]


def test_body_is_readable_only_if_single_json_object(spark):
    pages_df = make_input_df(
        spark,
        "org_pages",
        [
            make_page(page_no, body)
            for page_no, body in enumerate(READABLE_BODIES + CORRUPT_BODIES)
        ],
    )
    readable_by_body = dict(
        add_pagination_metadata(pages_df, CHANGE_FEED)
        .select("body", "readable")
        .collect()
    )
    assert readable_by_body == dict.fromkeys(READABLE_BODIES, True) | dict.fromkeys(
        CORRUPT_BODIES, False
    )


def test_change_page_requires_valid_pagination_fields(spark):
    bodies = [
        {"end_of_stream": True, "next_page": "ignored"},
        {"end_of_stream": False, "next_page": "next"},
        {"end_of_stream": False, "next_page": None},
        {"end_of_stream": "true"},
        {"next_page": "next"},
    ]
    pages_df = make_input_df(
        spark,
        "org_pages",
        [make_page(page_no, body) for page_no, body in enumerate(bodies)],
    )
    assert values(
        add_pagination_metadata(pages_df, CHANGE_FEED),
        "page_no",
        "good",
        "last",
        "link",
    ) == [
        (0, True, True, None),
        (1, True, False, "next"),
        (2, False, False, None),
        (3, False, False, None),
        (4, False, False, None),
    ]


def test_malformed_records_keep_position_and_do_not_affect_other_records(spark):
    records = [
        '{"id": 1, "organization_fields": {"z": 1.50, "a": {"k": 1, "k": 2}, "z": 2}, "name": "after"}',
        "null",
        '[{"id": 9}]',
        '{"id": 2, "id": 3, "name": {"x": [1]}, "organization_fields": "{\\"plan\\": 1}"}',
        '{"ID": 4, "name": "\\ud83c\\udf31"}',
    ]
    pages_df = make_input_df(
        spark,
        "org_pages",
        [make_page(1, f'{{"organizations": [{", ".join(records)}]}}')],
    )
    rows = collect_dicts(
        parse_typed_records(pages_df, CHANGE_FEED, CHANGE_FEED.fields)
        .drop("record")
        .orderBy("record_pos")
    )
    assert [(row["record_pos"], row["id"], row["name"]) for row in rows] == [
        (0, 1, "after"),
        (1, None, None),
        (2, None, None),
        (3, 3, None),
        (4, None, "🌱"),
    ]
    assert list(json.loads(rows[0]["organization_fields"]).items()) == [
        ("z", 2),
        ("a", {"k": 2}),
    ]
    assert rows[3]["organization_fields"] is None


def test_field_is_not_missing_if_present_as_null_in_later_record(spark):
    partial_record = {
        name: value
        for name, value in make_membership_record(1).items()
        if name not in ("default", "url")
    }
    pages = [
        *listing_run(1, [partial_record], [make_membership_record(2, default=None)]),
        *listing_run(2, [], [partial_record]),
        *listing_run(3, []),
    ]
    assert find_runs_with_missing_fields(
        make_input_df(spark, "membership_pages", pages), LISTING_FEED
    ) == {day(2): ["default", "url"]}


def test_landing_round_trip_preserves_pages(spark, tmp_path):
    bodies = [*READABLE_BODIES, *CORRUPT_BODIES, '{"a": " \r\n\t\x00\\"🌱"}']
    pages = [
        make_page(page_no, body, run=1 + page_no % 2)
        for page_no, body in enumerate(bodies)
    ]
    pages[0]["fetched_at"] = timestamp_on_day(1, microseconds=123_456)
    write_landing(make_input_df(spark, "org_pages", pages), CHANGE_FEED, str(tmp_path))
    assert_same_rows(
        collect_dicts(read_landing(spark, str(tmp_path), CHANGE_FEED)), pages
    )
    assert read_landing(spark, str(tmp_path), LISTING_FEED).isEmpty()


def test_unreadable_pages_are_quarantined_and_rerun_lands_only_new_pages(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path,
        org_pages=[make_page(1, "<html>"), make_page(1, "<html>"), make_page(2, {})],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    page_index_df = read_landing_folder(spark, data_dir, warehouse.path)
    assert values(page_index_df, "page_no", "readable") == [(1, False), (2, True)]

    write_data_folder(
        tmp_path, org_pages=[make_page(1, "<html>"), make_page(2, {}), make_page(3, {})]
    )
    read_landing_folder(spark, data_dir, warehouse.path)
    assert values(
        read_landing(spark, f"{warehouse.path}/landing", CHANGE_FEED), "page_no"
    ) == [(1,), (1,), (2,), (3,)]
    assert values(
        warehouse.side_table("unreadable_pages", REJECTS).read(), "page_no", "text"
    ) == [(1, "<html>")]


def test_every_record_is_accepted_or_quarantined(spark, tmp_path):
    records = [
        {"id": 1},
        {"id": "x", "updated_at": "soon"},
        {"id": 3, "group_id": None},
        {"id": 4, "group_id": []},
        {},
    ]
    validated_df = validate_organization_records(
        make_input_df(spark, "org_pages", change_run(1, records)), str(tmp_path / "out")
    )
    assert values(validated_df.filter("outcome = 'accepted'"), "record_pos") == [
        (0,),
        (2,),
    ]
    assert values(
        validated_df.filter("outcome = 'quarantined'").select(
            "record_pos", inline("problems")
        )
    ) == [
        (1, "bad_id", '"x"'),
        (1, "bad_updated_at", '"soon"'),
        (3, "bad_group_id", "[]"),
        (4, "bad_id", "(absent)"),
    ]


def test_lookback_starts_at_utc_midnight_and_has_no_upper_bound(spark):
    timestamps = [
        None,
        timestamp_on_day(9, microseconds=-1),
        timestamp_on_day(9),
        timestamp_on_day(400),
    ]
    records_df = make_input_df(
        spark, "org_changes", [{"updated_at": timestamp} for timestamp in timestamps]
    )
    start_time = int(timestamp_on_day(9).timestamp())
    assert values(
        filter_changed_since(records_df, day(10)), "updated_at", "start_time"
    ) == [(timestamp_on_day(9), start_time), (timestamp_on_day(400), start_time)]
