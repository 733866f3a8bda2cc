"""Tests that inferred schemas fit every value and that type widening is lossless."""

import json

from tablesync.plans.staging import InferredStagingTable, stage_with_inferred_schema
from tablesync.sources.feeds import CHANGE_FEED
from tablesync.statements import statement
from tablesync.storage.warehouse import Warehouse
from tests.support import (
    timestamp_on_day,
    change_run,
    collect_dicts,
    make_input_df,
    make_page,
    run_sql,
    values,
)


def stage_pages(warehouse, pages):
    InferredStagingTable(warehouse, CHANGE_FEED).stage(
        make_input_df(warehouse.spark, "org_pages", pages)
    )
    return InferredStagingTable(warehouse, CHANGE_FEED).table


def test_infers_narrowest_lossless_type_for_each_column(spark):
    cases = {
        "id": ([1, "2"], "bigint", [1, 2]),
        "price": ([1, 2.5], "double", [1.0, 2.5]),
        "precise": ([2**60 + 1, 0.5], "string", [str(2**60 + 1), "0.5"]),
        "code": (["12e3", 1], "string", ["12e3", "1"]),
        "release": (["1.10", "1.1"], "string", ["1.10", "1.1"]),
        "amount": (
            ["12345678901234567890.25", 0.5],
            "string",
            ["12345678901234567890.25", "0.5"],
        ),
        "zip": (["007", "12"], "string", ["007", "12"]),
        "active": ([True, None], "boolean", [True, None]),
        "seen": (
            ["2025-03-01T00:00:00Z", "2025-03-02T05:30:00+05:30"],
            "timestamp",
            [timestamp_on_day(1), timestamp_on_day(2)],
        ),
        "tags": ([["a"], []], "array<string>", [["a"], []]),
        "mixed": ([False, "é"], "string", ["false", "é"]),
    }
    records = [
        {name: inputs[index] for name, (inputs, _, _) in cases.items()}
        for index in range(2)
    ]
    staged_df = stage_pages(Warehouse(spark), 2 * change_run(1, records)).read()
    rows = collect_dicts(staged_df.orderBy("record_pos"))
    types = dict(staged_df.dtypes)
    assert {name: (types[name], [row[name] for row in rows]) for name in cases} == {
        name: (data_type, expected) for name, (_, data_type, expected) in cases.items()
    }


def test_schema_evolution_adds_columns_and_rewrites_only_on_type_widening(spark):
    warehouse = Warehouse(spark)
    pages = change_run(1, [{"id": 1, "size": 3, "note": None, "tags": ["a"]}])
    first_version = stage_pages(warehouse, pages).current

    pages += change_run(2, [{"id": 2, "Locale": "x", "locale": "y", "op": {"a": 1}}])
    table = stage_pages(warehouse, pages)
    assert table.current.increments[:1] == first_version.increments
    assert values(table.read(), "id", "locale", "locale_") == [
        (1, None, None),
        (2, "x", "y"),
    ]
    assert json.loads(table.read().filter("id = 2").first()["op_"]) == {"a": 1}

    pages += change_run(
        3, [{"id": "three", "size": 0.5, "note": "2025-03-01T00:00:00Z", "tags": "b"}]
    )
    table = stage_pages(warehouse, pages)
    assert values(table.read(), "id", "size", "note", "tags") == [
        ("1", 3.0, None, '["a"]'),
        ("2", None, None, None),
        ("three", 0.5, timestamp_on_day(1), "b"),
    ]
    assert stage_pages(warehouse, pages).current == table.current


def test_field_names_are_sanitized_and_duplicate_field_keeps_last_value(spark):
    body = '{"organizations": [{"": 1, "a.b": 2, "a`b": 3, "7": 4, "set": 5, "record": 0, "record": 6}, 8]}'
    staged_df = stage_pages(Warehouse(spark), [make_page(1, body)]).read()
    assert collect_dicts(
        staged_df.filter("record_pos = 0").drop(
            "run_date", "page_no", "record_pos", "surplus_fields"
        )
    ) == [{"_": 1, "a_b": 2, "a_b_": 3, "7": 4, "set": 5, "record": 6}]


def test_wide_record_is_staged_without_losing_fields(spark):
    wide_record = {f"f{index}": index for index in range(2_001)} | {"zone": 0}
    staged_df = stage_pages(
        Warehouse(spark), change_run(1, [wide_record, {"zone": 1}])
    ).read()
    wide_row, narrow_row = collect_dicts(
        staged_df.orderBy("record_pos").drop("run_date", "page_no", "record_pos")
    )
    surplus_fields = {name: int(text) for name, text in wide_row.pop("surplus_fields")}
    assert (wide_row | surplus_fields, narrow_row["zone"]) == (wide_record, 1)


def test_late_pages_of_partially_landed_run_are_staged(spark):
    warehouse, (first_page, second_page) = Warehouse(spark), change_run(
        1, [{"id": 1}], [{"id": 2}]
    )
    later_run = change_run(2, [{"id": 3}])
    stage_pages(warehouse, [first_page, *later_run])
    assert values(
        stage_pages(warehouse, [first_page, second_page, *later_run]).read(), "id"
    ) == [(1,), (2,), (3,)]


def test_all_sample_data_values_are_staged(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        f"""SELECT feed, field, min(run_date), count(*) FILTER (kind != 'NULL')
            FROM ({statement("record_fields")}) GROUP BY feed, field""",
    )
    catalog_df = stage_with_inferred_schema(spark, sample_dir)
    actual = values(catalog_df, "feed", "column_name", "first_run_date", "filled_rows")
    assert actual == sorted(tuple(row.values()) for row in expected.to_pylist())
