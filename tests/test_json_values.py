"""Table-driven tests for the JSON value casting rules."""

from datetime import UTC, datetime

import pytest

from tablesync.functions import json_values
from tablesync.functions.json_parsing import parse_json
from tablesync.schemas import STRING, schema_of
from tablesync.sources.inputs import create_small_df
from tests.support import collect_dicts

NOON = datetime(2025, 3, 30, 12, tzinfo=UTC)

CASES = {
    json_values.as_lenient_integer: {
        "12": 12,
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        "true": 1,
        "false": 0,
        '"12"': 12,
        '" +12\\t"': 12,
        '"-007"': -7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        '"9223372036854775808"': None,
        "1e20": None,
        "1e999": None,
        '"12.5"': None,
        '"1_000"': None,
        '"true"': None,
        '""': None,
        "[12]": None,
        "{}": None,
        "null": None,
    },
    json_values.as_integer: {
        "12": 12,
        "-12": -12,
        '"12"': 12,
        '" 12"': None,
        '"-12"': None,
        '"12\\n"': None,
        "12.0": None,
        "true": None,
        "9223372036854775808": None,
        "null": None,
    },
    json_values.as_instant: {
        '"2025-03-30T12:00:00Z"': NOON,
        '"2025-03-30T17:30:00+05:30"': NOON,
        '"2025-03-30T09:00:00-0300"': NOON,
        '"2025-03-30T12:00:00"': NOON,
        '"2025-03-30T12:00Z"': NOON,
        '"20250330T120000Z"': NOON,
        '"20250330T1730+0530"': NOON,
        '"2025-03-30T12Z"': NOON,
        '"2025-03-30T14+02"': NOON,
        '"2025-03-30T24:00:00Z"': NOON.replace(day=31, hour=0),
        '"2025-03-30T24:00+12:00"': NOON,
        '"2016-12-31T23:59:60Z"': NOON.replace(2017, 1, 1, 0),
        '"2025-03-30T24:00:01Z"': None,
        '"2025-03-30T12:00:60Z"': None,
        '"2025-0330T12:0000Z"': None,
        '"20250330T12:00:00Z"': None,
        '"2025-03-30T12:00:00.25Z"': NOON.replace(microsecond=250_000),
        '"2025-03-30T12:00:00.123456789Z"': NOON.replace(microsecond=123_456),
        '"2025-02-30T12:00:00Z"': None,
        '"2025-03-30T25:00:00Z"': None,
        '"2025-03-30"': None,
        '"2025"': None,
        '"now"': None,
        "1743336000": None,
        "null": None,
    },
    json_values.as_text: {
        '" a\\u00e9\\n"': " aé\n",
        '""': "",
        '"5"': "5",
        "5": None,
        "true": None,
        '["a"]': None,
    },
    json_values.as_boolean: {
        "true": True,
        "false": False,
        '"true"': None,
        "1": None,
        "null": None,
    },
    json_values.as_text_list: {
        '["b", "a", "b"]': ["b", "a", "b"],
        '["a", null]': ["a", None],
        "[]": [],
        "[1]": [],
        '"a"': [],
        "null": [],
    },
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_casting_rule_returns_expected_values(spark, rule):
    rows = [{"text": text, "record": f'{{"field": {text}}}'} for text in CASES[rule]]
    records_df = create_small_df(spark, rows, schema_of(text=STRING, record=STRING))
    typed_df = records_df.select(
        "text", rule(parse_json("record", "field variant")["field"]).alias("value")
    )
    assert {row["text"]: row["value"] for row in collect_dicts(typed_df)} == CASES[rule]
