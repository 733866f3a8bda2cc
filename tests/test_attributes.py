"""Tests for converting custom JSON attributes to their warehouse string representation."""

from pyspark.sql.functions import col

from tablesync.functions.attributes import attribute_kinds, attribute_values
from tablesync.schemas import STRING, schema_of
from tablesync.sources.inputs import create_small_df

JSON_LITERAL_CASES = {
    "null": ("None", "null"),
    "true": ("True", "boolean"),
    '"true"': ("true", "string"),
    '" caf\\u00e9 "': (" café ", "string"),
    "7": ("7", "integer"),
    "123456789012345678901234567890": ("123456789012345678901234567890", "integer"),
    "1.50": ("1.5", "decimal"),
    "12.00": ("12.0", "decimal"),
    "25000000.50": ("25000000.5", "decimal"),
    "1E20": ("1e+20", "decimal"),
    '["p", "O\'Q", null]': ("['p', \"O'Q\", None]", "nested"),
    '{"h": 1, "b": false}': ("{'h': 1, 'b': False}", "nested"),
}


def collect_json_members(spark, extract_fn, json_strings):
    json_df = create_small_df(
        spark, [{"text": text} for text in json_strings], schema_of(text=STRING)
    ).coalesce(1)
    return dict(json_df.select("text", extract_fn(col("text"))).collect())


def test_extracts_attribute_values_and_types(spark):
    cases = {
        f'{{"key": {literal}}}': expected
        for literal, expected in JSON_LITERAL_CASES.items()
    }
    assert collect_json_members(spark, attribute_values, cases) == {
        text: {"key": value} for text, (value, _) in cases.items()
    }
    assert collect_json_members(spark, attribute_kinds, cases) == {
        text: {"key": kind} for text, (_, kind) in cases.items()
    }


def test_preserves_keys_and_keeps_last_value_of_duplicate_key(spark):
    text = '{"a.b": 1, " A": 2, "": 3, "a\\u00f1o": 4, "a.b": 5}'
    assert collect_json_members(spark, attribute_values, [text]) == {
        text: {"a.b": "5", " A": "2", "": "3", "año": "4"}
    }
    text = '{"a": "1", "b": {"c": 1, "c": 2}, "a": 12.0, "d": 1e400, "e": "\\"x"}'
    expected_kinds = {"a": "decimal", "b": "nested", "d": "decimal", "e": "string"}
    assert collect_json_members(spark, attribute_kinds, [text]) == {
        text: expected_kinds
    }


def test_empty_malformed_or_non_object_json_yields_no_attributes(spark):
    # The malformed JSON strings are synthetic.
    texts = [
        None,
        "",
        "null",
        "{}",
        "[]",
        '[{"a": 1}]',
        '"{}"',
        "5",
        '{"a": ',
        '{"a": 1} x',
        '{"a": NaN}',
        "{'a': 1}",
    ]
    assert collect_json_members(spark, attribute_values, texts) == dict.fromkeys(
        texts, {}
    )
    assert not any(collect_json_members(spark, attribute_kinds, texts).values())


def test_unpaired_surrogate_does_not_fail_batch(spark):
    text = '{"a": "x\\ud83c"}'
    assert collect_json_members(spark, attribute_values, [text]) == {text: {"a": "x?"}}
