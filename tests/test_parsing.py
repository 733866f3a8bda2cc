"""Fuzz tests comparing Spark and Python JSON parsing on valid and corrupted pages. All bodies are synthetic."""

import json
import random

import pytest

from tablesync.plans.extra_fields import flatten, with_attributes
from tablesync.schemas import ORGANIZATIONS, TIMESTAMP, schema_of, types_of
from tablesync.sources.feeds import (
    CHANGE_FEED,
    is_successful_response,
    add_pagination_metadata,
)
from tablesync.sources.records import parse_typed_records
from tests.daily_model import lenient_integer, cast_record
from tests.support import assert_same_rows, collect_dicts, make_input_df, make_page

RECORD_SCHEMA = schema_of(
    **{
        name: data_type
        for name, data_type in types_of(ORGANIZATIONS).items()
        if data_type != TIMESTAMP
    }
)
FIELDS = [*RECORD_SCHEMA.names, "organization_fields", "unknown"]
NUMBERS = [
    "0",
    "-0",
    "7",
    "-7",
    "7.0",
    "7.90",
    "-0.5",
    "1e3",
    "1E-7",
    "25000000.50",
    "0.1234567890123456789",
    "9" * 25,
]
STRINGS = [
    '""',
    '"7"',
    '" 7 "',
    '"true"',
    '"{}"',
    '"{\\"a\\": 1}"',
    '"O\'Q\\\\"',
    '"\\u00e9\\ud83c\\udf31\\n"',
    '"]}"',
]


def random_value(rng, depth=0):
    kind = rng.randrange(6 if depth < 3 else 3)
    if kind < 3:
        return rng.choice([NUMBERS, STRINGS, ["null", "true", "false"]][kind])
    if kind == 3:
        return f"[{', '.join(rng.choices(STRINGS, k=rng.randrange(3)))}]"
    if kind == 4:
        return f"[{', '.join(random_value(rng, depth + 1) for _ in range(rng.randrange(3)))}]"
    return random_object(rng, ["a", "id", "name"], 3, depth + 1)


def random_object(rng, keys, max_members, depth=0):
    members = [
        f'"{key}": {random_value(rng, depth)}'
        for key in rng.choices(keys, k=rng.randint(0, max_members))
    ]
    return f"{{{', '.join(members)}}}"


def random_body(rng):
    records = [
        random_object(rng, FIELDS, 9) if rng.random() < 0.9 else random_value(rng)
        for _ in range(4)
    ]
    members = [
        f'"organizations": [{",".join(records)}]',
        f'"next_page": {random_value(rng)}',
    ]
    body = f"{{{', '.join(rng.sample(members, 2))}}}"
    if rng.random() < 0.7:
        return body
    offset = rng.randint(0, len(body))
    return (
        body[:offset]
        + rng.choice(["", " ", ",", "}", "]", '"', "x"])
        + body[offset + rng.randrange(3) :]
    )


def parsed(body):
    try:
        return document if isinstance(document := json.loads(body), dict) else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(7)
    return [random_body(rng) for _ in range(3_000)]


@pytest.fixture
def pages(spark, bodies):
    return make_input_df(
        spark,
        "org_pages",
        [make_page(page_no, body) for page_no, body in enumerate(bodies)],
    ).repartition(8)


@pytest.fixture
def records(bodies):
    return [
        (
            {"page_no": page_no, "record_pos": position},
            record if isinstance(record, dict) else {},
        )
        for page_no, body in enumerate(bodies)
        for position, record in enumerate((parsed(body) or {}).get("organizations", []))
    ]


def test_pagination_metadata_matches_python_parser(pages, bodies):
    expected = []
    for page_no, document in enumerate(map(parsed, bodies)):
        next_page = (document or {}).get("next_page")
        count = None if document is None else len(document.get("organizations", []))
        expected.append(
            {
                "page_no": page_no,
                "count": count,
                "next_page": next_page if isinstance(next_page, str) else None,
            }
        )
    assert_same_rows(
        collect_dicts(
            add_pagination_metadata(pages, CHANGE_FEED).select(
                "page_no", "record_count", "next_page"
            )
        ),
        expected,
    )


def test_typed_fields_match_python_parser(pages, records):
    records_df = parse_typed_records(
        pages.filter(is_successful_response()), CHANGE_FEED
    ).select("page_no", "record_pos", *RECORD_SCHEMA.names)
    assert_same_rows(
        collect_dicts(records_df),
        [
            record_key | cast_record(record, RECORD_SCHEMA, lenient_integer)
            for record_key, record in records
        ],
    )


def test_attributes_match_python_parser(pages, records):
    expected = [
        record_key | {"name": name, "value": str(value)}
        for record_key, record in records
        if isinstance(record.get("organization_fields"), dict)
        for name, value in record["organization_fields"].items()
    ]
    records_df = parse_typed_records(
        pages.filter(is_successful_response()),
        CHANGE_FEED,
        ["id", "organization_fields"],
    )
    attributes_df = with_attributes(
        records_df.select("page_no", "record_pos", "organization_fields")
    )
    assert_same_rows(collect_dicts(flatten(attributes_df)), expected)
