"""Helpers for building small test inputs and comparing results. All test data is synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablesync.schemas import INPUT_TABLES
from tablesync.sources.inputs import create_small_df


class SimulatedCrash(BaseException):
    """Simulated process crash. Extends BaseException so that job error handlers do not catch it."""


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark configs.

    Keys are unset on exit, so use this only for configs that the session leaves at their defaults.
    """
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


def day(day_number):
    """Return the date for ``day_number``, where day 1 is 2025-03-01."""
    return date(2025, 2, 28) + timedelta(days=day_number)


def timestamp_on_day(day_number, **offset):
    """Return midnight UTC on the given :func:`day`, shifted by the timedelta arguments in ``offset``."""
    return datetime(2025, 2, 28, tzinfo=UTC) + timedelta(days=day_number, **offset)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    return create_small_df(spark, rows, INPUT_TABLES[table_name])


def make_page(page_no, body, run=1, url=None, start=False, status=200):
    return {
        "page_no": page_no,
        "run_date": day(run),
        "is_start": start,
        "request_url": url or f"page/{page_no}",
        "fetched_at": timestamp_on_day(run, hours=3, seconds=page_no % 1000),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def change_run(run, *record_lists, first_page=0):
    """Build a complete slice of the change feed, with one page per list of records."""
    page_numbers = [run * 1000 + first_page + i for i in range(len(record_lists))]
    return [
        make_page(
            page_no,
            {
                "organizations": records,
                "next_page": f"page/{page_no + 1}",
                "end_of_stream": page_no == page_numbers[-1],
            },
            run,
            start=page_no == page_numbers[0],
        )
        for page_no, records in zip(page_numbers, record_lists)
    ]


def listing_run(run, *record_lists, first_page=0):
    """Build a complete slice of the membership listing, with one page per list of records."""
    page_numbers = [run * 1000 + first_page + i for i in range(len(record_lists))]
    return [
        make_page(
            page_no,
            {
                "organization_memberships": records,
                "next_page": (
                    None if page_no == page_numbers[-1] else f"page/{page_no + 1}"
                ),
            },
            run,
            start=page_no == page_numbers[0],
        )
        for page_no, records in zip(page_numbers, record_lists)
    ]


def make_membership_record(membership_id, **overrides):
    """Build a membership API record with all nine fields, applying any overrides."""
    return {
        "id": membership_id,
        "user_id": 1,
        "organization_id": 1,
        "default": True,
        "created_at": "2025-01-01T00:00:00Z",
        "updated_at": "2025-03-01T00:00:00Z",
        "organization_name": "listed",
        "view_tickets": False,
        "url": "membership",
    } | overrides


def write_rows(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def write_data_folder(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps as UTC datetimes."""
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert rows to a multiset of tuples."""
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in rows
    )


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} surplus rows {unexpected[:3]}, {len(missing)} missing {missing[:3]}"
