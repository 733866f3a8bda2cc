"""Definitions of the service's two paginated feeds, with helpers to parse pages and their pagination metadata."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    json_object_keys,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tablesync.functions.json_parsing import (
    is_valid_json_object,
    parse_object_fields,
    parse_json,
    parse_member,
    parse_fields_fallback,
    build_struct_type,
)
from tablesync.functions.json_values import (
    as_boolean,
    as_integer,
    as_lenient_integer,
    as_text,
    is_present,
)
from tablesync.operators.skew import split_by_keys, anti_join_keys
from tablesync.schemas import MEMBERSHIPS, ORGANIZATIONS
from tablesync.sources.inputs import get_distinct_dates, read_input


@dataclass(frozen=True, eq=False)
class Feed:
    """A paginated API endpoint. A run reads one or more slices, each a sequence of linked pages.

    Records are read from a page's ``records_key`` array into rows of ``schema``. A slice ends with
    ``end_of_stream`` if ``ends_by_flag`` is set, and otherwise with a null ``next_page``. ``field_names`` maps column
    names to source field names where they differ, and ``attributes_field`` names a free-form JSON object.
    """

    name: str
    pages_table: str
    records_key: str
    ends_by_flag: bool
    schema: StructType
    read_integer: Callable[[Column], Column]
    field_names: Mapping[str, str] = field(default_factory=dict)
    attributes_field: str | None = None

    def field_of(self, column: str) -> str:
        """Return the source field name for a column."""
        return self.field_names.get(column, column)

    @property
    def fields(self) -> list[str]:
        """All source fields expected in a record."""
        schema_fields = [self.field_of(column) for column in self.schema.names]
        return (
            [*schema_fields, self.attributes_field]
            if self.attributes_field
            else schema_fields
        )


CHANGE_FEED = Feed(
    name="organizations",
    pages_table="org_pages",
    records_key="organizations",
    ends_by_flag=True,
    schema=ORGANIZATIONS,
    read_integer=as_lenient_integer,
    attributes_field="organization_fields",
)

LISTING_FEED = Feed(
    name="memberships",
    pages_table="membership_pages",
    records_key="organization_memberships",
    ends_by_flag=False,
    schema=MEMBERSHIPS,
    read_integer=as_integer,
    field_names={"is_default": "default"},
)

FEEDS = (CHANGE_FEED, LISTING_FEED)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages. Duplicates are detected from ``page_no`` alone, so only their bodies are shuffled."""
    duplicates, unique = split_by_keys(
        pages, pages.groupBy("page_no").count().filter("count > 1"), "page_no"
    )
    return (
        unique
        if duplicates is None
        else unique.unionByName(duplicates.dropDuplicates(["page_no"]))
    )


def filter_new_pages(pages: DataFrame, processed: DataFrame) -> DataFrame:
    """Return pages whose ``page_no`` is not in ``processed``. Bodies are read only for dates with new pages."""
    new_keys = pages.select("run_date", "page_no").join(
        processed.select("page_no").distinct(), "page_no", "left_anti"
    )
    date_filter = col("run_date").isin(get_distinct_dates(new_keys, "run_date"))
    return anti_join_keys(
        pages.filter(date_filter),
        processed.filter(date_filter).select("page_no").distinct(),
        "page_no",
    )


def is_successful_response() -> Column:
    """Check whether a page has status 200 and a JSON object body. Only records from such pages are processed."""
    return col("http_status").eqNullSafe(200) & is_valid_json_object(col("body"))


def extract_raw_records(feed: Feed) -> Column:
    """Extract a page's records as an array of JSON strings, or null if it has no record array."""
    return parse_member("body", feed.records_key, "array<string>")


def parse_record_array(
    feed: Feed,
    record_type: str,
    record_parser: Callable[[Column], Column] | None = None,
) -> Column:
    """Parse each element of a page's record array as ``record_type``. Non-object elements become null.

    One malformed element makes Spark return null for the whole array. Only those pages are reparsed element by element.
    """

    def parse_element(raw_json: Column) -> Column:
        parsed = (
            record_parser(raw_json)
            if record_parser
            else parse_json(raw_json, record_type)
        )
        return when(json_object_keys(raw_json).isNotNull(), parsed)

    parsed_array = parse_member("body", feed.records_key, f"array<{record_type}>")
    return coalesce(parsed_array, transform(extract_raw_records(feed), parse_element))


def record_fields(
    feed: Feed, names: Sequence[str], text_field: str | None = None
) -> Column:
    """Parse the named fields as variants and an optional ``text_field`` as a string in one :func:`parse_record_array` pass."""

    def parse_fallback(record: Column) -> Column:
        fields = parse_fields_fallback(record, names)
        return (
            fields.withField(text_field, parse_member(record, text_field, "string"))
            if text_field
            else fields
        )

    return parse_record_array(
        feed,
        build_struct_type(
            names, "variant", **{text_field: "string"} if text_field else {}
        ),
        parse_fallback,
    )


def add_pagination_metadata(pages: DataFrame, feed: Feed) -> DataFrame:
    """Add pagination metadata parsed from the body of each landed page, including duplicates.

    ``readable``  the body is a complete JSON object
    ``answered``  ``readable``, and the HTTP status is 200
    ``good``      ``answered``, and the page either ends its slice or points to a next page
    ``last``      ``good``, and the page ends its slice
    ``link``      the next page URL of a ``good`` page that is not ``last``

    ``next_page``, ``end_of_stream`` and ``record_count`` are null unless the page is readable. Callers
    select only the columns they need before deduplicating, to avoid shuffling response bodies.
    """
    paging = col("paging")
    parsed_pages = pages.withColumn(
        "paging", parse_object_fields(col("body"), ["next_page", "end_of_stream"])
    ).select(
        "*",
        lit(feed.name).alias("feed"),
        paging.isNotNull().alias("readable"),
        (col("http_status").eqNullSafe(200) & paging.isNotNull()).alias("answered"),
        as_text(paging["next_page"]).alias("next_page"),
        as_boolean(paging["end_of_stream"]).alias("end_of_stream"),
        when(
            paging.isNotNull(), coalesce(array_size(extract_raw_records(feed)), lit(0))
        ).alias("record_count"),
    )
    if feed.ends_by_flag:
        is_last = col("end_of_stream").eqNullSafe(True)
        has_next = col("end_of_stream").eqNullSafe(False) & isnotnull("next_page")
    else:
        has_next = is_present(paging["next_page"])
        is_last = ~has_next
    is_successful = col("answered")
    next_url = when(is_successful & has_next, col("next_page"))
    flagged_pages = parsed_pages.withColumns(
        {
            "good": is_successful & (is_last | has_next),
            "last": is_successful & is_last,
            "link": next_url,
        }
    )
    return flagged_pages.drop("paging")


def read_pagination_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds from a data directory, apply :func:`add_pagination_metadata` and union the results."""
    metadata_dfs = [
        add_pagination_metadata(read_input(spark, data_dir, feed.pages_table), feed)
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, metadata_dfs)
