"""Parse landed API responses into typed records and quarantine malformed data."""

import logging
import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    length,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from tablesync.functions.instants import lookback_start
from tablesync.schemas import MEMBERSHIPS, ORGANIZATIONS, REJECTS
from tablesync.sources.feeds import (
    CHANGE_FEED,
    FEEDS,
    LISTING_FEED,
    Feed,
    deduplicate_pages,
    is_successful_response,
    filter_new_pages,
    add_pagination_metadata,
)
from tablesync.sources.inputs import get_latest_date, read_input
from tablesync.sources.landing import read_landing, write_landing
from tablesync.sources.records import (
    POSITION_COLUMNS,
    parse_raw_records,
    has_cast_error,
    get_missing_fields,
    pages_to_rejects,
    parse_typed_records,
)
from tablesync.storage.folders import Folder, materialize, new_work_path
from tablesync.storage.table import Table
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def filter_changed_since(
    records: DataFrame, today: date | None, lookback_days: int = 1
) -> DataFrame:
    """Keep records updated at or after the lookback start, and add that bound as ``start_time`` in epoch seconds.

    There is no upper bound. The lower bound is a constant, so the filter is pushed down to the scan.
    """
    lower_bound = lookback_start(lit(today).cast("date"), lookback_days)
    return records.filter(col("updated_at") >= lower_bound).withColumn(
        "start_time", unix_seconds(lower_bound)
    )


def index_landing(
    spark: SparkSession, landing_dir: str, rejects_table: Table
) -> DataFrame:
    """Return one metadata row per landed page, and write bodies that are not JSON objects to ``rejects_table``."""
    pages = reduce(
        DataFrame.unionByName,
        [
            add_pagination_metadata(read_landing(spark, landing_dir, feed), feed)
            for feed in FEEDS
        ],
    )
    metadata_df = pages.select(
        "feed",
        "page_no",
        "run_date",
        "http_status",
        length("body").cast("bigint").alias("body_chars"),
        "readable",
        "record_count",
        "next_page",
        "end_of_stream",
        when(~col("readable"), col("body")).alias("body"),
    )
    index_df = materialize(metadata_df.distinct(), "landing-index")
    rejects_table.replace(
        pages_to_rejects(
            index_df.filter("NOT readable"), concat(lit("bad_body in "), "feed")
        )
    )
    return index_df.drop("body")


def find_runs_with_missing_fields(
    pages: DataFrame, feed: Feed
) -> dict[date, list[str]]:
    """Map each affected run date to the fields missing from all of its records. An explicit null counts as present.

    The start pages of a valid run almost always contain every field, so only the remaining runs get a full scan.
    """

    def get_missing_fields_by_run(df: DataFrame) -> dict[date, list[str]]:
        records = parse_raw_records(df.filter(is_successful_response()), feed)
        field_masks = records.groupBy("run_date").agg(bit_or("fields_sent")).collect()
        return {
            run_date: get_missing_fields(feed, field_mask)
            for run_date, field_mask in field_masks
        }

    valid_dates = [
        run_date
        for run_date, fields in get_missing_fields_by_run(
            pages.filter("is_start")
        ).items()
        if not fields
    ]
    return {
        run_date: fields
        for run_date, fields in get_missing_fields_by_run(
            pages.filter(~col("run_date").isin(valid_dates))
        ).items()
        if fields
    }


def validate_organization_records(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write each change-feed record to partition ``outcome=accepted`` or ``outcome=quarantined`` of a new directory.

    A single write produces both partitions, so together they contain every record. Quarantined records have their
    validation errors in ``problems`` and their raw fields in ``delivered``. Returns the output read back from storage.
    """

    def build_error(field: str, condition: Column) -> Column:
        raw_value = coalesce(to_json(col("record")[field]), lit("(absent)"))
        return when(
            condition,
            struct(lit(f"bad_{field}").alias("problem"), raw_value.alias("raw_value")),
        )

    checks = {"id": isnull("id")}
    checks |= {
        field: has_cast_error(CHANGE_FEED, field)
        for field in ("group_id", "created_at", "updated_at")
    }
    is_invalid = reduce(operator.or_, checks.values())
    errors = array_compact(
        array(*[build_error(field, condition) for field, condition in checks.items()])
    )
    validated_df = _parse_landed_records(pages, CHANGE_FEED).select(
        *POSITION_COLUMNS,
        *ORGANIZATIONS.names,
        when(is_invalid, errors).alias("problems"),
        when(is_invalid, to_json("record")).alias("delivered"),
        when(is_invalid, "quarantined").otherwise("accepted").alias("outcome"),
    )
    validated_df.write.partitionBy("outcome").parquet(output_dir)
    log.info("accepted and quarantined records are in %s", output_dir)
    return pages.sparkSession.read.schema(validated_df.schema).parquet(output_dir)


def _parse_landed_records(pages: DataFrame, feed: Feed) -> DataFrame:
    return parse_typed_records(
        deduplicate_pages(pages).filter(is_successful_response()), feed
    )


def read_landing_folder(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write landed responses as date-partitioned JSON files and read them back, flagging corrupt bodies.

    Returns one row per feed and page. Bodies that are not ``readable`` go to the ``unreadable_pages`` table. Reruns
    against the same warehouse write only new pages.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing_dir = f"{warehouse.path}/landing"
    for feed in FEEDS:
        pages = read_input(spark, data_dir, feed.pages_table)
        if Folder(spark, f"{landing_dir}/feed={feed.name}").exists():
            pages = filter_new_pages(pages, read_landing(spark, landing_dir, feed))
        write_landing(pages, feed, landing_dir)
    return index_landing(
        spark, landing_dir, warehouse.side_table("unreadable_pages", REJECTS)
    )


def extract_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed change-feed pages into typed records; page number and position define the feed order.

    Every successful response is included, even if its run is incomplete. Duplicate and null ids are kept.
    """
    return _parse_landed_records(
        read_input(spark, data_dir, "org_pages"), CHANGE_FEED
    ).select(*POSITION_COLUMNS, *ORGANIZATIONS.names)


def extract_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed snapshot pages into typed records, rejecting and logging runs with missing fields."""
    pages = read_input(spark, data_dir, "membership_pages")
    rejected_runs = find_runs_with_missing_fields(pages, LISTING_FEED)
    for run_date, fields in sorted(rejected_runs.items()):
        log.warning(
            "listing of %s refused: no record has %s", run_date, ", ".join(fields)
        )
    accepted_df = pages.filter(~col("run_date").isin(list(rejected_runs)))
    return _parse_landed_records(accepted_df, LISTING_FEED).select(
        *POSITION_COLUMNS, *MEMBERSHIPS.names
    )


def quarantine_org_records(
    spark: SparkSession, data_dir: str, screened_dir: str | None = None
) -> DataFrame:
    """Quarantine feed records whose ids or timestamps cannot be cast, and return each error with its feed position."""
    pages = read_input(spark, data_dir, "org_pages")
    validated_df = validate_organization_records(
        pages, screened_dir or new_work_path(spark, "screened")
    )
    return validated_df.filter("outcome = 'quarantined'").select(
        *POSITION_COLUMNS, inline("problems")
    )


def changed_since_yesterday(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the records changed since 00:00 UTC yesterday. ``today`` defaults to the latest run date."""
    records = read_input(spark, data_dir, "org_changes").select(
        "record_no", "run_date", "id", "name", "updated_at"
    )
    return filter_changed_since(records, today or get_latest_date(records, "run_date"))
