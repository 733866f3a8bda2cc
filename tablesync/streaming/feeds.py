"""Streaming jobs that monitor the feeds: record deduplication, run progress and hourly change counts.

None of these jobs uses a watermark: duplicates can arrive at any time, late records must still be counted, and a
single future timestamp must not finalize earlier hours. Their state stores keys only, not full records.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnotnull, lit

from tablesync.functions.instants import (
    MICROS_PER_HOUR,
    micros_between,
    truncate_to_utc_hour,
)
from tablesync.schemas import BIGINT, DATE, STRING, TIMESTAMP, schema_of
from tablesync.sources.feeds import FEEDS, Feed, add_pagination_metadata
from tablesync.storage.table import Progress, Table
from tablesync.storage.warehouse import Warehouse
from tablesync.streaming.runner import (
    BATCH_BYTES,
    with_materialized_batch,
    drain,
    read_stream,
)
from tablesync.streaming.state import (
    add_first_record_markers,
    select_first_records,
    deduplicate_stream,
)

LATE_AFTER_HOURS = 48

DELIVERIES_SCHEMA = schema_of(
    id=BIGINT,
    updated_at=TIMESTAMP,
    record_no=BIGINT,
    run_date=DATE,
    name=STRING,
    organization_fields=STRING,
)
RUN_PROGRESS_SCHEMA = schema_of(
    feed=STRING,
    run_date=DATE,
    pages=BIGINT,
    failed_pages=BIGINT,
    records=BIGINT,
    slices_started=BIGINT,
    slices_done=BIGINT,
    last_fetched_at=TIMESTAMP,
)
HOURLY_CHANGES_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    deliveries=BIGINT,
    changes=BIGINT,
    organizations=BIGINT,
    late_deliveries=BIGINT,
)


def deduplicate_deliveries(
    records: DataFrame, output: Table, rejects: Table, checkpoint: str
) -> None:
    """Append the first record per ``(id, updated_at)`` to ``output``; send records missing either to ``rejects``."""
    records = records.select(*DELIVERIES_SCHEMA.names)
    has_valid_key = isnotnull("id") & isnotnull("updated_at")

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        if not rejects.has_taken(progress):
            rejects.append(
                batch_df.filter(isnotnull("record_no") & ~has_valid_key), progress
            )
        if not output.has_taken(progress):
            output.append(select_first_records(batch_df), progress)

    marked_df = add_first_record_markers(
        records, records.filter(has_valid_key), ["id", "updated_at"]
    )
    drain(marked_df, checkpoint, with_materialized_batch(output.spark, process_batch))


def track_run_progress(
    pages: Mapping[Feed, DataFrame], status: Table, checkpoint: str
) -> None:
    """Maintain running page, failure, record and slice counts per feed and run, ignoring duplicate pages."""
    pages_df = reduce(
        DataFrame.unionByName,
        [add_pagination_metadata(stream, feed) for feed, stream in pages.items()],
    )
    metrics_df = pages_df.selectExpr(
        "feed",
        "run_date",
        "page_no",
        "1L AS pages",
        "bigint(NOT answered) AS failed_pages",
        "bigint(if(answered, record_count, 0)) AS records",
        "bigint(is_start) AS slices_started",
        "bigint(last) AS slices_done",
        "fetched_at AS last_fetched_at",
    )
    _upsert_running_totals(
        deduplicate_stream(metrics_df).drop("page_no"),
        status,
        ["feed", "run_date"],
        checkpoint,
    )


def count_hourly_changes(records: DataFrame, counts: Table, checkpoint: str) -> None:
    """Count deliveries, distinct changes, distinct organizations and late deliveries per event-time hour."""
    valid_df = records.dropna(subset=["id", "updated_at"]).withColumn(
        "hour_start", truncate_to_utc_hour("updated_at")
    )
    is_late = (
        micros_between("updated_at", "fetched_at") > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    deliveries_df = valid_df.select(
        "hour_start",
        lit(1).alias("deliveries"),
        is_late.cast("int").alias("late_deliveries"),
    )
    # Both distinct counts share one state store: keys with a timestamp count changes, the others count organizations.
    keys_df = valid_df.select(
        "hour_start", "id", explode(array("updated_at", lit(None))).alias("stamp")
    )
    distinct_df = deduplicate_stream(keys_df).selectExpr(
        "hour_start",
        "int(stamp IS NOT NULL) AS changes",
        "int(stamp IS NULL) AS organizations",
    )
    _upsert_running_totals(
        deliveries_df.unionByName(distinct_df, allowMissingColumns=True),
        counts,
        ["hour_start"],
        checkpoint,
    )


def _upsert_running_totals(
    increments: DataFrame, totals: Table, keys: Sequence[str], checkpoint: str
) -> None:
    """Upsert each micro-batch into a daily or hourly totals table, summing counts and keeping the latest timestamps."""
    agg_exprs = [
        (F.max if column.dataType == TIMESTAMP else F.sum)(column.name).alias(
            column.name
        )
        for column in totals.schema
        if column.name not in keys
    ]

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        if totals.has_taken(progress):
            # Streaming state only advances when the batch is evaluated, so run it even though it is already committed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            totals.replace(
                totals.read().unionByName(batch_df).groupBy(*keys).agg(*agg_exprs),
                progress,
            )

    drain(increments, checkpoint, process_batch)


def stream_dedupe_org_records(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_bytes: int | None = None
) -> DataFrame:
    """Stream the change feed and return the first delivery of each organization version.

    Results are stored in the ``first_deliveries`` table, and records missing an id or timestamp in
    ``first_deliveries_rejects``. Set ``batch_bytes`` only if the input files were written in feed order.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    output = warehouse.side_table("first_deliveries", DELIVERIES_SCHEMA)
    rejects = warehouse.side_table("first_deliveries_rejects", DELIVERIES_SCHEMA)
    records = read_stream(spark, data_dir, "org_changes", batch_bytes)
    deduplicate_deliveries(
        records, output, rejects, warehouse.checkpoint("first_deliveries")
    )
    return output.read()


def stream_feed_progress(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the pages of both feeds and return the status of each run, stored in the ``run_progress`` table."""
    warehouse = Warehouse(spark, warehouse_dir)
    status = warehouse.side_table("run_progress", RUN_PROGRESS_SCHEMA)
    pages = {
        feed: read_stream(spark, data_dir, feed.pages_table, batch_bytes)
        for feed in FEEDS
    }
    track_run_progress(pages, status, warehouse.checkpoint("run_progress"))
    return status.read()


def stream_org_change_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the change feed and return change counts per event-time hour, stored in the ``hourly_changes`` table."""
    warehouse = Warehouse(spark, warehouse_dir)
    counts = warehouse.side_table("hourly_changes", HOURLY_CHANGES_SCHEMA)
    records = read_stream(spark, data_dir, "org_changes", batch_bytes)
    count_hourly_changes(records, counts, warehouse.checkpoint("hourly_changes"))
    return counts.read()
