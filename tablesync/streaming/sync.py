"""Streaming jobs that sync the organizations, attributes and memberships tables as pages and records arrive.

Each job processes the available input and returns. Restarting on the same warehouse applies each batch exactly once.
"""

import logging
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    struct,
    to_json,
    unix_date,
    when,
)

from tablesync.functions.instants import utc_midnight
from tablesync.operators.changes import (
    INSERT,
    UPDATE,
    delete_keys,
    replicate_for_duplicate_keys,
    with_op,
    count_rows_per_key,
)
from tablesync.plans.daily import MembershipsJob
from tablesync.plans.extra_fields import (
    get_last_delivered_attributes,
    flatten,
    load_runs,
)
from tablesync.plans.sync import outcomes_to_df, sync_warehouse
from tablesync.schemas import DATE, ORGANIZATIONS, PAGES, REJECTS, STRING, schema_of
from tablesync.sources.feeds import CHANGE_FEED, is_successful_response
from tablesync.sources.inputs import read_input
from tablesync.sources.records import (
    POSITION_COLUMNS,
    pages_to_rejects,
    parse_typed_records,
)
from tablesync.storage.folders import Scratch
from tablesync.storage.table import Progress, Table, TableVersion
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
    aggregate_key_state,
)

log = logging.getLogger(__name__)

_RANK_COLUMNS = ("run_date", "updated_at", "page_no", "record_pos")
_ATTRIBUTE_RECORD_COLUMNS = ("record_no", "run_date", "id", "organization_fields")
_LANDED_FILES_SCHEMA = schema_of(file=STRING, run_date=DATE)


def merge_organization_pages(
    pages: DataFrame, table: Table, rejects: Table, checkpoint: str
) -> None:
    """Merge change-feed pages in any arrival order, without waiting for their run to complete.

    State stores the highest rank seen per id, ordered by run and then by recency. Only the record with that rank is
    merged, so a late page cannot overwrite a later run. Unreadable pages and records are written to ``rejects`` once,
    even if redelivered; state stores only their position.
    """
    validated_df = _parse_records_and_rejects(pages, ["id", "created_at", "updated_at"])
    reject_position = when(isnotnull("reject"), col("place")).alias("fault_place")
    state_df = aggregate_key_state(
        validated_df, [col("row.id"), reject_position], best=F.max("rank")
    )
    selected_position = when(isnotnull("best"), _record_position("best.")).when(
        col("is_new"), col("fault_place")
    )
    incoming_df = _parse_records_and_rejects(pages, ORGANIZATIONS.names).drop("rank")
    marked_df = incoming_df.unionByName(
        state_df.select(selected_position.alias("wanted")), allowMissingColumns=True
    )
    with Scratch(table.spark) as scratch:
        # A merge never changes an existing id's row count, so read the table once at startup instead of per batch.
        duplicate_keys_df = scratch.keep(
            count_rows_per_key(table.read()).filter("stored_rows > 1")
        )

        def process_batch(batch_df: DataFrame, progress: Progress) -> None:
            def select_marked(struct_col: str) -> DataFrame:
                markers_df = batch_df.filter("wanted IS NOT NULL").selectExpr(
                    "wanted AS place"
                )
                matched_df = (
                    batch_df.filter(isnotnull(struct_col))
                    .select("place", struct_col)
                    .join(markers_df, "place", "left_semi")
                )
                return matched_df.dropDuplicates(["place"]).select(f"{struct_col}.*")

            if not rejects.has_taken(progress):
                rejects.append(select_marked("reject"), progress)
            if not table.has_taken(progress):
                latest_df = select_marked("row")
                table.apply(
                    with_op(latest_df, UPDATE).unionByName(
                        replicate_for_duplicate_keys(latest_df, duplicate_keys_df)
                    ),
                    progress,
                )

        drain(
            marked_df, checkpoint, with_materialized_batch(table.spark, process_batch)
        )


def _parse_records_and_rejects(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Parse pages into valid records (``rank``, ``row``) and bad records or pages (``reject``), keyed by ``place``."""
    reason = when(isnull("id"), "bad_id").when(col("bad_timestamp"), "bad_timestamp")
    reject = struct(
        *POSITION_COLUMNS, reason.alias("reason"), to_json("record").alias("text")
    )
    records = parse_typed_records(
        pages.filter(is_successful_response()), CHANGE_FEED, columns
    ).select(
        _record_position().alias("place"),
        when(reason.isNull(), struct(*_RANK_COLUMNS)).alias("rank"),
        when(reason.isNull(), struct(*columns)).alias("row"),
        when(reason.isNotNull(), reject).alias("reject"),
    )
    page_error = when(col("http_status") == 200, "bad_body").otherwise("http_error")
    failed_pages_df = pages_to_rejects(
        pages.filter(~is_successful_response()), page_error
    )
    page_rejects_df = failed_pages_df.select(
        _record_position().alias("place"), struct("*").alias("reject")
    )
    return records.unionByName(page_rejects_df, allowMissingColumns=True)


def _record_position(prefix: str = "") -> Column:
    return struct(f"{prefix}page_no", f"{prefix}record_pos")


def replace_attributes(
    records: DataFrame,
    read_feed: Callable[[], DataFrame],
    table: Table,
    checkpoint: str,
) -> None:
    """Load attributes incrementally from feed records, matching the daily loads regardless of arrival order.

    For in-order records, state identifies the first record per id and run, even if the run spans several batches. A
    run's state expires once the stream is a day past it. The table tracks a high-water mark of the feed position; ids
    whose records arrive at or below that mark are recomputed from the full feed.
    """
    records = records.select(*_ATTRIBUTE_RECORD_COLUMNS).filter("id IS NOT NULL")
    watermarked_df = records.withColumn(
        "run_start", utc_midnight("run_date")
    ).withWatermark("run_start", "1 day")
    feed_position = array(unix_date("run_date").cast("bigint"), "record_no")

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        if table.has_taken(progress):
            return
        high_water_mark = table.current.progress.get("feed place", [])
        base_version = table.current.progress.get(
            "version before the stream", table.current.number
        )
        incoming_df = batch_df.filter("record_no IS NOT NULL")
        min_position, max_position = incoming_df.agg(
            F.min(feed_position), F.max(feed_position)
        ).first()
        new_progress = {
            **progress,
            "feed place": max(high_water_mark, max_position or []),
            "version before the stream": base_version,
        }
        if min_position and min_position <= high_water_mark:
            log.warning(
                "records have landed out of feed order, so their ids are loaded anew into %s",
                table.path,
            )
            base_df = table.read(
                table.version(base_version) if base_version else TableVersion()
            )
            table.apply(
                _build_reload_changes(
                    incoming_df.select("id").distinct(), read_feed(), base_df
                ),
                new_progress,
            )
        else:
            load_runs(table, select_first_records(batch_df), new_progress)
        if not table.has_taken(progress):
            table.note(new_progress)

    drain(
        add_first_record_markers(records, watermarked_df, ["run_start", "id"]),
        checkpoint,
        with_materialized_batch(table.spark, process_batch),
    )


def _build_reload_changes(
    ids: DataFrame, records: DataFrame, base_df: DataFrame
) -> DataFrame:
    """Build changes that reload attributes for ``ids`` from ``records``, falling back to their rows in ``base_df``."""
    latest_df = get_last_delivered_attributes(
        records.select(*_ATTRIBUTE_RECORD_COLUMNS).join(ids, "id", "left_semi")
    )
    restored_df = base_df.join(
        ids.join(latest_df, "id", "left_anti"), "id", "left_semi"
    )
    return delete_keys(base_df, ids).unionByName(
        with_op(flatten(latest_df).unionByName(restored_df), INSERT)
    )


class ListingStream:
    """Defers listing pages until their run ends, then validates and applies the run with the daily memberships job.

    A run is as large as the memberships table, so its pages are not copied: the stream only records which files
    contain which runs. If pages arrive after their run was processed, the whole run is reprocessed.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._files = warehouse.side_table(
            "org_memberships_landed_files", _LANDED_FILES_SCHEMA
        )

    def follow(self, pages: DataFrame) -> None:
        """Register new files and process every run for which a later run has started."""
        files_df = pages.select(col("_metadata.file_path").alias("file"), "run_date")
        drain(files_df, self._warehouse.checkpoint("org_memberships"), self._take)

    def finish(self) -> None:
        """Signal the end of input and process the pending run."""
        self._judge(input_ended=True)

    def outcomes(self) -> DataFrame:
        """Return the outcome of each processed run and its reason."""
        return outcomes_to_df(
            self._warehouse.spark,
            MembershipsJob(self._warehouse).ledger.outcomes().values(),
        )

    def _take(self, batch_df: DataFrame, progress: Progress) -> None:
        if not self._files.has_taken(progress):
            self._files.append(batch_df.distinct(), progress)
        self._judge(input_ended=False)

    def _judge(self, input_ended: bool) -> None:
        manifest = self._files.read().collect()
        run_dates = sorted({run_date for _, run_date in manifest})
        if run_dates and not (
            input_ended
            or MembershipsJob(self._warehouse).ledger.has_judged(run_dates[-1])
        ):
            run_dates.pop()
        if run_dates:
            files = sorted(
                {
                    unquote(file)
                    for file, run_date in manifest
                    if run_date <= run_dates[-1]
                }
            )
            pages = (
                self._warehouse.spark.read.schema(PAGES)
                .parquet(*files)
                .filter(col("run_date") <= run_dates[-1])
            )
            sync_warehouse(
                self._warehouse, lambda feed: pages, [MembershipsJob], keep_going=False
            )


def stream_sync_organizations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the change-feed pages into the organizations table, and return the table.

    Rejected pages and records are written to the ``organizations_rejects`` table.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    table = warehouse.table("organizations")
    rejects = warehouse.side_table("organizations_rejects", REJECTS)
    pages = read_stream(spark, data_dir, "org_pages", batch_bytes)
    merge_organization_pages(
        pages, table, rejects, warehouse.checkpoint("organizations")
    )
    return table.read()


def stream_sync_extra_fields(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the typed change feed into the attribute table, and return the table.

    An out-of-order batch triggers a full scan of the feed, so set ``batch_bytes`` only if the input files were
    written in feed order.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    table = warehouse.table("org_extra_fields")
    records = read_stream(spark, data_dir, "org_changes", batch_bytes)
    read_feed = partial(read_input, spark, data_dir, "org_changes")
    replace_attributes(
        records, read_feed, table, warehouse.checkpoint("org_extra_fields")
    )
    return table.read()


def stream_sync_memberships(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_bytes: int | None = None,
    input_ended: bool = False,
) -> DataFrame:
    """Stream the listing pages into the memberships table, never deleting on a partial listing, and return the table.

    More slices of the latest run may still arrive, so it stays pending until the next invocation unless
    ``input_ended`` is set. A dry run (no ``warehouse_dir``) cannot resume, so it processes that run immediately. Set
    ``batch_bytes`` only if each run's files were written before those of the next run.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    listings = ListingStream(warehouse)
    listings.follow(read_stream(spark, data_dir, "membership_pages", batch_bytes))
    if input_ended or not warehouse_dir:
        listings.finish()
    return warehouse.read("org_memberships")
