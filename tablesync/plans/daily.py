"""The three daily jobs, with their validation rules, change computation and metrics."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, last, lit, nullif, size, when

from tablesync.operators.changes import (
    DELETE,
    INSERT,
    OP,
    UNCHANGED,
    UPDATE,
    has_op,
    replace_groups,
    count_rows_per_key,
    upsert,
)
from tablesync.operators.dedupe import greatest_per_key, least_per_key
from tablesync.operators.snapshots import SnapshotSeries
from tablesync.plans.extra_fields import attribute_rows, with_attributes
from tablesync.plans.runs import DailyJob, RunSummary
from tablesync.schemas import MEMBERSHIPS, ORGANIZATIONS
from tablesync.sources.feeds import CHANGE_FEED, LISTING_FEED
from tablesync.sources.records import POSITION_COLUMNS, get_missing_fields

_FEED_ORDER = ("page_no", "record_pos")
_BAD_TIMESTAMP_REASON = "malformed: a timestamp is not ISO-8601"


class OrganizationsJob(DailyJob):
    """Upsert the latest record per run and id, overwriting all existing rows for that id even if they are newer."""

    name = "organizations"
    table_name = "organizations"
    feed = CHANGE_FEED
    columns = tuple(ORGANIZATIONS.names)

    def objection(self, run: RunSummary) -> str | None:
        return _BAD_TIMESTAMP_REASON if run.bad_timestamp else None

    def changes(self, records: DataFrame, run_dates: Sequence[date]) -> DataFrame:
        # Group a single run by id only, so that the merge can reuse the shuffle.
        keys = ["run_date", "id"] if len(run_dates) > 1 else ["id"]
        latest_df = greatest_per_key(
            records.select(*POSITION_COLUMNS, *self.columns),
            keys,
            ["updated_at", *_FEED_ORDER],
        )
        return upsert(self.table.read(), latest_df.drop(*_FEED_ORDER), step="run_date")

    def tallies(self) -> dict[str, Column]:
        return {
            "rows_written": has_op(INSERT, UPDATE),
            "rows_deleted": lit(0),
            "growth": has_op(INSERT),
        }


class ExtraFieldsJob(DailyJob):
    """Replace all rows for an id with the attributes of its first record in each run, if that record has any.

    An empty or missing table therefore gets a full load. Timestamps are ignored. Records without an id are
    quarantined by the organizations job, which reads the same feed.
    """

    name = "extra_fields"
    table_name = "org_extra_fields"
    feed = CHANGE_FEED
    columns = ("id", "organization_fields")
    keeps_rejects = False

    def changes(self, records: DataFrame, run_dates: Sequence[date]) -> DataFrame:
        source_df = records.select(*POSITION_COLUMNS, *self.columns)
        first_records_df = least_per_key(
            source_df, ["run_date", "id"], _FEED_ORDER
        ).drop(*_FEED_ORDER)
        groups_df = with_attributes(first_records_df).join(
            count_rows_per_key(self.table.read()), "id", "left"
        )

        # A run replaces the rows from the last prior run that loaded the id, falling back to the target table's rows.
        loaded_count = nullif(size("attributes"), lit(0))
        prior_runs_window = (
            Window.partitionBy("id")
            .orderBy("run_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rows_before = coalesce(
            last(loaded_count, ignorenulls=True).over(prior_runs_window),
            "stored_rows",
            lit(0),
        )
        changes_df = replace_groups(
            groups_df.withColumns({"loaded": loaded_count, "rows_before": rows_before}),
            attribute_rows(),
        )
        return changes_df.withColumn(
            OP, when(isnull("loaded"), UNCHANGED).otherwise(col(OP))
        ).drop("attributes")

    def tallies(self) -> dict[str, Column]:
        rows_deleted = when(has_op(DELETE), col("rows_before"))
        return {
            "rows_written": has_op(INSERT),
            "rows_deleted": rows_deleted,
            "growth": when(has_op(INSERT), 1).otherwise(-rows_deleted),
            "organizations_seen": has_op(DELETE, UNCHANGED),
        }


class MembershipsJob(DailyJob):
    """Sync each full snapshot: insert new ids, update rows whose timestamp differs or is null, and delete missing ids.

    After a run, the table has exactly that run's ids and timestamps, so each run is diffed against the previous one.
    """

    name = "memberships"
    table_name = "org_memberships"
    feed = LISTING_FEED
    columns = tuple(MEMBERSHIPS.names)

    def objection(self, run: RunSummary) -> str | None:
        if not run.usable_ids:
            return "empty: no record has a usable id"
        if missing_fields := get_missing_fields(self.feed, run.fields_sent):
            return f"malformed: no record has {', '.join(missing_fields)}"
        return _BAD_TIMESTAMP_REASON if run.bad_timestamp else None

    def veto(self, rows_deleted: int, stored_rows: int) -> str | None:
        # Use Fraction to avoid floating-point error, so that 0.29 of 100 rows is exactly 29.
        if rows_deleted > Fraction(str(self.rules.max_delete_share)) * stored_rows:
            return (
                f"the listing would delete {rows_deleted} of {stored_rows} memberships"
            )
        return None

    def changes(self, records: DataFrame, run_dates: Sequence[date]) -> DataFrame:
        series = SnapshotSeries(run_dates, "run_date")
        baseline_df = self.table.read().select("id", "updated_at")
        snapshots_df = series.rows(
            records.select(*POSITION_COLUMNS, *self.columns),
            _FEED_ORDER,
            start=baseline_df,
        )
        return series.changes(snapshots_df).filter(~has_op(UNCHANGED))

    def tallies(self) -> dict[str, Column]:
        row_count_delta = when(has_op(INSERT), 1).when(has_op(DELETE), -1)
        op_metrics = {
            "inserts": has_op(INSERT),
            "updates": has_op(UPDATE),
            "deletes": has_op(DELETE),
        }
        return {
            "rows_written": has_op(INSERT, UPDATE),
            "rows_deleted": has_op(DELETE),
            "growth": row_count_delta,
            **op_metrics,
        }


DAILY_JOBS = (OrganizationsJob, ExtraFieldsJob, MembershipsJob)
