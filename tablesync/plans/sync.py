"""Incrementally sync the warehouse from landed pages."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import batched, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tablesync.plans.daily import (
    DAILY_JOBS,
    ExtraFieldsJob,
    MembershipsJob,
    OrganizationsJob,
)
from tablesync.plans.ledger import (
    AGAIN,
    APPLIED,
    FAILED,
    REJECTED_STATUSES,
    RunOutcome,
    get_applied_runs,
)
from tablesync.plans.runs import (
    DEFAULT_RULES,
    ApprovalCallback,
    DailyJob,
    ValidationRules,
    StagedRuns,
    stage_runs,
)
from tablesync.schemas import BIGINT, DATE, STORED_TABLES, STRING, schema_of, types_of
from tablesync.session import SparkThreadPool
from tablesync.sources.feeds import Feed
from tablesync.sources.inputs import read_input, create_small_df
from tablesync.storage.folders import Scratch
from tablesync.storage.table import MAX_DAYS_PER_WRITE
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PageReader = Callable[[Feed], DataFrame]

OUTCOMES_SCHEMA = schema_of(
    run_date=DATE,
    job=STRING,
    status=STRING,
    rows_written=BIGINT,
    rows_deleted=BIGINT,
    table_rows=BIGINT,
    error=STRING,
)
GUARDED_RUNS_SCHEMA = schema_of(
    run_date=DATE,
    status=STRING,
    stored_rows=BIGINT,
    inserts=BIGINT,
    updates=BIGINT,
    deletes=BIGINT,
    table_rows=BIGINT,
)
RULES_WITH_RETRIES = ValidationRules(accept_retries=True)
EARLY_START = datetime(2025, 4, 1, 12, tzinfo=UTC)


def sync_warehouse(
    warehouse: Warehouse,
    read_pages: PageReader,
    job_types: Sequence[type[DailyJob]] = DAILY_JOBS,
    rules: ValidationRules = DEFAULT_RULES,
    *,
    keep_going: bool = True,
    approve: ApprovalCallback | None = None,
    days_per_write: int = MAX_DAYS_PER_WRITE,
) -> list[RunOutcome]:
    """Run the jobs in order for each run date with new or changed pages, and for the dates that depend on those.

    Dates are processed chronologically. Returns the outcomes for these dates and for those that remain rejected.

    A rejected run is always reported as an outcome. Any other error is reported as an outcome if ``keep_going`` is
    set and raised otherwise; the next sync retries its date.
    """
    spark = warehouse.spark
    jobs = [job_type(warehouse, rules) for job_type in job_types]
    run_dates, planning_errors = _plan_run_dates(spark, jobs, read_pages)
    runnable_jobs = [job for job in jobs if job not in planning_errors]
    outcomes = []
    for date_batch in batched(run_dates, days_per_write):
        with Scratch(spark) as scratch:
            _log_errors(
                _prepare_jobs(spark, runnable_jobs, read_pages, date_batch, scratch)
            )
            for run_date, job in product(date_batch, jobs):
                try:
                    if job in planning_errors:
                        raise planning_errors[job]
                    if not job.is_ready_for(run_date):
                        _prepare_jobs(spark, [job], read_pages, [run_date], scratch)[
                            0
                        ].result()
                    outcomes.append(job.publish(run_date, approve))
                except Exception as error:
                    # Later drafts depend on the failed run, so discard them and prepare each run individually.
                    job.abandon()
                    if not keep_going:
                        raise
                    log.exception("%s failed on the run of %s", job.name, run_date)
                    outcomes.append(job.failure(run_date, _format_error(error)))

    # The runs are already committed, so a compaction failure only affects performance and is not raised.
    applied_jobs = {outcome.job for outcome in outcomes if outcome.status == APPLIED}
    with SparkThreadPool(spark) as pool:
        _log_errors(
            [
                pool.submit(job.table.compact_if_due)
                for job in jobs
                if job.name in applied_jobs
            ]
        )
    return outcomes


def create_page_reader(spark: SparkSession, data_dir: str) -> PageReader:
    """Create a reader for the two landed page tables in ``data_dir``."""
    return lambda feed: read_input(spark, data_dir, feed.pages_table)


def create_retried_page_reader(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> PageReader:
    """Create a reader for pages that include retried requests, optionally limited to those fetched by ``until``."""
    has_landed = col("fetched_at") <= until if until else lit(True)
    return lambda feed: read_input(
        spark, data_dir, f"{feed.pages_table}_retried"
    ).filter(has_landed)


def outcomes_to_df(
    spark: SparkSession, outcomes: Iterable[RunOutcome], metrics: Sequence[str] = ()
) -> DataFrame:
    """Convert outcomes to a DataFrame with the given ``metrics`` from their details. Missing metrics default to 0."""
    rows = (
        asdict(outcome) | dict.fromkeys(metrics, 0) | outcome.details
        for outcome in outcomes
    )
    return create_small_df(
        spark,
        rows,
        schema_of(**types_of(OUTCOMES_SCHEMA), **dict.fromkeys(metrics, BIGINT)),
    )


def get_warehouse_status(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct id count, number of applied runs and last run date of each synced table."""
    status_dfs = []
    for name in STORED_TABLES:
        table = warehouse.table(name)
        commit_count = sum("run_date" in version.report for version in table.history())
        status_dfs.append(
            table.read().agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct("id").alias("distinct_ids"),
                lit(commit_count).cast("bigint").alias("runs_applied"),
                lit(max(get_applied_runs(table), default=None))
                .cast("date")
                .alias("last_run_date"),
            )
        )
    return reduce(DataFrame.unionByName, status_dfs)


def _plan_run_dates(
    spark: SparkSession, jobs: Sequence[DailyJob], read_pages: PageReader
) -> tuple[list[date], dict[DailyJob, BaseException]]:
    """Return the run dates that any job must report on, and the error for each job whose planning failed.

    A job whose planning failed is failed for every date, since it could otherwise skip a run found only in its feed.
    """
    with SparkThreadPool(spark) as pool:
        futures = {
            job: pool.submit(lambda job: job.plan(read_pages(job.feed)), job)
            for job in jobs
        }
    errors = {
        job: future.exception() for job, future in futures.items() if future.exception()
    }
    run_dates = sorted(
        {
            run_date
            for job in jobs
            if job not in errors
            for run_date in futures[job].result()
        }
    )
    if errors and not run_dates:
        # There is no run date to report the error under, so raise it rather than look like a successful no-op.
        raise next(iter(errors.values()))
    return run_dates, errors


def _prepare_jobs(
    spark: SparkSession,
    jobs: Sequence[DailyJob],
    read_pages: PageReader,
    run_dates: Sequence[date],
    scratch: Scratch,
) -> list[Future]:
    """Stage each feed once and write each job's drafts. Nothing is committed, so the jobs run concurrently."""

    def stage_feed(feed: Feed) -> StagedRuns:
        feed_jobs = [job for job in jobs if job.feed is feed]
        due_dates = [
            run_date
            for run_date in run_dates
            if any(job.is_due(run_date) for job in feed_jobs)
        ]
        columns = {name for job in feed_jobs for name in job.columns}
        return stage_runs(
            read_pages(feed), feed, columns, due_dates, feed_jobs[0].rules, scratch
        )

    def prepare_job(job: DailyJob) -> None:
        job.prepare(staging_futures[job.feed].result())

    with SparkThreadPool(spark) as pool:
        staging_futures = {
            feed: pool.submit(stage_feed, feed) for feed in {job.feed for job in jobs}
        }
        return [pool.submit(prepare_job, job) for job in jobs]


def _log_errors(steps: Iterable[Future]) -> None:
    for error in filter(None, map(Future.exception, steps)):
        log.warning("carrying on after an error: %s", _format_error(error))


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}".splitlines()[0]


def _sync_and_read_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    job_type: type[DailyJob],
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    sync_warehouse(
        warehouse, create_page_reader(spark, data_dir), [job_type], keep_going=False
    )
    return warehouse.read(job_type.table_name)


def sync_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert every valid change feed run into the organizations table and return the table.

    The whole run is rejected if a page is missing or invalid, or a timestamp is malformed. Records without a valid id
    are written to ``organizations_rejects``.
    """
    return _sync_and_read_table(spark, data_dir, warehouse_dir, OrganizationsJob)


def sync_extra_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace stored attributes from every complete change feed run and return the table."""
    return _sync_and_read_table(spark, data_dir, warehouse_dir, ExtraFieldsJob)


def sync_memberships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply each valid snapshot to the memberships table in order and return the table.

    Incomplete, empty or malformed snapshots are rejected before any rows are deleted. Records without a valid id
    are written to ``org_memberships_rejects``.
    """
    return _sync_and_read_table(spark, data_dir, warehouse_dir, MembershipsJob)


def sync_all(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the three daily jobs for every landed run date, continuing on failure, and report each outcome."""
    outcomes = sync_warehouse(
        Warehouse(spark, warehouse_dir, data_dir), create_page_reader(spark, data_dir)
    )
    return outcomes_to_df(spark, outcomes)


def sync_with_retried_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the three daily jobs on pages that include retried requests, and report each outcome.

    The latest successful attempt per URL is used, so a run is accepted once every request has succeeded. The report
    adds ``superseded_pages`` (ignored attempts) and ``recovered_requests`` (successful requests with failed attempts).
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    outcomes = sync_warehouse(
        warehouse, create_retried_page_reader(spark, data_dir), rules=RULES_WITH_RETRIES
    )
    return outcomes_to_df(spark, outcomes, ["superseded_pages", "recovered_requests"])


def sync_memberships_guarded(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_delete_share: float = 0.25,
) -> DataFrame:
    """Sync memberships, blocking any snapshot that would delete more than ``max_delete_share`` of the stored rows.

    Reads the retried pages with strict validation: any failed request makes its run ``invalid``. Returns one row per
    run with the changes it applied or, if ``blocked``, would have applied.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    rules = ValidationRules(max_delete_share=max_delete_share)
    sync_warehouse(
        warehouse,
        create_retried_page_reader(spark, data_dir),
        [MembershipsJob],
        rules,
        keep_going=False,
    )

    # Derive row counts backwards from the table: a run that stays invalid is not re-evaluated when an earlier one changes.
    job = MembershipsJob(warehouse, rules)
    report_rows = []
    row_count = job.table.count()
    for run in reversed(job.ledger.outcomes().values()):
        run_status = {
            "run_date": run.run_date,
            "status": "invalid" if run.status == FAILED else run.status,
        }
        row_delta = (
            run.details["inserts"] - run.details["deletes"]
            if run.status == APPLIED
            else 0
        )
        report_rows.append(
            run_status
            | run.details
            | {"stored_rows": row_count - row_delta, "table_rows": row_count}
        )
        row_count -= row_delta
    return create_small_df(spark, reversed(report_rows), GUARDED_RUNS_SCHEMA)


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass the per-job error handling."""


def sync_all_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between a write and its commit, restart the sync, and return the warehouse status.

    The first sync crashes before its first commit, leaving a run written but unpublished. The second completes the
    work, and the third is a no-op. Each sync relies only on persisted state.
    """
    warehouse = Warehouse(spark, seed_dir=data_dir)
    read_pages = create_page_reader(spark, data_dir)

    def crash_before_commit(run: RunOutcome) -> None:
        log.info("stopping before %s commits the run of %s", run.job, run.run_date)
        raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        sync_warehouse(
            warehouse,
            read_pages,
            keep_going=False,
            approve=crash_before_commit,
            days_per_write=1,
        )
    for _ in range(2):
        sync_warehouse(warehouse, read_pages, keep_going=False)
    return get_warehouse_status(warehouse)


def resync_late_landings(
    spark: SparkSession, data_dir: str, *, moment: datetime = EARLY_START
) -> DataFrame:
    """Simulate late-arriving data: sync pages landed by ``moment``, then all pages, and return the tables after each.

    The second sync applies late pages, slices, runs and newer responses to the same warehouse, and a third is a
    no-op. Rows from the three tables are tagged with ``start_no`` (the sync number) and ``table_name``.
    """
    warehouse = Warehouse(spark, seed_dir=data_dir)
    table_dfs = []
    for sync_no, until in enumerate([moment, None, None], 1):
        read_pages = create_retried_page_reader(spark, data_dir, until)
        for run in sync_warehouse(
            warehouse, read_pages, rules=RULES_WITH_RETRIES, keep_going=False
        ):
            if run.judged == AGAIN or run.status in REJECTED_STATUSES:
                log.info("start %d: %s", sync_no, run)
        if sync_no < 3:
            label = f"{sync_no} AS start_no"
            table_dfs += [
                warehouse.read(name).selectExpr(label, f"'{name}' AS table_name", "*")
                for name in STORED_TABLES
            ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)
