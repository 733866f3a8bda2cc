"""Daily processing of landed runs: validate them, write their changes, then commit them one at a time.

A backlog of runs costs the same few Spark jobs as a single run, because the changes for all of them are computed
together. Each run still becomes its own table version. When pages arrive late for a day that later runs depend on,
the table is rolled back to the version before that day and the runs are reprocessed from there. An incrementally
loaded warehouse therefore always matches a full rebuild from the same pages.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tablesync.operators.changes import INSERT, with_op
from tablesync.operators.skew import repartition_small_scan, anti_join_keys
from tablesync.plans.ledger import (
    AGAIN,
    APPLIED,
    BLOCKED,
    EARLIER,
    FAILED,
    NO_CHANGE,
    NOW,
    REJECTED_STATUSES,
    SKIPPED,
    RunOutcome,
    RunLedger,
    commit_run,
    compute_page_fingerprints,
    roll_back_runs,
)
from tablesync.quality.completeness import (
    PAGINATION_COLUMNS,
    select_best_attempts,
    check_run_completeness,
)
from tablesync.schemas import REJECTS
from tablesync.sources.feeds import Feed, add_pagination_metadata
from tablesync.sources.records import POSITION_COLUMNS, parse_typed_records
from tablesync.storage.folders import Scratch
from tablesync.storage.table import PendingIncrement, Table
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Called with a run's outcome after its rows are written but before they are committed. Raise to abort the commit.
ApprovalCallback = Callable[[RunOutcome], None]


@dataclass(frozen=True)
class ValidationRules:
    """With ``accept_retries``, only the best attempt per URL is used, so a request that succeeded on retry does not
    invalidate its run. A snapshot is blocked if it would delete more than ``max_delete_share`` of the stored rows.
    """

    accept_retries: bool = False
    max_delete_share: float = 1.0


DEFAULT_RULES = ValidationRules()


@dataclass(frozen=True)
class RunSummary:
    """Validation results for a landed run. If ``fault`` is set, its records were not parsed."""

    fault: str | None = None
    retries: dict[str, int] = field(default_factory=dict)
    usable_ids: int = 0
    unusable_ids: int = 0
    fields_sent: int = 0
    bad_timestamp: bool = False


@dataclass(frozen=True)
class StagedRuns:
    """Landed runs, validated and parsed once and shared by all jobs that read their feed."""

    summaries: dict[date, RunSummary] = field(default_factory=dict)
    records: DataFrame | None = None


def stage_runs(
    pages: DataFrame,
    feed: Feed,
    columns: Collection[str],
    days: Collection[date],
    rules: ValidationRules,
    scratch: Scratch,
) -> StagedRuns:
    """Check each day's run for completeness from its pagination metadata, then parse only the complete runs."""
    if not days:
        return StagedRuns()
    summaries = dict.fromkeys(days, RunSummary("no pages landed"))
    attempts = selected = add_pagination_metadata(
        _filter_by_run_dates(pages, days), feed
    ).select(*PAGINATION_COLUMNS)
    retries = {}
    if rules.accept_retries:
        attempts = scratch.keep(attempts)
        selected = scratch.keep(select_best_attempts(attempts))
        totals = struct(
            *(
                F.sum(name).alias(name)
                for name in ("superseded_pages", "recovered_requests")
            )
        )
        retries = {
            day: stats.asDict()
            for day, stats in selected.groupBy("run_date").agg(totals).collect()
        }
    for result in check_run_completeness(selected).collect():
        summaries[result.run_date] = RunSummary(
            _get_failure_reason(result), retries.get(result.run_date, {})
        )
    complete_days = [day for day in days if not summaries[day].fault]
    if not complete_days:
        return StagedRuns(summaries)

    pages = repartition_small_scan(_filter_by_run_dates(pages, complete_days))
    if rules.accept_retries:
        pages = anti_join_keys(
            pages,
            _filter_by_run_dates(attempts, complete_days).join(
                selected, "page_no", "left_anti"
            ),
            "page_no",
        )
    parsed = parse_typed_records(pages, feed, columns)
    records = scratch.keep(
        parsed.withColumn("record", when(isnull("id"), to_json("record")))
    )
    quality_metrics = struct(
        count("id").alias("usable_ids"),
        count_if(isnull("id")).alias("unusable_ids"),
        bit_or("fields_sent").alias("fields_sent"),
        bool_or("bad_timestamp").alias("bad_timestamp"),
    )
    run_stats = records.groupBy("run_date").agg(quality_metrics).collect()
    return StagedRuns(
        summaries
        | {day: replace(summaries[day], **stats.asDict()) for day, stats in run_stats},
        records,
    )


class DailyJob(ABC):
    """Base class for jobs that sync one warehouse table with one feed. Subclasses compute each run's changes.

    Each invocation calls :meth:`plan`, then :meth:`prepare` and :meth:`publish` for the days in order.
    """

    name: str
    table_name: str
    feed: Feed
    columns: Sequence[str]
    keeps_rejects = True

    def __init__(self, warehouse: Warehouse, rules: ValidationRules = DEFAULT_RULES):
        self.rules = rules
        self._warehouse = warehouse
        self._table_rows: int | None = None
        self._fingerprints: dict[date, int] = {}
        self._standing: dict[date, RunOutcome] = {}
        self._staged = StagedRuns()
        self._drafts: dict[date, dict[Table, PendingIncrement]] = {}

    @abstractmethod
    def changes(self, records: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return each run's changes with its ``run_date``, assuming the runs are applied in order."""

    @abstractmethod
    def tallies(self) -> dict[str, Column]:
        """Return the metrics to sum per run, including ``rows_written``, ``rows_deleted`` and net row ``growth``."""

    def objection(self, run: RunSummary) -> str | None:
        """Return the reason to reject a complete run based on its records, or None to accept it."""
        return None

    def veto(self, rows_deleted: int, stored_rows: int) -> str | None:
        """Return the reason to block a valid run based on the rows it would delete, or None to allow it."""
        return None

    @cached_property
    def table(self) -> Table:
        return self._warehouse.table(self.table_name)

    @cached_property
    def rejects(self) -> Table:
        return self._warehouse.side_table(f"{self.table_name}_rejects", REJECTS)

    @cached_property
    def ledger(self) -> RunLedger:
        return RunLedger(self.table, self.rules.max_delete_share)

    def plan(self, pages: DataFrame) -> set[date]:
        """Find the days to process, and roll back the later runs that must be reprocessed.

        Return the days to report: those to process, plus those that remain rejected.
        """
        self._table_rows = self.table.count()
        self._fingerprints = compute_page_fingerprints(
            pages, "best attempts" if self.rules.accept_retries else "all attempts"
        )
        prior_outcomes = {
            day: replace(outcome, judged=EARLIER)
            for day, outcome in self.ledger.outcomes().items()
        }
        valid_days = {
            day for day, outcome in prior_outcomes.items() if outcome.status != FAILED
        }
        pending_days = self.ledger.unsettled_days(self._fingerprints)

        last_missing_day = max(valid_days - self._fingerprints.keys(), default=date.min)
        for day in [day for day in pending_days if day < last_missing_day]:
            pending_days.remove(day)
            prior_outcomes[day] = self.failure(
                day,
                f"too late: the run of {last_missing_day} follows it, and its pages are gone",
            )

        late_days = {
            day
            for day in pending_days - valid_days
            if day < max(valid_days, default=day)
        }
        if first_day := min(
            pending_days - self._unsound_days(pages, late_days), default=None
        ):
            pending_days |= {day for day in valid_days if day > first_day}
            version = self.table.current
            roll_back_runs(self.rejects, first_day)
            roll_back_runs(self.table, first_day)
            if self.table.current is not version:
                self._table_rows = self.table.count()
        self._standing = {
            day: outcome
            for day, outcome in prior_outcomes.items()
            if day not in pending_days
        }
        return pending_days | {
            day
            for day, outcome in self._standing.items()
            if outcome.status in REJECTED_STATUSES
        }

    def is_due(self, day: date) -> bool:
        """Return whether this invocation must process the day, including days on which only another feed landed."""
        return day not in self._standing

    def is_ready_for(self, day: date) -> bool:
        """Return whether the day can be published without calling :meth:`prepare` again."""
        return not self.is_due(day) or day in self._staged.summaries

    def prepare(self, staged: StagedRuns, first_day: date = date.min) -> None:
        """Write the changes of the staged runs that are pending and valid, without making them visible to readers."""
        self.abandon()
        pending = {
            day: run
            for day, run in sorted(staged.summaries.items())
            if day >= first_day and self.is_due(day)
        }
        if valid_days := [
            day for day, run in pending.items() if not self._refusal(run)
        ]:
            records = _filter_by_run_dates(staged.records, valid_days)
            self._draft(
                self.table,
                self.changes(records.filter("id IS NOT NULL"), valid_days),
                valid_days,
                self.tallies(),
            )
            if self.keeps_rejects and any(
                pending[day].unusable_ids for day in valid_days
            ):
                rejected = records.filter("id IS NULL").selectExpr(
                    *POSITION_COLUMNS, "'bad_id' AS reason", "record AS text"
                )
                self._draft(
                    self.rejects,
                    with_op(rejected.distinct(), INSERT),
                    valid_days,
                    {"rejected": lit(1)},
                )
        self._staged = staged

    def publish(self, day: date, approve: ApprovalCallback | None = None) -> RunOutcome:
        """Record the day's outcome in the ledger, and commit its run if it is applied."""
        if prior_outcome := self._standing.get(day):
            skipped = RunOutcome(
                day, self.name, SKIPPED, table_rows=self._table_rows, judged=EARLIER
            )
            return (
                prior_outcome if prior_outcome.status in REJECTED_STATUSES else skipped
            )

        outcome = replace(
            self._judge(day), judged=AGAIN if self.ledger.has_judged(day) else NOW
        )
        if outcome.status == APPLIED and approve:
            approve(outcome)
        increments = (
            {} if outcome.status in REJECTED_STATUSES else self._drafts.pop(day)
        )
        to_commit = {
            table: increment
            for table, increment in increments.items()
            if increment.part
        }
        if self.rejects in to_commit:
            commit_run(
                self.rejects, to_commit[self.rejects], day, self._fingerprints[day]
            )
        self.ledger.record(outcome, self._fingerprints.get(day))
        if self.table in to_commit:
            commit_run(
                self.table,
                to_commit[self.table],
                day,
                self._fingerprints[day],
                table_rows=outcome.table_rows,
            )
        if outcome.status == BLOCKED:
            # The later runs' changes were computed assuming this run would be applied.
            self._discard_drafts()
        self._table_rows = outcome.table_rows
        log.log(logging.WARNING if outcome.error else logging.INFO, "%s", outcome)
        return outcome

    def failure(self, day: date, error: str) -> RunOutcome:
        """Build the outcome for a failed day that left the table unchanged."""
        return RunOutcome(
            day, self.name, FAILED, table_rows=self._table_rows, error=error
        )

    def abandon(self) -> None:
        """Clear the prepared but unpublished runs, and discard their pending increments."""
        self._staged = StagedRuns()
        self._discard_drafts()

    def _judge(self, day: date) -> RunOutcome:
        run = self._staged.summaries[day]
        if rejection_reason := self._refusal(run):
            return replace(self.failure(day, rejection_reason), details=run.retries)
        if day not in self._drafts:
            self.prepare(self._staged, day)
        counts = run.retries | {
            name: n
            for increment in self._drafts[day].values()
            for name, n in increment.counts.items()
        }
        written, deleted, growth = (
            counts.pop(name) for name in ("rows_written", "rows_deleted", "growth")
        )
        if block_reason := self.veto(deleted, self._table_rows):
            return replace(
                self.failure(day, block_reason), status=BLOCKED, details=counts
            )
        status = APPLIED if self._drafts[day][self.table].part else NO_CHANGE
        return RunOutcome(
            day,
            self.name,
            status,
            written,
            deleted,
            self._table_rows + growth,
            details=counts,
        )

    def _refusal(self, run: RunSummary) -> str | None:
        return run.fault or self.objection(run)

    def _unsound_days(self, pages: DataFrame, days: Collection[date]) -> set[date]:
        """Return the days that fail validation, so that an invalid late run does not trigger reprocessing."""
        with Scratch(self.table.spark) as scratch:
            staged = stage_runs(
                pages, self.feed, self.columns, days, self.rules, scratch
            )
        return {day for day, run in staged.summaries.items() if self._refusal(run)}

    def _draft(
        self,
        table: Table,
        changes: DataFrame,
        days: Sequence[date],
        metrics: dict[str, Column],
    ) -> None:
        for day, increment in table.draft_days(
            changes, "run_date", days, metrics
        ).items():
            self._drafts.setdefault(day, {})[table] = increment

    def _discard_drafts(self) -> None:
        while self._drafts:
            for table, increment in self._drafts.popitem()[1].items():
                table.discard(increment)


def _filter_by_run_dates(df: DataFrame, days: Collection[date]) -> DataFrame:
    return df.filter(col("run_date").isin(*days))


def _get_failure_reason(result: Row) -> str | None:
    if result.complete:
        return None
    return (
        f"incomplete: {result.bad_pages} bad pages, {result.dangling_links} links to pages that never landed, "
        f"{result.start_pages} slices started and {result.last_pages} ended"
    )
