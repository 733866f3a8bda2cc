"""Durable ledger of a daily job's run outcomes and the input pages they were based on.

A run date counts as processed as long as its landed pages match those it was evaluated on. A late-arriving page,
slice or response changes their fingerprint, and the date is re-evaluated.

Applied runs are tracked in the table's version metadata, so they are committed atomically with its rows. Each
decision is also written to a small file in ``<table>/runs`` before the commit, and an "applied" decision is valid only
while the table confirms it. A crash at any point therefore neither loses a decision nor applies a run twice.
"""

import json
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tablesync.operators.skew import bitmap_words
from tablesync.storage.folders import Folder
from tablesync.storage.table import PendingIncrement, Table

APPLIED = "applied"
NO_CHANGE = "no_change"
FAILED = "failed"
BLOCKED = "blocked"
SKIPPED = "skipped"
REJECTED_STATUSES = (FAILED, BLOCKED)
NOW, AGAIN, EARLIER = "now", "again", "earlier"


@dataclass(frozen=True)
class RunOutcome:
    """The result of one job for one run date. ``skipped`` means a previous invocation already processed this exact run.

    ``judged`` indicates whether the decision is new (``now``), re-evaluated (``again``) or reused (``earlier``).
    """

    run_date: date
    job: str
    status: str
    rows_written: int = 0
    rows_deleted: int = 0
    table_rows: int | None = None
    error: str | None = None
    details: dict[str, int] = field(default_factory=dict)
    judged: str = NOW


@dataclass(frozen=True)
class _RunDecision:
    """A ledger entry. ``basis`` identifies the table state that a valid run was evaluated against.

    Invalid runs have no basis because they are rejected regardless of table state.
    """

    outcome: RunOutcome
    fingerprint: int | None
    basis: str | None


def compute_page_fingerprints(pages: DataFrame, read_config: str) -> dict[date, int]:
    """Hash each run date's set of page numbers with ``read_config``. Bodies are not read and duplicates are ignored."""
    bitmap_df = bitmap_words(pages, col("page_no"), "run_date")
    return dict(
        bitmap_df.groupBy("run_date")
        .agg(bit_xor(xxhash64(lit(read_config), "word_no", "word")))
        .collect()
    )


def get_applied_runs(table: Table) -> dict[date, dict[str, int]]:
    """Return the runs applied to the table, each with its ``fingerprint`` and ``version_before``."""
    return {
        date.fromisoformat(run_date): run
        for run_date, run in table.current.progress.get("runs", {}).items()
    }


def commit_run(
    table: Table,
    increment: PendingIncrement,
    run_date: date,
    fingerprint: int,
    **metadata: object,
) -> None:
    """Commit a run's pending increment and record the run in the same table version."""
    run = {
        run_date.isoformat(): {
            "fingerprint": fingerprint,
            "version_before": table.current.number,
        }
    }
    table.commit(
        increment,
        {"runs": table.current.progress.get("runs", {}) | run},
        run_date=run_date.isoformat(),
        **metadata,
    )


def roll_back_runs(table: Table, start_date: date) -> None:
    """Restore the table to the version before any run dated on or after ``start_date`` was applied."""
    if prior_versions := [
        run["version_before"]
        for run_date, run in get_applied_runs(table).items()
        if run_date >= start_date
    ]:
        table.restore(min(prior_versions))


class RunLedger:
    """Run decisions for one table. A ``blocked`` decision is valid only while the delete threshold is unchanged."""

    def __init__(self, table: Table, max_delete_share: float):
        self._table = table
        self._max_delete_share = max_delete_share
        self._folder = Folder(table.spark, f"{table.path}/runs")
        entries = [
            json.loads(self._folder.read_text(name))
            for name in self._folder.names("*.json")
        ]
        self._entries = len(entries)
        self._verdicts: dict[date, _RunDecision] = {}
        for entry in entries:
            outcome = RunOutcome(
                **entry["outcome"]
                | {"run_date": date.fromisoformat(entry["outcome"]["run_date"])}
            )
            self._verdicts[outcome.run_date] = _RunDecision(
                **entry | {"outcome": outcome}
            )

    def has_judged(self, run_date: date) -> bool:
        """Return whether a decision was ever recorded for the run date."""
        return run_date in self._verdicts

    def outcomes(self) -> dict[date, RunOutcome]:
        """Return the latest outcome per run date in date order, excluding those invalidated, e.g. by a rollback."""
        applied_runs = get_applied_runs(self._table)

        def is_valid(decision: _RunDecision) -> bool:
            if decision.outcome.status == APPLIED:
                return decision.outcome.run_date in applied_runs
            return decision.basis == self._basis(decision.outcome, applied_runs)

        return {
            run_date: decision.outcome
            for run_date, decision in sorted(self._verdicts.items())
            if is_valid(decision)
        }

    def unsettled_days(self, fingerprints: dict[date, int]) -> set[date]:
        """Return the landed run dates that have no valid decision for their current fingerprint."""
        processed_runs = {
            (run_date, self._verdicts[run_date].fingerprint)
            for run_date in self.outcomes()
        }
        return {run_date for run_date, _ in fingerprints.items() - processed_runs}

    def record(self, outcome: RunOutcome, fingerprint: int | None) -> None:
        """Persist a decision. For an applied run, this must be called before the commit."""
        decision = _RunDecision(
            outcome, fingerprint, self._basis(outcome, get_applied_runs(self._table))
        )
        self._folder.create_text(
            f"{self._entries + 1:010d}.json", json.dumps(asdict(decision), default=str)
        )
        self._entries += 1
        self._verdicts[outcome.run_date] = decision

    def _basis(
        self, outcome: RunOutcome, applied_runs: dict[date, dict[str, int]]
    ) -> str | None:
        if outcome.status == FAILED:
            return None
        version = max(
            (
                run["version_before"] + 1
                for run_date, run in applied_runs.items()
                if run_date < outcome.run_date
            ),
            default=0,
        )
        return f"version {version}" + (
            f", limit {self._max_delete_share}" if outcome.status == BLOCKED else ""
        )
