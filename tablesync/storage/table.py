"""A versioned Parquet table with atomic commits whose cost is proportional to the size of the change.

Plain Parquet has no MERGE, and rewriting a large table every day is too expensive. Tables therefore use
merge-on-read: base rows and directories of increments are reconciled at query time and periodically compacted::

    <table>/data/<name>/                immutable Parquet files
    <table>/versions/0000000007.json    manifest of the directories in version 7

Written rows are invisible until a manifest references their directory. A job that fails midway therefore leaves
the table unchanged, and earlier versions stay readable. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tablesync.functions.instants import day_position
from tablesync.operators.changes import (
    INSERT,
    OP,
    OPS,
    REMOVING,
    TURN,
    UNCHANGED,
    apply_changes,
    fits_broadcast,
    has_op,
    with_op,
)
from tablesync.schemas import INT, STRING, schema_of, types_of
from tablesync.sources.inputs import create_small_df
from tablesync.storage.folders import Folder

log = logging.getLogger(__name__)

# Increments slow down reads. The table is compacted once its updates and deletes exceed this fraction of the base size.
REWRITE_SHARE = 0.5

# Longer backlogs are written in batches to limit the number of metrics and open files per job.
MAX_DAYS_PER_WRITE = 31

Progress = Mapping[str, int | str | dict | list]


@dataclass(frozen=True)
class TablePart:
    """A data directory of a table. Increments are applied in ``turn`` order and record their number of ``removals``."""

    folder: str
    size: int
    turn: int = 0
    removals: int = 0


@dataclass(frozen=True)
class PendingIncrement:
    """An increment that is staged but not yet committed. ``part`` is None if it contains no changes."""

    part: TablePart | None
    counts: dict[str, int]


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. ``progress`` tracks what has been processed from each source."""

    number: int = 0
    base: list[TablePart] = field(default_factory=list)
    increments: list[TablePart] = field(default_factory=list)
    progress: Progress = field(default_factory=dict)
    report: dict[str, object] = field(default_factory=dict)

    @property
    def last_turn(self) -> int:
        return max((part.turn for part in self.increments), default=0)

    @property
    def removals(self) -> int:
        return sum(part.removals for part in self.increments)


class Table:
    """A table handle, pinned to the latest version at the time it was opened or to its own most recent commit.

    Increments add the columns ``op`` and ``turn``, so a table whose schema uses either name can only be overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str = "id",
        on_change: Callable[["Table"], None] = lambda table: None,
    ):
        self._on_change = on_change
        self.spark = spark
        self.schema = schema
        self.key = key
        self._folder = Folder(spark, path)
        self.path = self._folder.uri
        version_files = self._folder.names("versions/*.json")
        self.current = (
            self._load(f"versions/{version_files[-1]}")
            if version_files
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.current.number > 0

    def history(self) -> list[TableVersion]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in range(1, self.current.number + 1)]

    def version(self, number: int) -> TableVersion:
        """Load a version by its number. Version numbers start at 1."""
        if not 1 <= number <= self.current.number:
            raise LookupError(f"{self.path} has no version {number}")
        return self._load(_version_file(number))

    def has_taken(self, progress: Progress) -> bool:
        """Return whether this run or batch, or a later one, has already been committed."""
        committed = self.current.progress
        return any(
            source in committed and committed[source] >= position
            for source, position in progress.items()
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the current or an earlier version without a shuffle. A nonexistent table reads as empty."""
        version = version or self.current
        base = self._scan(version.base, self.schema)
        if version.removals:
            changes = self._scan(
                version.increments,
                schema_of(**types_of(self.schema), op=STRING, turn=INT),
            )
            return apply_changes(base, changes, self.key, version.removals)
        return (
            base.unionByName(self._scan(version.increments, self.schema))
            if version.increments
            else base
        )

    def read_draft(self, increment: PendingIncrement) -> DataFrame:
        """Read all rows of a pending increment, regardless of their op."""
        return self._scan([increment.part] if increment.part else [], self.schema)

    def count(self) -> int:
        """Return the row count, using the current version's report when available."""
        recorded_count = self.current.report.get("table_rows")
        return self.read().count() if recorded_count is None else recorded_count

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table from existing Parquet files without copying or modifying them."""
        if self.exists():
            raise FileExistsError(f"{self.path} is already a table")
        source = Folder(self.spark, parquet_path)
        self._publish(
            [TablePart(source.uri, source.size())], [], {"adopted": source.uri}
        )

    def replace(
        self, rows: DataFrame, progress: Progress | None = None, **report: object
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        self._check_schema(rows)
        observation = Observation()
        name = self._write(
            rows.select(*self.schema.names).observe(
                observation, F.count("*").alias("table_rows")
            )
        )
        self._publish(
            [TablePart(name, self._folder.size(name))],
            [],
            observation.get | report,
            progress,
        )
        return self.count()

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self._publish([], [], {"table_rows": 0})

    def append(
        self, rows: DataFrame, progress: Progress | None = None, **report: object
    ) -> int:
        """Append rows and return the number inserted. Empty input does not create a version."""
        return self.apply(with_op(rows, INSERT), progress, **report).counts[INSERT]

    def apply(
        self, changes: DataFrame, progress: Progress | None = None, **report: object
    ) -> PendingIncrement:
        """Apply a change set as one version, counting rows per op. No version is created if nothing changes."""
        (increment,) = self._draft(changes, lit(1), 1, {op: has_op(op) for op in OPS})
        if increment.part:
            self.commit(increment, progress, **report)
            self.compact_if_due()
        else:
            log.info("%s needs no change: %s", self.path, increment.counts | report)
        return increment

    def draft_days(
        self,
        changes: DataFrame,
        day_column: str,
        days: Sequence[date],
        metrics: Mapping[str, Column],
    ) -> dict[date, PendingIncrement]:
        """Stage one increment per day in a single Spark job. Pass them to :meth:`commit` in the order of ``days``."""
        return dict(
            zip(
                days,
                self._draft(
                    changes, day_position(day_column, days), len(days), metrics
                ),
            )
        )

    def commit(
        self,
        increment: PendingIncrement,
        progress: Progress | None = None,
        **report: object,
    ) -> None:
        """Commit a non-empty pending increment, making it visible to readers.

        If the removed keys would be too large for readers to broadcast, the table is compacted in the same version.
        """
        if increment.part.turn <= self.current.last_turn:
            raise ValueError(
                f"{self.path} has moved past the state that this draft was made for"
            )
        next_version = TableVersion(
            base=self.current.base,
            increments=[*self.current.increments, increment.part],
        )
        if fits_broadcast(next_version.removals):
            self._publish(
                next_version.base,
                next_version.increments,
                increment.counts | report,
                progress,
            )
        else:
            self.replace(self.read(next_version), progress, **increment.counts | report)

    def discard(self, increment: PendingIncrement) -> None:
        """Delete an increment that this handle staged and will not commit."""
        if increment.part:
            self._folder.discard(increment.part.folder)

    def note(self, progress: Progress) -> None:
        """Record progress in a metadata-only commit."""
        self._publish(self.current.base, self.current.increments, {}, progress)

    def restore(self, number: int) -> None:
        """Restore an earlier version's rows and progress as a new version, without copying files. Version 0 is empty."""
        target = self.version(number) if number else TableVersion()
        report = {"restored": number, "table_rows": target.report.get("table_rows")}
        self._store(
            TableVersion(
                self.current.number + 1,
                target.base,
                target.increments,
                target.progress,
                report,
            )
        )

    def compact(self) -> None:
        """Rewrite the table as a single base directory with no increments."""
        self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact the table if increments with updates or deletes exceed ``REWRITE_SHARE`` of the base size in bytes."""
        changed_bytes = sum(
            part.size for part in self.current.increments if part.removals
        )
        if changed_bytes > REWRITE_SHARE * sum(part.size for part in self.current.base):
            self.compact()

    def unused_folders(self, versions_to_retain: int) -> list[str]:
        """List directories that no retained version references, including any staged by a running job. Deletes nothing."""
        if versions_to_retain < 1:
            raise ValueError("the current version must be kept")
        retained = [
            self.version(number)
            for number in range(1, self.current.number + 1)[-versions_to_retain:]
        ]
        referenced_dirs = {
            part.folder.split("/set=")[0]
            for version in retained
            for part in version.base + version.increments
        }
        data_dirs = [f"data/{name}" for name in self._folder.names("data/*")]
        return [
            self._folder.resolve(name)
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def _draft(
        self,
        changes: DataFrame,
        set_no: Column,
        num_sets: int,
        metrics: Mapping[str, Column],
    ) -> list[PendingIncrement]:
        """Stage change sets numbered from 1. Metrics are aggregated during the write and include unchanged rows."""
        self._check_schema(changes)
        seq_nos = [self.current.last_turn + number for number in range(1, num_sets + 1)]
        all_metrics = {
            "stored": ~has_op(UNCHANGED),
            "removals": has_op(*REMOVING),
            **metrics,
        }
        metric_columns = {
            f"share of {name}": metric.cast("bigint")
            for name, metric in all_metrics.items()
        }
        agg_exprs = [
            expr(f"sum(if({TURN} = {seq_no}, `share of {name}`, 0)) AS {name}_{seq_no}")
            for seq_no, name in product(seq_nos, all_metrics)
        ]

        observation = Observation()
        sequenced = changes.withColumns(
            {TURN: set_no + self.current.last_turn, **metric_columns}
        )
        changed_rows = sequenced.observe(observation, *agg_exprs).filter(
            ~has_op(UNCHANGED)
        )
        name = self._write(
            changed_rows.select(*self.schema.names, OP, TURN), by_turn=num_sets > 1
        )
        observed_metrics = observation.get

        increments = []
        for seq_no in seq_nos:
            counts = {
                metric: observed_metrics[f"{metric}_{seq_no}"] or 0
                for metric in all_metrics
            }
            folder = f"{name}/set={seq_no}" if num_sets > 1 else name
            row_count = counts.pop("stored")
            removals = counts.pop("removals")
            increments.append(
                PendingIncrement(
                    (
                        TablePart(folder, self._folder.size(folder), seq_no, removals)
                        if row_count
                        else None
                    ),
                    counts,
                )
            )
        if not any(increment.part for increment in increments):
            self._folder.discard(name)
        return increments

    def _write(self, rows: DataFrame, by_turn: bool = False) -> str:
        name = self._folder.reserve("data/part")
        writer = (
            rows.withColumn("set", col(TURN)).write.partitionBy("set")
            if by_turn
            else rows.write
        )
        writer.parquet(self._folder.resolve(name))
        return name

    def _check_schema(self, rows: DataFrame) -> None:
        actual_types = dict(rows.dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')} instead of {column.dataType.simpleString()}"
            for column in self.schema
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if mismatches:
            raise TypeError(f"rows do not fit {self.path}: {'; '.join(mismatches)}")

    def _scan(self, parts: Sequence[TablePart], schema: StructType) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[self._folder.resolve(part.folder) for part in parts]
        )

    def _load(self, name: str) -> TableVersion:
        manifest = json.loads(self._folder.read_text(name))
        parts = {
            kind: [TablePart(**part) for part in manifest[kind]]
            for kind in ("base", "increments")
        }
        return TableVersion(**manifest | parts)

    def _publish(
        self,
        base: list[TablePart],
        increments: list[TablePart],
        report: dict[str, object],
        progress: Progress | None = None,
    ) -> None:
        merged_progress = {**self.current.progress, **(progress or {})}
        self._store(
            TableVersion(
                self.current.number + 1, base, increments, merged_progress, report
            )
        )

    def _store(self, version: TableVersion) -> None:
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version), indent=1)
        )
        self.current = version
        log.info("%s is at version %d: %s", self.path, version.number, version.report)
        self._on_change(self)


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"
