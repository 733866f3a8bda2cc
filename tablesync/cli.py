"""Command-line interface: ``tablesync sync`` runs the daily sync and ``tablesync run`` runs a single job."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablesync.catalog import JOBS
from tablesync.plans.daily import DAILY_JOBS
from tablesync.plans.ledger import EARLIER, REJECTED_STATUSES
from tablesync.plans.runs import ValidationRules
from tablesync.plans.sync import (
    create_page_reader,
    sync_warehouse,
    get_warehouse_status,
)
from tablesync.reports.views import query_warehouse
from tablesync.schemas import STORED_TABLES, schema_of
from tablesync.session import session_builder
from tablesync.sources.landing import read_landing
from tablesync.storage.warehouse import Warehouse

# Job-specific options of ``run``, keyed by job parameter name.
_JOB_OPTIONS = {
    "warehouse_dir": "--warehouse",
    "screened_dir": "--screened",
    "today": "--today",
    "moment": "--moment",
    "batch_bytes": "--batch-bytes",
    "input_ended": "--input-ended",
    "max_delete_share": "--max-delete-share",
    "statement": "--statement",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if this invocation rejected or failed a run, and 2 on a usage error."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _run_job:
        job_params = inspect.signature(JOBS[arguments.job]).parameters
        if unsupported := [
            _JOB_OPTIONS[name]
            for name in _get_job_options(arguments)
            if name not in job_params
        ]:
            parser.error(f"{arguments.job} does not take {', '.join(unsupported)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablesync").setLevel(logging.INFO)
    return arguments.command(arguments)


def _run_sync(arguments: Namespace) -> int:
    spark = _spark()
    if arguments.landing:
        read_pages = partial(read_landing, spark, arguments.landing)
    else:
        read_pages = create_page_reader(spark, arguments.pages)
    outcomes = sync_warehouse(
        Warehouse(spark, arguments.warehouse, arguments.seed),
        lambda feed: read_pages(feed).filter(
            col("run_date") >= arguments.since if arguments.since else lit(True)
        ),
        [job for job in DAILY_JOBS if job.name in arguments.only],
        ValidationRules(arguments.accept_retries, arguments.max_delete_share),
    )
    for outcome in outcomes:
        print(json.dumps(asdict(outcome), default=str))
    return int(
        any(
            outcome.status in REJECTED_STATUSES and outcome.judged != EARLIER
            for outcome in outcomes
        )
    )


def _show_status(arguments: Namespace) -> int:
    for row in get_warehouse_status(Warehouse(_spark(), arguments.warehouse)).collect():
        print(json.dumps(row.asDict(), default=str))
    return 0


def _compact(arguments: Namespace) -> int:
    table = Warehouse(_spark(), arguments.warehouse).table(arguments.table)
    if table.current.increments:
        table.compact()
    return 0


def _list_unused(arguments: Namespace) -> int:
    table = Warehouse(_spark(), arguments.warehouse).side_table(
        arguments.table, schema_of()
    )
    for folder in table.unused_folders(arguments.keep):
        print(folder)
    return 0


def _export(arguments: Namespace) -> int:
    table = Warehouse(_spark(), arguments.warehouse).table(arguments.table)
    table.read(table.version(arguments.version or table.current.number)).write.parquet(
        arguments.output
    )
    return 0


def _run_job(arguments: Namespace) -> int:
    return _output_result(
        JOBS[arguments.job](_spark(), arguments.data, **_get_job_options(arguments)),
        arguments.output,
    )


def _run_sql(arguments: Namespace) -> int:
    return _output_result(
        query_warehouse(Warehouse(_spark(), arguments.warehouse), arguments.statement),
        arguments.output,
    )


def _output_result(df: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)
    return 0


def _list_jobs(arguments: Namespace) -> int:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _get_job_options(arguments: Namespace) -> dict[str, object]:
    return {
        name: getattr(arguments, name)
        for name in _JOB_OPTIONS
        if getattr(arguments, name) is not None
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tablesync",
        description="Keep warehouse tables in step with a help-desk service.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    daily_job_names = [job.name for job in DAILY_JOBS]

    sync = commands.add_parser(
        "sync",
        help="apply every new or changed run and print one JSON line per day and job",
    )
    sync.set_defaults(command=_run_sync)
    source = sync.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--landing",
        metavar="DIR",
        help="landed pages as JSON lines in feed=*/run_date=* folders",
    )
    source.add_argument(
        "--pages",
        metavar="DIR",
        help="landed pages as org_pages.parquet and membership_pages.parquet",
    )
    sync.add_argument(
        "--warehouse",
        metavar="DIR",
        required=True,
        help="the folder of the synced tables",
    )
    sync.add_argument(
        "--seed", metavar="DIR", help="Parquet tables that a new warehouse starts from"
    )
    sync.add_argument(
        "--only",
        nargs="+",
        choices=daily_job_names,
        default=daily_job_names,
        help="run only these jobs",
    )
    sync.add_argument(
        "--max-delete-share",
        metavar="SHARE",
        type=float,
        default=1.0,
        help="block a listing that would delete more than this share of the stored memberships",
    )
    sync.add_argument(
        "--accept-retries",
        action="store_true",
        help="count only the last good answer to each request",
    )
    sync.add_argument(
        "--since",
        metavar="DAY",
        type=date.fromisoformat,
        help="do not look for pages of earlier runs",
    )

    sql = commands.add_parser(
        "sql", help="answer a SQL statement over the views synced_<table>"
    )
    sql.set_defaults(command=_run_sql)
    sql.add_argument("statement")
    sql.add_argument("--warehouse", metavar="DIR", required=True)
    sql.add_argument(
        "--output",
        metavar="DIR",
        help="write the result as Parquet instead of showing its first rows",
    )

    status = commands.add_parser(
        "status", help="print the rows and the applied runs of each synced table"
    )
    status.set_defaults(command=_show_status)
    status.add_argument("--warehouse", metavar="DIR", required=True)

    compact = commands.add_parser(
        "compact", help="rewrite a synced table now, so that reading it is a plain scan"
    )
    compact.set_defaults(command=_compact)
    compact.add_argument("table", choices=STORED_TABLES)
    compact.add_argument("--warehouse", metavar="DIR", required=True)

    unused = commands.add_parser(
        "unused", help="list the folders of a table that only old versions need"
    )
    unused.set_defaults(command=_list_unused)
    unused.add_argument("table", help="any table of the warehouse")
    unused.add_argument("--warehouse", metavar="DIR", required=True)
    unused.add_argument(
        "--keep",
        metavar="N",
        type=int,
        default=30,
        help="the versions that must stay readable",
    )

    export = commands.add_parser(
        "export", help="write a version of a synced table as plain Parquet"
    )
    export.set_defaults(command=_export)
    export.add_argument("table", choices=STORED_TABLES)
    export.add_argument("--warehouse", metavar="DIR", required=True)
    export.add_argument(
        "--version", type=int, help="an earlier version instead of the current one"
    )
    export.add_argument(
        "--output",
        metavar="DIR",
        required=True,
        help="a folder that does not exist yet",
    )

    run = commands.add_parser("run", help="run one job on a data folder")
    run.set_defaults(command=_run_job)
    run.add_argument(
        "job",
        choices=JOBS,
        metavar="JOB",
        help="one of those that the jobs command lists",
    )
    run.add_argument(
        "--data", metavar="DIR", required=True, help="the folder of the input tables"
    )
    run.add_argument(
        "--output",
        metavar="DIR",
        help="write the result as Parquet instead of showing its first rows",
    )
    run.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        metavar="DIR",
        help="without it, the job is a trial run",
    )
    run.add_argument(
        "--screened",
        dest="screened_dir",
        metavar="DIR",
        help="where quarantine_org_records writes",
    )
    run.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day from which changed_since_yesterday looks back",
    )
    run.add_argument(
        "--moment",
        type=_parse_timestamp,
        help="the instant that a job looks back to; UTC without an offset",
    )
    run.add_argument(
        "--batch-bytes",
        metavar="N",
        type=int,
        help="the input of one batch of a stream",
    )
    run.add_argument(
        "--input-ended",
        action="store_const",
        const=True,
        help="let a stream judge the newest listing",
    )
    run.add_argument(
        "--max-delete-share",
        metavar="SHARE",
        type=float,
        help="the limit of sync_memberships_guarded",
    )
    run.add_argument(
        "--statement", metavar="SQL", help="what query_synced_tables answers"
    )

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
