"""End-to-end CLI tests, from JSON landing files to an exported table."""

import json

import pytest

from tablesync.catalog import JOBS
from tablesync.cli import main
from tablesync.sources.feeds import CHANGE_FEED, LISTING_FEED
from tablesync.sources.landing import write_landing
from tests.support import (
    timestamp_on_day,
    change_run,
    make_input_df,
    make_membership_record,
    listing_run,
    values,
    write_data_folder,
)


def parse_cli_output(capsys, *keys):
    return [
        tuple(json.loads(line)[key] for key in keys)
        for line in capsys.readouterr().out.splitlines()
    ]


def test_next_sync_applies_refetched_run(spark, tmp_path, capsys):
    seed_dir = write_data_folder(tmp_path, org_memberships=[{"id": 9}])
    landing_dir = str(tmp_path / "landing")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    sync_args = ["sync", "--landing", landing_dir, "--seed", seed_dir, *warehouse_args]
    first_page, second_page = listing_run(
        1, [make_membership_record(1)], [make_membership_record(2)]
    )
    write_landing(
        make_input_df(spark, "org_pages", change_run(1, [{"id": 1}])),
        CHANGE_FEED,
        landing_dir,
    )
    write_landing(
        make_input_df(spark, "membership_pages", [first_page]),
        LISTING_FEED,
        landing_dir,
    )
    assert main(sync_args) == 1
    assert parse_cli_output(capsys, "status") == [
        ("applied",),
        ("no_change",),
        ("failed",),
    ]

    write_landing(
        make_input_df(spark, "membership_pages", [second_page]),
        LISTING_FEED,
        landing_dir,
    )
    assert main([*sync_args, "--only", "organizations", "memberships"]) == 0
    assert parse_cli_output(capsys, "job", "status") == [
        ("organizations", "skipped"),
        ("memberships", "applied"),
    ]
    assert main(["compact", "organizations", *warehouse_args]) == 0
    assert main(["unused", "organizations", *warehouse_args, "--keep", "1"]) == 0
    assert capsys.readouterr().out.count("/organizations/data/part-") == 1
    assert main(["status", *warehouse_args]) == 0
    assert parse_cli_output(capsys, "table_name", "row_count", "last_run_date") == [
        ("organizations", 1, "2025-03-01"),
        ("org_extra_fields", 0, None),
        ("org_memberships", 2, "2025-03-01"),
    ]

    for folder, version_args, expected_ids in (
        ("now", [], [(1,), (2,)]),
        ("before", ["--version", "1"], [(9,)]),
    ):
        assert (
            main(
                [
                    "export",
                    "org_memberships",
                    *warehouse_args,
                    *version_args,
                    "--output",
                    str(tmp_path / folder),
                ]
            )
            == 0
        )
        assert values(spark.read.parquet(str(tmp_path / folder)), "id") == expected_ids


def test_run_accepts_job_specific_options(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        organizations=[
            {"id": key, "updated_at": timestamp_on_day(key)} for key in (1, 2, 3)
        ],
    )
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "organizations_as_of",
                "--data",
                data_dir,
                "--moment",
                "2025-03-02",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_dir), "id") == [(1,), (2,)]


def test_unsupported_job_option_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "org_overview", "--data", "anywhere", "--today", "2025-03-02"])
    assert "org_overview does not take --today" in capsys.readouterr().err


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())
