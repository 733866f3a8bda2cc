"""Tests that each job with a reference SQL statement returns the same columns, types and rows as that statement."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tablesync.catalog import JOBS
from tablesync.statements import statement, list_statement_names
from tests.support import assert_same_rows, collect_dicts, run_sql

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]


def assert_matches_sql(actual_df, data_dir, statement_name):
    expected = run_sql(data_dir, statement(statement_name))
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert expected.num_rows
    assert_same_rows(collect_dicts(actual_df), expected.to_pylist())


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    jobs_without_sql = {
        name
        for name in JOBS.keys() - JOBS_WITH_SQL
        if not name.startswith(("approx_", "predict_", "suggest_"))
    }
    assert jobs_without_sql == {
        "sync_all",
        "sync_all_restart",
        "sync_with_retried_pages",
        "sync_memberships_guarded",
        "resync_late_landings",
        "quarantine_org_records",
        "stage_with_inferred_schema",
    }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_dirty_data_with_hot_key(
    spark, rough_dir, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, rough_dir), rough_dir, name)


def test_quarantine_problems_match_sql(spark, sample_dir, rough_dir):
    for data_dir in (sample_dir, rough_dir):
        problems_df = JOBS["quarantine_org_records"](spark, data_dir).drop("raw_value")
        assert_matches_sql(problems_df, data_dir, "quarantine_problems")
