"""Load the attribute table, which has one row per organization and custom attribute. Rows are replaced by id."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    map_entries,
    max_by,
    size,
    when,
)

from tablesync.functions.attributes import attribute_values
from tablesync.operators.changes import INSERT, replace_groups
from tablesync.operators.dedupe import least_per_key
from tablesync.operators.skew import lookup_join, repartition_small_scan
from tablesync.plans.organizations import get_latest_records
from tablesync.sources.inputs import read_input
from tablesync.storage.table import Progress, Table
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

NAME, VALUE = "nombre_atributo", "valor_atributo"


def with_attributes(records: DataFrame) -> DataFrame:
    """Replace the raw ``organization_fields`` by the map ``attributes``, which is empty if there is no object."""
    return records.withColumn(
        "attributes", attribute_values("organization_fields")
    ).drop("organization_fields")


def flatten(records: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_attributes` into one row per record and attribute."""
    return records.select("*", explode("attributes").alias(NAME, VALUE)).drop(
        "attributes"
    )


def attribute_rows() -> Column:
    """Convert the ``attributes`` map to an array of structs matching the table's name and value columns."""
    return map_entries("attributes").cast(
        f"array<struct<{NAME}: string, {VALUE}: string>>"
    )


def get_first_records(records: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the first record in feed order per run and non-null id, regardless of timestamp."""
    return least_per_key(
        records.filter("id IS NOT NULL"),
        ["run_date", "id"],
        ["record_no"],
        **aggregations,
    )


def get_latest_attributes(records: DataFrame) -> DataFrame:
    """Return the ``attributes`` of the latest record for each id."""
    latest_df = get_latest_records(
        records.select("id", "updated_at", "record_no", "organization_fields")
    )
    return with_attributes(latest_df.select("id", "organization_fields"))


def store_attributes(
    table: Table, organizations_df: DataFrame, progress: Progress | None = None
) -> int:
    """Replace each id's rows with its ``attributes`` in one table version, and return the number of rows loaded."""
    if not table.exists():
        log.info("%s is absent and is created", table.path)
        return table.replace(flatten(organizations_df), progress)
    if not table.current.increments and table.read().isEmpty():
        log.info("%s is empty and is loaded in full", table.path)
        return table.append(flatten(organizations_df), progress)
    return table.apply(
        replace_groups(organizations_df, attribute_rows()), progress
    ).counts[INSERT]


def get_last_delivered_attributes(records: DataFrame) -> DataFrame:
    """Return each id's ``attributes`` from the latest run in which its first record has any."""
    first_records_df = get_first_records(
        records.select("run_date", "id", "record_no", "organization_fields")
    )
    non_empty_df = with_attributes(first_records_df.drop("record_no")).filter(
        size("attributes") > 0
    )
    return non_empty_df.groupBy("id").agg(
        max_by("attributes", "run_date").alias("attributes")
    )


def load_runs(
    table: Table, records: DataFrame, progress: Progress | None = None
) -> int:
    """Apply feed runs in date order. A run leaves an id unchanged if its first record for that id has no attributes.

    The latest run with attributes takes precedence, so any number of runs collapses into a single replacement.
    """
    return store_attributes(table, get_last_delivered_attributes(records), progress)


def load_backlog(table: Table, records: DataFrame) -> int:
    """Load records from all runs as a single batch, keeping the first record for each id."""
    valid_df = records.select("id", "record_no", "organization_fields").filter(
        "id IS NOT NULL"
    )
    first_records_df = with_attributes(
        least_per_key(valid_df, ["id"], ["record_no"]).drop("record_no")
    )
    return store_attributes(table, first_records_df.filter(size("attributes") > 0))


def diff_attributes(records: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the attributes added, removed or changed by each id's latest record, with old and new values.

    Both sides are unioned and grouped by value, leaving the source value and any target values that differ from it.
    """
    matched_df = lookup_join(
        target_df, records.select("id").distinct(), ["id"], "left_semi"
    )
    source_df = flatten(get_latest_attributes(records))
    combined_df = matched_df.withColumn("is_new", lit(False)).unionByName(
        source_df.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    by_value_df = combined_df.groupBy("id", NAME, VALUE).agg(
        F.max(is_new).alias("is_new"), F.max(~is_new).alias("is_stored")
    )
    by_name_df = by_value_df.groupBy("id", NAME).agg(
        F.max("is_stored").alias("is_stored"),
        F.max(when(~is_new, col(VALUE))).alias("old_value"),
        F.max(when(is_new, col(VALUE))).alias("new_value"),
    )
    op = (
        when(~col("is_stored"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("changed")
    )
    changed_df = by_name_df.filter("NOT is_stored OR old_value IS NOT NULL")
    return changed_df.select("id", NAME, op.alias("op"), "old_value", "new_value")


def load_extra_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each run, replace the attributes of organizations that have any in the feed, and return the table.

    Only an organization's first record in each run is used. Attributes missing from that record are deleted, unless
    it has no attributes at all.
    """
    table = Warehouse(spark, warehouse_dir, data_dir).table("org_extra_fields")
    load_runs(table, read_input(spark, data_dir, "org_changes"))
    return table.read()


def load_extra_fields_initial(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the attribute table from the full backlog of feed records, and return it."""
    table = Warehouse(spark, warehouse_dir).table("org_extra_fields")
    load_backlog(table, read_input(spark, data_dir, "org_changes"))
    return table.read()


def replace_extra_fields_clearing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each changed organization's latest attributes, clearing those that now have none, and return the table."""
    table = Warehouse(spark, warehouse_dir, data_dir).table("org_extra_fields")
    store_attributes(
        table, get_latest_attributes(read_input(spark, data_dir, "org_changes"))
    )
    return table.read()


def dedupe_first_org_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each organization's first record per run, with its record count for that run in ``copies``."""
    columns = [
        "run_date",
        "id",
        "record_no",
        "name",
        "updated_at",
        "organization_fields",
    ]
    return get_first_records(
        read_input(spark, data_dir, "org_changes").select(*columns), copies=count("*")
    )


def flatten_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the attribute object of every feed record into name and value rows.

    Values are strings in Python notation, matching the table's format. Duplicate records and null ids are kept.
    """
    records = read_input(spark, data_dir, "org_changes").select(
        "record_no", "id", "organization_fields"
    )
    return flatten(with_attributes(repartition_small_scan(records)))


def diff_extra_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the attribute values that differ between the change feed and the target table.

    Each id's latest record is compared. ``op`` is ``added``, ``removed`` or ``changed``; ids absent from the result
    do not need to be rewritten.
    """
    target_df = Warehouse(spark, warehouse_dir, data_dir).read("org_extra_fields")
    return diff_attributes(read_input(spark, data_dir, "org_changes"), target_df)
