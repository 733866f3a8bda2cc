"""Load the organizations table from typed change feed records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from tablesync.functions.json_values import coalesce_to_empty_array
from tablesync.operators.changes import (
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    count_rows_per_key,
    upsert,
    upsert_newer,
)
from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.skew import lookup_join, repeat_rows
from tablesync.schemas import INT, ORGANIZATIONS, TIMESTAMP, schema_of, types_of
from tablesync.sources.inputs import read_input
from tablesync.storage.folders import Scratch
from tablesync.storage.table import Table
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Rows removed by a key repair, with the last table version that contained them.
QUARANTINE_SCHEMA = schema_of(**types_of(ORGANIZATIONS), version=INT)


class AmbiguousMergeError(ValueError):
    """Raised when a batch contains duplicate ids."""


def with_default_arrays(records: DataFrame) -> DataFrame:
    """Replace null ``domain_names`` and ``tags`` with empty arrays, matching how the table stores them."""
    return records.withColumns(
        {name: coalesce_to_empty_array(name) for name in ("domain_names", "tags")}
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per non-null id across all runs, by ``updated_at`` and then by delivery order."""
    return greatest_per_key(
        records.filter("id IS NOT NULL"), ["id"], ["updated_at", "record_no"]
    )


def get_current_names(organizations: DataFrame) -> DataFrame:
    """Return the ``name`` and ``updated_at`` of the latest row for each non-null id."""
    names = organizations.select("id", "name", "updated_at").filter("id IS NOT NULL")
    return greatest_per_key(names, ["id"], ["updated_at"])


def build_merge_source(records: DataFrame) -> DataFrame:
    """Return the latest record from each non-null id's last run, equivalent to merging the runs in date order."""
    valid_records = records.filter("id IS NOT NULL").select(
        *ORGANIZATIONS.names, "run_date", "record_no"
    )
    latest_records = greatest_per_key(
        valid_records, ["id"], ["run_date", "updated_at", "record_no"]
    )
    return with_default_arrays(latest_records.select(*ORGANIZATIONS.names))


def merge_runs(table: Table, records: DataFrame) -> dict[str, int]:
    """Upsert any number of runs as one version, overwriting stored rows even if they are newer.

    Return the counts of ids ``inserted`` and ``updated``, and of records skipped for a null id (``null_ids``).
    """
    null_id_count = records.filter("id IS NULL").count()
    counts = table.apply(
        upsert(table.read(), build_merge_source(records)), null_ids=null_id_count
    ).counts
    return {
        "inserted": counts[INSERT],
        "updated": counts[UPDATE],
        "null_ids": null_id_count,
    }


def merge_runs_strict(table: Table, records: DataFrame) -> dict[str, int]:
    """Like :func:`merge_runs`, but raise before writing anything if a run contains duplicate ids."""
    if (
        conflict := find_key_conflicts(records, table.read())
        .select("run_date", "id", "records")
        .first()
    ):
        raise AmbiguousMergeError(
            f"the run of {conflict.run_date} holds id {conflict.id} {conflict.records} times"
        )
    return merge_runs(table, records)


def merge_newer(table: Table, records: DataFrame) -> dict[str, int]:
    """Upsert each id's latest record without ever moving ``updated_at`` backwards. Return id counts by outcome."""
    source = get_latest_records(records.select(*ORGANIZATIONS.names, "record_no")).drop(
        "record_no"
    )
    with Scratch(table.spark) as scratch:
        counts = table.apply(
            upsert_newer(table.read(), with_default_arrays(source), scratch)
        ).counts
    report = {
        "inserted": counts[INSERT],
        "updated": counts[UPDATE] + counts[DELETE],
        "not_newer": counts[UNCHANGED],
    }
    log.info("guarded merge into %s: %s", table.path, report)
    return report


def preview_merge(stored: DataFrame, records: DataFrame) -> DataFrame:
    """For each id in the feed, return the columns that :func:`merge_runs` would change in any of its stored rows."""
    columns = ORGANIZATIONS.names[1:]
    diff_exprs = [
        when(bool_or(~col(name).eqNullSafe(col("new")[name])), name) for name in columns
    ]
    diff = (
        lookup_join(
            stored,
            build_merge_source(records).select("id", struct(*columns).alias("new")),
            ["id"],
        )
        .groupBy("id")
        .agg(
            array_compact(array(*diff_exprs)).alias("changed"),
            count("*").alias("stored_rows"),
        )
    )
    ids = records.select("id").filter("id IS NOT NULL").distinct()
    return ids.join(diff, "id", "left").select(
        "id",
        when(isnull("changed"), INSERT)
        .when(size("changed") == 0, UNCHANGED)
        .otherwise(UPDATE)
        .alias("op"),
        coalesce_to_empty_array("changed").alias("changed_columns"),
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
    )


def find_key_conflicts(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Find ids duplicated within a run, with their counts of distinct record versions and stored rows.

    Records are compared by SHA-256 hash to avoid shuffling long notes.
    """
    content_columns = [
        (
            unix_micros(column.name).alias(column.name)
            if column.dataType == TIMESTAMP
            else column.name
        )
        for column in ORGANIZATIONS
    ]
    digest = unhex(sha2(to_json(struct(*content_columns)), 256))
    duplicates = (
        with_default_arrays(records.filter("id IS NOT NULL"))
        .select("run_date", "id", "record_no", digest.alias("digest"))
        .groupBy("run_date", "id")
        .agg(
            count("*").alias("records"),
            count_distinct("digest").alias("versions"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
        )
        .filter("records > 1")
    )
    with_counts = duplicates.join(count_rows_per_key(stored), "id", "left")
    return with_counts.select(
        *duplicates.columns, coalesce("stored_rows", lit(0)).alias("stored_rows")
    )


def repair_keys(table: Table, quarantine: Table) -> DataFrame:
    """Keep the latest row per id, move duplicates and null-id rows to ``quarantine``, and return the moved rows.

    Duplicate ids are found from the key column alone, and only their rows are compared. The quarantine is written
    first and records the source table version, so an interrupted repair is safe to rerun.
    """
    stored = table.read()
    version = table.current.number
    progress = {"repaired_version": version}
    with Scratch(table.spark) as scratch:
        duplicate_ids = scratch.keep(
            count_rows_per_key(stored).filter("stored_rows > 1").select("id")
        )
        violations = lookup_join(
            stored, duplicate_ids, ["id"], "left_semi"
        ).unionByName(stored.filter("id IS NULL"))
        row_counts, needs_repair = scratch.keep_and_count(
            violations.groupBy(*stored.columns).count()
        )
        latest_rows = greatest_per_key(
            row_counts.filter("id IS NOT NULL").drop("count"), ["id"], ["updated_at"]
        )

        if needs_repair and not quarantine.has_taken(progress):
            signed_counts = row_counts.unionByName(
                latest_rows.withColumn("count", lit(-1))
            )
            surplus = signed_counts.groupBy(*stored.columns).agg(
                F.sum("count").alias("surplus")
            )
            quarantine.append(
                repeat_rows(surplus, col("surplus")).withColumn(
                    "version", lit(version)
                ),
                progress,
            )
        if needs_repair:
            valid_rows = lookup_join(
                stored.filter("id IS NOT NULL"), duplicate_ids, ["id"], "left_anti"
            )
            table.replace(valid_rows.unionByName(latest_rows))
    return quarantine.read().filter(col("version") == version).drop("version")


def load_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the typed change feed into the stored organizations and return the table.

    Within a run, the latest record per id is used. Nothing is deleted, and the row count per stored id is preserved.
    """
    table = Warehouse(spark, warehouse_dir, data_dir).table("organizations")
    merge_runs(table, read_input(spark, data_dir, "org_changes"))
    return table.read()


def upsert_newer_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed so that a late-arriving record never overwrites a newer row, and return the table."""
    table = Warehouse(spark, warehouse_dir, data_dir).table("organizations")
    merge_newer(table, read_input(spark, data_dir, "org_changes"))
    return table.read()


def diff_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether the merge would insert each id in the change feed, update it or rewrite it unchanged.

    This is a dry run of :func:`load_organizations`. After that load, every id is ``unchanged``.
    """
    stored = Warehouse(spark, warehouse_dir, data_dir).read("organizations")
    return preview_merge(stored, read_input(spark, data_dir, "org_changes"))


def dedupe_latest_org_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the overlapping change feed runs, keeping the latest record per organization."""
    columns = [*ORGANIZATIONS.names, "organization_fields", "record_no", "run_date"]
    return with_default_arrays(
        get_latest_records(read_input(spark, data_dir, "org_changes").select(*columns))
    )


def find_merge_key_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the duplicate ids that would make merging a run ambiguous.

    :func:`merge_runs_strict` runs the same check before merging.
    """
    stored = Warehouse(spark, warehouse_dir, data_dir).read("organizations")
    return find_key_conflicts(read_input(spark, data_dir, "org_changes"), stored)


def repair_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore key uniqueness in the stored organizations and return the table.

    ``copies`` is each id's row count before the repair. Removed rows go to the ``organizations_quarantine`` table.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    table = warehouse.table("organizations")
    removed = repair_keys(
        table, warehouse.side_table("organizations_quarantine", QUARANTINE_SCHEMA)
    )
    with_counts = table.read().join(count_rows_per_key(removed), "id", "left")
    return with_counts.select(
        *ORGANIZATIONS.names, (coalesce("stored_rows", lit(0)) + 1).alias("copies")
    )
