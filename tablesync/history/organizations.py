"""History of organizations and their attributes, ordered by source timestamp rather than arrival time."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    map_zip_with,
    struct,
)

from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.timeline import Timeline
from tablesync.plans.extra_fields import NAME, VALUE, with_attributes
from tablesync.plans.organizations import with_default_arrays
from tablesync.schemas import ORGANIZATIONS, STRINGS
from tablesync.sources.inputs import read_input
from tablesync.storage.warehouse import Warehouse

CONTENT_COLUMNS = [
    name
    for name in ORGANIZATIONS.names
    if name not in ("id", "created_at", "updated_at", "url")
]
DEFAULT_AS_OF = datetime(2025, 3, 15, tzinfo=UTC)
# Records with the same id and timestamp are deduplicated to one version, keeping the last one delivered.
_VERSION_COLUMNS = ("id", "updated_at", "record_no")


def build_scd2_history(changes_df: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per organization and interval of unchanged content. ``valid_to`` is exclusive."""
    content = struct(*CONTENT_COLUMNS)
    timeline = (
        _build_content_timeline(changes_df)
        .with_previous("before", content)
        .transform(lambda df: df.filter(~content.eqNullSafe(col("before"))))
        .with_periods()
    )
    return timeline.rows().selectExpr(
        "id",
        "period_no AS version_no",
        "updated_at AS valid_from",
        "valid_to",
        *CONTENT_COLUMNS
    )


def get_column_changes(changes_df: DataFrame) -> DataFrame:
    """Return one row per organization, timestamp and changed column, with the old and new values as strings."""

    def as_text(value: Column, name: str) -> Column:
        return (
            concat_ws(",", value)
            if ORGANIZATIONS[name].dataType == STRINGS
            else value.cast("string")
        )

    def build_change_struct(name: str) -> Column:
        old = as_text(col("before")[name], name)
        new = as_text(col(name), name)
        return struct(
            lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    version_pairs_df = (
        _build_content_timeline(changes_df)
        .with_previous("before", struct(*CONTENT_COLUMNS))
        .rows()
        .filter("before IS NOT NULL")
    )
    unpivoted_df = version_pairs_df.select(
        "id", "updated_at", inline(array(*map(build_change_struct, CONTENT_COLUMNS)))
    )
    return unpivoted_df.filter("NOT old_value <=> new_value")


def build_attribute_history(changes_df: DataFrame) -> DataFrame:
    """Return one row per organization, attribute and interval of unchanged value. ``valid_to`` is exclusive.

    Each attribute map is compared with the previous one, so only actual changes produce rows. A removed key becomes a
    null-valued interval, which closes the previous interval and is then filtered out.
    """

    def explode_attribute_changes(df: DataFrame) -> DataFrame:
        previous_attributes = coalesce("before", create_map())
        value_pairs = map_zip_with(
            previous_attributes,
            "attributes",
            lambda _, old, new: struct(old.alias("old"), new.alias("new")),
        )
        changed_df = df.select("*", explode(value_pairs).alias(NAME, "pair")).filter(
            "NOT pair.old <=> pair.new"
        )
        return changed_df.withColumn(VALUE, col("pair.new")).drop(
            "attributes", "before", "pair"
        )

    intervals_df = (
        Timeline.of(
            changes_df.select(*_VERSION_COLUMNS, "organization_fields"),
            *_VERSION_COLUMNS,
            parse=with_attributes
        )
        .with_previous("before", col("attributes"))
        .transform(explode_attribute_changes)
        .with_periods(NAME)
        .rows()
    )
    return intervals_df.filter(isnotnull(VALUE)).selectExpr(
        "id", NAME, "updated_at AS valid_from", "valid_to", VALUE
    )


def get_state_as_of(
    stored_df: DataFrame, changes_df: DataFrame, moment: datetime
) -> DataFrame:
    """Return the latest stored row or change record per id at or before ``moment``. Change records win ties."""
    combined_df = stored_df.unionByName(
        changes_df.select(*ORGANIZATIONS.names, "record_no"), allowMissingColumns=True
    )
    candidates_df = combined_df.filter(isnotnull("id") & (col("updated_at") <= moment))
    return with_default_arrays(
        greatest_per_key(candidates_df, ["id"], ["updated_at", "record_no"])
    )


def _build_content_timeline(changes_df: DataFrame) -> Timeline:
    return Timeline.of(
        with_default_arrays(changes_df.select(*_VERSION_COLUMNS, *CONTENT_COLUMNS)),
        *_VERSION_COLUMNS
    )


def org_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each organization and save it as ``organization_versions``."""
    history_df = build_scd2_history(read_input(spark, data_dir, "org_changes"))
    return Warehouse(spark, warehouse_dir).save("organization_versions", history_df)


def org_column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level change log for organizations, with old and new values.

    Values are formatted as strings, with arrays joined by commas. An organization's first record produces no entries.
    """
    return get_column_changes(read_input(spark, data_dir, "org_changes"))


def extra_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each custom attribute value.

    An interval ends at the first record that changes or omits the attribute. A value that reappears starts a new
    interval.
    """
    return build_attribute_history(read_input(spark, data_dir, "org_changes"))


def organizations_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct the organizations table as it was in the source at a given point in time.

    The baseline is the table in the data directory, which predates the change feed. ``record_no`` is null for
    baseline rows.
    """
    return get_state_as_of(
        read_input(spark, data_dir, "organizations"),
        read_input(spark, data_dir, "org_changes"),
        moment,
    )
