"""Schema drift detection for source record fields and custom attribute types."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_keys,
    map_values,
    reverse,
    transform,
    when,
)

from tablesync.functions.attributes import attribute_kinds
from tablesync.operators.skew import repartition_small_scan
from tablesync.sources.feeds import (
    FEEDS,
    Feed,
    deduplicate_pages,
    is_successful_response,
)
from tablesync.sources.inputs import read_input
from tablesync.sources.records import parse_untyped_records

_KIND_COLUMNS = {
    "null": "nulls",
    "boolean": "booleans",
    "integer": "integers",
    "decimal": "decimals",
    "string": "strings",
    "nested": "nested",
}


def profile_field_presence(pages: DataFrame, feed: Feed) -> DataFrame:
    """Count records per run where each field is present and where it is non-null, and flag unknown or missing fields.

    Records are first grouped by shape (their keys and which values are null), so only the few distinct shapes need
    to be exploded by field.
    """

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    records = parse_untyped_records(
        deduplicate_pages(pages).filter(is_successful_response()), feed
    ).filter("record IS NOT NULL")
    non_null_mask = transform(map_values("record"), lambda value: value.isNotNull())
    shape_counts = records.groupBy(
        "run_date", map_keys("record").alias("keys"), non_null_mask.alias("filled")
    ).count()

    # Search from the end, because a duplicate key resolves to its last value.
    pos_from_end = array_position(reverse("keys"), col("field")).cast("int")
    field_counts = (
        shape_counts.withColumn("field", explode(array_union("keys", lit(feed.fields))))
        .groupBy("run_date", "field")
        .agg(
            F.sum("count").alias("examined"),
            count_records_where(pos_from_end > 0).alias("present"),
            count_records_where(get(reverse("filled"), pos_from_end - 1)).alias(
                "non_null"
            ),
        )
    )
    is_expected = col("field").isin(feed.fields)
    return field_counts.select(
        lit(feed.name).alias("feed"),
        "run_date",
        "field",
        # Expected fields are checked in every record, so the maximum within a run equals its record count.
        F.max("examined").over(Window.partitionBy("run_date")).alias("records"),
        "present",
        "non_null",
        when(~is_expected, "unknown")
        .when(col("present") == 0, "missing")
        .otherwise("ok")
        .alias("status"),
    )


def infer_attribute_types(changes: DataFrame) -> DataFrame:
    """Count each custom attribute's values by JSON type and infer the narrowest column type that fits them all."""
    attributes = explode(attribute_kinds(col("organization_fields"))).alias(
        "nombre_atributo", "kind"
    )
    kind_counts = [
        count_if(col("kind") == kind).alias(column)
        for kind, column in _KIND_COLUMNS.items()
    ]
    inferred_type = expr("""CASE WHEN strings + nested > 0 THEN 'string'
                WHEN booleans > 0 THEN if(integers + decimals = 0, 'boolean', 'string')
                WHEN decimals > 0 THEN 'double'
                WHEN integers > 0 THEN 'bigint'
                ELSE 'string' END""")
    return (
        changes.select("run_date", attributes)
        .groupBy("nombre_atributo")
        .agg(*kind_counts, F.min("run_date").alias("first_run_date"))
        .select(
            "nombre_atributo",
            *_KIND_COLUMNS.values(),
            inferred_type.alias("inferred_type"),
            "first_run_date"
        )
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which record fields the source added or stopped sending in each run.

    Loads silently drop ``unknown`` fields. A ``missing`` field becomes null in organizations and invalidates a
    membership snapshot.
    """
    reports = [
        profile_field_presence(read_input(spark, data_dir, feed.pages_table), feed)
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, reports)


def infer_extra_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits the values of each custom attribute in the change feed.

    Nulls are compatible with every type, and quoted values are strings regardless of their content.
    """
    changes = read_input(spark, data_dir, "org_changes").select(
        "run_date", "organization_fields"
    )
    return infer_attribute_types(repartition_small_scan(changes))
