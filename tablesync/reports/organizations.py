"""Denormalized reporting views of the three synced tables, with one row per organization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    lit,
    sort_array,
    when,
)

from tablesync.functions.json_values import coalesce_to_empty_array
from tablesync.plans.extra_fields import NAME, VALUE
from tablesync.plans.organizations import get_current_names
from tablesync.storage.warehouse import Warehouse

# Attributes to pivot into columns, with their data types.
WIDE_COLUMNS = {
    "plan": "string",
    "region": "string",
    "seats": "bigint",
    "annual_value": "double",
    "is_reseller": "boolean",
    "renewal_date": "date",
}

# Patterns that a stored value must match before it is cast. Spark's casts alone are too permissive.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"True|False",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def pivot_attributes(
    extra_fields: DataFrame, column_types: dict[str, str] = WIDE_COLUMNS
) -> DataFrame:
    """Pivot attributes into one row per id with typed columns.

    If an attribute has several values, the maximum string value is used. ``other_attributes`` counts the distinct
    attribute names that are not pivoted.
    """

    def build_typed_column(name: str, data_type: str) -> Column:
        raw_value = F.max(when(col(NAME) == name, _value_or_null()))
        if data_type == "string":
            return raw_value
        return when(
            raw_value.rlike(rf"^(?:{_TYPE_PATTERNS[data_type]})\z"),
            raw_value.try_cast(data_type),
        )

    typed_columns = [
        build_typed_column(name, data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    other_count = count_distinct(when(~col(NAME).isin(*column_types), col(NAME))).alias(
        "other_attributes"
    )
    return (
        extra_fields.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*typed_columns, other_count)
    )


def build_organization_overview(
    organizations: DataFrame, memberships: DataFrame, extra_fields: DataFrame
) -> DataFrame:
    """Return each organization with its membership counts, attribute names and last change timestamp.

    Each table is reduced to one row per id before the join. Memberships are pre-aggregated by organization and user,
    which spreads a large organization across tasks and avoids skew.
    """
    user_stats = memberships.groupBy(col("organization_id").alias("id"), "user_id").agg(
        count("*").alias("memberships"),
        bool_or("view_tickets").alias("views"),
        F.max("updated_at").alias("changed_at"),
    )
    membership_stats = user_stats.groupBy("id").agg(
        F.sum("memberships").alias("memberships"),
        count("user_id").alias("users"),
        count(when(col("views"), col("user_id"))).alias("ticket_viewers"),
        F.max("changed_at").alias("changed_at"),
    )
    non_null_fields = extra_fields.filter(_value_or_null().isNotNull())
    attributes = non_null_fields.groupBy("id").agg(
        sort_array(collect_set(NAME)).alias("names")
    )
    return (
        get_current_names(organizations)
        .join(membership_stats, "id", "left")
        .join(attributes, "id", "left")
        .select(
            "id",
            "name",
            *[
                coalesce(column, lit(0)).alias(column)
                for column in ("memberships", "users", "ticket_viewers")
            ],
            coalesce_to_empty_array("names").alias("attribute_names"),
            greatest("updated_at", "changed_at").alias("last_changed_at"),
        )
    )


def _value_or_null() -> Column:
    return when(col(VALUE) != "None", col(VALUE))


def extra_fields_wide(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot the stored name-value rows into one typed row per organization.

    A value becomes null if it is the string ``None`` or does not match the format of its column's type.
    """
    return pivot_attributes(
        Warehouse(spark, warehouse_dir, data_dir).read("org_extra_fields")
    )


def org_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine the three synced tables into one row per organization."""
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    return build_organization_overview(
        *[
            warehouse.read(name)
            for name in ("organizations", "org_memberships", "org_extra_fields")
        ]
    )
