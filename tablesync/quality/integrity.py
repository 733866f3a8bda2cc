"""Integrity checks for the stored tables, which are loaded by three independent jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    sort_array,
    when,
)

from tablesync.operators.changes import DELETE, delete_keys
from tablesync.operators.components import connected_components
from tablesync.operators.skew import lookup_join
from tablesync.operators.snapshots import find_missing_rows
from tablesync.sources.inputs import read_input
from tablesync.storage.folders import Scratch, materialize
from tablesync.storage.table import Table
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def orphan_rows(
    memberships: DataFrame,
    extra_fields: DataFrame,
    organizations: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Count orphan rows per table and missing organization, with the first feed run that contains the organization.

    Each join input is first reduced to one row per id, so the joins need no additional shuffle.
    """
    org_references = memberships.selectExpr(
        "organization_id AS id", "true AS is_membership"
    ).union(extra_fields.selectExpr("id", "false"))
    table_conditions = {
        "org_memberships": col("is_membership"),
        "org_extra_fields": ~col("is_membership"),
    }
    return (
        org_references.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *[
                count_if(condition).alias(table_name)
                for table_name, condition in table_conditions.items()
            ]
        )
        .join(organizations.select("id").distinct(), "id", "left_anti")
        .join(
            changes.groupBy("id").agg(F.min("run_date").alias("first_feed_run")),
            "id",
            "left",
        )
        .unpivot(
            ["id", "first_feed_run"],
            list(table_conditions),
            "table_name",
            "orphan_rows",
        )
        .filter("orphan_rows > 0")
        .select(
            "table_name",
            col("id").alias("organization_id"),
            "orphan_rows",
            "first_feed_run",
        )
    )


def delete_unknown_ids(
    table: Table, organizations: DataFrame, changes: DataFrame
) -> int:
    """Delete rows whose id is in neither ``organizations`` nor the change feed, and return the number of deleted ids.

    Nothing is deleted if no organization is stored, since that table has probably not been loaded yet.
    """
    if organizations.filter("id IS NOT NULL").isEmpty():
        log.warning("no organization is stored, so %s stays as it is", table.path)
        return 0
    target = table.read()
    unknown_ids = find_missing_rows(
        target.select("id").distinct(),
        organizations.select("id").union(changes.select("id")),
    )
    return table.apply(delete_keys(target, unknown_ids)).counts[DELETE]


def find_default_membership_conflicts(memberships: DataFrame) -> DataFrame:
    """Find users who do not have exactly one default membership. Only the ids of default memberships are collected."""
    conflict_type = when(col("defaults") == 0, "no_default").otherwise("many_defaults")
    return (
        memberships.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("*").alias("memberships"),
            count_if("is_default").alias("defaults"),
            sort_array(collect_list(when(col("is_default"), col("id")))).alias(
                "default_ids"
            ),
        )
        .filter("defaults != 1")
        .select(
            "user_id",
            "memberships",
            "defaults",
            conflict_type.alias("problem"),
            "default_ids",
        )
    )


def find_duplicate_clusters(organizations: DataFrame, scratch: Scratch) -> DataFrame:
    """Cluster organization ids that are linked, directly or transitively, by a shared domain or external id.

    Each id is linked only to the smallest id with the same match key, so a common domain adds one edge per id rather
    than one per pair. Ids with no shared match key are excluded from the graph.
    """
    valid_orgs = organizations.filter("id IS NOT NULL")
    domains = valid_orgs.select("id", explode("domain_names").alias("value")).filter(
        "trim(value) != ''"
    )
    external_ids = valid_orgs.filter("trim(external_id) != ''")
    match_keys = domains.selectExpr(
        "id", "'domain:' || lower(trim(value)) AS token"
    ).union(external_ids.selectExpr("id", "'outside:' || external_id AS token"))
    id_ranges = match_keys.groupBy("token").agg(
        F.min("id").alias("first_holder"), F.max("id").alias("last_holder")
    )
    shared_keys = id_ranges.filter("first_holder < last_holder").select(
        "token", "first_holder"
    )
    edges = (
        lookup_join(match_keys, shared_keys, ["token"])
        .select("first_holder", "id")
        .toDF("a", "b")
    )

    components = connected_components(edges, scratch).toDF("id", "component")
    clusters = components.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = (
        valid_orgs.select("id")
        .distinct()
        .join(lookup_join(components, clusters, ["component"]), "id", "left")
    )
    return assignments.selectExpr(
        "id", "coalesce(cluster_id, id) AS cluster_id", "cluster_size"
    ).fillna({"cluster_size": 1})


def find_orphan_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find stored memberships and attributes that reference a missing organization.

    ``first_feed_run`` is the first run that would load the organization, or null if it never appears in the feed.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    table_dfs = [
        warehouse.read(name)
        for name in ("org_memberships", "org_extra_fields", "organizations")
    ]
    return orphan_rows(*table_dfs, read_input(spark, data_dir, "org_changes"))


def delete_orphan_attributes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete attributes of organizations that are neither stored nor in the feed, and return the attribute table.

    Attribute loads only replace rows, so they never remove these orphans. Rows with a null id are kept.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    table = warehouse.table("org_extra_fields")
    delete_unknown_ids(
        table,
        warehouse.read("organizations"),
        read_input(spark, data_dir, "org_changes"),
    )
    return table.read()


def default_membership_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find users who have no default organization or more than one."""
    return find_default_membership_conflicts(
        Warehouse(spark, warehouse_dir, data_dir).read("org_memberships")
    )


def link_duplicate_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster stored organizations that share a domain or external id to identify merge candidates.

    Domains are trimmed and lowercased before comparison. ``cluster_id`` is the smallest id in the cluster.
    """
    organizations = Warehouse(spark, warehouse_dir, data_dir).read("organizations")
    with Scratch(spark) as scratch:
        return materialize(
            find_duplicate_clusters(organizations, scratch), "duplicates"
        )
