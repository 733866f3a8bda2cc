"""Run SQL queries against views of the synced tables."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.plans.sync import create_page_reader, sync_warehouse
from tablesync.storage.warehouse import Warehouse

# An organization is counted once under each of its groups and plans, regardless of duplicate rows.
# Salting the join key spreads the members of a very large organization over many tasks to reduce skew.
MEMBERS_BY_GROUP_AND_PLAN_SQL = """
    WITH grouped AS (SELECT DISTINCT id, group_id FROM synced_organizations WHERE id IS NOT NULL),
    planned AS (SELECT DISTINCT id, valor_atributo AS plan FROM synced_org_extra_fields WHERE nombre_atributo = 'plan'),
    members AS (
        SELECT organization_id AS id, pmod(hash(coalesce(user_id, id)), 1024) AS salt, user_id, updated_at
        FROM synced_org_memberships
    ),
    salts AS (SELECT DISTINCT id, salt FROM members)
    SELECT
        group_id,
        plan,
        count(DISTINCT id) AS organizations,
        count(salt) AS memberships,
        count(DISTINCT user_id) AS users,
        max(updated_at) AS last_updated_at
    FROM grouped LEFT JOIN planned USING (id) LEFT JOIN salts USING (id) LEFT JOIN members USING (id, salt)
    GROUP BY group_id, plan
"""


def query_warehouse(warehouse: Warehouse, statement: str) -> DataFrame:
    """Answer a statement over ``synced_organizations``, ``synced_org_extra_fields`` and ``synced_org_memberships``."""
    warehouse.register_views()
    return warehouse.spark.sql(statement)


def query_synced_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    statement: str = MEMBERS_BY_GROUP_AND_PLAN_SQL
) -> DataFrame:
    """Run the daily sync, then execute a SQL statement against the synced tables.

    The default statement counts organizations, memberships and users per support group and plan.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    sync_warehouse(warehouse, create_page_reader(spark, data_dir))
    return query_warehouse(warehouse, statement)
