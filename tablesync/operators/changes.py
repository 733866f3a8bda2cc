"""Upserts, group replacements and deletes, expressed as change sets.

A change set has the table's columns plus an ``op`` column:

=========  ================================  ============
op         removes the key's existing rows   adds the row
=========  ================================  ============
insert     no                                yes
update     yes                               yes
delete     yes                               no
copy       no                                yes, as an additional row for a duplicate key
unchanged  no                                no; included only for counting
=========  ================================  ============

A change set removes each key at most once. Computing one reads little more than the table's key column. It can be
stored as an increment or applied directly to a DataFrame: ``apply_changes(stored, upsert(stored, source))``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lag,
    lit,
    raise_error,
    struct,
    when,
)

from tablesync.operators.skew import lookup_join, repeat_rows, split_by_keys
from tablesync.storage.folders import Scratch

OP, TURN = "op", "turn"
INSERT, UPDATE, DELETE, COPY, UNCHANGED = OPS = (
    "insert",
    "update",
    "delete",
    "copy",
    "unchanged",
)
REMOVING = (UPDATE, DELETE)
ADDING = (INSERT, UPDATE, COPY)

# Keeps the broadcast hash table of 64-bit keys and their sequence numbers under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def has_op(*ops: str) -> Column:
    """Return a predicate that matches changes with any of the given ops."""
    return col(OP).isin(*ops)


def with_op(rows: DataFrame, op: str) -> DataFrame:
    """Tag every row with the given op."""
    return rows.withColumn(OP, lit(op))


def count_rows_per_key(stored: DataFrame, key: str = "id") -> DataFrame:
    """Return the row count of each non-null key as ``stored_rows``."""
    return (
        stored.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("stored_rows"))
    )


def upsert(
    stored: DataFrame, source: DataFrame, key: str = "id", step: str | None = None
) -> DataFrame:
    """Build a change set in which each source row overwrites all stored rows with its key, or is inserted once.

    The source must have one row per key, or per key and ``step`` if it contains batches to apply in sequence. A null
    or duplicate key fails the job that computes the changes.
    """
    batch = col(step or key)
    previous_batch = col("batch_before")
    error_message = format_string(
        f"the source of a merge has a null or repeated {key}: %s", key
    )
    op = (
        when(isnull(key) | (previous_batch == batch), raise_error(error_message))
        .when(previous_batch.isNull() & isnull("stored_rows"), INSERT)
        .otherwise(UPDATE)
    )
    key_counts = count_rows_per_key(stored, key)
    upserts = (
        source.withColumn(
            "batch_before", lag(batch).over(Window.partitionBy(key).orderBy(batch))
        )
        .join(key_counts, key, "left")
        .select(*source.columns, op.alias(OP))
    )
    return upserts.unionByName(replicate_for_duplicate_keys(source, key_counts, key))


def replicate_for_duplicate_keys(
    source: DataFrame, key_counts: DataFrame, key: str = "id"
) -> DataFrame:
    """Build the ``copy`` changes that preserve each overwritten key's row count, given :func:`count_rows_per_key`."""
    copies = repeat_rows(source.join(key_counts, key), col("stored_rows") - 1)
    return with_op(copies.drop("stored_rows"), COPY)


def upsert_newer(
    stored: DataFrame,
    source: DataFrame,
    scratch: Scratch,
    key: str = "id",
    stamp: str = "updated_at",
) -> DataFrame:
    """Like :func:`upsert`, but overwrite a row only if the source timestamp is newer. Nulls count as oldest.

    Stored rows with a duplicate key are compared individually. Such a key is updated as one ``delete`` followed by a
    ``copy`` for each of its rows, whether overwritten or not. The result reads from ``scratch``.
    """

    def is_superseded(stored_ts: Column, source_ts: Column) -> Column:
        return coalesce(stored_ts < source_ts, source_ts.isNotNull())

    oldest_ts = when(count(stamp) == count("*"), F.min(stamp))
    key_stats = stored.groupBy(key).agg(
        count("*").alias("stored_rows"), oldest_ts.alias("oldest")
    )
    op = (
        when(isnull("stored_rows"), INSERT)
        .when(~is_superseded(col("oldest"), col(stamp)), UNCHANGED)
        .when(col("stored_rows") == 1, UPDATE)
        .otherwise(DELETE)
    )
    source_changes = source.join(key_stats, key, "left").select(
        *stored.columns, op.alias(OP)
    )

    # Materialize the duplicate keys so their size is known. If they are few, the other stored rows are never shuffled.
    duplicate_keys = scratch.keep(
        key_stats.filter(isnotnull(key) & (col("stored_rows") > 1))
    )
    duplicate_rows = lookup_join(stored, duplicate_keys, [key], "left_semi")
    row_struct = struct(*stored.columns)
    updates = (
        source.join(duplicate_keys, key)
        .filter(op == DELETE)
        .select(key, row_struct.alias("new"))
    )
    matched = lookup_join(duplicate_rows, updates, [key])
    latest_row = when(
        is_superseded(col(stamp), col("new")[stamp]), col("new")
    ).otherwise(row_struct)
    return source_changes.unionByName(
        with_op(matched.select(latest_row.alias("row")).select("row.*"), COPY)
    )


def replace_groups(groups: DataFrame, members: Column) -> DataFrame:
    """Build a change set that replaces all rows of each key with ``members``, an array of structs.

    An empty array deletes the key. ``groups`` must have one row per key; its other columns are copied to each change.
    """
    null_prefixed = concat(array(lit(None)), members)
    op = when(isnull("member"), DELETE).otherwise(INSERT)
    return groups.withColumn("member", explode(null_prefixed)).select(
        *groups.columns, "member.*", op.alias(OP)
    )


def delete_keys(stored: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Build a change set that deletes all rows for any number of keys, without reading the stored rows."""
    keys_to_delete = keys.select(key).filter(isnotnull(key)).distinct()
    return with_op(
        stored.limit(0).unionByName(keys_to_delete, allowMissingColumns=True), DELETE
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, key: str = "id", removals: int | None = None
) -> DataFrame:
    """Apply one change set, or several ordered by a 1-based ``turn`` column, and return the resulting rows.

    The query plan does not grow with the number of change sets. If the number of ``removals`` (updates and deletes)
    is known and small, their keys are broadcast to avoid a shuffle. Otherwise a Bloom filter selects the potentially
    affected rows, and only those are shuffled.
    """
    if TURN not in changes.columns:
        changes = changes.withColumn(TURN, lit(1))
    rows = stored.withColumn(TURN, lit(0)).union(
        changes.filter(has_op(*ADDING)).select(*stored.columns, TURN)
    )
    # Catalyst infers "turn > 0" only for the stored rows. An explicit filter lets both union sides share a broadcast.
    tombstones = changes.filter(has_op(*REMOVING) & (col(TURN) > 0)).select(
        key, col(TURN).alias("removed_in")
    )
    is_removed = col(TURN) < col("removed_in")
    if removals is not None and fits_broadcast(removals):
        broadcast_tombstones = broadcast(
            tombstones.withColumnRenamed(key, "removed_key")
        )
        return rows.join(
            broadcast_tombstones,
            (col(key) == col("removed_key")) & is_removed,
            "left_anti",
        ).drop(TURN)

    candidates, result = split_by_keys(rows, tombstones, key)
    if candidates is not None:
        latest_tombstones = tombstones.groupBy(key).agg(
            F.max("removed_in").alias("removed_in")
        )
        retained = lookup_join(candidates, latest_tombstones, [key], "left").filter(
            ~is_removed.eqNullSafe(True)
        )
        result = result.unionByName(retained.drop("removed_in"))
    return result.drop(TURN)


def fits_broadcast(num_keys: int) -> bool:
    """Return whether the key count is within the broadcast limit."""
    return num_keys <= MAX_BROADCAST_KEYS
