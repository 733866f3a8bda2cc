"""Mitigate data skew by balancing hot keys across tasks. These optimizations do not affect results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_KEY_ROWS = 10_000
COPIES_PER_CHUNK = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Bloom filter size in bits. Only non-zero 64-bit words are stored, up to about four million.
FILTER_BITS = 1 << 28


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bitmap_words(rows: DataFrame, value: Column, *group_cols: str) -> DataFrame:
    """Aggregate each group's bigint values into a sparse bitmap, with one 64-bit ``word`` per ``word_no``."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return rows.groupBy(*group_cols, shiftright(value, 6).alias("word_no")).agg(
        bit_or(bit_mask).alias("word")
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame | None, DataFrame]:
    """Split rows, without shuffling them, into possible matches for ``keys`` (None if it is empty) and non-matches.

    Any number of keys is supported. They are hashed into a broadcast Bloom filter of bounded size, so the first
    DataFrame may contain false positives. Rows with the same key always end up in the same DataFrame.
    """
    bit_index = pmod(
        xxhash64(col(key).cast(rows.schema[key].dataType)), lit(FILTER_BITS)
    )
    words = bitmap_words(keys, bit_index).toArrow()
    if not len(words):
        return None, rows
    bitmap = broadcast(
        rows.sparkSession.createDataFrame(words).toDF("word no", "filter word")
    )
    is_set = (col("word no") == shiftright(bit_index, 6)) & (
        bit_get("filter word", bit_index.bitwiseAND(63)) == 1
    )
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti join with a Bloom pre-filter so that few of the retained rows are shuffled. Useful for large rows."""
    candidates, unmatched = split_by_keys(rows, keys, key)
    return (
        unmatched
        if candidates is None
        else unmatched.unionByName(candidates.join(keys.select(key), key, "left_anti"))
    )


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the key values, including null, with about ``HOT_KEY_ROWS`` rows or more, and their estimated ``count``.

    The result only affects how rows are routed, so it is estimated from a sample of the key column.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    sampled = rows.select(key).sample(fraction=fraction, seed=0)
    return (
        sampled.groupBy(key)
        .agg((count("*") / fraction).alias("count"))
        .filter(col("count") >= HOT_KEY_ROWS)
    )


def split_by_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame | None, DataFrame]:
    """Apply :func:`split_by_keys` to all keys from :func:`find_hot_keys`, with no limit on their number."""
    return split_by_keys(rows, find_hot_keys(rows, key), key)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot values of the first join key.

    Supports inner, left, semi and anti joins. AQE cannot split a skewed join when the other side is aggregated on the
    same key, as lookups usually are, and it misses skew from identical rows because they compress so well. Only the
    lookup rows for hot keys are replicated.

    The salt is derived from row content and partition id, not row order, so it is deterministic across task retries.
    """
    num_salts = 4 * get_shuffle_partitions(rows)
    # A key outside the top num_salts fills at most a quarter of an average task, so it needs no salting.
    hot_keys = [
        row[0]
        for row in find_hot_keys(rows, on[0]).orderBy(desc("count")).take(num_salts)
    ]
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    is_hot = col(on[0]).isin(hot_keys) | isnull(on[0])
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), lit(num_salts))
    salted = rows.withColumn("salt", when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times. Large counts are split into chunks that are exploded in parallel."""
    chunks = rows.filter(times > 0).withColumn(
        "chunk", explode(sequence(lit(1), times, lit(COPIES_PER_CHUNK)))
    )
    chunk_end = least(col("chunk") + (COPIES_PER_CHUNK - 1), times)
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
    return repartitioned.withColumn("copy", explode(sequence("chunk", chunk_end))).drop(
        "chunk", "copy"
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores ahead of expensive work. Larger scans are not shuffled."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )
