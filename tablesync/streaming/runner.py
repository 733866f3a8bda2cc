"""Run a streaming query over all available input, checkpointing so that the next run resumes where it stopped."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablesync.schemas import INPUT_TABLES
from tablesync.sources.inputs import input_path
from tablesync.storage.folders import Folder, Scratch
from tablesync.storage.table import Progress

# Input size limit per micro-batch, for streams whose result does not depend on arrival order.
BATCH_BYTES = 64 * 2**30

# Keep state off-heap and use changelog checkpointing, unless the session overrides these settings.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Receives a micro-batch and a progress marker, which it must commit atomically with the batch's writes.
BatchHandler = Callable[[DataFrame, Progress], None]


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream, using its declared schema.

    If ``batch_bytes`` is set, the backlog is split into micro-batches by file modification time. Otherwise, all files
    added since the last run form a single batch, so file order cannot affect the result.
    """
    path = input_path(data_dir, table_name)
    # The file source treats a plain path as a directory, so use a glob pattern for single-file tables.
    source = (
        input_path(data_dir, f"{{{table_name}}}")
        if Folder(spark, path).is_file()
        else path
    )
    read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(INPUT_TABLES[table_name])
        .options(**read_options)
        .parquet(source)
    )


def drain(stream_df: DataFrame, checkpoint: str, handler: BatchHandler) -> None:
    """Call ``handler`` on each micro-batch, blocking until all available input is processed.

    After a restart, Spark replays the unfinished batch with the same progress marker, so tables that have already
    committed that marker skip it.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, {f"stream {query_id}": batch_id})

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with _apply_stream_defaults(spark):
        query = writer.foreachBatch(on_batch).start()
    query.awaitTermination()


def with_materialized_batch(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to materialize each batch first, for handlers that read a stateful batch twice or not at all."""

    def materialize_and_process(batch_df: DataFrame, progress: Progress) -> None:
        with Scratch(spark) as scratch:
            handler(scratch.keep(batch_df), progress)

    return materialize_and_process


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults. A query copies the session config on start, so it can then be restored."""
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
