"""Spark session configuration for the CLI, and a thread pool that shares a session.

The jobs do not depend on these settings and produce the same results in any other session.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One sync overflows the default 100-entry codegen cache, and later days and batches reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """A builder that leaves the master, its sizing and ``spark.checkpoint.dir`` to the deployment."""
    return SparkSession.builder.appName("tablesync").config(map=SPARK_CONF)


class SparkThreadPool(ThreadPoolExecutor):
    """Runs independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Each action inherits the caller's job group and tags. Exiting the ``with`` block waits for all actions to finish.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(thread_name_prefix="tablesync")
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
