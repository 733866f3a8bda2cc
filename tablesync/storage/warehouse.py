"""A warehouse directory containing the three synced tables and the jobs' auxiliary tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablesync.schemas import INPUT_TABLES, STORED_TABLES
from tablesync.sources.inputs import input_path, read_input
from tablesync.storage.folders import Folder, new_work_path
from tablesync.storage.table import Table

log = logging.getLogger(__name__)

# Session config key that records which warehouse backs the session's views.
_VIEWED_WAREHOUSE_KEY = "spark.tablesync.viewedWarehouse"


class Warehouse:
    """The tables under ``path``. Omitting the path uses a new warehouse on shared storage, making the job a dry run.

    A declared table that does not exist yet is seeded from the Parquet table of the same name in ``seed_dir``.
    Seed files are neither copied nor modified.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, seed_dir: str | None = None
    ):
        self.spark = spark
        self.path = path or new_work_path(spark, "warehouse")
        self._seed_dir = seed_dir

    def table(self, name: str) -> Table:
        """Open a declared table for writing."""
        table = Table(
            self.spark,
            f"{self.path}/{name}",
            INPUT_TABLES[name],
            on_change=partial(self._show, name),
        )
        if self._seed_dir and not table.exists():
            seed_path = input_path(self._seed_dir, name)
            if Folder(self.spark, seed_path).exists():
                table.adopt(seed_path)
            else:
                log.warning(
                    "%s does not exist, so %s starts empty", seed_path, table.path
                )
        return table

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a declared table without writing anything."""
        table = self.side_table(name, INPUT_TABLES[name])
        if self._seed_dir and not table.exists():
            return read_input(self.spark, self._seed_dir, name)
        return table.read()

    def side_table(self, name: str, schema: StructType) -> Table:
        """Open an auxiliary table for a job's rejects, reports or results. A new table starts empty."""
        return Table(self.spark, f"{self.path}/{name}", schema)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an auxiliary table with ``df`` as a new version and return the stored rows."""
        table = self.side_table(name, df.schema)
        table.replace(df)
        return table.read()

    def register_views(self) -> None:
        """Register each synced table as a temporary view named ``synced_<table>``, without copying data.

        Views refresh on every commit from this session. Call this again to pick up commits from another process.
        """
        self.spark.conf.set(_VIEWED_WAREHOUSE_KEY, Folder(self.spark, self.path).uri)
        for name in STORED_TABLES:
            self.read(name).createOrReplaceTempView(f"synced_{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.path}/checkpoints/{stream_name}"

    def _show(self, name: str, table: Table) -> None:
        registered_uri = self.spark.conf.get(_VIEWED_WAREHOUSE_KEY, None)
        if name in STORED_TABLES and table.path == f"{registered_uri}/{name}":
            table.read().createOrReplaceTempView(f"synced_{name}")
