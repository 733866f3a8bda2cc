"""Directory operations on any file system configured in Spark, and scratch space on shared storage."""

import atexit
import re
import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if


class Folder:
    """Small-file operations under a root path. Only child paths reserved by this instance can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root_path)
        self._reserved: set[str] = set()
        self.uri: str = self._root.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a single file, as a small Parquet table may be."""
        return self._files.isFile(self._root)

    def resolve(self, name: str) -> str:
        """Resolve a name against the root path. Fully qualified paths are returned unchanged."""
        return self._child(name).toString()

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique child name that no other writer uses."""
        name = f"{prefix}-{uuid4().hex}"
        self._reserved.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a child path returned by :meth:`reserve`, or one of its partition directories."""
        if re.sub(r"/\w+=\w+$", "", name) not in self._reserved:
            raise ValueError(f"{name} was not made by this job and is left alone")
        self._files.delete(self._child(name), True)
        self._reserved.discard(name)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        )

    def size(self, name: str = ".") -> int:
        """Return the size in bytes of a child path, or of the whole directory by default."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_name = self.reserve(f"{name}.pending")
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._child(name)) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            self.discard(temp_name)
            raise FileExistsError(self.resolve(name))

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tablesync-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for results that are read after the job returns."""
    return f"{get_shared_root(spark).rstrip('/')}/tablesync-{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new work directory and read it back, so it stays valid after scratch data is deleted."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for a plan returned to the caller. Spark can clean it up once that plan is unreferenced."""
    sc = df.sparkSession.sparkContext
    root = get_shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


class Scratch:
    """Intermediate results on shared storage, deleted when the ``with`` block exits.

    Unlike a cache, a materialized result survives executor loss, truncates the lineage, supports
    column pruning and gives the planner accurate size statistics.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = Folder(spark, get_shared_root(spark))
        self._name = self._root.reserve("tablesync-scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._root.discard(self._name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in scratch space and read it back."""
        path = self._root.resolve(f"{self._name}/{uuid4().hex}")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_and_count(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize with :meth:`keep`, counting all rows, or those matching ``condition``, during the write."""
        observation = Observation()
        count_expr = count("*") if condition is None else count_if(condition)
        materialized = self.keep(df.observe(observation, count_expr.alias("matches")))
        return materialized, observation.get["matches"]
