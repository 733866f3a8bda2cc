"""Read input tables from a data directory and convert small job reports to DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.schemas import INPUT_TABLES


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def get_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates in ascending order. The result is bounded by date range, not data volume."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def get_latest_date(df: DataFrame, column: str) -> date | None:
    """Return the latest date in a column. Using it as a filter literal lets Spark prune the scan."""
    return df.agg(F.max(column)).first()[0]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow so that reading it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
