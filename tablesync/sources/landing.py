"""Landing zone for API responses: JSON Lines in ``<folder>/feed=<name>/run_date=<day>/``, one line per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablesync.schemas import PAGES, STRING, schema_of, types_of
from tablesync.sources.feeds import Feed

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_landing(pages: DataFrame, feed: Feed, folder: str) -> None:
    """Append pages to the landing zone. Bodies are stored as strings, so a malformed one cannot corrupt its line or file."""
    writer = pages.select(*PAGES.names, lit(feed.name).alias("feed")).write.partitionBy(
        "feed", "run_date"
    )
    writer.json(folder, mode="append", timestampFormat=_TIMESTAMP_FORMAT)


def read_landing(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read one feed's pages from the landing zone. Filtering on ``run_date`` prunes partitions."""
    pages = spark.read.json(
        folder, schema_of(**types_of(PAGES), feed=STRING), mode="FAILFAST"
    )
    return pages.filter(col("feed") == feed.name).select(*PAGES.names)
