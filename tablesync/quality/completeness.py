"""Pagination checks: run completeness, URLs to refetch and page read order.

All three use the output of :func:`tablesync.sources.feeds.add_pagination_metadata` and shuffle URLs, never response
bodies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    max_by,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.paths import shortest_paths
from tablesync.sources.feeds import read_pagination_metadata
from tablesync.storage.folders import Scratch, materialize

RUN_KEYS = ("feed", "run_date")
PAGINATION_COLUMNS = (
    *RUN_KEYS,
    "page_no",
    "is_start",
    "request_url",
    "http_status",
    "readable",
    "good",
    "last",
    "link",
)


def check_run_completeness(page_metadata: DataFrame) -> DataFrame:
    """Check completeness per feed and run: no bad pages, no dangling links, and equal, nonzero start and last page counts."""
    runs = (
        _aggregate_by_url(page_metadata)
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("attempts").alias("pages"),
            F.sum("bad_pages").alias("bad_pages"),
            F.sum("start_pages").alias("start_pages"),
            F.sum("last_pages").alias("last_pages"),
            F.sum(when(col("attempts") == 0, col("links")).otherwise(0)).alias(
                "dangling_links"
            ),
        )
    )
    is_complete = expr(
        "bad_pages = 0 AND dangling_links = 0 AND start_pages = last_pages AND start_pages >= 1"
    )
    return runs.withColumn("complete", is_complete)


def select_best_attempts(page_metadata: DataFrame) -> DataFrame:
    """Select the latest successful attempt per run and URL, or the latest attempt if none succeeded.

    ``superseded_pages`` counts the other attempts. ``recovered_requests`` is 1 if some succeeded and some failed.
    """
    return greatest_per_key(
        page_metadata.select(*PAGINATION_COLUMNS).distinct(),
        [*RUN_KEYS, "request_url"],
        ["good", "page_no"],
        superseded_pages=count("*") - 1,
        recovered_requests=(F.max("good") != F.min("good")).cast("int"),
    )


def find_missing_urls(page_metadata: DataFrame) -> DataFrame:
    """Return each run's requested or linked URLs that have no successful attempt, with the latest failure reason."""
    missing_urls = _aggregate_by_url(page_metadata).filter(
        "url IS NOT NULL AND attempts = bad_pages"
    )
    reason = (
        when(col("attempts") == 0, "not_landed")
        .when(~col("last_status").eqNullSafe(200), "http_error")
        .when(~col("last_readable"), "bad_body")
        .otherwise("no_end_marker")
    )
    return missing_urls.select(*RUN_KEYS, "url", "attempts", reason.alias("reason"))


def resolve_page_chains(page_metadata: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each page's nearest start page and the hop count from it, or nulls if the page is unreachable.

    Graph nodes are hashed URLs, so retries of a URL add no extra edges. Each start page gets its own node, because
    other attempts for the same URL are not start pages.
    """

    def build_node_id(url_col: str, *extra_cols: Column) -> Column:
        return unhex(
            sha2(
                to_json(struct(*RUN_KEYS, col(url_col).alias("url"), *extra_cols)), 256
            )
        )

    page_node = build_node_id(
        "request_url", when(col("is_start"), col("page_no")).alias("start")
    )
    next_node = when(isnotnull("link"), build_node_id("link"))
    with_nodes = page_metadata.select(
        *RUN_KEYS,
        "page_no",
        "is_start",
        page_node.alias("node"),
        next_node.alias("head")
    )
    pages = scratch.keep(with_nodes.distinct())
    edges = pages.filter(col("head").isNotNull()).select(
        col("node").alias("tail"), "head"
    )
    start_nodes = pages.filter("is_start").select(
        "node", col("page_no").alias("origin")
    )
    page_paths = pages.join(shortest_paths(edges, start_nodes, scratch), "node", "left")
    return page_paths.selectExpr(
        "feed", "page_no", "run_date", "origin AS start_page_no", "int(hops) AS hops"
    )


def _aggregate_by_url(page_metadata: DataFrame) -> DataFrame:
    """Aggregate request attempts and inbound links per run and URL.

    Both are counted in a single aggregation, which avoids the skew that a hot URL would cause in a join.
    """
    pages = page_metadata.select(*PAGINATION_COLUMNS).distinct()
    urls = when(col("good") & ~col("last"), array("request_url", "link")).otherwise(
        array("request_url")
    )
    url_references = pages.select("*", posexplode(urls).alias("mention", "url"))
    is_request = col("mention") == 0
    attempt_no = when(is_request, col("page_no"))
    return url_references.groupBy(*RUN_KEYS, "url").agg(
        count_if(is_request).alias("attempts"),
        count_if(~is_request).alias("links"),
        count_if(is_request & ~col("good")).alias("bad_pages"),
        count_if(is_request & col("is_start")).alias("start_pages"),
        count_if(is_request & col("last")).alias("last_pages"),
        max_by("http_status", attempt_no).alias("last_status"),
        max_by("readable", attempt_no).alias("last_readable"),
    )


def check_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pages arrived for each landed run of both feeds.

    Returns the ``complete`` flag and the counts it is derived from. Records are not checked, so a run with no
    records can be complete.
    """
    return check_run_completeness(read_pagination_metadata(spark, data_dir))


def list_pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs from which interrupted extractions must resume.

    ``reason`` is ``not_landed`` for a link that was never requested. Otherwise it describes why the last attempt
    failed: ``http_error``, ``bad_body`` or ``no_end_marker``.
    """
    return find_missing_urls(read_pagination_metadata(spark, data_dir))


def walk_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the order in which pages were read and identify unreachable pages.

    Returns one row per page with its nearest start page and the ``hops`` from it. Both are null for pages that
    follow a missing page.
    """
    with Scratch(spark) as scratch:
        return materialize(
            resolve_page_chains(read_pagination_metadata(spark, data_dir), scratch),
            "page-chains",
        )
