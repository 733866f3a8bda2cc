"""Predict the probability that a membership is missing from the next snapshot, to help review unexpected deletes.

All features are low-cardinality categoricals, so Spark aggregates the full history into a bounded table with one row
per combination of levels and label. A weighted logistic regression on it is equivalent to fitting on every example.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    when,
)

from tablesync.functions.instants import MICROS_PER_DAY, micros_between, utc_midnight
from tablesync.operators.snapshots import STEP, SnapshotSeries
from tablesync.schemas import BIGINT, BOOLEAN, DOUBLE, schema_of
from tablesync.sources.inputs import get_distinct_dates, read_input, create_small_df
from tablesync.storage.folders import Scratch

log = logging.getLogger(__name__)

# Number of levels per feature. Ages in days are bucketed on a log2 scale, and the last level represents null.
FEATURE_LEVELS = {
    "is_default": 3,
    "view_tickets": 3,
    "created_at": 13,
    "updated_at": 13,
}
# Precision of the Gaussian prior on each coefficient (L2 regularization), which shrinks rare levels toward the mean.
PRIOR_PRECISION = 10.0
# Each iteration runs a Spark job. After this many, the loss changes only in its sixth digit.
MAX_ITERATIONS = 20


@dataclass(frozen=True)
class Forecast:
    """The ``scores (id, removed, score)`` and evaluation metrics for the last step. Undefined metrics are None."""

    scores: DataFrame
    area_under_roc: float | None = None
    mean_score: float | None = None
    share_removed: float | None = None


def forecast_removals(snapshots: DataFrame) -> Forecast:
    """Train on earlier steps and score the ids in the second-latest snapshot. The latest only provides labels."""
    dates = get_distinct_dates(snapshots, "snapshot_date")
    if len(dates) < 3:
        return Forecast(
            create_small_df(
                snapshots.sparkSession,
                [],
                schema_of(id=BIGINT, removed=BOOLEAN, score=DOUBLE),
            )
        )

    with Scratch(snapshots.sparkSession) as scratch:
        group_cols = ["held_out", "removed", *FEATURE_LEVELS]
        aggregated = _build_examples(snapshots, dates).groupBy(*group_cols).count()
        # Write a single sorted file to fix the summation order and keep the scores deterministic.
        example_counts = scratch.keep(
            aggregated.repartition(1).sortWithinPartitions(*group_cols)
        )
        score = _fit(example_counts.filter("NOT held_out"))
        metrics = _compute_metrics(
            example_counts.filter("held_out").withColumn("score", score)
        )
    return Forecast(
        _build_examples(snapshots, dates[-2:]).select(
            "id", "removed", score.alias("score")
        ),
        **metrics,
    )


def _build_examples(snapshots: DataFrame, dates: list[date]) -> DataFrame:
    """Build one labelled row per id and snapshot, excluding the last snapshot, with features encoded as levels."""
    series = SnapshotSeries(dates, "snapshot_date")
    step = col(STEP)

    def encode_flag(name: str) -> Column:
        return coalesce(col(name).cast("int"), lit(FEATURE_LEVELS[name] - 1))

    def bucketize_age(name: str) -> Column:
        age_days = greatest(
            micros_between(name, utc_midnight(series.day(step))) / MICROS_PER_DAY,
            lit(0),
        )
        bucket = least(log2(age_days + 1).cast("int"), lit(FEATURE_LEVELS[name] - 2))
        return when(isnull(name), FEATURE_LEVELS[name] - 1).otherwise(bucket)

    rows = series.rows(
        snapshots.select("snapshot_date", "record_no", "id", *FEATURE_LEVELS),
        ["record_no"],
    )
    labelled = rows.withColumn("removed", ~series.stays_listed()).filter(
        step < len(dates)
    )
    features = {
        name: (bucketize_age if name.endswith("_at") else encode_flag)(name)
        for name in FEATURE_LEVELS
    }
    return labelled.withColumns({"held_out": step == len(dates) - 1, **features})


def _fit(example_counts: DataFrame) -> Column:
    """Fit the model and return the removal probability as a column expression, so scoring needs no model object."""
    num_examples, num_removed = (
        example_counts.agg(F.sum("count"), F.sum(when(col("removed"), col("count"))))
        .fillna(0)
        .first()
    )
    if num_removed in (0, num_examples):
        return lit((num_removed + 0.5) / (num_examples + 1))

    one_hot_exprs = [
        f"double({name} = {level})"
        for name, levels in FEATURE_LEVELS.items()
        for level in range(levels)
    ]
    training = example_counts.select(
        array_to_vector(expr(f"array({', '.join(one_hot_exprs)})")).alias("features"),
        col("removed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(training)
    coefficients = iter(model.coefficients.toArray().tolist())
    terms = [
        get(lit([next(coefficients) for _ in range(levels)]), name)
        for name, levels in FEATURE_LEVELS.items()
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _compute_metrics(scored_counts: DataFrame) -> dict[str, float | None]:
    by_score = scored_counts.groupBy("score").agg(
        expr("double(sum(if(removed, count, 0))) AS gone"),
        expr("double(sum(if(removed, 0, count))) AS stayed"),
    )
    ranked = by_score.withColumn(
        "outranked", F.sum("stayed").over(Window.orderBy("score")) - col("stayed") / 2
    )
    metrics = ranked.selectExpr(
        "try_divide(sum(gone * outranked), sum(gone) * sum(stayed)) AS area_under_roc",
        "sum(score * (gone + stayed)) / sum(gone + stayed) AS mean_score",
        "sum(gone) / sum(gone + stayed) AS share_removed",
    )
    return metrics.first().asDict()


def predict_membership_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the removal model on past membership snapshots, score the last step and log the evaluation metrics.

    Returns one row per id in the second-latest snapshot. Ids that were ``removed`` despite a low ``score`` should be
    reviewed.
    """
    forecast = forecast_removals(read_input(spark, data_dir, "membership_snapshots"))
    log.info(
        "removal model on the last step: area under ROC %s, mean score %s, share removed %s",
        forecast.area_under_roc,
        forecast.mean_score,
        forecast.share_removed,
    )
    return forecast.scores
