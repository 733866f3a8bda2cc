"""Suggest a support group from an organization's tags and attributes using cross-fitted naive Bayes.

Organizations are split into folds by id and scored with out-of-fold counts to prevent label leakage. The model is a
table of counts: a single aggregation trains all folds, and the result is never collected to the driver.

Each feature multiplies a group's odds by ``1 + n / (SHRINKAGE * prior)``, where ``prior`` is the group's share of
organizations and ``n`` is how many of them have the feature. Zero counts have no effect, so they need no row.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    inline_outer,
    lit,
    log1p,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tablesync.operators.dedupe import greatest_per_key
from tablesync.operators.skew import lookup_join
from tablesync.plans.extra_fields import NAME, VALUE
from tablesync.storage.folders import Scratch, materialize
from tablesync.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

NUM_FOLDS = 5
SHRINKAGE = 20.0
# Fixed-point resolution for log odds. Summing integers makes the result independent of row order.
UNIT = 1e-6
# Constant feature shared by all organizations. Its counts are the group sizes.
_BIAS_FEATURE = 0


def suggest_groups(
    organizations: DataFrame, extra_fields: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the current ``group_id``, the ``suggested_group_id`` and the model's ``confidence`` for each id."""
    examples = _with_folds(
        scratch.keep(
            _build_examples(organizations.filter("id IS NOT NULL"), extra_fields)
        )
    )
    # Pack each feature's weights into one row, and explode them only after the last shuffle.
    packed_weights = collect_list(struct("candidate", "weight")).alias("votes")
    candidate_scores = (
        lookup_join(
            examples,
            _fit_weights(examples).groupBy("feature", "fold").agg(packed_weights),
            ["feature", "fold"],
            "left",
        )
        .repartition("id")
        .select("id", "group_id", inline_outer("votes"))
        .groupBy("id", "group_id", "candidate")
        .agg(F.sum("weight").alias("total"))
    )
    odds = exp((col("total") - F.max("total").over(Window.partitionBy("id"))) * UNIT)
    return (
        candidate_scores.withColumn("odds", (odds / UNIT).cast("bigint"))
        .groupBy("id", "group_id")
        .agg(
            F.max(struct("total", "candidate"))["candidate"].alias(
                "suggested_group_id"
            ),
            (F.max("odds") / F.sum("odds")).alias("confidence"),
        )
    )


def compute_accuracy(suggestions: DataFrame) -> dict[str, float | None]:
    """Compute the accuracy on labelled ids, along with the majority-class baseline."""
    return (
        suggestions.filter("group_id IS NOT NULL")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("ids"),
            count_if(col("group_id") == col("suggested_group_id")).alias("hits"),
        )
        .selectExpr(
            "sum(hits) / sum(ids) AS accuracy", "max(ids) / sum(ids) AS commonest_share"
        )
        .first()
        .asDict()
    )


def _build_examples(organizations: DataFrame, extra_fields: DataFrame) -> DataFrame:
    """Build ``(id, feature, group_id)`` rows, hashing each tag and attribute name-value pair into a feature."""
    labels = greatest_per_key(
        organizations.select("id", "group_id", "updated_at"), ["id"], ["updated_at"]
    )
    features = (
        organizations.select("id", lit(_BIAS_FEATURE).cast("bigint").alias("feature"))
        .union(
            organizations.select("id", explode("tags").alias("tag")).select(
                "id", xxhash64("tag")
            )
        )
        .union(extra_fields.select("id", xxhash64(NAME, VALUE)))
    )
    return lookup_join(features, labels.drop("updated_at"), ["id"]).distinct()


def _with_folds(examples: DataFrame) -> DataFrame:
    """Assign a ``fold`` by hashing the id. Retry with a new seed if all labelled ids land in the same fold, since
    that fold would have no training data.
    """
    labelled = examples.filter("group_id IS NOT NULL")
    for seed in count():
        fold = pmod(F.hash("id", lit(seed or None)), lit(NUM_FOLDS))
        if not labelled.agg(
            (F.min(fold) == F.max(fold)) & (F.min("id") < F.max("id"))
        ).first()[0]:
            return examples.withColumn("fold", fold)


def _fit_weights(examples: DataFrame) -> DataFrame:
    """Return ``(feature, fold, candidate, weight)`` with each feature's out-of-fold log odds for each group."""
    out_of_fold_counts = array(
        *[count_if(col("fold") != fold) for fold in range(NUM_FOLDS)]
    )
    counts = (
        examples.filter("group_id IS NOT NULL")
        .groupBy("feature", col("group_id").alias("candidate"))
        .agg(out_of_fold_counts.alias("counts"))
        .select("feature", "candidate", posexplode("counts").alias("fold", "n"))
        .filter("n > 0")
    )
    is_prior = col("feature") == _BIAS_FEATURE
    group_share = col("n") / F.sum("n").over(Window.partitionBy("fold"))
    priors = counts.filter(is_prior).select(
        "fold", "candidate", group_share.alias("prior")
    )
    log_odds = when(is_prior, F.log("prior")).otherwise(
        log1p(col("n") / (SHRINKAGE * col("prior")))
    )
    weight = (log_odds / UNIT).cast("bigint")
    return counts.join(priors, ["fold", "candidate"]).select(
        "feature", "fold", "candidate", weight.alias("weight")
    )


def suggest_org_group(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest a support group for every stored organization, and log the accuracy on those that have one."""
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    with Scratch(spark) as scratch:
        predictions = suggest_groups(
            warehouse.read("organizations"), warehouse.read("org_extra_fields"), scratch
        )
        suggestions = materialize(predictions, "group-suggestions")
    log.info("group suggestions on labelled ids: %s", compute_accuracy(suggestions))
    return suggestions
