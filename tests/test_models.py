"""Test the models on held-out labels and with minimal training data."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tablesync.models.groups import compute_accuracy, suggest_groups, suggest_org_group
from tablesync.models.removal import forecast_removals
from tablesync.sources.inputs import read_input
from tablesync.storage.folders import Scratch
from tests.support import day, collect_dicts, make_input_df, read_rows, values


def test_removal_scores_meet_auc_and_calibration_targets_on_holdout(
    spark, large_sample_dir
):
    forecast = forecast_removals(
        read_input(spark, large_sample_dir, "membership_snapshots")
    )
    scores = pd.DataFrame(collect_dicts(forecast.scores))
    num_removed = scores.removed.sum()
    num_retained = (~scores.removed).sum()
    auc = (
        scores.score.rank()[scores.removed].sum() - num_removed * (num_removed + 1) / 2
    ) / (num_removed * num_retained)
    assert auc >= 0.6
    assert 1 / 1.5 <= scores.score.mean() / scores.removed.mean() <= 1.5
    reported_metrics = (
        forecast.area_under_roc,
        forecast.mean_score,
        forecast.share_removed,
    )
    assert reported_metrics == pytest.approx(
        (auc, scores.score.mean(), scores.removed.mean())
    )


def test_latest_snapshot_sets_labels_without_leaking_into_scores(spark, rough_dir):
    rows = read_rows(rough_dir, "membership_snapshots")
    scored_ids, latest_ids = [
        {row["id"] for row in rows if row["snapshot_date"] == day(n)} - {None}
        for n in (15, 16)
    ]
    snapshots_df = read_input(spark, rough_dir, "membership_snapshots")
    scores_df = forecast_removals(snapshots_df).scores
    assert values(scores_df, "id", "removed") == sorted(
        (key, key not in latest_ids) for key in scored_ids
    )
    assert all(0 < score < 1 for (score,) in values(scores_df, "score"))

    masked_df = snapshots_df.withColumn(
        "id", when(col("snapshot_date") < day(16), col("id"))
    ).repartition(5)
    assert values(forecast_removals(masked_df).scores, "id", "score") == values(
        scores_df, "id", "score"
    )


def test_forecast_requires_three_snapshots_but_not_prior_removals(spark):
    records = [{"record_no": n, "snapshot_date": day(n), "id": 1} for n in (1, 2, 3)]
    assert forecast_removals(
        make_input_df(spark, "membership_snapshots", records[:2])
    ).scores.isEmpty()
    ((key, removed, score),) = values(
        forecast_removals(make_input_df(spark, "membership_snapshots", records)).scores
    )
    assert (key, removed) == (1, False)
    assert 0 < score < 0.5


def test_group_suggestions_beat_majority_class_baseline(spark, large_sample_dir):
    suggestions_df = suggest_org_group(spark, large_sample_dir)
    labelled = pd.DataFrame(collect_dicts(suggestions_df.where("group_id IS NOT NULL")))
    accuracy = (labelled.group_id == labelled.suggested_group_id).mean()
    baseline_accuracy = labelled.group_id.value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + 0.2
    assert compute_accuracy(suggestions_df) == pytest.approx(
        {"accuracy": accuracy, "commonest_share": baseline_accuracy}
    )


def test_every_id_gets_known_group_without_label_leakage(spark, rough_dir, as_if_large):
    org_rows = read_rows(rough_dir, "organizations")

    def get_suggestions(rows):
        attributes_df = read_input(spark, rough_dir, "org_extra_fields")
        with Scratch(spark) as scratch:
            suggestion_rows = values(
                suggest_groups(
                    make_input_df(spark, "organizations", rows), attributes_df, scratch
                )
            )
        return {
            key: (suggestion, confidence)
            for key, _, suggestion, confidence in suggestion_rows
        }

    suggestions = get_suggestions(org_rows)
    assert suggestions.keys() == {row["id"] for row in org_rows} - {None}
    assert all(
        group in (1, 2, 3) and 0 < confidence <= 1
        for group, confidence in suggestions.values()
    )
    assert get_suggestions(org_rows[::-1]) == suggestions
    relabelled_rows = [
        row | {"group_id": 99} if row["id"] == 7 else row for row in org_rows
    ]
    assert get_suggestions(relabelled_rows)[7] == suggestions[7]


def test_suggestion_is_null_without_labels(spark):
    organizations_df = make_input_df(spark, "organizations", [{"id": 1, "tags": ["a"]}])
    with Scratch(spark) as scratch:
        suggestions = values(
            suggest_groups(
                organizations_df, make_input_df(spark, "org_extra_fields", []), scratch
            )
        )
    assert suggestions == [(1, None, None, None)]


def test_labelled_ids_that_hash_to_one_fold_still_get_suggestions(spark):
    ids = [
        key
        for (key,) in spark.range(500).where(pmod(F.hash("id"), lit(5)) == 0).take(25)
    ]
    organizations_df = make_input_df(
        spark, "organizations", [{"id": key, "group_id": 1, "tags": []} for key in ids]
    )
    with Scratch(spark) as scratch:
        suggestions_df = suggest_groups(
            organizations_df, make_input_df(spark, "org_extra_fields", []), scratch
        )
        assert values(suggestions_df, "suggested_group_id") == 25 * [(1,)]
