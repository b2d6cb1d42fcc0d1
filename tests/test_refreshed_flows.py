"""Merging live flows into the stored table, retraining, and models that nothing else tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.operators import metrics
from flowlens.plans import common, models


def test_the_better_model_is_chosen_and_published(spark, small):
    before = common.saved_model(spark, small, 1).uid
    found = {r.model: r for r in models.retrain_detector(spark, small).collect()}
    assert set(found) == {"current", "retrained"} and sum(r.chosen for r in found.values()) == 1
    old, new = found["current"], found["retrained"]
    assert new.chosen == (new.area_under_pr > old.area_under_pr)
    assert old.tp + old.fn == new.tp + new.fn and new.n_train > old.n_train
    for row in (old, new):
        assert row.tn + row.fp + row.fn + row.tp == row.n_test > 0 and row.area_under_roc >= 0.8
    assert common.saved_model(spark, small, 1).uid == before
    published = models.PipelineModel.load(common.model_path(spark, small, 1, "deployed"))
    assert (published.uid == before) == old.chosen


@pytest.mark.parametrize("train", [models.train_random_forest, models.train_boosted_trees])
def test_ensembles_tell_attacks_from_benign_flows(spark, small, train):
    labels = common.flows(spark, small).dropDuplicates(["FLOW_ID"]).select("FLOW_ID", "Label")
    scored = train(spark, small).join(labels, "FLOW_ID").select(
        F.col("Label").alias("label"), F.col("p_attack").alias("score"), F.lit(1).alias("all"))
    assert metrics.roc_pr_areas(scored, ["all"]).first()["auc"] >= 0.8


def test_averages_are_the_means_of_their_folds(spark, tiny):
    rows = models.cross_validation_metrics(spark, tiny).collect()
    assert len({r.fold for r in rows}) == 4
    for depth in {r.max_depth for r in rows}:
        of_depth = [r for r in rows if r.max_depth == depth]
        assert of_depth[0].avg_metric == pytest.approx(sum(r.metric for r in of_depth) / len(of_depth))
