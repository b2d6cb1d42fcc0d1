"""Setup checks, usable rows, training, saved models and hash folds."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowlens.operators import columns, metrics, training
from flowlens.operators.setups import Setup, SetupError, check_setups, resolve_columns
from flowlens.plans import common

SETUP_SCHEMA = ("setup_id int, name string, kind string, classifier string, label_col string, "
                "feature_cols array<string>, max_depth array<int>, num_trees array<int>, "
                "max_bins int, num_folds int, parallelism int, metric string, seed bigint")


def flows_frame(spark, n=600, seed=3):
    """Made-up flows whose attack label follows two features, with a few dirty rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        port = rng.choice([22, 53, 80, 443, 4444])
        pkts = rng.randint(1, 60)
        rate = float(rng.random())
        label = 1 if (port == 4444 or pkts > 50) else 0
        rows.append((i, port, pkts, rate, label))
    rows += [(n, 80, None, 0.5, 0), (n + 1, 80, 3, float("nan"), 1),
             (n + 2, 80, 3, float("inf"), 0), (n + 3, 80, 3, 0.5, None), (n + 4, 80, 3, 0.5, 2)]
    return spark.createDataFrame(rows, "FLOW_ID bigint, PORT int, PKTS bigint, RATE double, Label int")


def setup(**over):
    base = dict(setup_id=1, name="t", kind="pipeline", classifier="decision_tree", label_col="label",
                feature_cols=("PORT", "PKTS", "RATE"), max_depth=(3,), num_trees=None, max_bins=32,
                num_folds=None, parallelism=2, metric=None, seed=42)
    base.update(over)
    return Setup(**base)


def test_check_setups_reasons(spark):
    schema = flows_frame(spark).schema
    rows = [
        (1, "ok", "pipeline", "decision_tree", "LABEL", ["port"], [2], None, 32, None, 1, None, 1),
        (2, "missing", "pipeline", "decision_tree", "Label", ["PORT", "ASN"], [2], None, 32, None,
         1, None, 1),
        (3, "text label", "pipeline", "decision_tree", "name", ["PORT"], [2], None, 32, None, 1,
         None, 1),
        (4, "one fold", "cross-validator", "decision_tree", "Label", ["PORT"], [2], None, 32, 1, 1,
         "areaUnderPR", 1),
        (5, "no folds", "cross-validator", "decision_tree", "Label", ["PORT"], [2], None, 32, None,
         1, "areaUnderPR", 1),
    ]
    got = {r.setup_id: (r.ok, r.reason) for r in
           check_setups(spark.createDataFrame(rows, SETUP_SCHEMA), schema).collect()}
    assert got == {1: (True, None), 2: (False, "missing_feature"), 3: (False, "bad_label"),
                   4: (False, "bad_folds"), 5: (False, "bad_folds")}


def test_resolve_columns_matches_case_and_rejects_bad_setups(spark):
    schema = flows_frame(spark).schema
    assert resolve_columns(setup(feature_cols=("port", "pkts")), schema) == ("Label", ["PORT", "PKTS"])
    with pytest.raises(SetupError):
        resolve_columns(setup(feature_cols=("PORT", "ASN")), schema)
    with pytest.raises(SetupError):
        resolve_columns(setup(kind="cross-validator", num_folds=1), schema)


def test_usable_and_unusable_rows(spark):
    df = flows_frame(spark)
    usable = training.usable_rows(df, "Label", ["PORT", "PKTS", "RATE"])
    assert usable.count() == 600
    reasons = {r.FLOW_ID: (r.reason, r.column) for r in
               training.unusable_rows(df, "Label", ["PORT", "PKTS", "RATE"], "FLOW_ID").collect()}
    assert reasons == {600: ("null_feature", "PKTS"), 601: ("nan_feature", "RATE"),
                       602: ("infinite_feature", "RATE"), 603: ("bad_label", None),
                       604: ("bad_label", None)}
    unlabelled = training.usable_rows(df, None, ["PORT", "PKTS", "RATE"]).count()
    assert unlabelled == 602


def test_tree_learns_saves_and_reloads(spark, scratch):
    df = flows_frame(spark)
    model = training.fit_setup(setup(), df)
    rows = training.usable_rows(df, "Label", ["PORT", "PKTS", "RATE"])
    before = model.transform(rows)
    path = os.path.join(scratch, "model")
    again = training.save_model(model, path)
    assert isinstance(PipelineModel.load(path), PipelineModel)
    after = again.transform(rows)
    s1 = training.class_scores(before, model)
    s2 = training.class_scores(after, again)
    a = sorted((r.FLOW_ID, r.p, r.pred) for r in before.select(
        "FLOW_ID", s1["p_attack"].alias("p"), s1["prediction"].alias("pred")).collect())
    b = sorted((r.FLOW_ID, r.p, r.pred) for r in after.select(
        "FLOW_ID", s2["p_attack"].alias("p"), s2["prediction"].alias("pred")).collect())
    assert a == b
    scored = before.select(F.col("Label").alias("label"), "prediction")
    assert metrics.accuracy(scored).first().accuracy > 0.95
    cols = training.model_columns(again)
    assert cols["label_col"] == "Label" and cols["features"] == ["PORT", "PKTS", "RATE"]
    imp = again.stages[-1].featureImportances.toArray()
    assert abs(sum(imp) - 1.0) < 1e-9 and min(imp) >= 0


@pytest.mark.parametrize("kind", ["random_forest", "gbt"])
def test_ensembles_score_probabilities(spark, kind):
    df = flows_frame(spark)
    model = training.fit_setup(setup(classifier=kind, num_trees=(5,)), df,
                               training.GridPoint(3, 5 if kind == "random_forest" else None))
    out = model.transform(training.usable_rows(df, "Label", ["PORT", "PKTS", "RATE"]))
    s = training.class_scores(out, model)
    rows = out.select(s["p_attack"].alias("p"), s["prediction"].alias("pred")).collect()
    assert all(0.0 <= r.p <= 1.0 for r in rows)
    assert all((r.pred == 1.0) == (r.p > 0.5) for r in rows)


def test_fold_metrics_are_deterministic(spark):
    df = flows_frame(spark)
    cv = setup(kind="cross-validator", max_depth=(1, 3), num_folds=3, metric="areaUnderROC")
    a = sorted(tuple(r) for r in training.fold_metrics(cv, df, "FLOW_ID", 3, "areaUnderROC", 2).collect())
    b = sorted(tuple(r) for r in training.fold_metrics(cv, df.repartition(5), "FLOW_ID", 3,
                                                         "areaUnderROC", 1).collect())
    assert a == b
    assert len(a) == 6 and all(0.0 <= r[3] <= 1.0 for r in a)
    with pytest.raises(ValueError):
        training.fold_metrics(cv, df, "FLOW_ID", 1, "areaUnderROC")


def test_grid_order():
    s = setup(classifier="random_forest", max_depth=(8, 4), num_trees=(50, 20))
    assert [(p.max_depth, p.num_trees) for p in training.grid(s)] == [(4, 20), (4, 50), (8, 20),
                                                                       (8, 50)]


def test_drop_columns_checks_names_first(spark):
    df = flows_frame(spark)
    assert columns.drop_columns(df, ["Label"]).columns == ["FLOW_ID", "PORT", "PKTS", "RATE"]
    with pytest.raises(ValueError):
        columns.drop_columns(df, ["Label", "label"])


def test_saved_pipeline_setup_fits(spark, scratch):
    df = flows_frame(spark)
    path = os.path.join(scratch, "setup")
    training.save_estimator(training.setup_estimator(setup(), df.schema), path)
    loaded = training.load_estimator(path)
    assert training.estimator_columns(loaded) == ("Label", ["PORT", "PKTS", "RATE"])
    model, avg = training.fit_saved_estimator(path, df, "FLOW_ID")
    assert avg is None
    direct = training.fit_setup(setup(), df)
    rows = training.usable_rows(df, "Label", ["PORT", "PKTS", "RATE"])
    a = sorted(r.prediction for r in model.transform(rows).select("prediction").collect())
    b = sorted(r.prediction for r in direct.transform(rows).select("prediction").collect())
    assert a == b


def test_saved_cross_validator_matches_fold_loop(spark, scratch):
    df = flows_frame(spark)
    cv = setup(kind="cross-validator", max_depth=(1, 3), num_folds=3, metric="areaUnderROC")
    path = os.path.join(scratch, "cv")
    training.save_estimator(training.setup_estimator(cv, df.schema), path)
    model, avg = training.fit_saved_estimator(path, df, "FLOW_ID", folds=3, parallelism=2)
    ours = training.fold_metrics(cv, df, "FLOW_ID", 3, "areaUnderROC", 2)
    mean = {r.max_depth: r.m for r in ours.groupBy("max_depth").agg(F.avg("metric").alias("m")).collect()}
    assert avg == pytest.approx([mean[1], mean[3]], abs=1e-9)
    assert model.stages[-1].getMaxDepth() == (1 if mean[1] > mean[3] else 3)
    with pytest.raises(ValueError):
        training.fit_saved_estimator(path, df, "FLOW_ID", folds=1)


def test_cross_validator_gets_only_the_columns_it_needs(spark, tiny, scratch, monkeypatch):
    flows, setup = common.flows(spark, tiny), common.setup(spark, tiny, 2)
    training.save_estimator(training.setup_estimator(setup, flows.schema), f"{scratch}/setup")
    given = []

    class Fitted:
        bestModel, avgMetrics = None, [0.5]

    monkeypatch.setattr(training.CrossValidator, "fit", lambda self, rows: given.append(rows) or Fitted)
    training.fit_saved_estimator(f"{scratch}/setup", flows, common.FLOW_KEY)
    assert sorted(given[0].columns) == sorted(["Label", "_fold", *setup.feature_cols])
