"""Evaluation metrics: golden values, brute force and Spark ML parity."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flowlens.operators import metrics as M

GOLDEN = [(0, 0, 0.1), (0, 0, 0.2), (0, 0, 0.2), (0, 0, 0.4), (0, 1, 0.6),
          (0, 1, 0.9), (1, 0, 0.4), (1, 1, 0.6), (1, 1, 0.8), (1, 1, 0.9)]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(
        [(float(a), float(b), float(c), [1 - c, c]) for a, b, c in GOLDEN],
        "label double, prediction double, score double, probability array<double>")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_golden_counts_and_rates(golden):
    c = one(M.confusion_counts(golden))
    assert (c.tn, c.fp, c.fn, c.tp) == (4, 2, 1, 3)
    assert one(M.accuracy(golden)).accuracy == pytest.approx(0.7)
    assert one(M.weighted_f1(golden)).f1 == pytest.approx(0.703030, abs=1e-6)
    w = one(M.weighted_metrics(golden))
    assert (w.weighted_precision, w.weighted_recall, w.weighted_fpr) == pytest.approx(
        (0.72, 0.7, 0.283333), abs=1e-6)
    report = {r["class"]: r for r in M.class_report(golden).collect()}
    assert report[0].precision == pytest.approx(0.8)
    assert report[0].f_measure == pytest.approx(0.727273, abs=1e-6)
    assert report[1].recall == pytest.approx(0.75)
    fpr = {r["class"]: r.fpr for r in M.fpr_by_label(golden).collect()}
    assert fpr == pytest.approx({0: 0.25, 1: 1 / 3})
    loss = one(M.loss_metrics(golden))
    assert loss.hamming_loss == pytest.approx(0.3)
    assert loss.log_loss == pytest.approx(0.603697, abs=1e-6)
    assert loss.n_log_loss == 10


def test_golden_areas(golden):
    areas = one(M.roc_pr_areas(golden))
    assert areas.auc == pytest.approx(0.770833, abs=1e-6)
    assert areas.auc_pr == pytest.approx(0.575595, abs=1e-6)
    binned = one(M.binned_areas(golden))
    assert (binned.auc, binned.auc_pr) == pytest.approx((areas.auc, areas.auc_pr))
    assert binned.n_bins == 6


def test_report_equals_single_metrics(golden):
    report = {(r.metric, r["class"]): r.value for r in M.evaluation_report(golden).collect()}
    assert report[("tp", None)] == 3 and report[("tn", None)] == 4
    assert report[("accuracy", None)] == pytest.approx(0.7)
    assert report[("area_under_roc", None)] == pytest.approx(0.770833, abs=1e-6)
    assert report[("tpr", 0)] == pytest.approx(4 / 6)
    assert report[("fpr", 1)] == pytest.approx(2 / 6)


def test_one_class_gives_null_areas(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.3), (0.0, 1.0, 0.7)],
                               "label double, prediction double, score double")
    areas = one(M.roc_pr_areas(df))
    assert areas.auc is None and areas.auc_pr is None
    tpr = {r["class"]: r.tpr for r in M.tpr_by_label(df).collect()}
    assert tpr[1] is None and tpr[0] == pytest.approx(0.5)


def brute_curves(rows):
    """Exact ROC and PR areas by walking distinct thresholds in Python."""
    pos = sum(1 for lab, _ in rows if lab == 1)
    neg = len(rows) - pos
    roc = pr = 0.0
    tp = fp = 0
    prev_r, prev_p, prev_f, prev_t = 0.0, None, 0.0, 0.0
    for s in sorted({s for _, s in rows}, reverse=True):
        tp += sum(1 for lab, x in rows if x == s and lab == 1)
        fp += sum(1 for lab, x in rows if x == s and lab == 0)
        tpr, fpr = tp / pos, fp / neg
        roc += (fpr - prev_f) * (tpr + prev_t) / 2
        prec = tp / (tp + fp)
        pr += (tpr - prev_r) * (prec + (prec if prev_p is None else prev_p)) / 2
        prev_r, prev_p, prev_f, prev_t = tpr, prec, fpr, tpr
    return roc, pr


@pytest.mark.parametrize("digits", [1, 3, 8])
def test_areas_match_brute_force_and_spark(spark, digits):
    rng = random.Random(digits)
    rows = []
    for g in range(2):
        for _ in range(1500):
            lab = 1 if rng.random() < 0.3 else 0
            # + 0.0 turns -0.0 into 0.0: Spark's evaluator would split them into two points
            rows.append((g, float(lab), round(rng.gauss(lab, 1.0), digits) + 0.0))
    df = spark.createDataFrame([(g, lab, float(s > 0.5), s) for g, lab, s in rows],
                               "g int, label double, prediction double, score double")
    got = {r.g: r for r in M.roc_pr_areas(df, ["g"]).collect()}
    for g in range(2):
        expect = brute_curves([(lab, s) for gg, lab, s in rows if gg == g])
        assert (got[g].auc, got[g].auc_pr) == pytest.approx(expect, abs=1e-9)
        sub = df.filter(F.col("g") == g).withColumn(
            "raw", array_to_vector(F.array(-F.col("score"), F.col("score"))))
        ev = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0)
        assert got[g].auc == pytest.approx(ev.setMetricName("areaUnderROC").evaluate(sub))
        assert got[g].auc_pr == pytest.approx(ev.setMetricName("areaUnderPR").evaluate(sub))
    binned = {r.g: r for r in M.binned_areas(df, ["g"]).collect()}
    for g in range(2):
        assert binned[g].n_bins <= 1000
        assert binned[g].auc == pytest.approx(got[g].auc, abs=0.01)
        assert binned[g].auc_pr == pytest.approx(got[g].auc_pr, abs=0.01)


def test_prefix_sums_with_few_buckets_match(spark):
    rng = random.Random(7)
    rows = [(float(rng.random() < 0.4), rng.random()) for _ in range(800)]
    df = spark.createDataFrame([(lab, 0.0, s) for lab, s in rows],
                               "label double, prediction double, score double")
    hist = M.score_histogram(df.withColumn("k", F.lit(1)), ["k"])
    a = {r.score: (r.tp, r.fp) for r in M.cumulative_counts(hist, ["k"], buckets=3).collect()}
    b = {r.score: (r.tp, r.fp) for r in M.cumulative_counts(hist, ["k"], buckets=200).collect()}
    assert a == b
    top = max(a)
    assert a[top] == (sum(1 for lab, s in rows if s == top and lab == 1),
                      sum(1 for lab, s in rows if s == top and lab == 0))


def test_curve_laws(golden):
    roc = sorted(M.roc_curve(golden).collect(),
                 key=lambda r: -math.inf if r.threshold is None else -r.threshold)
    assert roc[0].threshold is None and (roc[0].tp, roc[0].fp) == (0, 0)
    assert all(a.tp <= b.tp and a.fp <= b.fp for a, b in zip(roc, roc[1:]))
    assert (roc[-1].tpr, roc[-1].fpr) == (1.0, 1.0)
    pr = sorted(M.pr_curve(golden).collect(), key=lambda r: -r.threshold)
    assert pr[-1].recall == 1.0


def test_multiclass_parity_with_spark(spark, golden):
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    w = one(M.weighted_metrics(golden))
    assert w.weighted_precision == pytest.approx(ev.setMetricName("weightedPrecision").evaluate(golden))
    assert w.weighted_fpr == pytest.approx(
        ev.setMetricName("weightedFalsePositiveRate").evaluate(golden))
    assert one(M.accuracy(golden)).accuracy == pytest.approx(
        ev.setMetricName("accuracy").evaluate(golden))


def test_dense_matrix_leaves_out_predicted_only_class(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.1), (0.0, 1.0, 0.9)],
                               "label double, prediction double, score double")
    cells = {(r.label, r.prediction): r.n for r in M.confusion_matrix_dense(df).collect()}
    assert cells == {(0, 0): 1}
    matrix = M.confusion_matrix(df).collect()
    assert [(r.label, r.pred_0, r.pred_1) for r in matrix] == [(0, 1, 1)]


def test_three_classes_match_spark_evaluator(spark):
    rng = random.Random(11)
    rows = [(float(label := rng.choice([0, 1, 1, 2])), float(rng.choice([label, label, 0, 1, 2])))
            for _ in range(500)]
    scored = spark.createDataFrame(rows, "label double, prediction double")
    classes = (0, 1, 2)

    def spark_value(name, label=0.0):
        return MulticlassClassificationEvaluator(
            metricName=name, metricLabel=label).evaluate(scored)

    weighted = one(M.weighted_metrics(scored, classes=classes))
    assert weighted.weighted_precision == pytest.approx(spark_value("weightedPrecision"))
    assert weighted.weighted_recall == pytest.approx(spark_value("weightedRecall"))
    assert weighted.weighted_fpr == pytest.approx(spark_value("weightedFalsePositiveRate"))
    assert one(M.weighted_f1(scored, classes=classes)).f1 == pytest.approx(spark_value("f1"))
    report = {r["class"]: r for r in M.class_report(scored, classes=classes).collect()}
    tpr = {r["class"]: r.tpr for r in M.tpr_by_label(scored, classes=classes).collect()}
    fpr = {r["class"]: r.fpr for r in M.fpr_by_label(scored, classes=classes).collect()}
    for c in classes:
        assert report[c].precision == pytest.approx(spark_value("precisionByLabel", float(c)))
        assert tpr[c] == pytest.approx(spark_value("truePositiveRateByLabel", float(c)))
        assert fpr[c] == pytest.approx(spark_value("falsePositiveRateByLabel", float(c)))
    cells = {(a, b): rows.count((float(a), float(b))) for a in classes for b in classes}
    dense = M.confusion_matrix_dense(scored, classes=classes).collect()
    assert {(r.label, r.prediction): r.n for r in dense} == cells
    wide = M.confusion_matrix(scored, classes=classes).collect()
    assert {(r.label, c): r[f"pred_{c}"] for r in wide for c in classes} == cells
