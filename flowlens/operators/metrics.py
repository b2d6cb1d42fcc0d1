"""Classifier evaluation as DataFrame aggregations.

Inputs are *scored* rows with a true ``label`` (0.0 or 1.0), a predicted
class ``prediction``, a class-1 ``score`` (e.g. the raw score of class 1)
and optionally a ``probability`` array, plus any grouping columns (``by``),
such as a detector setup. Class 1 is the positive class.

Every metric is derived from small aggregates:

* confusion counts: one conditional-count aggregation per group
  (partial aggregation on the map side, one tiny row per group);
* curves and areas: a histogram of distinct scores per group, turned into
  cumulative counts by a distributed prefix sum. Distinct scores are cut
  into buckets at approximate quantiles, cumulated per bucket by a window,
  and shifted by the totals of the preceding buckets (a table of at most
  ``buckets`` rows per group). A group with many distinct scores is thus
  spread over many tasks instead of one. Each curve point's trapezoid only
  needs its own cumulative counts and its own counts, so areas are sums.

Undefined ratios (zero denominators) are null, never errors. The class
metrics take ``classes`` for models that tell more than two classes apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import materialize

CLASSES = (0, 1)
PREFIX_BUCKETS = 256
MAX_BINS = 1000
#: One row of cut points takes about 2 KB, so this many groups take a few MB.
MAX_BROADCAST_GROUPS = 4096
LOG_LOSS_EPS = 1e-15

_GROUP = "_group"


def _div(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _keys(scored: DataFrame, by: list[str] | None) -> tuple[DataFrame, list[str], bool]:
    """Grouping columns; a constant group when ``by`` is empty."""
    if by:
        return scored, list(by), False
    return scored.withColumn(_GROUP, F.lit(0)), [_GROUP], True


def _finish(df: DataFrame, synthetic: bool) -> DataFrame:
    return df.drop(_GROUP) if synthetic else df


def detection_scores(detections: DataFrame) -> DataFrame:
    """Scored rows of a detections table: rows with a label, class-1 raw score.

    Keeps ``setup_id, flow_id, label, prediction, score, probability``.
    Repeated rows stay: every stored scoring event counts.
    """
    return detections.filter(F.col("label").isNotNull()).select(
        "setup_id", "flow_id", "label", "prediction",
        F.try_element_at("raw_prediction", F.lit(2)).alias("score"), "probability")


# ---------------------------------------------------------------- counts


def fine_histogram(scored: DataFrame, by: list[str]) -> DataFrame:
    """Row counts per (group, score, label, prediction): the one pass over rows.

    Every count and curve below can be derived from this aggregate, so a
    report that starts from it reads its input once.
    """
    return scored.groupBy(*by, "score", "label", "prediction").agg(
        F.count(F.lit(1)).alias("rows"))


def _counts_from_fine(fine: DataFrame, by: list[str]) -> DataFrame:
    lab, pred, rows = F.col("label"), F.col("prediction"), F.col("rows")

    def cnt(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, rows)), F.lit(0)).cast("bigint")

    return fine.groupBy(*by).agg(
        cnt(F.lit(True)).alias("n"),
        cnt((lab == 1.0) & (pred == 1.0)).alias("tp"),
        cnt((lab == 0.0) & (pred == 1.0)).alias("fp"),
        cnt((lab == 1.0) & (pred == 0.0)).alias("fn"),
        cnt((lab == 0.0) & (pred == 0.0)).alias("tn"),
        cnt(lab == 1.0).alias("n_pos"),
        cnt(lab == 0.0).alias("n_neg"),
        cnt(pred == 1.0).alias("pred_pos"),
        cnt(pred == 0.0).alias("pred_neg"),
        cnt(lab == pred).alias("correct"),
    )


def confusion_counts(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per group: ``n, tp, fp, fn, tn, n_pos, n_neg, pred_pos, pred_neg, correct``."""
    scored, keys, synthetic = _keys(scored, by)
    lab, pred = F.col("label"), F.col("prediction")

    def cnt(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    out = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        cnt((lab == 1.0) & (pred == 1.0)).alias("tp"),
        cnt((lab == 0.0) & (pred == 1.0)).alias("fp"),
        cnt((lab == 1.0) & (pred == 0.0)).alias("fn"),
        cnt((lab == 0.0) & (pred == 0.0)).alias("tn"),
        cnt(lab == 1.0).alias("n_pos"),
        cnt(lab == 0.0).alias("n_neg"),
        cnt(pred == 1.0).alias("pred_pos"),
        cnt(pred == 0.0).alias("pred_neg"),
        cnt(lab == pred).alias("correct"),
    )
    return _finish(out, synthetic)


def _per_class(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per (group, class): ``class, c_tp, c_fp, c_fn, support, n``."""
    cells = F.array(
        F.struct(F.lit(0).alias("class"), F.col("tn").alias("c_tp"), F.col("fn").alias("c_fp"),
                 F.col("fp").alias("c_fn"), F.col("n_neg").alias("support")),
        F.struct(F.lit(1).alias("class"), F.col("tp").alias("c_tp"), F.col("fp").alias("c_fp"),
                 F.col("fn").alias("c_fn"), F.col("n_pos").alias("support")),
    )
    return counts.select(*keys, "n", F.inline(cells))


def _class_counts(scored: DataFrame, keys: list[str], classes: Sequence[int]) -> DataFrame:
    """The columns of ``_per_class`` for any classes, from one pass over the rows."""
    lab, pred = F.col("label"), F.col("prediction")

    def cnt(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    counts = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.lit(c).alias("class"), cnt((lab == c) & (pred == c)).alias("c_tp"),
                 cnt((lab != c) & (pred == c)).alias("c_fp"),
                 cnt((lab == c) & (pred != c)).alias("c_fn"), cnt(lab == c).alias("support"))
        for c in classes]).alias("cells"))
    return counts.select(*keys, "n", F.inline("cells"))


def confusion_matrix(scored: DataFrame, by: list[str] | None = None,
                     classes: Sequence[int] = CLASSES) -> DataFrame:
    """One row per (group, true label that occurs): ``label`` and ``pred_<class>`` counts."""
    scored, keys, synthetic = _keys(scored, by)
    pred = F.col("prediction")
    out = (scored.groupBy(*keys, F.col("label").cast("int").alias("label"))
           .agg(*[F.count(F.when(pred == c, 1)).alias(f"pred_{c}") for c in classes]))
    return _finish(out, synthetic)


def confusion_matrix_dense(scored: DataFrame, by: list[str] | None = None,
                           classes: Sequence[int] = CLASSES) -> DataFrame:
    """Square matrix over the classes occurring as true labels, in long form.

    One row per (group, label, prediction) with both in that set, zero cells
    included; a class that is only ever predicted gets no row.
    """
    scored, keys, synthetic = _keys(scored, by)
    lab, pred = F.col("label"), F.col("prediction")
    support = {c: F.count(F.when(lab == c, 1)) for c in classes}
    counts = scored.groupBy(*keys).agg(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"),
                 F.count(F.when((lab == a) & (pred == b), 1)).alias("n"),
                 ((support[a] > 0) & (support[b] > 0)).alias("occurs"))
        for a in classes for b in classes]).alias("cells"))
    out = counts.select(*keys, F.inline("cells")).filter("occurs")
    return _finish(out.select(*keys, "label", "prediction", "n"), synthetic)


def accuracy(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``n, correct, accuracy`` per group."""
    scored, keys, synthetic = _keys(scored, by)
    out = confusion_counts(scored, keys).select(
        *keys, "n", "correct", _div(F.col("correct"), F.col("n")).alias("accuracy"))
    return _finish(out, synthetic)


def _class_rates(per_class: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("c_tp"), F.col("c_fp"), F.col("c_fn")
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    return per_class.withColumns({
        "precision": precision,
        "recall": recall,
        "f_measure": _div(2 * precision * recall, precision + recall),
        "n_other": F.col("n") - F.col("support"),
        "fpr": _div(fp, F.col("n") - F.col("support")),
    })


def tpr_by_label(scored: DataFrame, by: list[str] | None = None,
                 classes: Sequence[int] = CLASSES) -> DataFrame:
    """``class, n_class, tp, tpr`` per group and class."""
    scored, keys, synthetic = _keys(scored, by)
    pc = _class_counts(scored, keys, classes)
    out = pc.select(*keys, "class", F.col("support").alias("n_class"), F.col("c_tp").alias("tp"),
                    _div(F.col("c_tp"), F.col("support")).alias("tpr"))
    return _finish(out, synthetic)


def fpr_by_label(scored: DataFrame, by: list[str] | None = None,
                 classes: Sequence[int] = CLASSES) -> DataFrame:
    """``class, n_other, fp, fpr`` per group and class."""
    scored, keys, synthetic = _keys(scored, by)
    pc = _class_rates(_class_counts(scored, keys, classes))
    out = pc.select(*keys, "class", "n_other", F.col("c_fp").alias("fp"), "fpr")
    return _finish(out, synthetic)


def class_report(scored: DataFrame, by: list[str] | None = None,
                 classes: Sequence[int] = CLASSES) -> DataFrame:
    """Per class: ``tp, fp, fn, precision, recall, f_measure`` (null on a zero denominator)."""
    scored, keys, synthetic = _keys(scored, by)
    pc = _class_rates(_class_counts(scored, keys, classes))
    out = pc.select(*keys, "class", F.col("c_tp").alias("tp"), F.col("c_fp").alias("fp"),
                    F.col("c_fn").alias("fn"), "precision", "recall", "f_measure")
    return _finish(out, synthetic)


def _weighted(per_class: DataFrame, keys: list[str]) -> DataFrame:
    """Support-weighted class metrics, summed over classes occurring as labels.

    Per class: precision (0 if never predicted), recall = TPR, FPR (0 when no
    row has another label) and F-measure (0 when precision and recall are 0).
    """
    pc = per_class.filter(F.col("support") > 0)
    tp, fp, fn = F.col("c_tp"), F.col("c_fp"), F.col("c_fn")
    precision = F.coalesce(_div(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(_div(tp, tp + fn), F.lit(0.0))
    f_measure = F.coalesce(_div(2 * precision * recall, precision + recall), F.lit(0.0))
    fpr = F.coalesce(_div(fp, F.col("n") - F.col("support")), F.lit(0.0))
    w = _div(F.col("support"), F.col("n"))
    return pc.groupBy(*keys).agg(
        F.sum(w * precision).alias("weighted_precision"),
        F.sum(w * recall).alias("weighted_recall"),
        F.sum(w * recall).alias("weighted_tpr"),
        F.sum(w * fpr).alias("weighted_fpr"),
        F.sum(w * f_measure).alias("weighted_f_measure"),
    )


def weighted_metrics(scored: DataFrame, by: list[str] | None = None,
                     classes: Sequence[int] = CLASSES) -> DataFrame:
    """Support-weighted precision, recall, TPR, FPR and F-measure per group."""
    scored, keys, synthetic = _keys(scored, by)
    return _finish(_weighted(_class_counts(scored, keys, classes), keys), synthetic)


def weighted_f1(scored: DataFrame, by: list[str] | None = None,
                classes: Sequence[int] = CLASSES) -> DataFrame:
    """Support-weighted F1 per group (not the F1 of the attack class alone)."""
    scored, keys, synthetic = _keys(scored, by)
    out = _weighted(_class_counts(scored, keys, classes), keys).select(
        *keys, F.col("weighted_f_measure").alias("f1"))
    return _finish(out, synthetic)


def loss_metrics(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``hamming_loss, log_loss, n_log_loss`` per group.

    Log loss averages ``-ln(max(p, 1e-15))`` over rows with a probability,
    where ``p`` is the probability given to the true label.
    """
    scored, keys, synthetic = _keys(scored, by)
    p_true = F.try_element_at(F.col("probability"), F.col("label").cast("int") + 1)
    loss = -F.log(F.greatest(p_true, F.lit(LOG_LOSS_EPS)))
    has_p = F.col("probability").isNotNull()
    out = scored.groupBy(*keys).agg(
        _div(F.count(F.when(F.col("label") != F.col("prediction"), 1)),
             F.count(F.lit(1))).alias("hamming_loss"),
        F.avg(F.when(has_p, loss)).alias("log_loss"),
        F.count(F.when(has_p, 1)).cast("bigint").alias("n_log_loss"),
    )
    return _finish(out, synthetic)


# ---------------------------------------------------------------- curves


def score_histogram(scored: DataFrame, by: list[str]) -> DataFrame:
    """Positive and negative row counts per (group, distinct score)."""
    label = F.col("label")
    return scored.filter(F.col("score").isNotNull()).groupBy(*by, "score").agg(
        F.count(F.when(label == 1.0, 1)).alias("pos"),
        F.count(F.when(label == 0.0, 1)).alias("neg"))


def _hist_from_fine(fine: DataFrame, by: list[str]) -> DataFrame:
    return (fine.filter(F.col("score").isNotNull())
            .groupBy(*by, "score").agg(
                F.coalesce(F.sum(F.when(F.col("label") == 1.0, F.col("rows"))), F.lit(0))
                .cast("bigint").alias("pos"),
                F.coalesce(F.sum(F.when(F.col("label") == 0.0, F.col("rows"))), F.lit(0))
                .cast("bigint").alias("neg")))


def _join_group_facts(rows: DataFrame, facts: DataFrame, by: list[str]) -> DataFrame:
    """Give every row the one row of facts of its group.

    Up to ``MAX_BROADCAST_GROUPS`` groups are broadcast, so a group's rows stay
    spread over their tasks; more groups are joined by shuffling.
    """
    facts = materialize(facts)
    few = facts.count() <= MAX_BROADCAST_GROUPS
    return rows.join(F.broadcast(facts) if few else facts, by)


def cumulative_counts(hist: DataFrame, by: list[str],
                      buckets: int = PREFIX_BUCKETS) -> DataFrame:
    """Curve points from a score histogram.

    For each (group, score): ``tp`` and ``fp``, the positives and negatives
    with a score at or above it, and the group totals ``P``, ``N`` and
    ``n_scores`` (distinct scores). Ties form one point. Computed as a
    distributed prefix sum (see module doc).
    """
    quantiles = [i / buckets for i in range(1, buckets)]
    stats = hist.groupBy(*by).agg(
        F.percentile_approx("score", F.array(*[F.lit(q) for q in quantiles]), 10000).alias("cuts"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("n_scores"))
    # Bucket 0 holds the highest scores; equal scores always share a bucket.
    bucketed = _join_group_facts(hist, stats, by).withColumn(
        "bucket", F.size(F.filter("cuts", lambda c: c > F.col("score")))).drop("cuts")
    down = Window.partitionBy(*by, "bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = bucketed.withColumns({"local_tp": F.sum("pos").over(down),
                                   "local_fp": F.sum("neg").over(down)})
    totals = bucketed.groupBy(*by, "bucket").agg(F.sum("pos").alias("b_pos"),
                                                 F.sum("neg").alias("b_neg"))
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "bucket",
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("off_tp"),
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("off_fp"))
    return placed.join(offsets, [*by, "bucket"]).select(
        *by, "score", "pos", "neg", "P", "N", "n_scores",
        (F.col("off_tp") + F.col("local_tp")).cast("bigint").alias("tp"),
        (F.col("off_fp") + F.col("local_fp")).cast("bigint").alias("fp"))


def _roc_piece() -> Column:
    tp, fp = F.col("tp"), F.col("fp")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    return (fp - fp0).cast("double") * (tp + tp0).cast("double") / 2.0


def _pr_piece() -> Column:
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    tp0, fp0 = tp - pos, fp - neg
    precision = tp.cast("double") / (tp + fp).cast("double")
    # The curve starts at (0, precision of the first point).
    precision0 = F.when(tp0 + fp0 > 0, tp0.cast("double") / (tp0 + fp0).cast("double")) \
        .otherwise(precision)
    return pos.cast("double") * (precision + precision0) / 2.0


def _areas(points: DataFrame, by: list[str]) -> DataFrame:
    """Trapezoid areas under ROC and PR from cumulative points."""
    agg = points.groupBy(*by).agg(
        F.sum(_roc_piece()).alias("roc_raw"), F.sum(_pr_piece()).alias("pr_raw"),
        F.first("P").alias("P"), F.first("N").alias("N"), F.count(F.lit(1)).alias("points"))
    P, N = F.col("P"), F.col("N")
    return agg.select(
        *by, "points",
        F.when((P > 0) & (N > 0), F.col("roc_raw") / (P.cast("double") * N.cast("double")))
        .alias("auc"),
        F.when(P > 0, F.col("pr_raw") / P.cast("double")).alias("auc_pr"))


def roc_pr_areas(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact ``auc`` (ROC) and ``auc_pr`` per group, ranking by ``score``.

    ROC: points (FPR, TPR) per distinct score, from (0,0) to (1,1); null with
    one class only. PR: points (recall, precision) per distinct score,
    starting at (0, first precision); null without positives. Not average
    precision.
    """
    scored, keys, synthetic = _keys(scored, by)
    points = cumulative_counts(materialize(score_histogram(scored, keys)), keys)
    return _finish(_areas(points, keys).drop("points"), synthetic)


def roc_curve(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """ROC points per group: ``threshold, tp, fp, tpr, fpr``; first row (null, 0, 0)."""
    scored, keys, synthetic = _keys(scored, by)
    points = cumulative_counts(materialize(score_histogram(scored, keys)), keys)
    body = points.select(*keys, F.col("score").alias("threshold"), "tp", "fp",
                         _div(F.col("tp"), F.col("P")).alias("tpr"),
                         _div(F.col("fp"), F.col("N")).alias("fpr"))
    origin = points.groupBy(*keys).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *keys, F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
        _div(F.lit(0), F.col("P")).alias("tpr"), _div(F.lit(0), F.col("N")).alias("fpr"))
    return _finish(origin.unionByName(body), synthetic)


def pr_curve(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """PR points per group: ``threshold, tp, fp, recall, precision``."""
    scored, keys, synthetic = _keys(scored, by)
    points = cumulative_counts(materialize(score_histogram(scored, keys)), keys)
    out = points.select(*keys, F.col("score").alias("threshold"), "tp", "fp",
                        _div(F.col("tp"), F.col("P")).alias("recall"),
                        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    return _finish(out, synthetic)


def binned_areas(scored: DataFrame, by: list[str] | None = None,
                 max_bins: int = MAX_BINS) -> DataFrame:
    """Approximate ``auc``, ``auc_pr`` and ``n_bins`` from at most ``max_bins`` score bins.

    Groups with at most ``max_bins`` distinct scores keep one bin per score
    (exact). Others are cut into bins of roughly equal row counts, always
    between distinct scores. The input is read once, into a histogram.
    """
    scored, keys, synthetic = _keys(scored, by)
    points = cumulative_counts(materialize(score_histogram(scored, keys)), keys)
    above = F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")
    bins = points.withColumn(
        "bin", F.when(F.col("n_scores") <= max_bins, F.col("score"))
        .otherwise(F.floor(_div(above * max_bins, F.col("P") + F.col("N"))).cast("double")))
    merged = bins.groupBy(*keys, "bin").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.max("tp").alias("tp"), F.max("fp").alias("fp"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    out = _areas(merged, keys).withColumnRenamed("points", "n_bins")
    return _finish(out.select(*keys, "auc", "auc_pr", F.col("n_bins").cast("int")), synthetic)


# ---------------------------------------------------------------- report


def evaluation_report(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One (metric, class, value) row per metric and group, from one pass over rows.

    Metrics: ``tn, fp, fn, tp`` (class 1 positive), ``accuracy``, ``f1``
    (support-weighted), ``area_under_roc`` and ``area_under_pr`` (exact,
    by score), all with a null class, then ``tpr`` and ``fpr`` for classes
    0 and 1. Values are doubles; a zero denominator gives null.
    """
    scored, keys, synthetic = _keys(scored, by)
    fine = materialize(fine_histogram(scored, keys))
    counts = _counts_from_fine(fine, keys)
    weighted = _weighted(_per_class(counts, keys), keys)
    areas = _areas(cumulative_counts(_hist_from_fine(fine, keys), keys), keys)
    rates = _class_rates(_per_class(counts, keys)).select(
        *keys, "class", _div(F.col("c_tp"), F.col("support")).alias("tpr"), "fpr")
    wide = counts.join(weighted, keys, "left").join(areas, keys, "left")

    def row(metric: str, value: Column, cls: Column | None = None) -> Column:
        return F.struct(F.lit(metric).alias("metric"),
                        (cls if cls is not None else F.lit(None)).cast("int").alias("class"),
                        value.cast("double").alias("value"))

    overall = wide.select(*keys, F.inline(F.array(
        row("tn", F.col("tn")), row("fp", F.col("fp")), row("fn", F.col("fn")),
        row("tp", F.col("tp")),
        row("accuracy", _div(F.col("correct"), F.col("n"))),
        row("f1", F.col("weighted_f_measure")),
        row("area_under_roc", F.col("auc")),
        row("area_under_pr", F.col("auc_pr")),
    )))
    per_class = rates.select(*keys, F.inline(F.array(
        row("tpr", F.col("tpr"), F.col("class")), row("fpr", F.col("fpr"), F.col("class")))))
    return _finish(overall.unionByName(per_class), synthetic)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
