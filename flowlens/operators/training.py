"""Training, cross-validation and saved models, on Spark ML.

A model is a ``PipelineModel`` of two stages: a ``VectorAssembler`` over the
setup's feature columns and a tree classifier (decision tree, random forest
or gradient-boosted trees; all three report feature importances). Only
usable rows train: label 0 or 1 and every feature non-null and finite; the
others are reported with a reason instead of stopping the job.

Cross-validation folds come from the seeded key hash, so a row's fold never
depends on partitioning, and copies of a row always share a fold.
"""

from __future__ import annotations

import itertools
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from flowlens.functions.checks import all_usable, feature_problem
from flowlens.functions.hashing import hash_fold
from flowlens.functions.literals import literal_frame
from flowlens.operators import metrics
from flowlens.operators.setups import Setup, resolve_columns
from flowlens.session import materialize

FEATURES_COL = "features"
GBT_ROUNDS = 20


@dataclass(frozen=True)
class GridPoint:
    max_depth: int
    num_trees: int | None = None


def label_ok(label: str):
    return F.col(f"`{label}`").isin(0, 1)


def usable_rows(df: DataFrame, label: str | None, features: list[str]) -> DataFrame:
    """Rows that can train (with a label) or be scored (``label=None``).

    The label, when given, is kept under its name as a double.
    """
    ok = all_usable(df.schema, features)
    if label is not None:
        ok = ok & F.coalesce(label_ok(label), F.lit(False))
    out = df.filter(ok)
    if label is not None:
        out = out.withColumn(label, F.col(f"`{label}`").cast("double"))
    return out


def unusable_rows(df: DataFrame, label: str | None, features: list[str], key: str) -> DataFrame:
    """Rows that cannot train or be scored: ``key, reason, column``.

    Reasons, first that applies: ``bad_label`` (label null or not 0/1, when a
    label is given), ``null_feature``, ``nan_feature``, ``infinite_feature``;
    ``column`` is the first offending feature in order (null for a bad label).
    """
    reason, column = feature_problem(df.schema, features)
    if label is not None:
        bad = ~F.coalesce(label_ok(label), F.lit(False))
        reason = F.when(bad, F.lit("bad_label")).otherwise(reason)
        column = F.when(bad, F.lit(None).cast("string")).otherwise(column)
    return (df.select(key, reason.alias("reason"), column.alias("column"))
            .filter(F.col("reason").isNotNull()))


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the feature vector of usable rows; rows with a bad value raise."""
    return VectorAssembler(inputCols=features, outputCol=FEATURES_COL,
                           handleInvalid="error").transform(df)


def classifier(kind: str, label: str, point: GridPoint, max_bins: int, seed: int):
    """A tree classifier of the named kind at one grid point."""
    common = {"labelCol": label, "featuresCol": FEATURES_COL, "maxDepth": point.max_depth,
              "maxBins": max_bins, "seed": seed}
    if kind == "decision_tree":
        return DecisionTreeClassifier(**common)
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=point.num_trees or 20, **common)
    if kind == "gbt":
        return GBTClassifier(maxIter=GBT_ROUNDS, **common)
    raise ValueError(f"unknown classifier kind {kind!r}")


def pipeline(kind: str, label: str, features: list[str], point: GridPoint,
             max_bins: int, seed: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol=FEATURES_COL, handleInvalid="error")
    return Pipeline(stages=[assembler, classifier(kind, label, point, max_bins, seed)])


def grid(setup: Setup) -> list[GridPoint]:
    """Grid points of a setup, smaller depth first, then fewer trees."""
    trees = setup.num_trees if setup.classifier == "random_forest" and setup.num_trees else (None,)
    return [GridPoint(d, t) for d, t in itertools.product(sorted(setup.max_depth),
                                                           sorted(trees, key=lambda x: x or 0))]


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save with overwrite and return the model loaded back from ``path``."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def fit_setup(setup: Setup, flows: DataFrame, point: GridPoint | None = None) -> PipelineModel:
    """Check the setup, then fit it on all usable rows (first grid point by default)."""
    label, features = resolve_columns(setup, flows.schema)
    point = point or grid(setup)[0]
    train = usable_rows(flows, label, features)
    return pipeline(setup.classifier, label, features, point, setup.max_bins, setup.seed).fit(train)


def model_columns(model: PipelineModel) -> dict:
    """The columns a pipeline model reads and writes, taken from its stages."""
    assembler = next((s for s in model.stages if hasattr(s, "getInputCols")), None)
    if assembler is None:
        raise ValueError("model has no stage with input columns")
    last = model.stages[-1]
    return {"label_col": last.getLabelCol(), "features": list(assembler.getInputCols()),
            "features_col": last.getFeaturesCol(), "prediction_col": last.getPredictionCol(),
            "probability_col": last.getProbabilityCol(),
            "raw_prediction_col": last.getRawPredictionCol()}


def class_scores(scored: DataFrame, model: PipelineModel) -> dict:
    """Column expressions for class-1 probability and raw scores of a scored frame."""
    cols = model_columns(model)
    raw = vector_to_array(F.col(cols["raw_prediction_col"]))
    return {"p_attack": vector_to_array(F.col(cols["probability_col"]))[1],
            "raw_0": raw[0], "raw_1": raw[1],
            "prediction": F.col(cols["prediction_col"])}


def fold_metrics(setup: Setup, flows: DataFrame, key: str, folds: int,
                 metric: str, parallelism: int = 1, fold_seed: int = 42) -> DataFrame:
    """Held-out metric per (grid point, fold), folds by key hash.

    Each grid point is fitted on the other folds (``parallelism`` fits at a
    time) and measured on the held-out one by the exact area
    (``areaUnderROC`` or ``areaUnderPR``) over the class-1 raw score. All
    held-out scores are then evaluated together in one grouped metrics job.
    Returns ``max_depth, num_trees, fold, metric``.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least 2 folds")
    label, features = resolve_columns(setup, flows.schema)
    data = (usable_rows(flows, label, features)
            .withColumn("_fold", hash_fold(key, folds, fold_seed))
            .select(label, "_fold", *features)
            .persist(StorageLevel.MEMORY_AND_DISK))
    area = {"areaUnderROC": "auc", "areaUnderPR": "auc_pr"}[metric]

    def fit(task):
        point, fold = task
        model = pipeline(setup.classifier, label, features, point, setup.max_bins,
                         setup.seed).fit(data.filter(F.col("_fold") != fold))
        held = model.transform(data.filter(F.col("_fold") == fold))
        return held.select(F.lit(names[task]).alias("_point"),
                           F.col(label).alias("label"), F.col("prediction"),
                           vector_to_array("rawPrediction")[1].alias("score"))

    tasks = [(p, f) for p in grid(setup) for f in range(folds)]
    names = {task: str(i) for i, task in enumerate(tasks)}
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            held_out = list(pool.map(fit, tasks))
        areas = metrics.roc_pr_areas(metrics.union_all(held_out), ["_point"])
        points = literal_frame(
            flows.sparkSession, [(names[p, f], p.max_depth, p.num_trees, f) for p, f in tasks],
            "_point string, max_depth int, num_trees int, fold int")
        return (points.join(areas, "_point")
                .select("max_depth", "num_trees", "fold", F.col(area).alias("metric"))
                .transform(materialize))
    finally:
        data.unpersist()


# ------------------------------------------------------- saved estimators


def setup_estimator(setup: Setup, schema, metric_bins: int = 0):
    """A setup as an unfitted Spark ML estimator.

    A pipeline setup becomes a ``Pipeline`` at its first grid point; a
    cross-validator setup becomes a ``CrossValidator`` over its whole grid,
    selecting by its metric on the class-1 raw score (exact curves when
    ``metric_bins`` is 0).
    """
    label, features = resolve_columns(setup, schema)
    points = grid(setup)
    base = pipeline(setup.classifier, label, features, points[0], setup.max_bins, setup.seed)
    if setup.kind != "cross-validator":
        return base
    clf = base.getStages()[-1]
    builder = ParamGridBuilder().addGrid(clf.maxDepth, sorted(set(setup.max_depth)))
    if setup.classifier == "random_forest" and setup.num_trees:
        builder = builder.addGrid(clf.numTrees, sorted(set(setup.num_trees)))
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                              metricName=setup.metric or "areaUnderROC",
                                              numBins=metric_bins)
    return CrossValidator(estimator=base, estimatorParamMaps=builder.build(), evaluator=evaluator,
                          numFolds=setup.num_folds, parallelism=setup.parallelism, seed=setup.seed)


def save_estimator(estimator, path: str) -> None:
    """Save an unfitted estimator with overwrite."""
    estimator.write().overwrite().save(path)


def load_estimator(path: str):
    """Load a saved ``Pipeline`` or ``CrossValidator``, whichever the path holds.

    The kind is read from the saved metadata rather than guessed by trying.
    """
    spark = SparkSession.active()
    saved_class = json.loads(spark.read.text(f"{path}/metadata").first()[0])["class"]
    if saved_class.endswith("CrossValidator"):
        return CrossValidator.load(path)
    if saved_class.endswith("Pipeline"):
        return Pipeline.load(path)
    raise ValueError(f"{path} holds a {saved_class}, not a pipeline or cross-validator")


def estimator_columns(estimator) -> tuple[str, list[str]]:
    """(label, input feature columns) of a saved estimator, read from its stages.

    The label comes from the last stage; the inputs from the first stage that
    has input columns (not necessarily stage 0).
    """
    inner = estimator.getEstimator() if isinstance(estimator, CrossValidator) else estimator
    stages = inner.getStages()
    first = next((s for s in stages if hasattr(s, "getInputCols")), None)
    if first is None:
        raise ValueError("the saved pipeline has no stage with input columns")
    return stages[-1].getLabelCol(), list(first.getInputCols())


def fit_saved_estimator(path: str, flows: DataFrame, key: str, folds: int | None = None,
                        parallelism: int | None = None, fold_seed: int = 42):
    """Fit a saved estimator on all usable rows.

    A cross-validator takes ``folds`` and ``parallelism`` (overriding the
    saved values) and hash folds of ``key``; fewer than 2 folds is rejected
    before any fitting. Returns ``(PipelineModel, avg_metrics or None)``;
    for a cross-validator the model is the best grid point refitted on all
    usable rows.
    """
    estimator = load_estimator(path)
    label, features = estimator_columns(estimator)
    by_lower = {f.name.lower(): f.name for f in flows.schema.fields}
    label = by_lower.get(label.lower(), label)
    rows = usable_rows(flows, label, features)
    if not isinstance(estimator, CrossValidator):
        return estimator.fit(rows), None
    folds = folds if folds is not None else estimator.getNumFolds()
    if folds < 2:
        raise ValueError("cross-validation needs at least 2 folds")
    estimator = (estimator.copy().setNumFolds(folds)
                 .setParallelism(parallelism or estimator.getParallelism())
                 .setFoldCol("_fold"))
    # The cross-validator caches every fold, so it gets no column that it does not need.
    cv_model = estimator.fit(rows.select(label, *features, hash_fold(key, folds, fold_seed).alias("_fold")))
    return cv_model.bestModel, list(cv_model.avgMetrics)
