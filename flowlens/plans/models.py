"""Jobs that train, cross-validate, save, reload, score and evaluate models.

Setups come from the ``model_setups`` table and are checked against the flow
schema before any fitting. Only usable flows train (label 0 or 1, features
non-null and finite); the others are reported. Saved models live under the
shared work folder, one per setup and input folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.checks import all_present
from flowlens.functions.literals import literal_frame
from flowlens.operators import messages, metrics, sampling, training
from flowlens.operators.setups import check_setups, resolve_columns
from flowlens.plans import common
from flowlens.plans.messages import refresh_flow_dataset, topic_plans
from flowlens.session import is_missing_path, materialize
from flowlens.sources.schema_docs import required_fields
from flowlens.sources.tables import MESSAGES, SETUPS, read_table

ROOT_SETUP = 1          # the deployed decision tree, twelve features
FOREST_SETUP = 2        # random forest grid, selected by PR area
BOOSTED_SETUP = 3       # boosted trees grid, selected by ROC area
CATEGORY_SETUP = 6      # a tree whose label is the attack category
SMALL_TREE_SETUP = 7    # depth-2 tree on three features
COUNTS = ["tn", "fp", "fn", "tp"]


def _scores(model, scored: DataFrame, key: str = common.FLOW_KEY) -> DataFrame:
    s = training.class_scores(scored, model)
    return scored.select(key, s["prediction"].alias("prediction"), s["p_attack"].alias("p_attack"))


def _fit_and_score(spark: SparkSession, data_dir: str, setup_id: int,
                   point: training.GridPoint | None = None) -> DataFrame:
    setup = common.setup(spark, data_dir, setup_id)
    flows = common.flows(spark, data_dir)
    label, features = resolve_columns(setup, flows.schema)
    model = training.fit_setup(setup, flows, point)
    return _scores(model, model.transform(training.usable_rows(flows, label, features)))


def train_setup_model(spark: SparkSession, data_dir: str,
                      setup_id: int = ROOT_SETUP) -> DataFrame:
    """Train a setup on all usable flows, save it, reload it and score the rows.

    The setup is checked first; unusable rows are written to a report table;
    the model is saved with overwrite and the reloaded copy does the scoring.
    Returns ``FLOW_ID, prediction, p_attack``.
    """
    setup = common.setup(spark, data_dir, setup_id)
    flows = common.flows(spark, data_dir)
    label, features = resolve_columns(setup, flows.schema)
    common.write_report(spark, data_dir, f"unusable_flows-setup{setup_id}",
                        training.unusable_rows(flows, label, features, common.FLOW_KEY))
    model = common.train_and_save(spark, data_dir, setup_id)
    return _scores(model, model.transform(training.usable_rows(flows, label, features)))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-2 tree on three flow features (setup 7), fitted and scored on usable flows."""
    return _fit_and_score(spark, data_dir, SMALL_TREE_SETUP)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest (depth 4, 20 trees, setup 2 features) fitted and scored on usable flows."""
    return _fit_and_score(spark, data_dir, FOREST_SETUP, training.GridPoint(4, 20))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (depth 3, 20 rounds, setup 3 features) fitted and scored on usable flows."""
    return _fit_and_score(spark, data_dir, BOOSTED_SETUP, training.GridPoint(3))


def train_and_count_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks caught and false alarms raised by the small tree: ``tn, fp, fn, tp``."""
    setup = common.setup(spark, data_dir, SMALL_TREE_SETUP)
    flows = common.flows(spark, data_dir)
    label, features = resolve_columns(setup, flows.schema)
    model = training.fit_setup(setup, flows)
    scored = model.transform(training.usable_rows(flows, label, features)).select(
        F.col(label).alias("label"), "prediction")
    return metrics.confusion_counts(scored).select("tn", "fp", "fn", "tp")


def _fold_table(spark: SparkSession, data_dir: str, setup_id: int) -> tuple:
    setup = common.setup(spark, data_dir, setup_id)
    flows = common.flows(spark, data_dir)
    resolve_columns(setup, flows.schema)
    folds = training.fold_metrics(setup, flows, common.FLOW_KEY, setup.num_folds,
                                  setup.metric, setup.parallelism, common.SAMPLE_SEED)
    return setup, flows, folds


def train_cross_validated_model(spark: SparkSession, data_dir: str,
                                setup_id: int = FOREST_SETUP) -> DataFrame:
    """Cross-validate a setup's grid over hash folds, refit the best point, save it.

    Returns one row per grid point: ``max_depth, num_trees, avg_metric,
    is_best``; the best point (ties to smaller depth, then fewer trees) is
    refitted on all usable flows and saved with overwrite.
    """
    setup, flows, folds = _fold_table(spark, data_dir, setup_id)
    summary = folds.groupBy("max_depth", "num_trees").agg(F.avg("metric").alias("avg_metric"))
    rows = summary.orderBy(F.col("avg_metric").desc_nulls_last(), "max_depth",
                           F.col("num_trees").asc_nulls_first()).collect()
    best = rows[0]
    model = training.fit_setup(setup, flows, training.GridPoint(best["max_depth"], best["num_trees"]))
    training.save_model(model, common.model_path(spark, data_dir, setup_id, "best"))
    return summary.select(
        "max_depth", "num_trees", "avg_metric",
        ((F.col("max_depth") == best["max_depth"])
         & F.col("num_trees").eqNullSafe(best["num_trees"])).alias("is_best"))


def cross_validation_metrics(spark: SparkSession, data_dir: str,
                             setup_id: int = BOOSTED_SETUP) -> DataFrame:
    """Held-out metric per grid point and hash fold, with the grid point's mean."""
    _, _, folds = _fold_table(spark, data_dir, setup_id)
    avg = folds.groupBy("max_depth").agg(F.avg("metric").alias("avg_metric"))
    return folds.join(avg, "max_depth").select("max_depth", "fold", "metric", "avg_metric")


def _report(model, rows: DataFrame, label: str) -> DataFrame:
    scored = model.transform(rows).select(
        F.col(label).alias("label"), "prediction",
        vector_to_array("rawPrediction")[1].alias("score"))
    return metrics.evaluation_report(scored)


def evaluate_saved_model(spark: SparkSession, data_dir: str,
                         setup_id: int = ROOT_SETUP) -> DataFrame:
    """Evaluate the saved setup model on the 0.2 hash sample of usable flows.

    Prints the feature importances by feature name, scores the test rows
    once and returns ``(metric, class, value)`` rows.
    """
    model = common.saved_model(spark, data_dir, setup_id)
    for position, feature, importance in feature_importance_rows(model):
        print(f"{position:>3} {feature}: {importance:.4f}")
    return evaluate_model(model, common.flows(spark, data_dir))


def evaluate_cross_validated_model(spark: SparkSession, data_dir: str,
                                   setup_id: int = FOREST_SETUP) -> DataFrame:
    """Evaluate the saved best model of a cross-validated setup on the 0.2 hash sample.

    Uses the model ``train_cross_validated_model`` saves (running the
    cross-validation first when none is saved yet) and returns the same
    ``(metric, class, value)`` report as ``evaluate_saved_model``.
    """
    return evaluate_model(_best_model(spark, data_dir, setup_id), common.flows(spark, data_dir))


def _best_model(spark: SparkSession, data_dir: str, setup_id: int) -> PipelineModel:
    """The saved best model of a cross-validated setup; trained first if there is none yet."""
    path = common.model_path(spark, data_dir, setup_id, "best")
    try:
        return PipelineModel.load(path)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        train_cross_validated_model(spark, data_dir, setup_id)
        return PipelineModel.load(path)


def evaluate_model(model: PipelineModel, flows: DataFrame, ratio: float = common.SAMPLE_RATIO,
                   seed: int = common.SAMPLE_SEED, key: str = common.FLOW_KEY) -> DataFrame:
    """Evaluate any saved tree model on the ``ratio`` hash sample of any labelled flows."""
    cols = training.model_columns(model)
    label = next(f.name for f in flows.schema.fields
                 if f.name.lower() == cols["label_col"].lower())
    test = training.usable_rows(sampling.sample_fraction(flows, key, ratio, seed),
                                label, cols["features"])
    return _report(model, test, label)


def evaluate_on_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved decision tree and the saved best forest on live flows.

    Labelled records of both flow topics count, re-sent ones included, if
    they have every required field and usable features for both models.
    Each record is decoded once and scored by both. One row per setup.
    """
    fitted = {ROOT_SETUP: common.saved_model(spark, data_dir, ROOT_SETUP),
              FOREST_SETUP: _best_model(spark, data_dir, FOREST_SETUP)}
    plans = topic_plans(spark, data_dir)
    decoded = messages.decode_topics(read_table(spark, data_dir, MESSAGES), plans)
    complete = reduce(Column.__or__, [
        (F.col("topic") == topic) & all_present(required_fields(schema))
        for topic, _, schema in plans])
    features = list(dict.fromkeys(
        name for model in fitted.values() for name in training.model_columns(model)["features"]))
    return _compare_models(fitted, training.usable_rows(decoded.filter(complete), "Label", features),
                           "setup_id", "int").select(
        "setup_id", "n_rows", "n_attacks", *COUNTS, "accuracy", "f1", "area_under_roc", "area_under_pr")


def _compare_models(fitted: dict, rows: DataFrame, key: str, kind: str) -> DataFrame:
    """Evaluate several models on the same labelled rows, scored in one pass; a row for each.

    The models are named by ``key``, a column of type ``kind``.
    """
    scored = rows
    for place, (name, model) in enumerate(fitted.items()):
        cols = training.model_columns(model)
        scored = model.transform(scored).withColumn(f"_model{place}", F.struct(
            F.lit(name).alias(key), F.col(cols["prediction_col"]).alias("prediction"),
            vector_to_array(cols["raw_prediction_col"])[1].alias("score"))).drop(
                *[cols[c] for c in ("features_col", "prediction_col", "probability_col",
                                    "raw_prediction_col")])
    report = metrics.evaluation_report(scored.select(
        F.col("Label").alias("label"), F.inline(F.array(*[f"_model{i}" for i in range(len(fitted))]))), [key])

    def value(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    wide = report.groupBy(key).agg(
        *[value(m).cast("bigint").alias(m) for m in COUNTS],
        *[value(m).alias(m) for m in ("accuracy", "f1", "area_under_roc", "area_under_pr")])
    return literal_frame(rows.sparkSession, [(name,) for name in fitted], f"{key} {kind}").join(
        wide, key, "left").fillna(0, COUNTS).withColumns(
        {"n_rows": F.expr("tn + fp + fn + tp"), "n_attacks": F.expr("tp + fn")})


def retrain_detector(spark: SparkSession, data_dir: str, setup_id: int = ROOT_SETUP) -> DataFrame:
    """Retrain the deployed tree on stored and live flows, and decide whether it takes over.

    Live flows that fall into the hash sample are held out; both models are
    evaluated on them. The retrained model is chosen if its precision-recall
    area is greater. It is saved beside the current model, and the chosen one is
    published as the setup's 'deployed' model. One row per model.
    """
    setup = common.setup(spark, data_dir, setup_id)
    current, merged = common.saved_model(spark, data_dir, setup_id), refresh_flow_dataset(spark, data_dir)
    label, features = resolve_columns(setup, merged.schema)
    usable = training.usable_rows(merged, label, features)
    sampled = sampling.sample_fraction(usable, common.FLOW_KEY, common.SAMPLE_RATIO, common.SAMPLE_SEED)
    kept = sampling.sample_complement(usable, common.FLOW_KEY, common.SAMPLE_RATIO, common.SAMPLE_SEED)
    train = kept.unionByName(sampled.where("origin = 'stored'")).drop("origin")
    retrained = training.save_model(training.fit_setup(setup, train),
                                    common.model_path(spark, data_dir, setup_id, "retrained"))
    fitted = {"current": current, "retrained": retrained}
    compared = _compare_models(fitted, sampled.where("origin = 'live'"), "model", "string").withColumnRenamed(
        "n_rows", "n_test").collect()
    area = {row["model"]: row["area_under_pr"] for row in compared}
    better = area["retrained"] is not None and (
        area["current"] is None or area["retrained"] > area["current"])
    chosen = "retrained" if better else "current"
    training.save_model(fitted[chosen], common.model_path(spark, data_dir, setup_id, "deployed"))
    n_train = {"current": training.usable_rows(common.flows(spark, data_dir), label, features).count(),
               "retrained": train.count()}
    return literal_frame(spark, [
        (row["model"], n_train[row["model"]], row["n_test"], *[row[c] for c in COUNTS],
         row["area_under_roc"], row["area_under_pr"], row["model"] == chosen) for row in compared],
        "model string, n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
        "area_under_roc double, area_under_pr double, chosen boolean")


def holdout_train_evaluate(spark: SparkSession, data_dir: str,
                           setup_id: int = ROOT_SETUP) -> DataFrame:
    """Train on the hash-split training side, save, evaluate on the held-out 0.2 side."""
    setup = common.setup(spark, data_dir, setup_id)
    flows = common.flows(spark, data_dir)
    label, features = resolve_columns(setup, flows.schema)
    train = sampling.sample_complement(flows, common.FLOW_KEY, common.SAMPLE_RATIO,
                                       common.SAMPLE_SEED)
    test = sampling.sample_fraction(flows, common.FLOW_KEY, common.SAMPLE_RATIO,
                                    common.SAMPLE_SEED)
    model = training.save_model(training.fit_setup(setup, train),
                                common.model_path(spark, data_dir, setup_id, "holdout"))
    return _report(model, training.usable_rows(test, label, features), label)


def model_columns(spark: SparkSession, data_dir: str, setup_id: int = ROOT_SETUP) -> DataFrame:
    """Which columns the saved model reads and writes, taken from the model."""
    cols = training.model_columns(common.saved_model(spark, data_dir, setup_id))
    return literal_frame(
        spark,
        [(cols["label_col"], cols["features"], cols["prediction_col"], cols["probability_col"])],
        "label_col string, features array<string>, prediction_col string, probability_col string")


def score_batch(spark: SparkSession, data_dir: str, setup_id: int = ROOT_SETUP) -> DataFrame:
    """The saved model applied to every flow with usable features, labelled or not.

    Rows with unusable features are written to a report table with a reason.
    Returns ``FLOW_ID, raw_0, raw_1, p_attack, prediction``.
    """
    return _score_flows(spark, data_dir, common.saved_model(spark, data_dir, setup_id), setup_id)


def score_batch_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved best random forest applied to every flow with usable features.

    Returns the columns of ``score_batch``; the raw scores are the trees' votes.
    """
    return _score_flows(spark, data_dir, _best_model(spark, data_dir, FOREST_SETUP), FOREST_SETUP)


def _score_flows(spark: SparkSession, data_dir: str, model: PipelineModel,
                 setup_id: int) -> DataFrame:
    features = training.model_columns(model)["features"]
    flows = common.flows(spark, data_dir)
    common.write_report(spark, data_dir, f"unscorable_flows-setup{setup_id}",
                        training.unusable_rows(flows, None, features, common.FLOW_KEY))
    scored = model.transform(training.usable_rows(flows, None, features))
    s = training.class_scores(scored, model)
    return scored.select(common.FLOW_KEY, s["raw_0"].alias("raw_0"), s["raw_1"].alias("raw_1"),
                         s["p_attack"].alias("p_attack"), s["prediction"].alias("prediction"))


def feature_importance_rows(model) -> list[tuple[int, str, float]]:
    """(position, feature, importance) of a tree model, named by its input columns."""
    names = training.model_columns(model)["features"]
    values = model.stages[-1].featureImportances.toArray()
    return [(i + 1, name, float(values[i])) for i, name in enumerate(names)]


def feature_importances(spark: SparkSession, data_dir: str,
                        setup_id: int = ROOT_SETUP) -> DataFrame:
    """Importance of each feature of the saved model, by real feature name."""
    rows = feature_importance_rows(common.saved_model(spark, data_dir, setup_id))
    return literal_frame(spark, rows, "position int, feature string, importance double")


def choose_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every valid setup on the training side and rank them on the held-out side.

    Each setup is saved unfitted, loaded back and fitted; its model is saved.
    Setups that fail their check are reported with the reason and not
    trained. The best precision-recall area ranks first.
    """
    flows = common.flows(spark, data_dir)
    setups = read_table(spark, data_dir, SETUPS)
    train = sampling.sample_complement(flows, common.FLOW_KEY, common.SAMPLE_RATIO,
                                       common.SAMPLE_SEED)
    test = sampling.sample_fraction(flows, common.FLOW_KEY, common.SAMPLE_RATIO,
                                    common.SAMPLE_SEED)
    checked = check_setups(setups, flows.schema).orderBy("setup_id").collect()
    fitted, scored = [], []
    for setup_id in [row["setup_id"] for row in checked if row["ok"]]:
        setup = common.setup(spark, data_dir, setup_id)
        label, features = resolve_columns(setup, flows.schema)
        path = common.artefact_path(spark, data_dir, "setups", f"setup{setup_id}")
        training.save_estimator(training.setup_estimator(setup, flows.schema), path)
        model, _ = training.fit_saved_estimator(path, train, common.FLOW_KEY,
                                                fold_seed=common.SAMPLE_SEED)
        training.save_model(model, common.model_path(spark, data_dir, setup_id, "candidate"))
        tree = model.stages[-1]
        fitted.append((setup_id, training.usable_rows(train, label, features).count(),
                       tree.getOrDefault("maxDepth"),
                       tree.getNumTrees if setup.classifier == "random_forest" else None))
        scored.append(model.transform(training.usable_rows(test, label, features)).select(
            F.lit(setup_id).alias("setup_id"), F.col(label).alias("label"), "prediction",
            vector_to_array("rawPrediction")[1].alias("score")))
    reasons = literal_frame(spark, [(r["setup_id"], r["reason"]) for r in checked],
                            "setup_id int, reason string")
    trained = literal_frame(spark, fitted,
                            "setup_id int, n_train bigint, max_depth int, num_trees int")
    if scored:
        rows = materialize(metrics.union_all(scored))  # scored once for all metrics
        measured = metrics.accuracy(rows, ["setup_id"]).join(
            metrics.roc_pr_areas(rows, ["setup_id"]), "setup_id")
    else:
        measured = literal_frame(
            spark, [], "setup_id int, n bigint, accuracy double, auc double, auc_pr double")
    # One row per setup: a small table.
    order = Window.orderBy(F.col("auc_pr").desc_nulls_last(), "setup_id")
    ranked = trained.join(measured, "setup_id", "left").withColumn(
        "rank", F.row_number().over(order))
    return reasons.join(ranked, "setup_id", "left").select(
        "setup_id", "reason", "n_train",
        F.when(F.col("rank").isNotNull(), F.coalesce("n", F.lit(0))).cast("bigint").alias("n_test"),
        "max_depth", "num_trees", "accuracy", F.col("auc").alias("area_under_roc"),
        F.col("auc_pr").alias("area_under_pr"), "rank")


def classify_attack_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree that names the attack category and show which ones it confuses.

    Trains on the training side and counts the held-out flows of each pair of
    true and predicted category, pairs that never occur included. The saved
    model holds the category names and returns them.
    """
    setup = common.setup(spark, data_dir, CATEGORY_SETUP)
    flows = common.flows(spark, data_dir)
    stored = {name.lower(): name for name in flows.columns}
    features = [stored[name.lower()] for name in setup.feature_cols]
    category = F.lower(F.regexp_replace(F.col(stored[setup.label_col.lower()]), r"\s+", ""))
    rows = training.usable_rows(flows, None, features).withColumn("category", category).filter(
        "category <> ''")
    columns = "category string, predicted string, n bigint, n_category bigint, " \
              "recall_share double, precision_share double"
    if rows.isEmpty():
        return literal_frame(spark, [], columns)
    indexer = StringIndexer(inputCol="category", outputCol="category_index",
                            stringOrderType="alphabetAsc").fit(rows)
    names = list(indexer.labels)
    tree = training.pipeline(setup.classifier, "category_index", features,
                             training.grid(setup)[0], setup.max_bins, setup.seed).getStages()
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=names)
    train, test = (side(rows, common.FLOW_KEY, common.SAMPLE_RATIO, common.SAMPLE_SEED)
                   for side in (sampling.sample_complement, sampling.sample_fraction))
    model = training.save_model(Pipeline(stages=[indexer, *tree, named]).fit(train),
                                common.model_path(spark, data_dir, CATEGORY_SETUP, "categories"))
    counts = model.transform(test).groupBy("category", "predicted").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = literal_frame(spark, [(a, b) for a in names for b in names],
                          "category string, predicted string")
    table = pairs.join(counts, ["category", "predicted"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)))
    # One row per pair of categories: a small table.
    of_category = F.sum("n").over(Window.partitionBy("category"))
    of_predicted = F.sum("n").over(Window.partitionBy("predicted"))
    return table.select("category", "predicted", "n", of_category.alias("n_category"),
                        F.try_divide("n", of_category).alias("recall_share"),
                        F.try_divide("n", of_predicted).alias("precision_share"))
