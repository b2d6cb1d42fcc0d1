"""Jobs over the scores that deployed detectors wrote (``detections``).

Rows with a null label are left out of every metric; all other rows count,
repeated scoring events included. The score is the class-1 raw score and
every metric is reported per detector setup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import messages, metrics
from flowlens.plans import common
from flowlens.plans.messages import topic_plans
from flowlens.sources.tables import DETECTIONS, MESSAGES, read_table

BY = ["setup_id"]
PREVIEW_ROWS = 20


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.detection_scores(read_table(spark, data_dir, DETECTIONS))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setup and true label: counts predicted as class 0 and class 1."""
    return metrics.confusion_matrix(_scored(spark, data_dir), BY)


def confusion_matrix_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setup: the square matrix over classes occurring as labels, in long form."""
    return metrics.confusion_matrix_dense(_scored(spark, data_dir), BY)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per setup: ``setup_id, auc``."""
    return metrics.roc_pr_areas(_scored(spark, data_dir), BY).select(*BY, "auc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area per setup: ``setup_id, auc_pr``."""
    return metrics.roc_pr_areas(_scored(spark, data_dir), BY).select(*BY, "auc_pr")


def area_under_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per setup from at most 1000 score bins: ``setup_id, auc, n_bins``."""
    return metrics.binned_areas(_scored(spark, data_dir), BY).select(*BY, "auc", "n_bins")


def area_under_pr_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR area per setup from at most 1000 score bins: ``setup_id, auc_pr, n_bins``."""
    return metrics.binned_areas(_scored(spark, data_dir), BY).select(*BY, "auc_pr", "n_bins")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per setup, one per distinct score plus the origin."""
    return metrics.roc_curve(_scored(spark, data_dir), BY)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per setup, one per distinct score."""
    return metrics.pr_curve(_scored(spark, data_dir), BY)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correctly classified rows per setup."""
    return metrics.accuracy(_scored(spark, data_dir), BY)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 per setup."""
    return metrics.weighted_f1(_scored(spark, data_dir), BY)


def tpr_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """True-positive rate of classes 0 and 1 per setup."""
    return metrics.tpr_by_label(_scored(spark, data_dir), BY)


def fpr_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive rate of classes 0 and 1 per setup."""
    return metrics.fpr_by_label(_scored(spark, data_dir), BY)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F-measure per setup."""
    return metrics.class_report(_scored(spark, data_dir), BY)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall, TPR, FPR and F-measure per setup."""
    return metrics.weighted_metrics(_scored(spark, data_dir), BY)


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and Hamming loss per setup."""
    return metrics.loss_metrics(_scored(spark, data_dir), BY)


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every setup's evaluation as ``(setup_id, metric, class, value)`` rows.

    Detections are read once: all metrics derive from one aggregate.
    """
    return metrics.evaluation_report(_scored(spark, data_dir), BY)


def attack_category_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setup and attack category: labelled attack flows scored and flagged.

    Batch detections are first reduced to counts per (setup, flow), so a
    flow scored very often costs one row in the join; flow copies are
    reduced to one category per flow before joining.
    """
    detections = read_table(spark, data_dir, DETECTIONS)
    per_flow = (detections.filter((F.col("source") == "batch") & (F.col("label") == 1.0))
                .groupBy("setup_id", "flow_id")
                .agg(F.count(F.lit(1)).alias("scored"),
                     F.count(F.when(F.col("prediction") == 1.0, 1)).alias("flagged")))
    category = F.lower(F.regexp_replace(F.col("Attack"), r"\s+", ""))
    # Copies of a flow are identical, so one row per flow is left.
    flows = common.flows(spark, data_dir).select(
        F.col(common.FLOW_KEY).alias("flow_id"), category.alias("category")).distinct()
    joined = per_flow.join(flows, "flow_id")
    return (joined.groupBy("setup_id", "category")
            .agg(F.sum("scored").cast("bigint").alias("scored"),
                 F.sum("flagged").cast("bigint").alias("flagged"))
            .withColumn("recall", F.try_divide(F.col("flagged").cast("double"),
                                               F.col("scored").cast("double"))))


def select_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat view of every scoring event: flow, attack probability, class and label."""
    d = read_table(spark, data_dir, DETECTIONS)
    return d.select("det_id", "setup_id", "flow_id",
                    F.try_element_at("probability", F.lit(2)).alias("p_attack"),
                    F.try_element_at("raw_prediction", F.lit(2)).alias("score"),
                    "prediction", "label")


def preview_predictions(spark: SparkSession, data_dir: str,
                        n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` scoring events by event id (a distributed top-n)."""
    d = read_table(spark, data_dir, DETECTIONS)
    return (d.select("det_id", "setup_id", "flow_id",
                     F.try_element_at("probability", F.lit(2)).alias("p_attack"), "prediction", "label")
            .orderBy("det_id").limit(n))


def join_flows(spark: SparkSession, data_dir: str, wanted: DataFrame,
               columns: list[str]) -> DataFrame:
    """The ``wanted`` rows, one per ``flow_id``, with ``columns`` of their flows.

    They come from the stored flow, else from its first live record; for flows
    that are nowhere they are null. One join sorted by flow also serves the
    grouping, so a task holds its share of the flows once.
    """
    flow = [F.col(common.FLOW_KEY).alias("flow_id"), F.struct(*columns).alias("flow")]
    stored = F.struct(F.lit("").alias("topic"), F.lit(-1).alias("partition"),
                      F.lit(-1).cast("bigint").alias("offset"))
    found = common.flows(spark, data_dir).select(*flow, stored.alias("place"))
    records = read_table(spark, data_dir, MESSAGES)
    for topic, fmt, schema in topic_plans(spark, data_dir):
        decoded = messages.decode_records(records.filter(F.col("topic") == topic), fmt, schema)
        found = found.unionByName(messages.filter_required(decoded, schema).select(
            *flow, F.struct("topic", "partition", "offset").alias("place")))
    kept = [c for c in wanted.columns if c != "flow_id"]
    return wanted.join(found, "flow_id", "left").groupBy("flow_id").agg(
        *[F.any_value(c).alias(c) for c in kept],
        F.min_by("flow", "place").alias("flow")).select("flow_id", *kept, "flow.*")


def alarms_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source addresses behind the alarms, with the share of their scored flows that was flagged.

    Alarms of all detectors count, on stored and on live flows. Detections
    are reduced to one row per flow before addresses are joined; those whose
    flow is unknown share the row with a null address.
    """
    alarm = F.when(F.col("prediction") == 1.0, F.col("scored_at"))
    per_flow = read_table(spark, data_dir, DETECTIONS).groupBy("flow_id").agg(
        F.min(alarm).alias("first"), F.max(alarm).alias("last"))
    flagged = F.col("first").isNotNull()
    return (join_flows(spark, data_dir, per_flow, ["IPV4_SRC_ADDR", "IPV4_DST_ADDR"])
            .groupBy("IPV4_SRC_ADDR")
            .agg(F.count(F.lit(1)).alias("scored_flows"),
                 F.count(F.when(flagged, 1)).alias("flagged_flows"),
                 F.count_distinct(F.when(flagged, F.col("IPV4_DST_ADDR"))).alias("targets"),
                 F.min("first").alias("first_alarm"), F.max("last").alias("last_alarm"))
            .filter("flagged_flows > 0")
            .select("IPV4_SRC_ADDR", "scored_flows", "flagged_flows",
                    (F.col("flagged_flows") / F.col("scored_flows")).alias("flagged_share"),
                    "targets", "first_alarm", "last_alarm"))
