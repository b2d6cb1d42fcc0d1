"""Whole jobs on the flow tables: the laws each result must satisfy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.operators import metrics, training
from flowlens.operators.setups import resolve_columns
from flowlens.plans import common, detections, flows, models
from flowlens.sources.files import SchemaConflictError
from flowlens.sources.schema_docs import SchemaDocumentError
from flowlens.sources.tables import MESSAGES, read_table
from flowlens.streaming import jobs as stream_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def usable_count(spark, data, setup_id):
    setup = common.setup(spark, data, setup_id)
    table = common.flows(spark, data)
    label, features = resolve_columns(setup, table.schema)
    usable = training.usable_rows(table, label, features)
    return usable.count(), usable.filter(F.col(label) == 1).count()


def test_declared_schema_scan(spark, data):
    df = flows.scan_flows_with_schema(spark, data)
    assert df.columns[-1] == "SRC_ASN" and len(df.columns) == 10
    assert df.filter(F.col("SRC_ASN").isNotNull()).count() == 0
    assert df.count() == common.flows(spark, data).count()
    with pytest.raises(SchemaConflictError):
        flows.scan_flows_with_schema(spark, data, schema_id=16)
    with pytest.raises(SchemaDocumentError):
        flows.scan_flows_with_schema(spark, data, schema_id=17)


def test_schema_documents(spark, data):
    fields = flows.load_schema_document(spark, data)
    ids = {r.schema_id for r in fields.select("schema_id").distinct().collect()}
    assert 17 not in ids and {11, 12, 15} <= ids
    assert fields.filter(F.col("name").contains(" ")).count() >= 1
    assert set(r.type for r in fields.select("type").distinct().collect()) <= {
        "string", "int", "bigint", "double", "timestamp"}


def test_setup_checks(spark, data):
    got = {r.setup_id: r.reason for r in flows.check_training_setups(spark, data).collect()}
    assert got[1] is None and got[5] == "missing_feature" and got[6] == "bad_label"
    assert got[4] == "bad_folds"


def test_alarm_counts(spark, data):
    row = models.train_and_count_alarms(spark, data).first()
    usable, attacks = usable_count(spark, data, 7)
    assert row.tn + row.fp + row.fn + row.tp == usable
    assert row.tp + row.fn == attacks


def test_small_tree_leaf_laws(spark, data):
    out = models.train_decision_tree(spark, data)
    table = common.flows(spark, data).select("FLOW_ID", "Label").dropDuplicates(["FLOW_ID"])
    joined = out.join(table, "FLOW_ID")
    groups = joined.groupBy("p_attack").agg(F.avg("Label").alias("share")).collect()
    assert len(groups) <= 4
    for g in groups:
        assert g.share == pytest.approx(g.p_attack, abs=1e-9)
    assert out.filter((F.col("prediction") == 1.0) != (F.col("p_attack") > 0.5)).count() == 0


def test_setup_model_is_saved_and_reloaded(spark, data):
    out = models.train_setup_model(spark, data)
    assert out.count() == usable_count(spark, data, 1)[0]
    cols = models.model_columns(spark, data).first()
    assert cols.label_col == "Label" and len(cols.features) == 12
    imp = models.feature_importances(spark, data).collect()
    assert [r.position for r in imp] == list(range(1, 13))
    assert sum(r.importance for r in imp) == pytest.approx(1.0) or all(
        r.importance == 0 for r in imp)
    scored = models.score_batch(spark, data)
    assert scored.filter((F.col("prediction") == 1.0) != (F.col("raw_1") > F.col("raw_0"))).count() == 0
    assert scored.filter(F.abs(F.col("p_attack") - F.col("raw_1") / (F.col("raw_0") + F.col("raw_1")))
                         > 1e-9).count() == 0


def report_laws(rows, evaluated):
    values = {(r.metric, r["class"]): r.value for r in rows}
    counts = [values[(m, None)] for m in ("tn", "fp", "fn", "tp")]
    assert sum(counts) == evaluated
    assert values[("accuracy", None)] == pytest.approx((counts[0] + counts[3]) / evaluated)
    for key, value in values.items():
        if key[0] not in ("tn", "fp", "fn", "tp") and value is not None:
            assert 0.0 <= value <= 1.0
    assert {(m, c) for m, c in values} >= {("tpr", 0), ("tpr", 1), ("fpr", 0), ("fpr", 1)}


def test_evaluations(spark, data):
    setup = common.setup(spark, data, 1)
    table = common.flows(spark, data)
    label, features = resolve_columns(setup, table.schema)
    test_rows = training.usable_rows(flows.sample_fraction(spark, data), label, features).count()
    report_laws(models.evaluate_saved_model(spark, data).collect(), test_rows)
    report_laws(models.holdout_train_evaluate(spark, data).collect(), test_rows)


def test_scorecard_equals_single_metrics(spark, data):
    card = {(r.setup_id, r.metric, r["class"]): r.value
            for r in detections.detector_scorecard(spark, data).collect()}
    for r in detections.area_under_roc(spark, data).collect():
        assert card[(r.setup_id, "area_under_roc", None)] == pytest.approx(r.auc, nan_ok=True) \
            if r.auc is not None else card[(r.setup_id, "area_under_roc", None)] is None
    for r in detections.weighted_f1(spark, data).collect():
        assert card[(r.setup_id, "f1", None)] == pytest.approx(r.f1)
    for r in detections.tpr_by_label(spark, data).collect():
        assert card[(r.setup_id, "tpr", r["class"])] == (
            pytest.approx(r.tpr) if r.tpr is not None else None)


def test_binned_areas_track_exact(spark, data):
    exact = {r.setup_id: r for r in detections.area_under_roc(spark, data).collect()}
    binned = {r.setup_id: r for r in detections.area_under_roc_binned(spark, data).collect()}
    for setup_id, r in exact.items():
        assert binned[setup_id].n_bins <= 1000
        if r.auc is not None:
            assert binned[setup_id].auc == pytest.approx(r.auc, abs=0.01)


def test_feature_vectors_and_rejects_cover_the_table(spark, data):
    total = common.flows(spark, data).count()
    vectors = flows.assemble_features(spark, data)
    assert vectors.filter(F.size("features") != 12).count() == 0
    rejects = flows.reject_unusable_flows(spark, data)
    labelled_usable = usable_count(spark, data, 1)[0]
    assert labelled_usable + rejects.count() == total


def test_orders_and_samples(spark, data):
    total = common.flows(spark, data).count()
    order = flows.shuffle_rows(spark, data)
    assert sorted(r.position for r in order.collect()) == list(range(total))
    head = flows.publish_shuffled_sample(spark, data)
    n = min(1000, total)
    assert sorted(r.position for r in head.collect()) == list(range(n))
    first = {r.position: r.FLOW_ID for r in order.filter(F.col("position") < n).collect()}
    assert {r.position: r.FLOW_ID for r in head.collect()} == first
    draws = flows.sample_with_replacement(spark, data)
    assert sorted(r.draw for r in draws.collect()) == list(range(10000))
    assert draws.join(common.flows(spark, data), "FLOW_ID", "left_anti").count() == 0


def test_replay_messages_have_no_labels(spark, data):
    out = stream_jobs.replay_random_flows(spark, data, n=200)
    values = [r.value for r in out.collect()]
    assert len(values) == 200 and not any('"Label"' in v or '"Attack"' in v for v in values)


def test_topic_text(spark, data):
    out = stream_jobs.read_flow_topic(spark, data)
    records = read_table(spark, data, MESSAGES)
    assert out.count() == records.count()
    assert out.filter(F.col("text").isNull()).count() == records.filter(
        F.col("value").isNull()).count()


def test_category_recall(spark, data):
    rows = detections.attack_category_recall(spark, data).collect()
    assert all(r.flagged <= r.scored for r in rows)
    categories = {r.category for r in rows if r.category}
    assert all(c == c.lower() and " " not in c for c in categories)


def test_metric_inputs_skip_unlabelled(spark, data):
    scored = metrics.detection_scores(read_table(spark, data, "detections"))
    assert scored.filter(F.col("label").isNull()).count() == 0
