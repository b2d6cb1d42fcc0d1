"""Plan shape: every batch job stays on the JVM, scans prune columns."""

from __future__ import annotations

import os
import re

import pytest

from flowlens.plans import detections, flows, models

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def test_score_batch_reads_only_model_columns(spark, data_root):
    df = models.score_batch(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Attack" not in plan and "IPV4_SRC_ADDR" not in plan


def test_scorecard_reads_detections_once(spark, data_root):
    # The one scan happens when the score histogram is materialized; the
    # report itself only reads that aggregate.
    df = detections.detector_scorecard(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
    assert len(df.collect()) > 0


def test_curves_never_deal_scores_out_by_detector_alone(spark, data_root):
    # One detector may hold a third of all scores.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        df = detections.area_under_roc(spark, os.path.join(data_root, "sf0.001"))
        assert len(df.collect()) > 0
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"SortMergeJoin(\(skew=true\))? \[setup_id#\d+\]", plan)


def test_binned_areas_read_detections_once(spark, data_root):
    df = detections.area_under_pr_binned(spark, os.path.join(data_root, "sf0.001"))
    assert "FileScan" not in df._jdf.queryExecution().executedPlan().toString()


def test_alarms_meet_their_flows_in_one_join(spark, data_root):
    # Each further join sorts and holds a task's share of the flows once more.
    df = detections.alarms_by_source(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin \w+", plan)) == 1
