"""Alarm sources, the forest's scores and the choice between setups."""

from __future__ import annotations

import duckdb

from flowlens.operators import metrics
from flowlens.plans import detections, models
from pyspark.sql import functions as F


def test_alarm_sources_of_stored_flows_match_sql(spark, tiny):
    got = {r.IPV4_SRC_ADDR: r for r in detections.alarms_by_source(spark, tiny).collect()}
    want = duckdb.sql(f"""
        WITH scored AS (SELECT flow_id, max(prediction) AS p
                        FROM '{tiny}/detections.parquet' GROUP BY flow_id),
             flows AS (SELECT DISTINCT FLOW_ID, IPV4_SRC_ADDR, IPV4_DST_ADDR
                       FROM '{tiny}/netflows.parquet')
        SELECT IPV4_SRC_ADDR, count(*) AS n, count(*) FILTER (p = 1) AS flagged
        FROM scored JOIN flows USING (FLOW_ID) GROUP BY 1 HAVING flagged > 0""").fetchall()
    assert want
    for source, n, flagged in want:
        # Live flows of the same source come on top.
        assert got[source].scored_flows >= n and got[source].flagged_flows >= flagged
        assert got[source].flagged_share == got[source].flagged_flows / got[source].scored_flows
        assert got[source].first_alarm <= got[source].last_alarm
    total = duckdb.sql(f"""SELECT count(DISTINCT flow_id) FROM '{tiny}/detections.parquet'
                           WHERE prediction = 1""").fetchall()[0][0]
    assert sum(r.flagged_flows for r in got.values()) == total


def test_forest_ranks_attacks_above_benign_flows(spark, tiny):
    scores = models.score_batch_with_forest(spark, tiny)
    labels = spark.read.parquet(f"{tiny}/netflows.parquet").where("Label IN (0, 1)").select(
        "FLOW_ID", F.col("Label").cast("double").alias("label")).distinct()
    rows = scores.join(labels, "FLOW_ID").withColumn("score", F.col("p_attack"))
    assert metrics.roc_pr_areas(rows).first().auc >= 0.8
    votes = {round(r[0], 6) for r in scores.select(F.col("raw_0") + F.col("raw_1")).collect()}
    best = models.train_cross_validated_model(spark, tiny).where("is_best").collect()
    assert len(best) == 1 and votes == {float(best[0].num_trees)}


def test_every_setup_is_ranked_or_rejected(spark, tiny):
    rows = models.choose_detector(spark, tiny).collect()
    assert len(rows) == spark.read.parquet(f"{tiny}/model_setups.parquet").count()
    trained = sorted((r for r in rows if r.reason is None), key=lambda r: r["rank"])
    assert [r["rank"] for r in trained] == list(range(1, len(trained) + 1))
    areas = [r.area_under_pr for r in trained if r.area_under_pr is not None]
    assert areas == sorted(areas, reverse=True)
    assert all(r.n_train > r.n_test > 0 for r in trained)
    assert all(r.n_train is None and r["rank"] is None for r in rows if r.reason is not None)


def test_category_counts_cover_the_held_out_flows(spark, tiny):
    rows = models.classify_attack_categories(spark, tiny).collect()
    names = {r.category for r in rows}
    assert len(rows) == len(names) ** 2 and {"benign", "dos"} <= names
    sizes = {r.category: r.n_category for r in rows}
    for name, size in sizes.items():
        assert sum(r.n for r in rows if r.category == name) == size
    # At least as good as always naming the largest category.
    assert sum(r.n for r in rows if r.category == r.predicted) >= max(sizes.values()) > 0
