"""Printed predictions, and scoring streams that go on only where they may."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flowlens.plans import common, models
from flowlens.sources.tables import FLOWS, MESSAGES, SCHEMA_DOCS, SETUPS
from flowlens.streaming import jobs

from .conftest import rows_of


@pytest.fixture()
def own_data(spark, tiny, scratch):
    """A data folder of its own, whose topic has several files."""
    for table in (SCHEMA_DOCS, SETUPS, FLOWS):
        spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{tiny}/{MESSAGES}.parquet").where("offset % 2 = 0").repartition(2).write.parquet(
        f"{scratch}/{MESSAGES}.parquet")
    return scratch


def test_every_prediction_is_printed_once(spark, tiny, capsys):
    found = jobs.print_live_predictions(spark, tiny)
    lines = capsys.readouterr().out.splitlines()
    printed = [line for line in lines if line.startswith("flows.")]
    assert sorted(printed) == sorted("\t".join(map(str, row)) for row in found.collect())
    assert lines[0] == "Batch: 0" and lines[1].split("\t") == found.columns
    scored = jobs.score_message_stream(spark, tiny).unionByName(jobs.score_json_stream(spark, tiny))
    columns = ["topic", "partition", "offset", "prediction", "p_attack"]
    assert rows_of(found, columns) == rows_of(scored, columns) and len(printed) > 100
    assert found.where(F.size("features") != 12).count() == 0


def test_new_records_are_added_and_replaced_ones_scored_anew(spark, tiny, own_data):
    def scored():
        return rows_of(jobs.score_message_stream(spark, own_data))

    every = {row[:3]: row for row in rows_of(jobs.score_message_stream(spark, tiny))}
    even = sorted(row for place, row in every.items() if place[2] % 2 == 0)
    assert sorted(scored()) == even == sorted(scored())
    path = f"{own_data}/{MESSAGES}.parquet"
    odd = spark.read.parquet(f"{tiny}/{MESSAGES}.parquet").where("offset % 2 = 1")
    odd.write.mode("append").parquet(path)
    assert sorted(r[:3] for r in scored()) == sorted(every)
    odd.write.mode("overwrite").parquet(path)
    assert {r[:3] for r in scored()} == {place for place in every if place[2] % 2}


def test_a_retrained_model_scores_old_records(spark, tiny, own_data):
    before = rows_of(jobs.score_message_stream(spark, own_data))
    # Made up for the test: labels turned around, so that the new model's scores must differ.
    common.flows(spark, tiny).withColumn("Label", 1 - F.col("Label")).write.mode("overwrite").parquet(
        f"{own_data}/{FLOWS}.parquet")
    models.train_setup_model(spark, own_data)
    after = rows_of(jobs.score_message_stream(spark, own_data))
    assert [r[:3] for r in after] == [r[:3] for r in before] and after != before
