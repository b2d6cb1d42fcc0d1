"""Streams: file sources, topic transport, scoring with quarantine, restarts."""

from __future__ import annotations

import os

import pytest

from flowlens.functions import codecs
from flowlens.plans import common
from flowlens.streaming import jobs, scoring, sources

SCHEMA = "id bigint, name string, rate double"


def frame(spark, n=50):
    rows = [(i, None if i % 7 == 0 else f"n{i}", float("nan") if i % 11 == 0 else i / 3)
            for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def multiset(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect()), key=repr)


def test_csv_stream_reads_only_csv_files_and_skips_headers(spark, scratch):
    df = frame(spark)
    lines = df.select(codecs.encode_csv(df.schema).alias("value")).collect()
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write("id,name,rate\n" + "\n".join(r.value for r in lines[:25]) + "\n")
    with open(f"{scratch}/in/b.csv", "w", encoding="utf-8") as fh:
        fh.write("id,name,rate\n" + "\n".join(r.value for r in lines[25:]) + "\n")
    with open(f"{scratch}/in/notes.txt", "w", encoding="utf-8") as fh:
        fh.write("999,ignored,1.0\n")
    out = jobs.csv_files_to_table(spark, f"{scratch}/in", df.schema, f"{scratch}/w", header=True)
    assert multiset(out) == multiset(df)


def test_each_batch_writer_counts_batches(spark, scratch):
    df = frame(spark, 90)
    df.repartition(3).write.parquet(f"{scratch}/in")
    counts = jobs.parquet_files_each_batch(spark, f"{scratch}/in", df.schema, f"{scratch}/w")
    rows = sorted(tuple(r) for r in counts.collect())
    assert [b for b, _ in rows] == [0, 1, 2] and sum(n for _, n in rows) == 90
    written = spark.read.parquet(f"{scratch}/w/batches").drop("batch_id")
    assert multiset(written) == multiset(df)


def test_publish_at_most_n(spark, tiny):
    out = jobs.publish_flow_dataset(spark, tiny, n=100)
    assert out.count() == 100
    table = common.flows(spark, tiny)
    assert out.select("FLOW_ID").exceptAll(table.select("FLOW_ID")).count() == 0
    assert {r.topic for r in out.select("topic").distinct().collect()} == {common.CSV_TOPIC}


def test_streams_read_tables_stored_as_folders(spark, tiny, scratch):
    for table in ("netflows", "flow_messages", "schema_docs", "model_setups"):
        spark.read.parquet(f"{tiny}/{table}.parquet").repartition(3).write.parquet(
            f"{scratch}/{table}.parquet")
    for job in (jobs.stream_parquet_files, jobs.read_flow_topic, jobs.limit_stream):
        assert job(spark, scratch).count() == job(spark, tiny).count() > 0
