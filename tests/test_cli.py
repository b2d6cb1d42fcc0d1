"""The command line runs any job over a data folder."""

from __future__ import annotations

import os

from flowlens.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("scan_flows", "detector_scorecard", "train_setup_model", "score_message_stream"):
        assert name in jobs
    assert not any(name.startswith("_") for name in jobs)


def test_cli_writes_a_result(spark, data_root, scratch):
    out = os.path.join(scratch, "accuracy")
    assert main(["accuracy", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(0.0 <= r.accuracy <= 1.0 for r in rows)
