"""Named tables in a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
The flow tables used by the jobs are ``netflows`` (exported flow records),
``flow_messages`` (records of the message topics, with the columns a topic
reader returns), ``detections`` (scores written by deployed detectors),
``model_setups`` (saved training setups) and ``schema_docs`` (schema documents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOWS = "netflows"
MESSAGES = "flow_messages"
DETECTIONS = "detections"
SETUPS = "model_setups"
SCHEMA_DOCS = "schema_docs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))
