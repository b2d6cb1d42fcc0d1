"""Shared pieces of the jobs: table access, setups, model store, reports."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.operators import training
from flowlens.operators.setups import Setup, load_setup
from flowlens.session import data_tag, is_missing_path, work_path
from flowlens.sources import schema_docs
from flowlens.sources.tables import FLOWS, SCHEMA_DOCS, SETUPS, read_table

FLOW_KEY = "FLOW_ID"
CSV_TOPIC = "flows.csv.v2"
JSON_TOPIC = "flows.json.v2"
FLOW_DOCUMENT = "netflow_v2"
TOPIC_FORMATS = {CSV_TOPIC: "csv", JSON_TOPIC: "json"}
SAMPLE_RATIO = 0.2
SAMPLE_SEED = 42


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOWS)


def setup(spark: SparkSession, data_dir: str, setup_id: int) -> Setup:
    return load_setup(read_table(spark, data_dir, SETUPS), setup_id)


def document(spark: SparkSession, data_dir: str, *, schema_id: int | None = None,
             topic: str | None = None, name: str | None = None) -> StructType:
    docs = read_table(spark, data_dir, SCHEMA_DOCS)
    text = schema_docs.document_text(docs, schema_id=schema_id, topic=topic, name=name)
    return schema_docs.parse_schema_document(text)


def flow_document(spark: SparkSession, data_dir: str) -> StructType:
    """The flow table's declared schema (document ``netflow_v2``)."""
    return document(spark, data_dir, name=FLOW_DOCUMENT)


def artefact_path(spark: SparkSession, data_dir: str, kind: str, name: str) -> str:
    """Where a job keeps an artefact derived from the tables in ``data_dir``."""
    return work_path(spark, kind, f"{name}-{data_tag(data_dir)}")


def model_path(spark: SparkSession, data_dir: str, setup_id: int, variant: str = "all") -> str:
    return artefact_path(spark, data_dir, "models", f"setup{setup_id}-{variant}")


def train_and_save(spark: SparkSession, data_dir: str, setup_id: int) -> PipelineModel:
    """Fit a setup on all usable flows, save it with overwrite and reload it."""
    model = training.fit_setup(setup(spark, data_dir, setup_id), flows(spark, data_dir))
    return training.save_model(model, model_path(spark, data_dir, setup_id))


def saved_model(spark: SparkSession, data_dir: str, setup_id: int) -> PipelineModel:
    """The saved model of a setup; trained and saved first if there is none yet."""
    path = model_path(spark, data_dir, setup_id)
    try:
        return PipelineModel.load(path)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return train_and_save(spark, data_dir, setup_id)


def write_report(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
                 partition_by: list[str] | None = None) -> str:
    """Write a report table (e.g. rejected rows) beside the job's results.

    Every run has a folder of its own, so earlier results stay readable.
    """
    path = f"{artefact_path(spark, data_dir, 'reports', name)}/{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
