"""Scoring a topic stream with a saved model.

Each micro-batch is decoded once under the topic's schema document, marked
(accepted, or rejected with the first reason), and then written twice by a
batch writer: scored accepted records to the results table and rejected
records to the quarantine table, each in a folder named by the batch id.
The model and the schema are loaded once, before the stream starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowlens.operators import messages, training
from flowlens.sources.schema_docs import required_fields
from flowlens.streaming import sinks

RESULT_COLUMNS = [*messages.POSITION, "FLOW_ID", "prediction", "p_attack"]
QUARANTINE_COLUMNS = [*messages.POSITION, "reason", "raw"]
PRINTED_COLUMNS = [*messages.POSITION, "features", "prediction", "p_attack"]
PRINTED = "topic string, partition int, offset bigint, features array<double>, prediction double, " \
          "p_attack double"


def mark_stream(records: DataFrame, topic: str, fmt: str, schema: StructType,
                model: PipelineModel) -> DataFrame:
    """Decoded records of one topic with ``outcome`` and ``reason`` columns."""
    decoded = messages.decode_records(records.filter(F.col("topic") == topic), fmt, schema,
                                      with_text=True)
    features = training.model_columns(model)["features"]
    return messages.mark_records(decoded, {topic: required_fields(schema)}, features)


def score_marked(batch: DataFrame, model: PipelineModel,
                 keep: Sequence[str] = ("FLOW_ID",)) -> DataFrame:
    """Scores of a marked batch's accepted rows: position, ``keep``, prediction, p_attack."""
    features = training.model_columns(model)["features"]
    accepted = batch.filter(F.col("outcome") == "accepted").select(
        *messages.POSITION, *dict.fromkeys([*keep, *features]))
    scored = model.transform(accepted)
    s = training.class_scores(scored, model)
    return scored.select(*messages.POSITION, *keep, s["prediction"].alias("prediction"),
                         s["p_attack"].alias("p_attack"))


def score_stream(records: DataFrame, topic: str, fmt: str, schema: StructType,
                 model: PipelineModel, results: str, quarantine: str, checkpoint: str,
                 keep: Sequence[str] = ("FLOW_ID",), preview: int = 0) -> DataStreamWriter:
    """A stream that scores a topic's records and quarantines the rejected ones.

    ``results`` and ``quarantine`` are table folders; each micro-batch lands
    in ``<folder>/batch_id=<id>``, replacing an earlier attempt of the same
    batch, so a restart from ``checkpoint`` adds and loses no row. ``preview``
    prints that many scored rows of each micro-batch to the console.
    """
    marked = mark_stream(records, topic, fmt, schema, model)

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.write_batch(score_marked(batch, model, keep), results, batch_id)
            if preview:
                batch.sparkSession.read.parquet(sinks.batch_folder(results, batch_id)).show(
                    preview, truncate=False)
            sinks.write_batch(batch.filter(F.col("outcome") == "rejected")
                              .select(*QUARANTINE_COLUMNS), quarantine, batch_id)
        finally:
            batch.unpersist()

    return sinks.each_batch(marked, checkpoint, handler)


def print_stream(records: DataFrame, plans: list[tuple[str, str, StructType]], model: PipelineModel,
                 printed: str, checkpoint: str) -> DataStreamWriter:
    """A stream that scores several topics and prints every prediction to the console.

    ``plans`` lists each topic with its message format and schema. Every
    micro-batch is scored once, into ``printed/batch_id=<id>``, and printed
    from there, so the table holds what the console showed. A micro-batch that
    is repeated after a failure is printed again.
    """
    features = training.model_columns(model)["features"]
    required = {topic: required_fields(schema) for topic, _, schema in plans}
    marked = messages.mark_records(
        messages.decode_topics(records, plans, with_text=True), required, features)

    def handler(batch: DataFrame, batch_id: int) -> None:
        scored = score_marked(batch, model, features).select(
            *messages.POSITION, F.array(*[F.col(f"`{f}`").cast("double") for f in features]).alias(
                "features"), "prediction", "p_attack")
        sinks.write_batch(scored, printed, batch_id)
        sinks.print_rows(batch.sparkSession.read.parquet(sinks.batch_folder(printed, batch_id)),
                         f"Batch: {batch_id}")

    return sinks.each_batch(marked, checkpoint, handler)
