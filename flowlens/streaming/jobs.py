"""Streaming jobs over a data folder, and over staged flow files.

Jobs run their streams with ``availableNow`` (drain what is there, then
stop) and return the final result read back from the sink. Checkpoints and
sink folders live under the shared work folder. The scoring streams keep a
checkpoint per topic and model: running them again scores only new records,
while replaced files or a retrained model are scored from the start.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowlens.functions import codecs
from flowlens.operators import columns, incidents, sampling
from flowlens.operators.messages import FORMATS
from flowlens.plans import common
from flowlens.plans.detections import join_flows
from flowlens.plans.messages import topic_plans
from flowlens.session import is_missing_path, materialize
from flowlens.sources.tables import DETECTIONS, FLOWS, MESSAGES, read_table, table_path
from flowlens.sources.topics import FileTopic, KafkaTopic, as_records
from flowlens.streaming import runs, scoring, sinks, sources

PUBLISH_ALL = 0
STREAM_LIMIT = 1000
THROTTLE_RECORDS = 500
REPLAY_DRAWS = 10000


def _run_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{common.artefact_path(spark, data_dir, 'streams', name)}/run-{uuid.uuid4().hex[:12]}"


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A sink folder read back; empty when the stream wrote nothing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return spark.createDataFrame([], schema)


def message_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """The flow topics' records as the data folder keeps them."""
    folder, name = sources.split_path(spark, table_path(data_dir, MESSAGES))
    return FileTopic(folder, glob=name)


def _score_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    model = common.saved_model(spark, data_dir, 1)
    schema = common.document(spark, data_dir, topic=topic)
    log = message_topic(spark, data_dir)
    run = runs.current_run(spark, common.artefact_path(
        spark, data_dir, "streams", f"score-{topic}-{model.uid}"), log)
    results, quarantine = f"{run}/results", f"{run}/quarantine"
    writer = scoring.score_stream(log.read_stream(spark), topic, common.TOPIC_FORMATS[topic], schema,
                                  model, results, quarantine, f"{run}/checkpoint")
    sinks.drain(writer)
    out = read_folder(spark, results, "topic string, partition int, offset bigint, "
                      "FLOW_ID bigint, prediction double, p_attack double")
    return out.select(*scoring.RESULT_COLUMNS)


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV flow topic as a stream with the saved setup 1 model.

    Decodes, validates (required fields and usable features), scores,
    quarantines rejected records and appends results per micro-batch;
    resumes from its checkpoint. Returns the results table.
    """
    return _score_topic(spark, data_dir, common.CSV_TOPIC)


def score_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the JSON flow topic as a stream, under its pretty-printed document."""
    return _score_topic(spark, data_dir, common.JSON_TOPIC)


def print_live_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both flow topics as one stream and print every prediction as it is made.

    Uses the saved setup 1 model. Returns the printed rows: position,
    ``features`` (as doubles, in the model's order), ``prediction`` and
    ``p_attack``.
    """
    run = _run_folder(spark, data_dir, "print-predictions")
    sinks.drain(scoring.print_stream(
        message_topic(spark, data_dir).read_stream(spark), topic_plans(spark, data_dir),
        common.saved_model(spark, data_dir, 1), f"{run}/printed", f"{run}/checkpoint"))
    return read_folder(spark, f"{run}/printed", scoring.PRINTED).select(*scoring.PRINTED_COLUMNS)


def collect_alarms(detections: DataFrame, alarms: str, checkpoint: str) -> DataStreamWriter:
    """A stream that keeps the alarms among ``detections``: each micro-batch's flagged flows.

    Rows are ``flow_id``, its ``first`` alarm and the ``setups`` that raised one,
    in ``alarms/batch_id=<id>``. A flow that is flagged again later has a row in
    each of these micro-batches.
    """
    flagged = detections.where("prediction = 1.0").select("flow_id", "scored_at", "setup_id")

    def handler(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.groupBy("flow_id").agg(
            F.min("scored_at").alias("first"), F.collect_set("setup_id").alias("setups")),
            alarms, batch_id)

    return sinks.each_batch(flagged, checkpoint, handler)


def group_alarms_into_incidents(spark: SparkSession, data_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Follow the detectors' output and group each source's alarms into incidents.

    A flow raises one alarm, however many detectors flag it and however often;
    its time is the flow's start or, if unknown, its first alarm's. An incident
    goes on until a source is quiet for more than 30 minutes. None is ever
    closed: alarms that arrive late can extend an incident or join two. The next
    run reads new detections only. Alarms whose flow is unknown share the null
    address.
    """
    path = table_path(data_dir, DETECTIONS)
    run = runs.current_run(spark, common.artefact_path(spark, data_dir, "streams", "incidents"),
                           FileTopic(*sources.split_path(spark, path)))
    stream = sources.stream_parquet(spark, path, read_table(spark, data_dir, DETECTIONS).schema,
                                    files_per_batch)
    sinks.drain(collect_alarms(stream, f"{run}/alarms", f"{run}/checkpoint"))
    alarms = materialize(
        read_folder(spark, f"{run}/alarms", "flow_id bigint, first timestamp, setups array<int>")
        .groupBy("flow_id").agg(F.min("first").alias("first"),
                                F.array_distinct(F.flatten(F.collect_set("setups"))).alias("setups")))
    flows = join_flows(spark, data_dir, alarms, ["IPV4_SRC_ADDR", "IPV4_DST_ADDR", "FLOW_START"])
    found = incidents.group_incidents(flows.select(
        F.col("IPV4_SRC_ADDR").alias("source"), F.coalesce("FLOW_START", "first").alias("at"),
        F.col("IPV4_DST_ADDR").alias("target"), "setups"))
    return found.withColumnRenamed("source", "IPV4_SRC_ADDR")


def read_flow_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both flow topics from the earliest record, each payload as UTF-8 text."""
    run = _run_folder(spark, data_dir, "read-topic")
    stream = message_topic(spark, data_dir).read_stream(spark).select(
        "topic", "partition", "offset", "timestamp", codecs.payload_text("value").alias("text"))
    sinks.drain(sinks.to_table(stream, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow Parquet file read as a stream under the flow document, to a table."""
    run = _run_folder(spark, data_dir, "parquet-files")
    schema = common.flow_document(spark, data_dir)
    stream = sources.stream_parquet(spark, table_path(data_dir, FLOWS), schema)
    sinks.drain(sinks.to_table(stream, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(codecs.nullable(schema)).parquet(f"{run}/out")


def limit_stream(spark: SparkSession, data_dir: str, n: int = STREAM_LIMIT) -> DataFrame:
    """At most ``n`` flows in total from the flow file stream (all when ``n <= 0``)."""
    run = _run_folder(spark, data_dir, "limit")
    schema = common.flow_document(spark, data_dir)
    stream = sources.limit_stream(
        sources.stream_parquet(spark, table_path(data_dir, FLOWS), schema), n)
    sinks.drain(sinks.to_table(stream, f"{run}/out", f"{run}/checkpoint"))
    return read_folder(spark, f"{run}/out", codecs.nullable(schema))


def publish_files(spark: SparkSession, path: str, schema: StructType, topic: FileTopic | KafkaTopic,
                  name: str, fmt: str, checkpoint: str, n: int = PUBLISH_ALL) -> None:
    """Publish Parquet flow files as keyless CSV or JSON messages on the topic ``name``.

    The files are drained in whole micro-batches; a restart from
    ``checkpoint`` goes on where the last run stopped.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported message format {fmt!r}; expected one of {FORMATS}")
    stream = sources.limit_stream(sources.stream_parquet(spark, path, schema), n)
    value = codecs.encode_csv(schema) if fmt == "csv" else codecs.encode_json(schema.names)
    sinks.drain(topic.write_stream(as_records(stream.select(value.alias("value")), name),
                                   checkpoint))


def replay_and_score_flows(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """Publish every flow on a topic of its own, then score that topic as a stream.

    Shows the whole detection loop at work: the scores are those that
    ``score_batch`` gives the stored flows. Records that cannot be scored are
    quarantined with a reason. Returns ``FLOW_ID, Label, p_attack, prediction``.
    """
    run = _run_folder(spark, data_dir, "detection-loop")
    schema = common.flow_document(spark, data_dir)
    topic, name = FileTopic(f"{run}/topic"), f"flows.replay.{fmt}"
    publish_files(spark, table_path(data_dir, FLOWS), schema, topic, name, fmt,
                  f"{run}/published")
    sinks.drain(scoring.score_stream(
        topic.read_stream(spark), name, fmt, schema, common.saved_model(spark, data_dir, 1),
        f"{run}/results", f"{run}/quarantine", f"{run}/scored", keep=[common.FLOW_KEY, "Label"]))
    return read_folder(
        spark, f"{run}/results", "FLOW_ID bigint, Label int, p_attack double, prediction double"
    ).select(common.FLOW_KEY, "Label", "p_attack", "prediction")


def publish_flow_dataset(spark: SparkSession, data_dir: str, n: int = PUBLISH_ALL) -> DataFrame:
    """Publish flow files as CSV messages on the flow topic, then stop.

    The file stream is drained in whole micro-batches straight into the
    topic sink (no per-row jobs). ``n > 0`` publishes at most ``n`` rows.
    Returns the published records: ``FLOW_ID, topic, value``.
    """
    run = _run_folder(spark, data_dir, "publish")
    schema = common.flow_document(spark, data_dir)
    topic = FileTopic(f"{run}/topic")
    publish_files(spark, table_path(data_dir, FLOWS), schema, topic, common.CSV_TOPIC, "csv",
                  f"{run}/checkpoint", n)
    published = topic.read(spark).select("topic", F.col("value").cast("string").alias("value"))
    key_only = StructType([schema[common.FLOW_KEY]])
    return codecs.unpack_csv(published, "value", key_only, ["topic", "value"],
                             codecs.NULL_MARKER).select(common.FLOW_KEY, "topic", "value")


def replay_random_flows(spark: SparkSession, data_dir: str, n: int = REPLAY_DRAWS) -> DataFrame:
    """Replay ``n`` randomly drawn flows, without labels, as JSON messages.

    Draws are seeded and uniform with replacement; the drawn rows are
    fetched by a semi-join on the drawn keys, the label columns dropped
    (an unknown name is an error), and the messages written to the topic in
    one batch. Returns ``draw, FLOW_ID, value``.
    """
    flows = common.flows(spark, data_dir)
    payload = columns.drop_columns(flows, ["Label", "Attack"])
    draws = materialize(
        sampling.sample_with_replacement(flows, common.FLOW_KEY, n, common.SAMPLE_SEED))
    picked = (payload.join(draws.select(common.FLOW_KEY).distinct(), common.FLOW_KEY,
                           "left_semi").dropDuplicates([common.FLOW_KEY]))
    out = draws.join(picked, common.FLOW_KEY).select(
        "draw", common.FLOW_KEY, codecs.encode_json(payload.columns).alias("value")
    ).transform(materialize)
    FileTopic(f"{_run_folder(spark, data_dir, 'replay')}/topic").write(
        as_records(out, common.JSON_TOPIC))
    return out


def csv_files_to_table(spark: SparkSession, folder: str, schema: StructType, work: str,
                       header: bool = False) -> DataFrame:
    """A folder's headerless CSV flow files streamed under ``schema`` into a table."""
    stream = sources.stream_csv(spark, folder, schema, header=header)
    sinks.drain(sinks.to_table(stream, f"{work}/out", f"{work}/checkpoint"))
    return read_folder(spark, f"{work}/out", codecs.nullable(schema))


def parquet_files_each_batch(spark: SparkSession, folder: str, schema: StructType,
                             work: str) -> DataFrame:
    """Stream a folder of Parquet files one file per micro-batch into a batch writer.

    Each micro-batch is written to ``<work>/batches/batch_id=<id>``. Returns
    ``batch_id, n_rows`` counted from what was written.
    """
    stream = sources.stream_parquet(spark, folder, schema, max_files_per_trigger=1)
    root = f"{work}/batches"
    sinks.drain(sinks.to_batch_folders(stream, root, f"{work}/checkpoint"))
    return sinks.batch_counts(read_folder(spark, root, "batch_id bigint"))


def throttled_batches(spark: SparkSession, topic: FileTopic, work: str,
                      max_records: int = THROTTLE_RECORDS) -> DataFrame:
    """Consume a topic at most ``max_records`` records per micro-batch.

    Returns ``batch_id, n_rows`` for every micro-batch.
    """
    stream = topic.read_stream(spark, max_records=max_records)
    root = f"{work}/counts"
    with sinks.short_source_log(spark):
        sinks.drain(sinks.count_batches(stream, root, f"{work}/checkpoint"))
    counts = read_folder(spark, root, "n_rows bigint, batch_id bigint")
    return counts.select(F.col(sinks.BATCH_COLUMN).cast("bigint").alias("batch_id"),
                         F.col("n_rows").cast("bigint"))
