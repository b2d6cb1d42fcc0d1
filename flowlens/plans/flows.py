"""Jobs over the flow table: scans, samples, orders, encodings and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import codecs
from flowlens.operators import columns, sampling, training
from flowlens.operators.setups import check_setups, resolve_columns
from flowlens.plans import common
from flowlens.session import materialize
from flowlens.sources import files, schema_docs
from flowlens.sources.tables import FLOWS, SCHEMA_DOCS, SETUPS, read_table, table_path
from flowlens.sources.topics import FileTopic, as_records

PUBLISH_COUNT = 1000
REPLAY_DRAWS = 10000
DROPPED_BEFORE_PUBLISHING = ["Label", "Attack"]
NARROW_DOCUMENT_ID = 15


def scan_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table as stored: every row, stored names and types, dirt kept."""
    return files.scan_parquet(spark, table_path(data_dir, FLOWS))


def scan_flows_with_schema(spark: SparkSession, data_dir: str,
                           schema_id: int = NARROW_DOCUMENT_ID) -> DataFrame:
    """The flow table under a declared schema document.

    Undeclared columns are dropped, declared but absent ones are null. A
    document that is not valid JSON or that conflicts with a stored type
    fails the job before any row is read.
    """
    declared = common.document(spark, data_dir, schema_id=schema_id)
    return files.scan_with_schema(spark, table_path(data_dir, FLOWS), declared)


def scan_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow file read by its suffix (Parquet here; CSV files take a header row)."""
    return files.scan_by_extension(spark, table_path(data_dir, FLOWS))


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 0.2 test sample: flows whose key hash falls below the ratio."""
    return sampling.sample_fraction(common.flows(spark, data_dir), common.FLOW_KEY,
                                    common.SAMPLE_RATIO, common.SAMPLE_SEED)


def sample_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training side of the hash split: every flow the test sample leaves out."""
    return sampling.sample_complement(common.flows(spark, data_dir), common.FLOW_KEY,
                                      common.SAMPLE_RATIO, common.SAMPLE_SEED)


def sample_with_replacement(spark: SparkSession, data_dir: str,
                            n: int = REPLAY_DRAWS) -> DataFrame:
    """``n`` seeded uniform draws of flows with replacement: ``draw, FLOW_ID``."""
    return sampling.sample_with_replacement(common.flows(spark, data_dir), common.FLOW_KEY,
                                            n, common.SAMPLE_SEED)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow's position in the seeded order: ``position, FLOW_ID``."""
    return sampling.shuffle_rows(common.flows(spark, data_dir).select(common.FLOW_KEY),
                                 common.FLOW_KEY, common.SAMPLE_SEED)


def publish_shuffled_sample(spark: SparkSession, data_dir: str,
                            n: int = PUBLISH_COUNT) -> DataFrame:
    """The first ``n`` flows of the seeded order as CSV messages for the flow topic.

    Shuffles as a batch (a distributed top-n), then limits, then encodes and
    publishes the records to the topic in one write; returns them.
    """
    flows = common.flows(spark, data_dir)
    head = sampling.shuffled_head(flows, common.FLOW_KEY, n, common.SAMPLE_SEED)
    out = head.select(
        "position", common.FLOW_KEY, F.lit(common.CSV_TOPIC).alias("topic"),
        codecs.encode_csv(flows.schema).alias("value")).transform(materialize)
    FileTopic(common.artefact_path(spark, data_dir, "topics", "shuffled-sample")).write(
        as_records(out))
    return out


def drop_columns(spark: SparkSession, data_dir: str,
                 names: list[str] | None = None) -> DataFrame:
    """The flow table without the label columns, checked by name first."""
    names = DROPPED_BEFORE_PUBLISHING if names is None else names
    return columns.drop_columns(common.flows(spark, data_dir), names)


def encode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow as one CSV line with the ``\\N`` null marker: ``FLOW_ID, value``."""
    flows = common.flows(spark, data_dir)
    return flows.select(common.FLOW_KEY, codecs.encode_csv(flows.schema).alias("value"))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow as one JSON object keyed by column name: ``FLOW_ID, value``."""
    flows = common.flows(spark, data_dir)
    return flows.select(common.FLOW_KEY, codecs.encode_json(flows.columns).alias("value"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows encoded as CSV and decoded under the flow document: equals the table."""
    flows = common.flows(spark, data_dir)
    declared = common.flow_document(spark, data_dir)
    encoded = flows.select(codecs.encode_csv(flows.schema).alias("value"))
    return codecs.unpack_csv(encoded, "value", declared, [], codecs.NULL_MARKER)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows encoded as JSON and decoded by name under the flow document: equals the table."""
    flows = common.flows(spark, data_dir)
    declared = common.flow_document(spark, data_dir)
    encoded = flows.select(codecs.encode_json(flows.columns).alias("value"))
    return codecs.unpack_json(encoded, "value", declared, [])


def check_training_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved setup checked against the flow schema: ``setup_id, ok, reason``."""
    return check_setups(read_table(spark, data_dir, SETUPS), common.flows(spark, data_dir).schema)


def assemble_features(spark: SparkSession, data_dir: str, setup_id: int = 1) -> DataFrame:
    """Setup features of each flow that can form a vector: ``FLOW_ID, features``.

    Rows with a null, NaN or infinite feature are left out and written to a
    report table with their reason.
    """
    flows = common.flows(spark, data_dir)
    _, features = resolve_columns(common.setup(spark, data_dir, setup_id), flows.schema)
    common.write_report(spark, data_dir, f"assemble_rejects-setup{setup_id}",
                        training.unusable_rows(flows, None, features, common.FLOW_KEY))
    usable = training.usable_rows(flows, None, features)
    return (training.assemble(usable.select(common.FLOW_KEY, *features), features)
            .select(common.FLOW_KEY,
                    training.vector_to_array(training.FEATURES_COL).alias("features")))


def reject_unusable_flows(spark: SparkSession, data_dir: str, setup_id: int = 1) -> DataFrame:
    """Flows that cannot train the setup: ``FLOW_ID, reason, column``."""
    flows = common.flows(spark, data_dir)
    label, features = resolve_columns(common.setup(spark, data_dir, setup_id), flows.schema)
    return training.unusable_rows(flows, label, features, common.FLOW_KEY)


def load_schema_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schema document's fields: ``schema_id, position, name, type, required``.

    Documents are read whole; those that do not parse yield no field rows
    and are logged with their id.
    """
    docs = read_table(spark, data_dir, SCHEMA_DOCS)
    for row in schema_docs.unparseable_documents(docs).collect():
        print(f"schema document {row['schema_id']} ({row['name']}) does not parse")
    return schema_docs.document_fields(docs)
