"""Train, evaluate, publish and score with models, tables and topics of your own.

    python -m flowlens.tools save-setup SETUPS SETUP_ID FLOWS ESTIMATOR
    python -m flowlens.tools train ESTIMATOR FLOWS MODEL [--folds N] [--parallelism N]
    python -m flowlens.tools evaluate MODEL FLOWS [--ratio R] [--seed N] [--schema FILE]
    python -m flowlens.tools publish FLOWS SCHEMA TOPIC (--folder PATH | --brokers HOSTS) ...
    python -m flowlens.tools score MODEL SCHEMA TOPIC (--folder PATH | --brokers HOSTS) ...
    python -m flowlens.tools watch MODEL SCHEMA TOPIC (--folder PATH | --brokers HOSTS) ...

All arguments but TOPIC and SETUP_ID are paths that every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowlens.operators import training
from flowlens.operators.messages import FORMATS
from flowlens.operators.setups import load_setup
from flowlens.plans import common, models
from flowlens.session import build_session
from flowlens.sources.files import scan_by_extension, scan_with_schema
from flowlens.sources.schema_docs import read_schema_file
from flowlens.sources.topics import FileTopic, KafkaTopic
from flowlens.streaming import jobs, scoring, sinks


def _topic(args: argparse.Namespace) -> FileTopic | KafkaTopic:
    if args.folder:
        return FileTopic(args.folder)
    return KafkaTopic(tuple(args.brokers.split(",")), (args.topic,))


def save_setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a row of a setups table as an unfitted pipeline or cross-validator."""
    setup = load_setup(spark.read.parquet(args.setups), args.setup_id)
    schema = scan_by_extension(spark, args.flows).schema
    training.save_estimator(training.setup_estimator(setup, schema), args.estimator)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a saved pipeline or cross-validator on labelled flows and save the model."""
    model, averages = training.fit_saved_estimator(
        args.estimator, scan_by_extension(spark, args.flows), args.key, args.folds,
        args.parallelism, args.seed)
    training.save_model(model, args.model)
    if averages is not None:
        print("average metric of each grid point:", *averages)


def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a saved model's feature importances and its metrics on a sample of flows."""
    model = PipelineModel.load(args.model)
    flows = scan_with_schema(spark, args.flows, read_schema_file(spark, args.schema)) \
        if args.schema else scan_by_extension(spark, args.flows)
    for position, feature, importance in models.feature_importance_rows(model):
        print(f"{position:>3} {feature}: {importance:.4f}")
    models.evaluate_model(model, flows, args.ratio, args.seed, args.key).show(truncate=False)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish Parquet flow files as messages on a topic."""
    jobs.publish_files(spark, args.flows, read_schema_file(spark, args.schema), _topic(args),
                       args.topic, args.format, args.checkpoint, args.limit)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a topic's messages; rejected ones go to the quarantine with a reason."""
    writer = scoring.score_stream(
        _topic(args).read_stream(spark), args.topic, args.format,
        read_schema_file(spark, args.schema), PipelineModel.load(args.model), args.results,
        args.quarantine, args.checkpoint, [args.key], args.preview)
    _run(writer, args.follow)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a topic's messages and print every prediction; they are kept in the results, too."""
    plans = [(args.topic, args.format, read_schema_file(spark, args.schema))]
    _run(scoring.print_stream(_topic(args).read_stream(spark), plans, PipelineModel.load(args.model),
                              args.results, args.checkpoint), args.follow)


def _run(writer: DataStreamWriter, interval: str | None) -> None:
    """Keep a stream running, or process what is there and stop."""
    if interval:
        sinks.paced(writer, interval).start().awaitTermination()
    else:
        sinks.drain(writer)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowlens.tools", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(required=True)

    def command(function, *places: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(function.__name__.replace("_", "-"), help=function.__doc__)
        sub.set_defaults(run=function)
        for place in places:
            sub.add_argument(place, type=int if place == "setup_id" else str)
        return sub

    command(save_setup, "setups", "setup_id", "flows", "estimator")
    fitting = command(train, "estimator", "flows", "model")
    fitting.add_argument("--folds", type=int, help="instead of the saved number")
    fitting.add_argument("--parallelism", type=int, help="instead of the saved number")
    testing = command(evaluate, "model", "flows")
    testing.add_argument("--ratio", type=float, default=common.SAMPLE_RATIO)
    testing.add_argument("--schema", help="JSON schema document to read Parquet flows under")
    for sub in (fitting, testing):
        sub.add_argument("--seed", type=int, default=common.SAMPLE_SEED)
    publishing = command(publish, "flows", "schema", "topic")
    publishing.add_argument("--limit", type=int, default=0, help="most rows to publish; 0: all")
    scorer = command(score, "model", "schema", "topic")
    scorer.add_argument("--quarantine", required=True)
    scorer.add_argument("--preview", type=int, default=0, help="rows to print of each micro-batch")
    watcher = command(watch, "model", "schema", "topic")
    for sub in (scorer, watcher):
        sub.add_argument("--results", required=True)
        sub.add_argument("--follow", metavar="INTERVAL",
                         help="keep running, with a micro-batch every interval, as in '10 seconds'")
    for sub in (publishing, scorer, watcher):
        sub.add_argument("--format", choices=FORMATS, default="csv")
        sub.add_argument("--checkpoint", required=True)
        transport = sub.add_mutually_exclusive_group(required=True)
        transport.add_argument("--folder", help="topic kept as Parquet segments in this folder")
        transport.add_argument("--brokers", help="Kafka brokers, comma-separated")
    for sub in (fitting, testing, scorer):
        sub.add_argument("--key", default=common.FLOW_KEY, help="the flows' id column")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    args.run(build_session("flowlens-tools"), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
