"""Run the detection service, or one named job over a folder of input tables.

    python -m connwatch serve --training s3a://bucket/train/*.csv \\
        --brokers kafka:9092 --root s3a://bucket/detector
    python -m connwatch score-missed --archive /data/topic --root /data/detector
    python -m connwatch retrain --training s3a://bucket/train/*.csv \\
        --archive /data/topic --root /data/detector
    python -m connwatch rescore --root /data/detector
    python -m connwatch holdout_accuracy /data/tables --rows 5

``serve`` runs until it is stopped or a query fails. The same command starts it
again where it stopped. Under ``spark-submit`` the session settings (master,
memory, checkpoint folder, connectors) come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from connwatch.operators.model import load_model
from connwatch.plans import jobs
from connwatch.schemas import TOPIC_SCHEMA, TRAFFIC_TOPIC
from connwatch.sources.tables import read_csv_lines
from connwatch.sources.topic import archive_stream, kafka_stream
from connwatch.streaming import rescoring, retraining, service
from connwatch.workspace import Layout


def job_table() -> dict:
    """Named jobs of ``connwatch.plans.jobs``: public functions of ``(spark, folder)``."""
    table = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        takes_folder = list(sig.parameters)[:2] == ["spark", "folder"]
        returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and takes_folder and returns_frame:
            table[name.removesuffix("_job")] = fn
    return table


def serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, then score the topic until a query stops; see :func:`connwatch.streaming.service.serve`."""
    layout = Layout(args.root)
    if args.brokers:
        messages = kafka_stream(spark, args.brokers, args.topic, args.starting)
    else:
        messages = archive_stream(spark, args.archive, args.topic, args.starting, position=layout.start)
    # A broker never repeats an offset; an archive may hold a delivery twice.
    return service.serve(spark, args.training, messages, layout, args.topic, args.until_consumed,
                         dedupe=not args.brokers, trigger={"processingTime": args.every},
                         keep_model=args.keep_model)


def score_missed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score what the service skipped; see :func:`connwatch.streaming.service.score_missed`."""
    return service.score_missed(spark, args.archive, Layout(args.root), args.topic, not args.service_runs)


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Teach the service's model from archived traffic; see :func:`connwatch.streaming.retraining.retrain`."""
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(args.archive)
    return retraining.retrain(spark, read_csv_lines(spark, args.training), messages, Layout(args.root), topic=args.topic)


def rescore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the stored verdicts up to date; see :func:`connwatch.streaming.rescoring.rescore_predictions`."""
    layout = Layout(args.root)
    used = retraining.model_in_use(spark, layout)
    return rescoring.rescore_predictions(spark, layout, load_model(used.model if used else layout.model))


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return job_table()[args.command](spark, args.folder)


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="connwatch", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(name: str, run) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=inspect.getdoc(run).split("\n")[0], description=inspect.getdoc(run))
        added.add_argument("--rows", type=int, default=20, help="rows to print")
        return added

    live = command("serve", service.serve)
    live.set_defaults(run=serve)
    live.add_argument("--training", required=True, help="labelled CSV files without a header: a folder or a glob")
    source = live.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--archive", help="folder in which deliveries of the topic arrive as Parquet files")
    live.add_argument("--starting", default="latest", help="latest, earliest or Kafka's JSON offsets; holds for the first start")
    live.add_argument("--every", default="0 seconds", help="time between micro-batches; 0 for as soon as possible")
    live.add_argument("--until-consumed", action="store_true", help="end once all that has arrived is scored")
    live.add_argument("--keep-model", action="store_true", help="go on with the model in use instead of training again")
    taught = command("retrain", retraining.retrain)
    taught.set_defaults(run=retrain)
    taught.add_argument("--training", required=True, help="the labelled CSV files that the service was trained from")
    taught.add_argument("--archive", required=True, help="folder with the topic's deliveries as Parquet files")
    missed = command("score-missed", service.score_missed)
    missed.set_defaults(run=score_missed)
    missed.add_argument("--archive", required=True, help="folder with the topic's deliveries as Parquet files")
    missed.add_argument("--service-runs", action="store_true", help="leave quarantine, alerts and accuracy to the running service")
    again = command("rescore", rescoring.rescore_predictions)
    again.set_defaults(run=rescore)
    for added in (live, taught, missed, again):
        added.add_argument("--root", required=True, help="folder for the model, the tables and the checkpoints")
    for added in (live, taught, missed):
        added.add_argument("--topic", default=TRAFFIC_TOPIC)
    for name, job in sorted(job_table().items()):
        added = command(name, job)
        added.set_defaults(run=run_job)
        added.add_argument("folder", help="folder holding the input tables")
    return parser


def main(argv: list[str] | None = None) -> DataFrame:
    """Run a command, print its result and return it."""
    args = arguments().parse_args(argv)
    spark = SparkSession.builder.appName(f"connwatch-{args.command}").getOrCreate()
    result = args.run(spark, args)
    result.show(args.rows, truncate=False)
    return result


if __name__ == "__main__":
    main()
