"""The command line: ``python -m reviewtide COMMAND``. Spark's own settings choose the cluster."""

import argparse
import signal
import sys
import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewtide.deployment import DEFAULT_PROJECT, Deployment
from reviewtide.jobs import backfill, loading, maintenance, publishing
from reviewtide.plans.index import all_queries
from reviewtide.schemas import REJECTED_MESSAGE_SCHEMA, STATS_SCHEMA
from reviewtide.session import build_session, run_concurrently
from reviewtide.sources.broker import Topic
from reviewtide.sources.inputs import INPUT_SCHEMAS
from reviewtide.sources.kafka import KafkaTopic
from reviewtide.sources.locations import Location, folder_name
from reviewtide.sources.message_files import read_message_folder
from reviewtide.sources.tables import Table, by_day
from reviewtide.streaming.configured import build_configured_jobs
from reviewtide.streaming.options import StreamOptions
from reviewtide.streaming.statistics import StatisticsJob, get_rejected_statistics_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(), args)


def subscribe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a topic and a subscription on it, unless they exist."""
    _create_deployment(spark, args).broker.subscribe(
        args.subscription, _get_topic(spark, args)
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each text file below a folder as one message."""
    folder = Location(spark, args.folder)
    topic = _get_topic(spark, args)
    if args.only_new:
        progress = (
            _create_deployment(spark, args).root
            / "publishers"
            / folder_name(f"{folder.uri} to {topic.name}")
        )
        publishing.publish_new_files(folder, topic, progress)
    else:
        publishing.publish_text_files(read_message_folder(folder), topic)


def provision(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables that a table of schema sheets declares."""
    sheets = _read_config_table(spark, args.sheets, "schema_fields")
    outcome = loading.provision_tables(
        sheets, _create_deployment(spark, args).warehouse, args.dataset
    )
    for field in outcome.fields.filter("problem IS NOT NULL").toLocalIterator():
        print(
            f"{field.table_name}: field {field.field_position} has the problem {field.problem}"
        )
    for name, table in outcome.tables.items():
        print(f"{name}: ready in {table.location.path}")
    if outcome.mismatched:
        sys.exit("\n".join(outcome.mismatched.values()))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the streaming statistics job, resuming where it last stopped."""
    job = StatisticsJob(
        _create_deployment(spark, args),
        args.job,
        _get_topic(spark, args),
        args.table,
        args.window_seconds,
        subscription=args.subscription,
        options=StreamOptions(lateness_seconds=args.lateness_seconds),
        on_error=args.on_error,
    )
    _run_streaming_jobs(spark, [job], args.until)


def run_configured(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the statistics job once for each sound row of a settings table."""
    settings = _read_config_table(spark, args.settings, "job_settings")
    subscriptions = _read_config_table(spark, args.subscriptions, "subscriptions")
    _run_streaming_jobs(
        spark,
        build_configured_jobs(_create_deployment(spark, args), settings, subscriptions),
        args.until,
    )


def fill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the statistics of everything a topic holds in one batch run."""
    warehouse = _create_deployment(spark, args).warehouse
    table = warehouse.output(args.table, STATS_SCHEMA, by_day("first_date"))
    quarantine = warehouse.table(
        "quarantine.backfill", REJECTED_MESSAGE_SCHEMA, by_day("publish_time")
    )
    messages = _get_topic(spark, args).read()
    rejected = get_rejected_statistics_table(warehouse)
    backfill.append_statistics(
        messages, table, quarantine, rejected, args.window_seconds, args.load_id
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files of a table into few per partition."""
    table = _create_deployment(spark, args).warehouse.existing(args.table)
    if not isinstance(table, Table):
        sys.exit(f"{args.table} is missing or belongs to another tool.")
    maintenance.compact(table)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_streaming_jobs(
    spark: SparkSession, jobs: Sequence[StatisticsJob], until: str
) -> None:
    stop = threading.Event()
    if until == "stopped":
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stop.set())

    def run_job(job: StatisticsJob) -> None:
        if until == "drained":
            job.drain()
        elif until == "caught-up":
            job.catch_up_and_close(job.overdue_time())
        else:
            try:
                job.run_until(stop)
            finally:
                # A failed job ends the process, rather than going unnoticed among the others.
                stop.set()

    run_concurrently(
        spark, [partial(run_job, job) for job in jobs], at_once=max(len(jobs), 1)
    )


def _read_config_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of settings, from Parquet or from a CSV file with a header such as a spreadsheet exports."""
    reader = spark.read.schema(INPUT_SCHEMAS[name])
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def _create_deployment(spark: SparkSession, args: argparse.Namespace) -> Deployment:
    return Deployment(spark, args.root, args.project, args.catalog_prefix)


def _get_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.topic, args.kafka)
    return _create_deployment(spark, args).broker.topic(args.topic)


def _build_parser() -> argparse.ArgumentParser:
    deployment, topic, table, window, until = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    deployment.add_argument(
        "--root", required=True, help="shared folder of topics, checkpoints and tables"
    )
    deployment.add_argument(
        "--project", default=DEFAULT_PROJECT, help="project of tables that name none"
    )
    deployment.add_argument(
        "--catalog-prefix",
        help="also list datasets in Spark's catalog, under this prefix",
    )
    topic.add_argument("--topic", required=True)
    topic.add_argument(
        "--kafka", metavar="SERVERS", help="use the topic on these Kafka servers"
    )
    table.add_argument(
        "--table", required=True, help="PROJECT:DATASET.TABLE or DATASET.TABLE"
    )
    window.add_argument("--window-seconds", type=float, default=60)
    until.add_argument(
        "--until", choices=["stopped", "caught-up", "drained"], default="stopped"
    )

    parser = argparse.ArgumentParser(prog="reviewtide")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(subscribe, deployment, topic).add_argument("subscription")
    dropping = add(publish, deployment, topic)
    dropping.add_argument("folder")
    dropping.add_argument(
        "--only-new",
        action="store_true",
        help="skip files that such a run has published before",
    )
    provisioning = add(provision, deployment)
    provisioning.add_argument("sheets")
    provisioning.add_argument("--dataset", required=True)
    running = add(run, deployment, topic, table, window, until)
    running.add_argument("job")
    running.add_argument("--subscription", help="by default named after the job")
    running.add_argument(
        "--lateness-seconds", type=int, default=StreamOptions.lateness_seconds
    )
    running.add_argument(
        "--on-error", choices=["quarantine", "fail", "skip"], default="quarantine"
    )
    configuring = add(run_configured, deployment, until)
    configuring.add_argument("settings")
    configuring.add_argument("subscriptions")
    add(fill, deployment, topic, table, window).add_argument(
        "--load-id", help="a load with this id runs only once"
    )
    add(compact, deployment, table)
    querying = add(query)
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output",
        help="write the whole result to this new folder, instead of showing its start",
    )
    return parser
