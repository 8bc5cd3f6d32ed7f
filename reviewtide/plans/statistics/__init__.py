"""Queries that run the statistics job end to end, as a batch backfill or as a stream."""

import logging
import time
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.deployment import Deployment
from reviewtide.functions.times import DAY, HOUR, window_index
from reviewtide.jobs import backfill, loading
from reviewtide.jobs.publishing import (
    Publication,
    build_outbox_messages,
    publish_raw_files,
)
from reviewtide.operators.statistics import merge_statistics
from reviewtide.plans.runs import (
    STATS_TABLE,
    create_deployment_with_history,
    create_deployment,
    open_stored_topic,
)
from reviewtide.schemas import (
    BOUNDED_STATS_SCHEMA,
    JOB_STATS_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    STATS_SCHEMA,
    STATS_COLUMNS,
    WINDOW_STATS_SCHEMA,
)
from reviewtide.session import run_concurrently
from reviewtide.sources.broker import Topic
from reviewtide.sources.inputs import input_location, read_input, read_message_files
from reviewtide.sources.tables import by_day, empty_dataframe
from reviewtide.sources.warehouse import TableName
from reviewtide.streaming.configured import validate_job_settings, build_configured_jobs
from reviewtide.streaming.options import StreamOptions
from reviewtide.streaming.replay import (
    INCREMENTAL_REPLAY_OPTIONS,
    deliver_in_parts,
    replay_in_parts,
    replay_options,
    time_slices,
)
from reviewtide.streaming.statistics import StatisticsJob, get_rejected_statistics_table

_LOG = logging.getLogger(__name__)


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill count, mean score and first and last processing time per URL and minute in one batch run."""
    warehouse = create_deployment(spark).warehouse
    table = warehouse.table(STATS_TABLE, STATS_SCHEMA, by_day("first_date"))
    quarantine = warehouse.table(
        "quarantine.backfill", REJECTED_MESSAGE_SCHEMA, by_day("publish_time")
    )
    messages = read_input(spark, data_dir, "review_messages")
    backfill.append_statistics(
        messages, table, quarantine, get_rejected_statistics_table(warehouse)
    )
    return table.read()


def review_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly statistics into a table partitioned by day. A rerun overwrites the affected partitions."""
    table = create_deployment(spark).warehouse.table(
        "reviews.hourly_stats", BOUNDED_STATS_SCHEMA, by_day("window_start")
    )
    backfill.replace_statistics(
        read_input(spark, data_dir, "review_messages"), table, HOUR
    )
    return table.read()


def late_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly statistics incrementally by arrival date, merging late reviews into existing rows."""
    warehouse = create_deployment(spark).warehouse
    table = warehouse.table(
        "reviews.corrected_stats",
        backfill.CORRECTED_STATS_SCHEMA,
        by_day("window_start"),
    )
    backfill.merge_daily_arrivals(
        read_input(spark, data_dir, "review_messages"), table, HOUR
    )
    return table.read().drop("positives")


def strict_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each topic's daily batch only if all its messages are valid, and report what each run wrote."""
    warehouse = create_deployment(spark).warehouse
    table = warehouse.table(STATS_TABLE, STATS_SCHEMA, by_day("first_date"))
    failed_runs_table = warehouse.table(
        "reviews.failed_runs", backfill.FAILED_RUNS_SCHEMA
    )
    return backfill.load_valid_runs(
        read_input(spark, data_dir, "review_messages"), table, failed_runs_table
    )


def review_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored deliveries through the statistics job and return its output table."""
    topic = open_stored_topic(spark, data_dir)
    job = StatisticsJob(
        create_deployment(spark),
        "minute-stats",
        topic,
        STATS_TABLE,
        options=replay_options(topic),
    )
    job.drain()
    return job.table.read()


def provisioned_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table for each schema sheet compatible with the statistics schema, and stream into all of them.

    Incompatible sheets are logged and recorded in the ``operations.unfit_sheets`` table.
    """
    deployment = create_deployment(spark)
    topic = open_stored_topic(spark, data_dir)
    warehouse = deployment.warehouse
    schema_fields = read_input(spark, data_dir, "schema_fields")
    rejects_table = warehouse.table(
        "operations.unfit_sheets", "table_name STRING, problem STRING"
    )
    rejects_table.append(loading.find_non_stats_sheets(schema_fields))
    for name, problem in rejects_table.read().toLocalIterator():
        _LOG.warning("Sheet %s does not fit the statistics: %s", name, problem)
    tables = loading.provision_tables(
        schema_fields.join(rejects_table.read(), "table_name", "left_anti"),
        warehouse,
        "reviews",
    ).tables
    if tables:
        primary_table, *additional_tables = (
            TableName(warehouse.default_project, "reviews", name) for name in tables
        )
        options = replay_options(topic)
        StatisticsJob(
            deployment,
            "minute-stats",
            topic,
            primary_table,
            options=options,
            further_tables=additional_tables,
        ).drain()
    table_dfs = (
        table.read().withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    return reduce(
        DataFrame.unionByName,
        table_dfs,
        empty_dataframe(
            spark, StructType.fromDDL(f"table_name STRING, {STATS_SCHEMA}")
        ),
    )


def review_stats_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the job mid-stream while writing to a plain Parquet table that contains historical statistics.

    Deliveries are replayed in publish-time slices. The job restarts after each slice with only
    one minute window still open.
    """
    stored_topic = open_stored_topic(spark, data_dir)
    job = _create_minute_job(
        create_deployment_with_history(spark, data_dir),
        "reviews",
        INCREMENTAL_REPLAY_OPTIONS,
        STATS_SCHEMA,
    )
    replay_in_parts(
        job,
        stored_topic.read(),
        time_slices(stored_topic.read(), stored_topic.location.size()),
    )
    # Rerunning without new input is a no-op.
    job.catch_up()
    return job.table.read()


def finalize_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per arrival date with zero allowed lateness, dropping reviews for closed windows."""
    job = _create_minute_job(
        create_deployment(spark),
        "reviews",
        INCREMENTAL_REPLAY_OPTIONS,
        WINDOW_STATS_SCHEMA,
    )
    replay_in_parts(
        job,
        open_stored_topic(spark, data_dir).read(),
        part=window_index("arrival_time", DAY),
    )
    return job.table.read()


def live_clock_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on wall-clock time, using a heartbeat to close its windows once the stream is idle."""
    topic = open_stored_topic(spark, data_dir)
    job = _create_minute_job(
        create_deployment(spark),
        topic,
        replace(replay_options(topic), clock=None),
        WINDOW_STATS_SCHEMA,
    )
    job.drain()
    return job.table.read()


def live_publish_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox from two producers to a live job with one-second windows, and return totals per URL.

    The slow producer starts first but finishes only after the fast producer's window is written.
    None of its messages are lost.
    """
    outbox = read_input(spark, data_dir, "review_outbox")
    publication = Publication()
    outbox_id = F.col("outbox_id")
    min_id, max_id = outbox.agg(F.min(outbox_id), F.max(outbox_id)).first()
    is_fast_producer = (outbox_id == min_id) | (
        (outbox_id != max_id) & (outbox_id % 2 == 0)
    )
    producer_dfs = outbox.filter(is_fast_producer), outbox.filter(~is_fast_producer)
    fast_messages, slow_messages = (
        build_outbox_messages(df, publication).drop("publish_time")
        for df in producer_dfs
    )

    options = StreamOptions(lateness_seconds=2)
    job = StatisticsJob(
        create_deployment(spark),
        "live",
        "reviews",
        STATS_TABLE,
        1,
        options=options,
        on_error="fail",
    )
    with job.live(heartbeat_seconds=0.2) as wait_for:
        with job.subscription.topic.publishing(slow_messages):
            job.subscription.topic.publish(fast_messages)
            wait_for(lambda: min_id is None or job.table.live_folders())
        window_end = int(time.time()) + 1
        wait_for(lambda: job.closed_until >= window_end)
    stats_df = job.table.read().withColumn(
        "positives", F.round(F.col("score") * F.col("num_reviews"))
    )
    totals = merge_statistics(stats_df, "url", also=[F.count("*").alias("stats_rows")])
    return totals.select(
        "url", "num_reviews", "score", "stats_rows", "first_date", "last_date"
    )


def message_files_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending files to a topic, stream it through the statistics job and return the output table."""
    deployment = create_deployment(spark)
    topic = deployment.broker.topic("dropped-files")
    publish_raw_files(read_message_files(spark, data_dir), topic)
    job = StatisticsJob(
        deployment, "file-stats", topic, STATS_TABLE, options=replay_options(topic)
    )
    job.drain()
    return job.table.read()


def broker_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics for outbox records published both while the job runs and while it is down.

    The job is stopped after the earliest time slice and then resumes from its subscription. The result
    matches a single batch run over all records.
    """
    messages = build_outbox_messages(
        read_input(spark, data_dir, "review_outbox"), Publication()
    )
    job = _create_minute_job(
        create_deployment(spark),
        "reviews",
        INCREMENTAL_REPLAY_OPTIONS,
        WINDOW_STATS_SCHEMA,
    )
    slices = time_slices(
        messages, input_location(spark, data_dir, "review_outbox").size()
    )
    batches = deliver_in_parts(
        messages.withColumn("topic", F.lit("reviews")), slices, job.subscription.topic
    )
    with job.running() as wait_until_idle:
        next(batches, None)
        wait_until_idle()
    for _ in batches:
        job.catch_up()
    job.drain()
    return job.table.read()


def run_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job with valid settings on its own topic and return the rows each appended to its table."""
    deployment = create_deployment(spark)
    settings = read_input(spark, data_dir, "job_settings")
    # Partition the messages by topic up front, so each job scans only its own topic.
    deployment.broker.publish(
        read_input(spark, data_dir, "review_messages").join(
            settings, "topic", "left_semi"
        )
    )
    subscriptions = read_input(spark, data_dir, "subscriptions")
    jobs = build_configured_jobs(
        deployment, settings, subscriptions, replay_options, on_error="skip"
    )
    run_concurrently(spark, [job.drain for job in jobs])

    tables_by_path = {job.table.location.path: job.table for job in jobs}
    empty_df = empty_dataframe(spark, StructType.fromDDL(JOB_STATS_SCHEMA))
    output_df = reduce(
        DataFrame.unionByName,
        (table.read() for table in tables_by_path.values()),
        empty_df,
    )
    return output_df.join(settings, "job_id").select(
        "job_id", "output_table", "window_start", *STATS_COLUMNS
    )


def job_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured job with its resolved subscription, window and any validation error."""
    return validate_job_settings(
        read_input(spark, data_dir, "job_settings"),
        read_input(spark, data_dir, "subscriptions"),
    )


def _create_minute_job(
    deployment: Deployment, topic: Topic | str, options: StreamOptions, schema: str
) -> StatisticsJob:
    """Create a per-minute statistics job that skips invalid messages instead of quarantining them."""
    return StatisticsJob(
        deployment,
        "minutes",
        topic,
        STATS_TABLE,
        options=options,
        schema=schema,
        on_error="skip",
    )
