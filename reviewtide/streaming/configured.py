"""Statistics jobs configured by the rows of a settings table."""

import logging
import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from reviewtide.deployment import Deployment
from reviewtide.functions.times import MAX_WINDOW_SECONDS, MINUTE
from reviewtide.operators.scaling import collect_settings, shuffle_partitions
from reviewtide.schemas import JOB_STATS_SCHEMA
from reviewtide.session import run_concurrently
from reviewtide.sources.broker import FolderTopic, SubscriptionConflictError
from reviewtide.sources.tables import SchemaMismatchError
from reviewtide.sources.warehouse import is_table_name
from reviewtide.streaming.options import StreamOptions
from reviewtide.streaming.statistics import OnInvalid, StatisticsJob

REJECTED_JOBS_TABLE = "operations.refused_jobs"
REJECTED_JOBS_SCHEMA = "job_id STRING, problem STRING"

_LOG = logging.getLogger(__name__)


def validate_job_settings(settings: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Resolve each job's ``subscription_name`` and ``window_seconds``, and set ``problem`` if the job is invalid.

    The rejection reasons are ``missing_topic``, ``missing_subscription``, ``missing_output_table``,
    ``bad_window``, ``subscription_of_other_topic`` and ``bad_output_table``.
    """
    interval = F.coalesce("window_interval", F.lit(MINUTE))
    window_seconds = F.when(
        (interval >= 1) & (interval < MAX_WINDOW_SECONDS + 1), F.floor(interval)
    )
    subscription_topics = subscriptions.select(
        "subscription_name", F.col("topic").alias("bound_topic")
    )
    rejection_reason = (
        F.when(F.col("topic").isNull(), "missing_topic")
        .when(F.col("subscription_name").isNull(), "missing_subscription")
        .when(F.col("output_table").isNull(), "missing_output_table")
        .when(window_seconds.isNull(), "bad_window")
        .when(F.col("bound_topic") != F.col("topic"), "subscription_of_other_topic")
        .when(~is_table_name(F.col("output_table")), "bad_output_table")
    )
    return (
        settings.withColumn(
            "subscription_name", F.substring_index("input_subscription", "/", -1)
        )
        .join(subscription_topics, "subscription_name", "left")
        .select(
            "job_id",
            "topic",
            "subscription_name",
            "output_table",
            window_seconds.alias("window_seconds"),
            rejection_reason.alias("problem"),
        )
    )


def build_configured_jobs(
    deployment: Deployment,
    settings: DataFrame,
    subscriptions: DataFrame,
    options_factory: Callable[
        [FolderTopic], StreamOptions
    ] = lambda topic: StreamOptions(),
    on_error: OnInvalid = "quarantine",
) -> list[StatisticsJob]:
    """Build a job for each valid row of ``settings``, and report the rejected jobs with their reasons.

    Rejections are logged and appended to the ``operations.refused_jobs`` table.
    Listed subscriptions keep their start time; others are created and read the topic from the beginning.
    Jobs may share a table, so new tables include ``job_id`` and ``window_start``. An existing table is used as is;
    if its schema is incompatible, only the jobs that write to it are rejected, as ``unfit_table``.
    The jobs run concurrently, so by default the shuffle partitions are divided among them.
    """
    spark = deployment.spark
    validated = validate_job_settings(settings, subscriptions)
    # Split a new subscription that is requested for multiple topics into one subscription per topic.
    topics = F.collect_set(F.when(F.col("problem").isNull(), F.col("topic")))
    is_multi_topic = F.size(topics.over(Window.partitionBy("subscription_name"))) > 1
    resolved_name = F.when(
        is_multi_topic, F.concat_ws("/", "subscription_name", "topic")
    ).otherwise(F.col("subscription_name"))
    rows = collect_settings(validated.withColumn("subscription_name", resolved_name))
    valid_rows = [row for row in rows if not row.problem]
    rejections = {row.job_id: row.problem for row in rows if row.problem}
    partitions_per_job = math.ceil(shuffle_partitions(spark) / max(len(valid_rows), 1))
    deployment.broker.subscribe_all(subscriptions)

    def build_job(row: Row) -> StatisticsJob | None:
        options = options_factory(deployment.broker.topic(row.topic))
        try:
            return StatisticsJob(
                deployment,
                row.job_id,
                row.topic,
                row.output_table,
                row.window_seconds,
                subscription=row.subscription_name,
                options=replace(
                    options,
                    state_partitions=options.state_partitions or partitions_per_job,
                ),
                schema=JOB_STATS_SCHEMA,
                on_error=on_error,
            )
        except SchemaMismatchError as error:
            _LOG.warning("%s", error)
            rejections[row.job_id] = "unfit_table"
        except SubscriptionConflictError:
            rejections[row.job_id] = "subscription_of_other_topic"
        return None

    jobs = run_concurrently(spark, [partial(build_job, row) for row in valid_rows])
    for job_id, reason in rejections.items():
        _LOG.warning("Job %s is refused: %s", job_id, reason)
    report = pa.table(
        {"job_id": list(rejections), "problem": list(rejections.values())}
    )
    rejected_jobs = spark.createDataFrame(report, REJECTED_JOBS_SCHEMA).coalesce(1)
    deployment.warehouse.table(REJECTED_JOBS_TABLE, REJECTED_JOBS_SCHEMA).append(
        rejected_jobs
    )
    return [job for job in jobs if job]
