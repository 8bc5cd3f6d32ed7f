"""Helpers that set up the deployment and streaming jobs for a query run."""

import uuid

from pyspark.sql import SparkSession

from reviewtide.deployment import Deployment
from reviewtide.session import shared_folder
from reviewtide.sources.broker import FolderTopic
from reviewtide.sources.inputs import input_location, read_input
from reviewtide.streaming.job import StreamJob
from reviewtide.streaming.replay import replay_options, windowless_options

STATS_TABLE = "reviews.url_stats"


def create_deployment(spark: SparkSession, in_catalog: bool = False) -> Deployment:
    """Create an empty deployment in the cluster's shared directory."""
    name = f"reviewtide_{uuid.uuid4().hex}"
    return Deployment(
        spark,
        f"{shared_folder(spark)}/{name}",
        catalog_prefix=name if in_catalog else None,
    )


def open_stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the stored deliveries of all topics as a single topic, without copying them."""
    return FolderTopic(
        "review_messages", input_location(spark, data_dir, "review_messages")
    )


def create_replay_job(spark: SparkSession, data_dir: str, name: str) -> StreamJob:
    """Create a job with no sinks that replays the stored deliveries, allowing enough lateness to drop none."""
    topic = open_stored_topic(spark, data_dir)
    return StreamJob(
        create_deployment(spark), name, topic, options=replay_options(topic)
    )


def create_windowless_job(spark: SparkSession, data_dir: str, name: str) -> StreamJob:
    """Create a job that replays the stored deliveries, for use with sinks that keep no window state."""
    return StreamJob(
        create_deployment(spark),
        name,
        open_stored_topic(spark, data_dir),
        options=windowless_options(),
    )


def create_deployment_with_history(spark: SparkSession, data_dir: str) -> Deployment:
    """Create a deployment whose statistics table is a plain Parquet directory seeded with historical statistics."""
    deployment = create_deployment(spark)
    read_input(spark, data_dir, "stats_history").write.parquet(
        deployment.warehouse.location(STATS_TABLE).path
    )
    return deployment
