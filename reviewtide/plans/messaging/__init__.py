"""Queries that publish to topics and consume from subscriptions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.functions.times import DAY, window_index
from reviewtide.jobs import maintenance, publishing
from reviewtide.operators.recovery import transcode_payloads
from reviewtide.operators.reviews import decode_payloads, parse_and_score_reviews
from reviewtide.operators.subscriptions import (
    deduplicate_received_messages,
    with_waiting_consumers,
)
from reviewtide.plans.runs import (
    create_deployment,
    open_stored_topic,
    create_windowless_job,
)
from reviewtide.schemas import MESSAGE_SCHEMA
from reviewtide.session import run_concurrently
from reviewtide.sources.broker import Subscription, stream_parquet
from reviewtide.sources.inputs import (
    INPUT_SCHEMAS,
    input_location,
    read_input,
    read_message_files,
)
from reviewtide.sources.tables import by_day
from reviewtide.streaming import deliveries
from reviewtide.streaming.job import StreamJob
from reviewtide.streaming.replay import (
    measure_max_lateness,
    replay_in_parts,
    replay_options,
    windowless_options,
)


def publish_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each pending text file as one message and return per-file receipts read from the topic."""
    files = read_message_files(spark, data_dir)
    topic = create_deployment(spark).broker.topic("dropped-files")
    return publishing.build_file_receipts(
        files, topic, publishing.publish_text_files(files, topic)
    )


def publish_outbox_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each outbox record as JSON to its target topic and read the messages back."""
    deployment = create_deployment(spark)
    outbox = read_input(spark, data_dir, "review_outbox")
    quarantine = deployment.warehouse.table("quarantine.outbox", outbox.schema)
    publication = publishing.publish_outbox(outbox, deployment.broker, quarantine)
    return publishing.read_outbox_receipts(deployment.broker, publication)


def publish_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each outbox record as JSON to a single new topic and return the decoded payloads."""
    topic = create_deployment(spark).broker.topic("reviews")
    outbox = read_input(spark, data_dir, "review_outbox")
    publication = publishing.publish_texts(
        outbox, topic, "outbox_id", publishing.review_json()
    )
    return decode_payloads(publication.find(topic.read())).select(
        F.col("source_key").cast("bigint").alias("outbox_id"),
        "topic",
        "payload_bytes",
        "payload_text",
    )


def streamed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries streamed from a subscription, with their raw binary payloads."""
    job = create_windowless_job(spark, data_dir, "reader")
    table = deliveries.add_archive_sink(job, "messages.delivered")
    job.catch_up()
    return table.read()


def resumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a consumer for each arrival date and return its output, which has every delivery exactly once."""
    job = StreamJob(create_deployment(spark), "daily-reader", "reviews")
    table = deliveries.add_archive_sink(job, "messages.delivered")
    replay_in_parts(
        job,
        read_input(spark, data_dir, "review_messages"),
        part=window_index("arrival_time", DAY),
    )
    return table.read()


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every delivery unmodified, partitioned by publish date, and return the decoded archive."""
    job = create_windowless_job(spark, data_dir, "archive")
    archive = deliveries.add_archive_sink(job, "messages.archive")
    job.catch_up()
    return decode_payloads(
        archive.scan().withColumnRenamed("day", "publish_day")
    ).select(
        "topic",
        "message_id",
        "publish_time",
        "arrival_time",
        "publish_day",
        "payload_bytes",
        "payload_text",
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid deliveries and return each with its rejection reason and raw payload."""
    job = create_windowless_job(spark, data_dir, "gatekeeper")
    _, quarantine = deliveries.add_valid_and_quarantine_sinks(
        job, "messages.valid", "quarantine.messages"
    )
    job.catch_up()
    return quarantine.read().select(
        "topic", "message_id", "payload", "publish_time", "arrival_time", "reason"
    )


def recovered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover otherwise valid reviews whose payloads use a Unicode encoding other than UTF-8."""
    recovered_df = parse_and_score_reviews(
        transcode_payloads(read_input(spark, data_dir, "review_messages"))
    )
    return recovered_df.select(
        "topic", "message_id", "publish_time", "encoding", "url", "score"
    )


def subscription_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume each subscription's unacknowledged messages, with a separate checkpoint per consumer."""
    deployment = create_deployment(spark)
    broker = deployment.broker
    subscriptions = read_input(spark, data_dir, "subscriptions")
    # Partition by topic and by consumer up front, so each consumer scans only the data it needs.
    subscribed_messages = read_input(spark, data_dir, "review_messages").join(
        subscriptions, "topic", "left_semi"
    )
    acks = read_input(spark, data_dir, "subscription_acks")
    bucket_acks = partial(
        deliveries.Acknowledgements, acks, subscribed_messages, broker.root
    )
    ack_store, _ = run_concurrently(
        spark, [bucket_acks, partial(broker.publish, subscribed_messages)]
    )

    def consume(subscription: Subscription) -> None:
        job = StreamJob(
            deployment,
            subscription.name,
            subscription.topic,
            options=windowless_options(),
        )
        deliveries.add_received_messages_sink(job, "messages.received", ack_store)
        job.catch_up()

    run_concurrently(
        spark,
        [
            partial(consume, subscription)
            for subscription in broker.subscribe_all(subscriptions)
        ],
    )
    received_table = deployment.warehouse.table(
        "messages.received", deliveries.RECEIVED_MESSAGES_SCHEMA, by_day("publish_time")
    )
    return deduplicate_received_messages(received_table.read())


def ack_deadline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries and acknowledgements, and return the deliveries that missed the ten-second ack deadline."""
    topic = open_stored_topic(spark, data_dir)
    options = replay_options(topic)
    # An ack also matches the preceding time bucket, so extend its allowed lateness by one ack deadline.
    ack_lateness = measure_max_lateness(
        read_input(spark, data_dir, "subscription_acks"), "ack_time"
    )
    lateness = max(
        options.lateness_seconds, ack_lateness + deliveries.ACK_DEADLINE_SECONDS
    )
    job = StreamJob(
        create_deployment(spark),
        "ack-watch",
        topic,
        options=replace(options, lateness_seconds=lateness),
    )
    ack_location = input_location(spark, data_dir, "subscription_acks")
    acks = stream_parquet(
        ack_location, INPUT_SCHEMAS["subscription_acks"], job.batch_bytes
    )
    subscriptions = read_input(spark, data_dir, "subscriptions")
    missed_deadlines_table = deliveries.add_missed_deadlines_sink(
        job, "messages.missed", subscriptions, acks
    )
    job.drain()
    return missed_deadlines_table.read()


def message_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge archived deliveries older than one day that have no pending consumers, and return the rest."""
    archive = create_deployment(spark).warehouse.table(
        "messages.archive", MESSAGE_SCHEMA, by_day("publish_time")
    )
    archive.append(read_input(spark, data_dir, "review_messages"))
    subscriptions, acks = (
        read_input(spark, data_dir, name)
        for name in ("subscriptions", "subscription_acks")
    )
    maintenance.purge_messages(archive, subscriptions, acks, retention_seconds=DAY)
    return with_waiting_consumers(archive.read(), subscriptions, acks)
