"""Sinks that archive, route and track raw message deliveries. Each ``add_*`` function adds a sink to a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.times import add_seconds
from reviewtide.operators.reviews import parse_reviews
from reviewtide.operators.scaling import (
    SALT_COLUMN,
    build_hot_key_condition,
    repeat_rows,
    salt_lookup,
    salt_rows,
)
from reviewtide.operators.subscriptions import fan_out_to_subscriptions
from reviewtide.schemas import MESSAGE_SCHEMA, REJECTED_MESSAGE_SCHEMA
from reviewtide.sources.catalog import write_bucketed
from reviewtide.sources.locations import Location, folder_name, folder_name_column
from reviewtide.sources.tables import Table, route_to_tables, by_day
from reviewtide.streaming.job import EVENT_TIME_COLUMN, StreamJob

RECEIVED_MESSAGES_SCHEMA = f"subscription_name STRING, {MESSAGE_SCHEMA}"
MISSED_DEADLINES_SCHEMA = "subscription_name STRING, message_id STRING, arrival_time TIMESTAMP, deadline TIMESTAMP"
ACK_DEADLINE_SECONDS = 10


def add_archive_sink(job: StreamJob, output_table: str) -> Table:
    """Archive every delivery unmodified, partitioned by publish date."""
    table = job.warehouse.table(output_table, MESSAGE_SCHEMA, by_day("publish_time"))
    job.append_to(table, output_table, job.messages())
    return table


def add_valid_and_quarantine_sinks(
    job: StreamJob, valid_table: str, quarantine_table: str
) -> tuple[Table, Table]:
    """Route each delivery to the valid or quarantine table, parsing it only once."""
    valid = job.warehouse.table(valid_table, MESSAGE_SCHEMA, by_day("publish_time"))
    quarantine = job.warehouse.table(
        quarantine_table, REJECTED_MESSAGE_SCHEMA, by_day("publish_time")
    )
    job.add_output(
        quarantine_table,
        parse_reviews(job.messages()).select(*quarantine.schema.names),
        lambda batch, load_id: route_to_tables(
            batch, F.col("reason").isNotNull(), [valid, quarantine], load_id
        ),
    )
    return valid, quarantine


class Acknowledgements:
    """A lookup of the ``message_id`` values acknowledged by each ``subscription_name``.

    The lookup is bucketed once under ``folder``, so joins shuffle only the micro-batch side. IDs that are
    hot keys in the stored ``messages`` are salted.
    """

    def __init__(self, acks: DataFrame, messages: DataFrame, folder: Location) -> None:
        self._is_hot = build_hot_key_condition(messages, ["message_id"])
        consumer = folder_name_column(F.col("subscription_name")).alias("consumer")
        salted_acks = salt_lookup(
            acks.select(consumer, "message_id").distinct(), self._is_hot
        )
        self._stored = write_bucketed(
            salted_acks, ["message_id", SALT_COLUMN], folder, ["consumer"]
        )

    def unhandled(self, messages: DataFrame, subscription: str) -> DataFrame:
        acks = self._stored.filter(F.col("consumer") == folder_name(subscription))
        return (
            salt_rows(messages, self._is_hot)
            .join(acks, ["message_id", SALT_COLUMN], "left_anti")
            .drop(SALT_COLUMN)
        )


def add_received_messages_sink(
    job: StreamJob, output_table: str, acks: Acknowledgements
) -> Table:
    """Write the subscription's unacknowledged deliveries. Multiple jobs may share the table."""
    table = job.warehouse.table(
        output_table, RECEIVED_MESSAGES_SCHEMA, by_day("publish_time")
    )
    unacked = acks.unhandled(job.messages(), job.subscription.name)
    job.append_to(
        table,
        output_table,
        unacked.withColumn("subscription_name", F.lit(job.subscription.name)),
    )
    return table


def add_missed_deadlines_sink(
    job: StreamJob,
    output_table: str,
    subscriptions: DataFrame,
    acks: DataFrame,
    deadline_seconds: int = ACK_DEADLINE_SECONDS,
) -> Table:
    """Write the deliveries that a subscription did not acknowledge by the deadline, given a stream of ``acks``.

    A stream-stream join would match every duplicate of a delivery with every duplicate of its ack.
    Instead, both streams are aggregated in tumbling windows of ``deadline_seconds``. A delivery is acknowledged
    if and only if the last ack in its window is at or after its arrival, or the first ack in the next window is
    at or before its deadline. This reduces duplicates to a count, and acks to two timestamps per window.
    """
    table = job.warehouse.table(
        output_table, MISSED_DEADLINES_SCHEMA, by_day("arrival_time")
    )
    keys = ["subscription_name", "message_id"]
    deliveries = fan_out_to_subscriptions(job.messages(), subscriptions).select(
        *keys, "arrival_time", F.col("arrival_time").alias("delivered")
    )
    ack_time = F.col("ack_time")
    null_time = F.lit(None).cast("timestamp")
    current_window_row = (ack_time, ack_time, null_time)
    previous_window_row = (
        add_seconds(ack_time, -deadline_seconds),
        null_time,
        ack_time,
    )
    stacked_acks = acks.select(
        *keys,
        F.stack(F.lit(2), *current_window_row, *previous_window_row).alias(
            "arrival_time", "last_ack", "next_ack"
        ),
    )
    # Watermark each stream separately so that a window closes only after both have passed its end.
    window_aggregates = (
        job.watermarked(deliveries, deadline_seconds, "arrival_time")
        .unionByName(
            job.watermarked(stacked_acks, deadline_seconds, "arrival_time"),
            allowMissingColumns=True,
        )
        .groupBy(
            F.window(EVENT_TIME_COLUMN, f"{deadline_seconds} seconds"),
            *keys,
            "delivered",
        )
        .agg(
            F.count("*").alias("copies"),
            F.max("last_ack").alias("last_ack"),
            F.min("next_ack").alias("next_ack"),
        )
        .withColumn("slot", F.unix_seconds("window.start"))
        .drop("window")
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        delivered_at = F.col("delivered")
        deadline = add_seconds("delivered", deadline_seconds)
        batch_deliveries = batch.filter(delivered_at.isNotNull()).drop(
            "last_ack", "next_ack"
        )
        batch_acks = batch.filter(delivered_at.isNull()).drop("delivered", "copies")
        is_acked = (F.col("last_ack") >= delivered_at) | (F.col("next_ack") <= deadline)
        missed_deadlines = (
            batch_deliveries.join(batch_acks, ["slot", *keys], "left")
            .filter(~is_acked.eqNullSafe(True))
            .select(
                *keys,
                delivered_at.alias("arrival_time"),
                deadline.alias("deadline"),
                "copies",
            )
        )
        table.append(repeat_rows(missed_deadlines, "copies"), load_id)

    job.for_each_batch(output_table, window_aggregates, write_batch)
    return table
