"""Subscription fan-out, pending acknowledgements and consumer backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.times import HOUR, window_index
from reviewtide.operators.scaling import (
    broadcast_if_small,
    build_hot_key_condition,
    salted_join,
)

_NEVER_SENTINEL = 2**62


def fan_out_to_subscriptions(
    messages: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Join each message to every subscription on its topic that existed at publish time."""
    return messages.join(subscriptions, "topic").filter(
        F.col("publish_time") >= F.col("created_at")
    )


def with_waiting_consumers(
    messages: DataFrame, subscriptions: DataFrame, acks: DataFrame
) -> DataFrame:
    """Add ``waiting_consumers``: the number of subscriptions that should receive the message but have not acked it."""
    consumers = subscriptions.groupBy("topic").agg(
        F.collect_list(F.struct("*")).alias("consumers")
    )
    join_keys = ["topic", "message_id"]
    matched_acks = acks.join(broadcast_if_small(subscriptions), "subscription_name")
    acks_by_message = matched_acks.groupBy(join_keys).agg(
        F.collect_set("subscription_name").alias("handled_by")
    )

    def is_waiting(consumer: Column) -> Column:
        has_acked = F.array_contains(
            "handled_by", consumer.subscription_name
        ).eqNullSafe(True)
        return (consumer.created_at <= F.col("publish_time")) & ~has_acked

    return (
        salted_join(
            messages,
            acks_by_message,
            join_keys,
            build_hot_key_condition(messages, join_keys),
            "left",
        )
        .join(broadcast_if_small(consumers), "topic", "left")
        .withColumn(
            "waiting_consumers",
            F.zeroifnull(F.array_size(F.filter("consumers", is_waiting))).cast(
                "bigint"
            ),
        )
        .drop("consumers", "handled_by")
    )


def compute_hourly_backlog(
    messages: DataFrame, subscriptions: DataFrame, acks: DataFrame
) -> DataFrame:
    """Compute each subscription's backlog size and oldest unacked publish time at the end of every hour with traffic.

    A message enters the backlog in its publish hour and exits in its ack hour, if any. Running totals
    over these deltas give every hour's backlog without joining messages to hours.
    """
    published = messages.groupBy("topic", "message_id").agg(
        F.min("publish_time").alias("publish_time")
    )
    acked = acks.groupBy("subscription_name", "message_id").agg(
        F.min("ack_time").alias("ack_time")
    )
    publish_hour = window_index("publish_time", HOUR)
    ack_hour = F.coalesce(window_index("ack_time", HOUR), F.lit(_NEVER_SENTINEL))
    publish_event = (publish_hour, F.lit(1), F.lit(None))
    ack_event = (ack_hour, F.lit(-1), F.col("publish_time"))
    backlog_deltas = (
        fan_out_to_subscriptions(published, subscriptions)
        .join(acked, ["subscription_name", "message_id"], "left")
        .filter(ack_hour > publish_hour)
        .select(
            "subscription_name",
            F.stack(F.lit(2), *publish_event, *ack_event).alias(
                "hour", "change", "leaver"
            ),
        )
    )
    active_hours = messages.agg(F.collect_set(publish_hour)).scalar()
    hour_spine = subscriptions.select(
        "subscription_name", active_hours.alias("hours")
    ).select(
        "subscription_name",
        F.explode("hours").alias("hour"),
        F.lit(0).alias("change"),
        F.lit(True).alias("checked"),
    )
    cumulative_window = Window.partitionBy("subscription_name").orderBy("hour")
    later_hours = (
        Window.partitionBy("subscription_name")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        backlog_deltas.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("subscription_name", "hour")
        .agg(
            F.sum("change").alias("change"),
            F.min("leaver").alias("leaver"),
            F.max("checked").alias("checked"),
        )
        .withColumns(
            {
                "backlog": F.sum("change").over(cumulative_window),
                "oldest": F.min("leaver").over(later_hours),
            }
        )
        .filter("checked")
        .select(
            "subscription_name",
            F.timestamp_seconds((F.col("hour") + 1) * HOUR).alias("as_of"),
            "backlog",
            F.when(F.col("backlog") > 0, F.col("oldest")).alias("oldest_publish_time"),
        )
    )


def deduplicate_received_messages(received: DataFrame) -> DataFrame:
    """Return one row per subscription and received message, with the number of ``deliveries``."""
    return received.groupBy("subscription_name", "message_id", "topic").agg(
        F.count("*").alias("deliveries"), F.min("publish_time").alias("publish_time")
    )
