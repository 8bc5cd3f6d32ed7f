"""Message delivery reports for monitoring the streaming job."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.operators import deliveries, lateness, subscriptions
from reviewtide.sources.inputs import read_input


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per topic and hour by outcome: duplicate, rejected or accepted."""
    return deliveries.count_delivery_outcomes(
        read_input(spark, data_dir, "review_messages")
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, bytes and peak rates per topic."""
    return deliveries.compute_hourly_throughput(
        read_input(spark, data_dir, "review_messages")
    )


def topic_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes in which a topic had no deliveries."""
    return deliveries.find_idle_gaps(read_input(spark, data_dir, "review_messages"))


def repeated_payload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical payloads published under five or more IDs within a minute, indicating a retry loop or flooding."""
    return deliveries.detect_payload_bursts(
        read_input(spark, data_dir, "review_messages")
    )


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publish-to-arrival latency percentiles per topic and day."""
    return deliveries.compute_lag_percentiles(
        read_input(spark, data_dir, "review_messages")
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that arrived after their topic's watermark reached the end of their one-minute window."""
    return lateness.find_late_deliveries(read_input(spark, data_dir, "review_messages"))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that each candidate watermark delay would drop."""
    return lateness.count_late_by_delay(read_input(spark, data_dir, "review_messages"))


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscription's hourly backlog size and oldest unacknowledged publish time."""
    return subscriptions.compute_hourly_backlog(
        read_input(spark, data_dir, "review_messages"),
        read_input(spark, data_dir, "subscriptions"),
        read_input(spark, data_dir, "subscription_acks"),
    )
