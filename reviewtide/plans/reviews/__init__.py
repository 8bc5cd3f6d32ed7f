"""Queries for the individual steps of the statistics job and for profiling message content."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.functions.times import MINUTE
from reviewtide.operators import profiles, reviews, statistics
from reviewtide.sources.inputs import read_input


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery's payload to text, or null if it is not valid UTF-8."""
    decoded_df = reviews.decode_payloads(_read_messages(spark, data_dir))
    return decoded_df.select("topic", "message_id", "payload_bytes", "payload_text")


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the URL and review from each valid delivery."""
    valid_df = reviews.parse_valid_reviews(_read_messages(spark, data_dir))
    return valid_df.select("topic", "message_id", "url", "review", "review_type")


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's processing time, truncated to the second."""
    timestamped_df = reviews.with_processing_time(
        _read_messages(spark, data_dir), "arrival_time"
    )
    return timestamped_df.select("topic", "message_id", "processing_time")


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to a one-minute tumbling window."""
    windowed_df = statistics.with_window(_read_messages(spark, data_dir))
    return windowed_df.select(
        "topic", "message_id", "publish_time", "window_start", "window_end"
    )


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed reviews before aggregation, with their score, processing time and window."""
    return statistics.with_window(_read_scored_reviews(spark, data_dir)).select(
        "topic",
        "message_id",
        "url",
        "score",
        "processing_time",
        "publish_time",
        "window_start",
        "window_end",
    )


def group_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all reviews per URL and minute."""
    return statistics.collect_window_reviews(_read_scored_reviews(spark, data_dir))


def count_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per URL and minute."""
    return _compute_minute_metric(spark, data_dir, "num_reviews")


def mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positive reviews per URL and minute."""
    return _compute_minute_metric(spark, data_dir, "score")


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest processing time per URL and minute."""
    return _compute_minute_metric(spark, data_dir, "first_date")


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest processing time per URL and minute."""
    return _compute_minute_metric(spark, data_dir, "last_date")


def complaint_rate_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative reviews per topic and 15-minute window from the outbox records."""
    outbox = read_input(spark, data_dir, "review_outbox")
    return statistics.compute_label_share(
        outbox,
        key="topic",
        label="review",
        matching="negative",
        clock="created_at",
        window_seconds=15 * MINUTE,
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and their JSON types per day to detect schema drift."""
    return profiles.profile_payload_keys(_read_messages(spark, data_dir))


def review_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distinct review labels, flagging near matches of the positive label."""
    return profiles.profile_labels(_read_scored_reviews(spark, data_dir))


def canonical_url_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per canonical URL."""
    return profiles.compute_page_statistics(_read_scored_reviews(spark, data_dir))


def heavy_hitter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that each account for at least 1% of all reviews."""
    return profiles.find_hot_urls(_read_scored_reviews(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to five messages per URL for manual auditing."""
    return profiles.sample_messages(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "review_messages")


def _read_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.parse_and_score_reviews(_read_messages(spark, data_dir))


def _compute_minute_metric(
    spark: SparkSession, data_dir: str, metric_col: str
) -> DataFrame:
    return statistics.compute_window_statistics(
        _read_scored_reviews(spark, data_dir)
    ).select("window_start", "url", metric_col)
