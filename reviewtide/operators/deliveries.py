"""Topic health metrics: delivery outcomes, throughput, idle gaps, payload bursts and lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    utc_date,
    window_index,
    window_start,
)
from reviewtide.operators.reviews import parse_and_score_reviews
from reviewtide.operators.scaling import fits_broadcast, materialize
from reviewtide.operators.statistics import compute_window_statistics

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def count_delivery_outcomes(messages: DataFrame) -> DataFrame:
    """Count redelivered, invalid and valid messages per topic and publish hour."""
    join_keys = ["topic", "hour_start"]
    delivery_counts = messages.groupBy(
        "topic", window_start("publish_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("deliveries"),
        (F.count("*") - F.count_distinct("message_id")).alias("redeliveries"),
    )
    valid_counts = (
        compute_window_statistics(
            parse_and_score_reviews(messages), MINUTE, ["topic", "url"]
        )
        .groupBy("topic", window_start("window_start", HOUR).alias("hour_start"))
        .agg(
            F.sum("num_reviews").alias("valid_rows"),
            F.sum("positives").alias("positives"),
            F.count("*").alias("stats_rows"),
        )
    )
    invalid_count = F.col("deliveries") - F.col("valid_rows")
    return (
        delivery_counts.join(valid_counts, join_keys, "left")
        .fillna(0)
        .select(
            *delivery_counts.columns,
            invalid_count.alias("invalid_rows"),
            "valid_rows",
            "positives",
            "stats_rows",
            (invalid_count / F.col("deliveries")).alias("invalid_share"),
        )
    )


def compute_hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute volume, bytes and peak rates per topic and arrival hour, rolled up from seconds and minutes."""
    payload_size = F.length("payload").cast("bigint")
    per_second = messages.groupBy(
        "topic", window_start("arrival_time", 1).alias("start")
    ).agg(
        F.count("*").alias("deliveries"),
        F.sum(payload_size).alias("total_bytes"),
        F.max(payload_size).alias("max_bytes"),
    )
    volume_aggs = [
        F.sum("deliveries").alias("deliveries"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
    ]
    per_minute = per_second.groupBy(
        "topic", window_start("start", MINUTE).alias("start")
    ).agg(*volume_aggs, F.max("deliveries").alias("peak_per_second"))
    return per_minute.groupBy(
        "topic", window_start("start", HOUR).alias("hour_start")
    ).agg(
        *volume_aggs,
        F.max("peak_per_second").alias("peak_per_second"),
        F.max("deliveries").alias("peak_per_minute"),
        F.count("*").cast("int").alias("active_minutes"),
    )


def find_idle_gaps(
    messages: DataFrame, threshold_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a topic's arrivals.

    An ``ongoing`` gap ends at the latest arrival across all topics. A qualifying gap cannot fit inside
    a window of ``threshold_seconds``, so only each window's first and last arrivals need to be sorted.
    """
    window_bounds = messages.groupBy(
        "topic", window_index("arrival_time", threshold_seconds)
    ).agg(
        F.min("arrival_time").alias("first"), F.max("arrival_time").alias("gap_start")
    )
    next_arrival = F.lead("first").over(Window.partitionBy("topic").orderBy("first"))
    return (
        window_bounds.withColumn("following", next_arrival)
        .withColumn(
            "gap_end",
            F.coalesce("following", messages.agg(F.max("arrival_time")).scalar()),
        )
        .withColumn("gap_micros", micros_between("gap_start", "gap_end"))
        .filter(F.col("gap_micros") > threshold_seconds * MICROS_PER_SECOND)
        .select(
            "topic",
            "gap_start",
            "gap_end",
            "gap_micros",
            F.col("following").isNull().alias("ongoing"),
        )
    )


def detect_payload_bursts(
    messages: DataFrame, min_messages: int = 5, window_seconds: int = MINUTE
) -> DataFrame:
    """Find payloads published to a topic under at least ``min_messages`` distinct IDs within one window.

    A first pass counts 64-bit hashes so that only candidate payloads are shuffled. Candidates
    are then compared byte for byte, so hash collisions cannot affect the result. If the candidate
    hashes are too large to broadcast, all payloads are compared.
    """
    group_keys = ["topic", "window_start", "payload"]
    windowed = messages.withColumn(
        "window_start", window_start("publish_time", window_seconds)
    )
    hashed = windowed.withColumn("group_hash", F.xxhash64(*group_keys))
    frequent_hashes = materialize(
        hashed.groupBy("group_hash")
        .count()
        .filter(F.col("count") >= min_messages)
        .drop("count")
    )
    candidates = (
        hashed.join(F.broadcast(frequent_hashes), "group_hash", "left_semi")
        if fits_broadcast(frequent_hashes)
        else windowed
    )
    return (
        candidates.groupBy(*group_keys)
        .agg(
            F.count_distinct("message_id").alias("messages"),
            F.count("*").alias("deliveries"),
            F.min("publish_time").alias("first_publish_time"),
            F.max("publish_time").alias("last_publish_time"),
        )
        .filter(F.col("messages") >= min_messages)
    )


def compute_lag_percentiles(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute the exact min/max and approximate percentiles of publish-to-arrival lag per topic and day."""
    lag = micros_between("publish_time", "arrival_time")
    lag_percentiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return messages.groupBy("topic", utc_date("publish_time").alias("publish_day")).agg(
        F.count("*").alias("deliveries"),
        F.min(lag).alias("min_micros"),
        *(
            lag_percentiles[index].alias(f"p{p}_micros")
            for index, p in enumerate(percentiles)
        ),
        F.max(lag).alias("max_micros"),
    )
