"""Profile producer data: payload keys, labels, URL variants, hot URLs and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.conversions import is_full_match
from reviewtide.functions.scores import POSITIVE, score_label
from reviewtide.functions.times import utc_date
from reviewtide.functions.urls import canonical_url
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.operators.reviews import (
    score_deliveries,
    first_deliveries,
    with_key_types,
)
from reviewtide.operators.scaling import materialize
from reviewtide.operators.statistics import merge_statistics, summarize


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Count daily occurrences of each top-level key and JSON type among payloads that are JSON objects."""
    # Append one null entry per object so the same aggregation also yields the daily object count.
    counts = materialize(
        with_key_types(messages)
        .select("publish_time", F.inline(F.concat("key_types", F.array(F.lit(None)))))
        .groupBy(utc_date("publish_time").alias("publish_day"), "key_name", "json_type")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("publish_time").alias("first_publish_time"),
        )
    )
    is_total = F.col("key_name").isNull()
    totals = counts.filter(is_total).select(
        "publish_day", F.col("deliveries").alias("objects")
    )
    return (
        counts.filter(~is_total)
        .join(totals, "publish_day")
        .withColumn("day_share", F.col("deliveries") / F.col("objects"))
        .select(
            "publish_day",
            "key_name",
            "json_type",
            "deliveries",
            "day_share",
            "first_publish_time",
        )
    )


def profile_labels(reviews: DataFrame) -> DataFrame:
    """Count each review label. ``near_positive`` flags those differing from ``POSITIVE`` only by case or padding."""
    label = F.col("review_label")
    is_near_positive = is_full_match(label, rf"[ \t\r\n]*(?i:{POSITIVE})[ \t\r\n]*") & (
        label != POSITIVE
    )
    return (
        reviews.groupBy(
            F.col("review_type").alias("json_type"),
            F.col("review").alias("review_label"),
        )
        .agg(
            F.count("*").alias("deliveries"), F.count_distinct("topic").alias("topics")
        )
        .withColumns(
            {
                "score": score_label(label),
                "near_positive": is_near_positive.eqNullSafe(True),
            }
        )
    )


def compute_page_statistics(reviews: DataFrame) -> DataFrame:
    """Compute daily statistics per canonical URL across its ``spellings``, normalizing each only once per day."""
    per_url = summarize(
        reviews.filter(F.col("url").isNotNull()),
        "url",
        utc_date("publish_time").alias("publish_day"),
    )
    page_url = canonical_url(F.col("url")).alias("canonical_url")
    return merge_statistics(
        per_url, page_url, "publish_day", also=[F.count("*").alias("spellings")]
    ).select(
        "canonical_url",
        "publish_day",
        "spellings",
        "num_reviews",
        "score",
        "first_date",
        "last_date",
    )


def find_hot_urls(reviews: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the URLs that each account for at least ``min_percent`` of all reviews with a URL.

    The estimates are exact counts, which are partially aggregated before the shuffle and cheap relative to parsing.
    """
    counts = (
        reviews.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count("*").alias("estimated_reviews"))
    )
    counts = materialize(counts)
    return counts.withColumn(
        "total_reviews", counts.agg(F.sum("estimated_reviews")).scalar()
    ).filter(F.col("estimated_reviews") * 100 >= F.col("total_reviews") * min_percent)


def sample_messages(messages: DataFrame, per_url: int = 5) -> DataFrame:
    """Return a deterministic sample stratified by URL, with weights that sum to each URL's message count.

    Messages are selected in order of a hash of their topic and message ID, so neither row order nor
    redeliveries change the sample.
    """
    reviews = materialize(
        first_deliveries(score_deliveries(messages))
        .filter(F.col("score").isNotNull())
        .select("url", "topic", "message_id", "score")
    )
    digest = F.sha2(F.concat_ws(":", "topic", "message_id"), 256)
    by_url = Window.partitionBy("url")
    order_by = [F.col("digest"), F.col("topic")]
    # Sort keys are shuffled with their rows, and digests do not compress. Select candidates by the first
    # 32 bits only, keeping all ties, then break ties on the full digest after the shuffle.
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    candidates = reviews.withColumn(
        "rank", F.rank().over(by_url.orderBy(prefix))
    ).filter(F.col("rank") <= per_url)
    # Candidates and counts are partitioned by URL. A union preserves that; a null-safe join would reshuffle both.
    full_partition = by_url.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates_with_counts = (
        candidates.unionByName(reviews.groupBy("url").count(), allowMissingColumns=True)
        .withColumn("digest", F.unhex(digest))
        .withColumn("count", F.max("count").over(full_partition))
        .filter(F.col("rank").isNotNull())
    )
    return top_n_per_group(candidates_with_counts, ["url"], order_by, per_url).select(
        "url",
        F.col("place").alias("draw"),
        "topic",
        "message_id",
        "score",
        (F.col("count") / F.least("count", F.lit(per_url))).alias("weight"),
    )
