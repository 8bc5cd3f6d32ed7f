"""Compute count, mean score, and first and last processing time per key and time window.

All four metrics can be merged from partial aggregates. Spark therefore pre-aggregates a hot URL in each task
before the shuffle, streaming state is one small row per open window, and stored rows can be merged later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.scores import positive_share
from reviewtide.functions.times import MINUTE, window_end, window_start, window_width
from reviewtide.operators.reviews import with_processing_time, with_score

# Earlier than any valid timestamp, in epoch seconds. Substituted for null times so that they sort first.
_MIN_TIME_SENTINEL = -(10**13)


def with_window(df: DataFrame, window_seconds: float = MINUTE) -> DataFrame:
    """Add the bounds of each row's epoch-aligned window ``[start, end)`` of ``publish_time``."""
    width = window_width(window_seconds)
    return df.withColumns(
        {
            "window_start": window_start("publish_time", width),
            "window_end": window_end("publish_time", width),
        }
    )


def summarize(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate scored reviews into ``num_reviews``, ``positives``, ``first_date``, ``last_date`` and ``score``."""
    return (
        reviews.groupBy(*keys)
        .agg(
            F.count("*").alias("num_reviews"),
            F.sum(F.col("score").cast("bigint")).alias("positives"),
            F.timestamp_seconds(F.min("processing_time")).alias("first_date"),
            F.timestamp_seconds(F.max("processing_time")).alias("last_date"),
        )
        .select("*", positive_share())
    )


def merge_statistics(
    stats: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Merge rows with the output schema of :func:`summarize`, weighting each by its review count."""
    return (
        stats.groupBy(*keys)
        .agg(
            F.sum("num_reviews").alias("num_reviews"),
            F.sum("positives").alias("positives"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *also,
        )
        .select("*", positive_share())
    )


def compute_window_statistics(
    reviews: DataFrame,
    window_seconds: float = MINUTE,
    keys: Sequence[str] = ("url",),
    time: str = "publish_time",
    slide_seconds: float | None = None,
) -> DataFrame:
    """Apply :func:`summarize` per key and epoch-aligned window, adding ``window_start`` and ``window_end``.

    Windows are tumbling by default, or sliding if ``slide_seconds`` is set.
    """
    width = window_width(window_seconds)
    slide = width if slide_seconds is None else window_width(slide_seconds)
    return (
        summarize(
            reviews, F.window(time, f"{width} seconds", f"{slide} seconds"), *keys
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )


def rollup_windows(stats: DataFrame, window_seconds: int) -> DataFrame:
    """Roll up per-URL window statistics to windows whose width is a multiple of the original width."""
    return merge_statistics(
        stats, window_start("window_start", window_seconds).alias("window_start"), "url"
    )


def compute_label_share(
    df: DataFrame,
    key: str,
    label: str,
    matching: str,
    clock: str,
    window_seconds: float,
) -> DataFrame:
    """Compute the share of arbitrary records whose ``label`` equals ``matching``, per ``key`` and ``clock`` window."""
    scored = with_processing_time(with_score(df, label, matching), clock)
    return compute_window_statistics(scored, window_seconds, [key], time=clock).select(
        "window_start", key, "num_reviews", "score", "first_date", "last_date"
    )


def collect_window_reviews(
    reviews: DataFrame, window_seconds: float = MINUTE
) -> DataFrame:
    """Collect the reviews for each URL and window as a sorted, comma-separated list of ``SECONDS:SCORE`` entries.

    Identical entries are counted before the single shuffle and expanded after it. Scores are 0 or 1, so a
    group collects at most two rows per second of processing time, regardless of its review count.
    """
    score = F.col("score").cast("int")
    # Map each distinct entry to a unique, order-preserving timestamp, spaced so that no two share a session window.
    session_time = F.timestamp_micros(
        4 * F.coalesce("processing_time", F.lit(_MIN_TIME_SENTINEL)) + 2 * score
    )
    entries = F.concat(
        "entry",
        F.repeat(F.concat(F.lit(","), "entry"), (F.col("copies") - 1).cast("int")),
    )
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("session_window.start", "entries"))
    )
    return (
        with_window(reviews, window_seconds)
        # Spark pre-aggregates sessions per task but shuffles only by the other keys, so a group stays in one partition.
        .groupBy("url", "window_start", F.session_window(session_time, "1 microsecond"))
        .agg(
            F.min(F.concat_ws(":", "processing_time", score)).alias("entry"),
            F.count("*").alias("copies"),
        )
        .withColumn("entries", entries)
        .groupBy("window_start", "url")
        .agg(
            F.sum("copies").alias("num_reviews"),
            F.array_join(sorted_runs["entries"], ",").alias("members"),
        )
    )
