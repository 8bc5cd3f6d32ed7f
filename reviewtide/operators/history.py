"""Cleaning and rollups for the statistics table.

Every rollup first aggregates by URL or by URL and day. Partial aggregation reduces hot URLs before the
shuffle, and downstream per-URL windows see at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.scores import round_half_up, positive_share
from reviewtide.functions.sketches import hll_sketch
from reviewtide.functions.times import DAYS_PER_WEEK, utc_date
from reviewtide.functions.urls import url_host, url_section
from reviewtide.operators.statistics import merge_statistics
from reviewtide.schemas import STATS_COLUMNS

WHOLE_NUMBER_TOLERANCE = 1e-6


def filter_usable_rows(history: DataFrame) -> DataFrame:
    """Keep rows usable for computing metrics, adding an integer ``positives`` count and ``review_day``."""
    return history.filter(_is_usable()).withColumns(
        {
            "positives": round_half_up(F.col("score") * F.col("num_reviews")),
            "review_day": utc_date("first_date"),
        }
    )


def filter_unusable_rows(history: DataFrame) -> DataFrame:
    """Return rows with no URL, no first date, no reviews, or a score that is null or outside [0, 1]."""
    return history.filter(~_is_usable().eqNullSafe(True))


def latest_day(usable_stats: DataFrame) -> Column:
    """Return the latest ``review_day`` as a scalar subquery."""
    return usable_stats.agg(F.max("review_day")).scalar()


def aggregate_by_url(usable_stats: DataFrame) -> DataFrame:
    """Aggregate to one row per URL, weighting scores by review count."""
    return merge_statistics(usable_stats, "url")


def aggregate_by_url_and_day(usable_stats: DataFrame) -> DataFrame:
    """Aggregate by URL and day, weighting scores by review count and counting input rows as ``stats_rows``."""
    return merge_statistics(
        usable_stats, "url", "review_day", also=[F.count("*").alias("stats_rows")]
    )


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Return rows that violate the statistics job's invariants, listing all failed checks in ``problems``."""
    is_valid_count = (F.col("num_reviews") >= 1).eqNullSafe(True)
    is_valid_score = F.col("score").between(0, 1).eqNullSafe(True)
    positives = F.col("score") * F.col("num_reviews")
    is_fractional = F.abs(positives - F.rint(positives)) > WHOLE_NUMBER_TOLERANCE
    rules = {
        "missing_url": F.col("url").isNull(),
        "bad_count": ~is_valid_count,
        "bad_score": ~is_valid_score,
        "fractional_positives": is_valid_count & is_valid_score & is_fractional,
        "missing_date": F.col("first_date").isNull() | F.col("last_date").isNull(),
        "dates_reversed": F.col("first_date") > F.col("last_date"),
    }
    violations = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return history.withColumn("problems", violations).filter(F.col("problems") != "")


def count_duplicates(history: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return history.groupBy(*history.columns).agg(F.count("*").alias("copies"))


def downsample(
    history: DataFrame, full_resolution_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Keep recent usable rows at window ``grain`` and aggregate older ones by URL and day."""
    usable_stats = filter_usable_rows(history)
    is_recent = F.col("review_day") > F.date_sub(
        latest_day(usable_stats), full_resolution_days
    )
    recent = usable_stats.filter(is_recent).select(
        *STATS_COLUMNS, F.lit("window").alias("grain")
    )
    older = aggregate_by_url_and_day(usable_stats.filter(~is_recent)).select(
        *STATS_COLUMNS, F.lit("day").alias("grain")
    )
    return recent.unionByName(older)


def rollup_by_site(usable_stats: DataFrame) -> DataFrame:
    """Roll up URL count, review count and score by site section, by host and overall."""
    level = (
        F.when(F.grouping("section") == 0, "section")
        .when(F.grouping("host") == 0, "host")
        .otherwise("total")
    )
    return (
        aggregate_by_url(usable_stats)
        .withColumns(
            {"host": url_host(F.col("url")), "section": url_section(F.col("url"))}
        )
        .rollup("host", "section")
        .agg(
            level.alias("rollup_level"),
            F.count("*").alias("urls"),
            F.sum("num_reviews").alias("num_reviews"),
            F.sum("positives").alias("positives"),
        )
        .filter(F.col("urls") > 0)
        .select(
            "rollup_level", "host", "section", "urls", "num_reviews", positive_share()
        )
    )


def build_daily_url_sketches(history: DataFrame) -> DataFrame:
    """Compute each day's ``stats_rows`` count and a bounded-size HyperLogLog ``sketch`` of its URLs."""
    return (
        history.filter(F.col("url").isNotNull() & F.col("first_date").isNotNull())
        .groupBy(utc_date("first_date").alias("review_day"))
        .agg(F.count("*").alias("stats_rows"), hll_sketch("url").alias("sketch"))
    )


def estimate_active_urls(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct URLs over trailing windows of ``window_days`` ending on each day that has a sketch."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"urls_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("review_day", age).alias("review_day"))
        .agg(
            F.sum(F.when(age == 0, F.col("stats_rows"))).alias("stats_rows"), *estimates
        )
        .filter(F.col("stats_rows").isNotNull())
    )


def _is_usable() -> Column:
    return (
        F.col("url").isNotNull()
        & F.col("first_date").isNotNull()
        & (F.col("num_reviews") > 0)
        & F.col("score").between(0, 1)
    )
