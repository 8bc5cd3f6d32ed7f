"""Reports on the historical statistics table written by the job."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.operators import boards, campaigns, history, trends
from reviewtide.plans.runs import create_deployment
from reviewtide.sources.inputs import read_input


def daily_url_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statistics per URL and day, weighting scores by review count."""
    return history.aggregate_by_url_and_day(
        _read_usable_history(spark, data_dir)
    ).select(
        "url",
        "review_day",
        "stats_rows",
        "num_reviews",
        "positives",
        "score",
        "first_date",
        "last_date",
    )


def rolling_week_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's trailing seven-day volume and score, including days without reviews."""
    return trends.compute_rolling_week_statistics(_read_usable_history(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a URL's review volume was far above its median."""
    return trends.detect_volume_spikes(_read_usable_history(spark, data_dir))


def decayed_url_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially decayed score per URL with a one-week half-life."""
    return trends.compute_decayed_scores(_read_usable_history(spark, data_dir)).drop(
        "positives"
    )


def score_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of the strongest change point in each URL's score."""
    return trends.detect_change_points(_read_usable_history(spark, data_dir))


def url_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-rated and 100 lowest-rated URLs."""
    return boards.build_leaderboards(_read_usable_history(spark, data_dir))


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 URLs with the largest week-over-week volume growth."""
    return boards.rank_volume_gains(_read_usable_history(spark, data_dir))


def url_volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all URLs by volume with their cumulative share, to show how concentrated the load is."""
    return boards.compute_volume_concentration(_read_usable_history(spark, data_dir))


def site_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and score per site section, per site and overall."""
    return history.rollup_by_site(_read_usable_history(spark, data_dir))


def rolling_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active URLs over 1, 7 and 28 days from one stored sketch per day."""
    sketches = history.build_daily_url_sketches(
        read_input(spark, data_dir, "stats_history")
    )
    table = create_deployment(spark).warehouse.table(
        "reviews.url_sketches", sketches.schema
    )
    table.append(sketches)
    return history.estimate_active_urls(table.read())


def coordinated_url_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs with bursts of negative reviews in the same minutes, which suggests a coordinated campaign."""
    return campaigns.detect_campaign_groups(_read_usable_history(spark, data_dir))


def _read_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.filter_usable_rows(read_input(spark, data_dir, "stats_history"))
