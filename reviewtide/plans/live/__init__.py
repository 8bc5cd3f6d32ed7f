"""Streaming queries over reviews. Each query replays all stored deliveries and returns the final table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.functions.times import DAY, HOUR, MINUTE
from reviewtide.models.manipulation import fit_traffic_baseline
from reviewtide.operators.history import filter_usable_rows
from reviewtide.plans.runs import create_replay_job, create_windowless_job
from reviewtide.schemas import STATS_COLUMNS
from reviewtide.sources.inputs import read_input
from reviewtide.streaming import alerts, boards, windows


def deduplicated_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics, deduplicating redelivered messages no matter how late they arrive."""
    job = create_windowless_job(spark, data_dir, "deduplicated-stats")
    table = windows.add_deduplicated_statistics_sink(job, "reviews.deduplicated_stats")
    job.catch_up()
    return table.read()


def sliding_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per URL over five-minute windows that slide every minute."""
    job = create_replay_job(spark, data_dir, "sliding-stats")
    table = windows.add_sliding_statistics_sink(job, "reviews.sliding_stats")
    job.drain()
    return table.read()


def review_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per URL over session windows with a five-minute inactivity gap."""
    job = create_replay_job(spark, data_dir, "sessions")
    table = windows.add_sessions_sink(job, "reviews.sessions")
    job.drain()
    return table.read()


def multi_resolution_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write consistent minute, hour and day statistics tables from one stream and return their union."""
    job = create_replay_job(spark, data_dir, "resolutions")
    table_names = {
        MINUTE: "reviews.minute_stats",
        HOUR: "reviews.hour_stats",
        DAY: "reviews.day_stats",
    }
    tables = windows.add_multi_resolution_sinks(job, table_names)
    job.drain()
    resolution_dfs = (
        table.read().select(
            F.lit(window_seconds).alias("window_seconds"),
            "window_start",
            *STATS_COLUMNS
        )
        for window_seconds, table in tables.items()
    )
    return reduce(DataFrame.unionByName, resolution_dfs)


def distinct_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of URLs reviewed per hour."""
    job = create_replay_job(spark, data_dir, "distinct-urls")
    table = windows.add_distinct_urls_sink(job, "reviews.distinct_urls")
    job.drain()
    return table.read()


def window_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of early, on-time and late results for hourly windows, at ten-minute intervals."""
    job = create_replay_job(spark, data_dir, "revisions")
    table = windows.add_window_revisions_sink(job, "reviews.revisions")
    job.drain()
    return table.read().drop("positives")


def top_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs by review count for each hour."""
    job = create_replay_job(spark, data_dir, "top-urls")
    table = boards.add_top_urls_sink(job, "reviews.top_urls")
    job.catch_up()
    return table.read()


def url_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals per URL, seeded from historical statistics and upserted from the stream."""
    job = create_windowless_job(spark, data_dir, "url-totals")
    table = boards.add_url_totals_sink(
        job, "reviews.url_totals", read_input(spark, data_dir, "stats_history")
    )
    job.catch_up()
    return table.read()


def new_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first review of each URL that is absent from the historical statistics."""
    job = create_windowless_job(spark, data_dir, "new-urls")
    table = boards.add_new_urls_sink(
        job, "reviews.new_urls", read_input(spark, data_dir, "stats_history")
    )
    job.catch_up()
    return table.read()


def low_score_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert each time a URL's score stays low for at least three consecutive minutes."""
    job = create_replay_job(spark, data_dir, "low-scores")
    table = alerts.add_low_score_runs_sink(job, "reviews.low_score_runs")
    job.drain()
    return alerts.filter_sustained_runs(table.read())


def baseline_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each URL's hourly score against its historical baseline."""
    job = create_replay_job(spark, data_dir, "deviations")
    table = alerts.add_baseline_deviations_sink(
        job, "reviews.deviations", read_input(spark, data_dir, "stats_history")
    )
    job.drain()
    return table.read()


def review_manipulation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each URL's per-minute traffic for flooding and vote stuffing against its historical baseline."""
    baseline = fit_traffic_baseline(
        filter_usable_rows(read_input(spark, data_dir, "stats_history"))
    )
    job = create_replay_job(spark, data_dir, "manipulation")
    table = alerts.add_manipulation_scores_sink(
        job, "reviews.manipulation_scores", baseline
    )
    job.drain()
    return table.read()
