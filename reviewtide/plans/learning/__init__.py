"""Queries backed by models trained on the statistics table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.models.share_forecast import fit_share_model
from reviewtide.models.shrinkage import fit_beta_prior, shrink_scores
from reviewtide.models.traffic_clusters import cluster_profiles, build_hourly_profiles
from reviewtide.models.volume_forecast import forecast_latest_week
from reviewtide.operators.history import aggregate_by_url, filter_usable_rows
from reviewtide.operators.reviews import parse_and_score_reviews
from reviewtide.operators.scaling import materialize
from reviewtide.operators.statistics import summarize
from reviewtide.sources.inputs import read_input


def shrunk_url_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each URL's score toward the mean of a beta prior fitted to all URLs."""
    totals = materialize(
        aggregate_by_url(_read_usable_history(spark, data_dir)).select(
            "url", "num_reviews", "positives"
        )
    )
    return shrink_scores(totals, fit_beta_prior(totals))


def url_traffic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs into four clusters by their hour-of-day traffic profile."""
    return cluster_profiles(
        build_hourly_profiles(_read_usable_history(spark, data_dir))
    )


def review_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each URL's daily review volume for the latest week, using only earlier days."""
    return forecast_latest_week(_read_usable_history(spark, data_dir))


def positive_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's positive share predicted from history, with the actual counts from new messages."""
    reviews = parse_and_score_reviews(read_input(spark, data_dir, "review_messages"))
    test_df = summarize(reviews.filter(F.col("url").isNotNull()), "url")
    predictions = fit_share_model(_read_usable_history(spark, data_dir)).predict(
        test_df
    )
    return predictions.select(
        "url", "has_history", "num_reviews", "positives", "predicted_score"
    )


def _read_usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(read_input(spark, data_dir, "stats_history"))
