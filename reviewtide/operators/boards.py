"""URL leaderboards and rankings. All functions expect usable statistics rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.scores import wilson_lower_bound
from reviewtide.functions.times import DAYS_PER_WEEK
from reviewtide.operators.history import latest_day, aggregate_by_url
from reviewtide.operators.ranking import top_n_per_group, top_n, with_running_total


def build_leaderboards(usable_stats: DataFrame, limit: int = 100) -> DataFrame:
    """Rank the ``best`` and ``worst`` URLs by Wilson lower bound, which penalizes small samples."""
    num_reviews = F.col("num_reviews")
    positives = F.col("positives")
    board_votes = F.stack(
        F.lit(2), F.lit("best"), positives, F.lit("worst"), num_reviews - positives
    )
    entries = (
        aggregate_by_url(usable_stats)
        .select("*", board_votes.alias("board", "votes"))
        .filter(F.col("votes") > 0)
        .withColumn("lower_bound", wilson_lower_bound(F.col("votes"), num_reviews))
    )
    return top_n_per_group(
        entries, ["board"], [F.desc("lower_bound"), F.asc("url")], limit
    ).select(
        "board", "place", "url", "num_reviews", "positives", "score", "lower_bound"
    )


def rank_volume_gains(usable_stats: DataFrame, limit: int = 100) -> DataFrame:
    """Return the URLs with the largest week-over-week increase in review volume."""

    def sum_for_week(weeks_ago: int, column: str) -> Column:
        return F.sum(
            F.when(F.col("weeks_ago") == weeks_ago, F.col(column)).otherwise(0)
        )

    recent_reviews = sum_for_week(0, "num_reviews")
    previous_reviews = sum_for_week(1, "num_reviews")
    gains = (
        usable_stats.withColumn(
            "weeks_ago",
            F.floor(
                F.date_diff(latest_day(usable_stats), "review_day") / DAYS_PER_WEEK
            ),
        )
        .filter(F.col("weeks_ago") <= 1)
        .groupBy("url")
        .agg(
            recent_reviews.alias("recent_reviews"),
            previous_reviews.alias("previous_reviews"),
            (recent_reviews - previous_reviews).alias("gain"),
            F.try_divide(sum_for_week(0, "positives"), recent_reviews).alias(
                "recent_score"
            ),
            F.try_divide(sum_for_week(1, "positives"), previous_reviews).alias(
                "previous_score"
            ),
        )
        .filter(F.col("gain") > 0)
    )
    return top_n(gains, [F.desc("gain"), F.asc("url")], limit).select(
        "place", *gains.columns
    )


def compute_volume_concentration(usable_stats: DataFrame) -> DataFrame:
    """Rank all URLs by descending review count, with their individual and cumulative share of reviews."""
    volumes = aggregate_by_url(usable_stats).select("url", "num_reviews")
    return with_running_total(
        volumes, [F.desc("num_reviews"), F.asc("url")], "num_reviews"
    ).select(
        "url",
        "place",
        "num_reviews",
        F.col("running_total").alias("cumulative_reviews"),
        (F.col("num_reviews") / F.col("grand_total")).alias("review_share"),
        (F.col("running_total") / F.col("grand_total")).alias("cumulative_share"),
    )
