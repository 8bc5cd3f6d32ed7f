"""Scores of single reviews and of counts of reviews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only review label that scores 1.
POSITIVE = "positive"


def score_label(label: Column, positive_label: str = POSITIVE) -> Column:
    """Return 1.0 if the label is exactly ``positive_label``, otherwise 0.0."""
    return F.when(label == positive_label, 1.0).otherwise(0.0)


def positive_share() -> Column:
    """Compute ``score`` as the ratio of ``positives`` to ``num_reviews``."""
    return (F.col("positives") / F.col("num_reviews")).alias("score")


def has_low_positive_share(min_reviews: int, max_share: float) -> Column:
    """Check whether a row has at least ``min_reviews`` reviews and a positive share of at most ``max_share``."""
    return (F.col("num_reviews") >= min_reviews) & (
        F.col("positives") <= F.col("num_reviews") * max_share
    )


def round_half_up(number: Column) -> Column:
    """Round to the nearest bigint, with ties rounded up. Avoids the per-row decimal that Spark's ``round`` creates."""
    floored = F.floor(number)
    return floored + (number - floored >= 0.5).cast("bigint")


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval, without continuity correction."""
    n = trials.cast("double")
    p = successes / n
    margin = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) - margin) / (1 + z * z / n)


def share_z_score(
    observed_share: Column, expected_share: Column, trials: Column
) -> Column:
    """Compute the z-score of an observed proportion against the expected proportion."""
    return (observed_share - expected_share) / F.sqrt(
        expected_share * (1 - expected_share) / trials
    )
