"""Detect review flooding and stuffing by scoring each URL's per-minute statistics against its historical baseline."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.operators.scaling import materialize

# Each URL's history is smoothed with this many minutes of the global average, so that new URLs can be scored too.
TYPICAL_MINUTES = 10
MIN_LOG_SPREAD = 0.25
MIN_THRESHOLD = 3.0
# The learned threshold is accurate to within this factor.
THRESHOLD_STEP = 1.01


@dataclass(frozen=True)
class TrafficBaseline:
    """Historical totals per URL, global per-minute averages, and the anomaly score threshold."""

    urls: DataFrame
    typical: dict[str, float]
    threshold: float = MIN_THRESHOLD

    def score(self, minute_stats: DataFrame) -> DataFrame:
        """Score rows of ``url``, ``num_reviews`` and ``positives``; all scores are in standard deviations.

        ``flood_score`` is how far the log volume exceeds the baseline. ``stuffing_score`` is how far
        the positive share deviates from the baseline, below zero for excess negative reviews. ``manipulation_score``
        combines the two, and ``suspicious`` flags rows where it exceeds the threshold.
        """

        def smoothed_mean(metric: str) -> Column:
            total = (
                F.zeroifnull(f"past_{metric}") + TYPICAL_MINUTES * self.typical[metric]
            )
            return total / (F.zeroifnull("past_minutes") + TYPICAL_MINUTES)

        variance = smoothed_mean("log_squares") - smoothed_mean("logs") ** 2
        volume_z_score = (F.log("num_reviews") - smoothed_mean("logs")) / F.sqrt(
            F.greatest(variance, F.lit(MIN_LOG_SPREAD**2))
        )
        return (
            minute_stats.join(self.urls, "url", "left")
            .select(
                *minute_stats.columns,
                F.exp(smoothed_mean("logs")).alias("usual_reviews"),
                (smoothed_mean("positives") / smoothed_mean("reviews")).alias(
                    "usual_score"
                ),
                F.greatest(volume_z_score, F.lit(0.0)).alias("flood_score"),
            )
            .withColumn(
                "stuffing_score",
                _deviance_residual(
                    F.col("positives"), F.col("num_reviews"), F.col("usual_score")
                ),
            )
            .withColumn("manipulation_score", F.hypot("flood_score", "stuffing_score"))
            .withColumn("suspicious", F.col("manipulation_score") > self.threshold)
        )


def fit_traffic_baseline(
    valid_stats: DataFrame, alarm_rate: float = 0.02
) -> TrafficBaseline:
    """Fit a baseline to valid per-minute statistics, such that at most about ``alarm_rate`` of them would be flagged."""
    metrics = {
        "reviews": F.col("num_reviews"),
        "positives": F.col("positives"),
        "logs": F.log("num_reviews"),
        "log_squares": F.log("num_reviews") ** 2,
        "minutes": F.lit(1),
    }
    sums = [F.sum(expr).alias(f"past_{name}") for name, expr in metrics.items()]
    url_totals = materialize(valid_stats.groupBy("url").agg(*sums))
    totals = (
        url_totals.agg(
            *(F.zeroifnull(F.sum(f"past_{name}")).alias(name) for name in metrics)
        )
        .first()
        .asDict()
    )
    # Smoothing with one extra minute holding one half-positive review keeps the global share strictly between 0 and 1.
    pseudocounts = {"reviews": 1, "positives": 0.5}
    model = TrafficBaseline(
        url_totals,
        {
            name: (total + pseudocounts.get(name, 0)) / (totals["minutes"] + 1)
            for name, total in totals.items()
        },
    )
    # Score identical minutes once, and bucket on a log scale so that the weighted percentile sees few distinct values.
    scored = model.score(valid_stats.groupBy("url", "num_reviews", "positives").count())
    bucketed_score = F.pow(
        THRESHOLD_STEP,
        F.ceil(F.log(THRESHOLD_STEP, F.greatest("manipulation_score", F.lit(1.0)))),
    )
    score_quantile = scored.agg(
        F.percentile(bucketed_score, 1 - alarm_rate, F.col("count"))
    ).first()[0]
    return replace(model, threshold=max(score_quantile or 0.0, MIN_THRESHOLD))


def _deviance_residual(
    positives: Column, reviews: Column, expected_share: Column
) -> Column:
    """Return the signed square root of the binomial deviance, which stays moderate for small review counts."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    expected = reviews * expected_share
    deviance = 2 * (
        deviance_term(positives, expected)
        + deviance_term(reviews - positives, reviews - expected)
    )
    return F.signum(positives - expected) * F.sqrt(F.greatest(deviance, F.lit(0.0)))
