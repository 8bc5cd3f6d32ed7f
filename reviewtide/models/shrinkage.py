"""Maximum likelihood estimation of a beta prior for URL scores.

The beta-binomial likelihood depends on the data only through three histograms: the positive,
non-positive and total review counts per URL. Spark aggregates these over all URLs, and the two
parameters are then optimized on the driver using this bounded-size summary.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WEIGHT = 0.01
MAX_WEIGHT = 1000.0

# Log-scale bins are 0.05% wide: counts up to 2,000 get their own bin, and 90,000 bins cover the bigint range.
_BINS_PER_LOG = 2048
_SEARCH_STEPS = 16


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over URL scores, with pseudo-counts ``alpha`` (positive) and ``beta`` (non-positive)."""

    alpha: float
    beta: float

    @property
    def strength(self) -> float:
        """Effective sample size of the prior, in reviews."""
        return self.alpha + self.beta

    @property
    def mean(self) -> float:
        return self.alpha / self.strength


@dataclass(frozen=True)
class _Histogram:
    counts: np.ndarray
    urls: np.ndarray

    def log_rising(self, weight: float) -> float:
        """Return the sum over URLs of log(weight * (weight + 1) * ... * (weight + count - 1))."""
        return float(
            self.urls
            @ [
                math.lgamma(count + weight) - math.lgamma(weight)
                for count in self.counts
            ]
        )

    def slope(self, weight: float) -> float:
        """Return the derivative of :meth:`log_rising` with respect to ``weight``."""
        values = _digamma(np.append(self.counts, 0) + weight)
        return float(self.urls @ (values[:-1] - values[-1]))


def fit_beta_prior(totals: DataFrame) -> BetaPrior:
    """Fit the maximum likelihood prior from per-URL ``positives`` and ``num_reviews``.

    For a fixed strength the log-likelihood is concave in alpha, so the outer search is over strength only.
    """
    positive_hist, non_positive_hist, total_hist = _build_histograms(totals)

    def fit_at_strength(strength: float) -> BetaPrior:
        low = max(MIN_WEIGHT, strength - MAX_WEIGHT)
        high = min(MAX_WEIGHT, strength - MIN_WEIGHT)
        alpha = _find_maximizer(
            lambda a: positive_hist.slope(a) - non_positive_hist.slope(strength - a),
            low,
            high,
        )
        return BetaPrior(
            *np.clip([alpha, strength - alpha], MIN_WEIGHT, MAX_WEIGHT).tolist()
        )

    def gradient(strength: float) -> float:
        # Additional strength goes to the parameter with the largest derivative that is below its upper bound.
        prior = fit_at_strength(strength)
        terms = ((positive_hist, prior.alpha), (non_positive_hist, prior.beta))
        derivatives = [
            hist.slope(weight)
            for hist, weight in terms
            if not math.isclose(weight, MAX_WEIGHT)
        ]
        return max(derivatives, default=0.0) - total_hist.slope(strength)

    def log_likelihood(prior: BetaPrior) -> float:
        return (
            positive_hist.log_rising(prior.alpha)
            + non_positive_hist.log_rising(prior.beta)
            - total_hist.log_rising(prior.strength)
        )

    grid = np.geomspace(2 * MIN_WEIGHT, 2 * MAX_WEIGHT, _SEARCH_STEPS).tolist()
    increasing = {strength: gradient(strength) > 0 for strength in grid}
    maxima = [
        _find_maximizer(gradient, low, high)
        for low, high in pairwise(grid)
        if increasing[low] and not increasing[high]
    ]
    return max(map(fit_at_strength, [grid[0], *maxima, grid[-1]]), key=log_likelihood)


def shrink_scores(totals: DataFrame, prior: BetaPrior) -> DataFrame:
    """Compute each URL's posterior mean score. URLs with fewer reviews shrink more toward the prior mean."""
    return totals.select(
        "url",
        "num_reviews",
        "positives",
        F.lit(prior.alpha).alias("prior_alpha"),
        F.lit(prior.beta).alias("prior_beta"),
        (
            (F.col("positives") + prior.alpha) / (F.col("num_reviews") + prior.strength)
        ).alias("shrunk_score"),
    )


def _build_histograms(totals: DataFrame) -> list[_Histogram]:
    counts_by_kind = F.array(
        "positives", F.col("num_reviews") - F.col("positives"), "num_reviews"
    )
    bins = (
        totals.select(F.posexplode(counts_by_kind).alias("kind", "count"))
        .filter(F.col("count") > 0)
        .groupBy("kind", F.floor(F.log("count") * _BINS_PER_LOG).alias("bin"))
        .agg(F.avg("count"), F.count("*"))
        .drop("bin")
    )
    kind, counts, url_counts = (
        np.array(sorted(bins.collect()), dtype=float).reshape(-1, 3).T
    )
    return [
        _Histogram(counts[kind == index], url_counts[kind == index])
        for index in range(3)
    ]


def _find_maximizer(
    gradient: Callable[[float], float], low: float, high: float
) -> float:
    """Bisect for the root of a decreasing gradient between positive bounds, falling back to the better bound."""
    if gradient(low) <= 0:
        return low
    if gradient(high) >= 0:
        return high
    while high > low * (1 + 1e-13):
        middle = math.sqrt(low * high)
        low, high = (middle, high) if gradient(middle) > 0 else (low, middle)
    return low


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function with 12 recurrence steps followed by the asymptotic series."""
    recurrence_sum = (1 / (x[:, None] + np.arange(12))).sum(axis=1)
    y = x + 12
    z = 1 / (y * y)
    return (
        np.log(y)
        - 0.5 / y
        - z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z / 132))))
        - recurrence_sum
    )
