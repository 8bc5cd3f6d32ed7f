"""Predict the probability that a URL's next review is positive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.urls import url_host
from reviewtide.models.shrinkage import BetaPrior, fit_beta_prior, shrink_scores
from reviewtide.operators.scaling import materialize
from reviewtide.operators.trends import compute_decayed_scores

# A host's mean is taken over its own URLs plus this many pseudo-observations at the prior mean.
HOST_PRIOR_URLS = 20
_EPSILON = 1e-6


@dataclass(frozen=True)
class ShareModel:
    """Shrinks each URL's time-decayed score toward its host's mean, which is in turn shrunk toward the global mean."""

    prior: BetaPrior
    hosts: DataFrame
    urls: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``has_history`` and ``predicted_score``, strictly between 0 and 1, to rows with a ``url``."""
        host_mean = F.coalesce("host_level", F.lit(self.prior.mean))
        decayed_reviews = F.zeroifnull("decayed_reviews")
        prior_strength = self.prior.strength
        posterior_mean = (
            decayed_reviews * F.zeroifnull("decayed_score") + prior_strength * host_mean
        ) / (decayed_reviews + prior_strength)
        return (
            df.withColumn("host", url_host(F.col("url")))
            .join(self.urls, "url", "left")
            .join(self.hosts, "host", "left")
            .select(
                *df.columns,
                F.col("decayed_reviews").isNotNull().alias("has_history"),
                F.least(
                    F.greatest(posterior_mean, F.lit(_EPSILON)), F.lit(1 - _EPSILON)
                ).alias("predicted_score"),
            )
        )


def fit_share_model(valid_stats: DataFrame, half_life_days: float = 10) -> ShareModel:
    """Fit the model to valid statistics rows. Review weights decay with age, as scores sometimes shift permanently."""
    url_scores = materialize(compute_decayed_scores(valid_stats, half_life_days))
    prior = fit_beta_prior(url_scores)
    host_mean = (F.sum("shrunk_score") + HOST_PRIOR_URLS * prior.mean) / (
        F.count("*") + HOST_PRIOR_URLS
    )
    hosts = (
        shrink_scores(url_scores, prior)
        .groupBy(url_host(F.col("url")).alias("host"))
        .agg(host_mean.alias("host_level"))
    )
    return ShareModel(
        prior,
        materialize(hosts),
        url_scores.select("url", "decayed_reviews", "decayed_score"),
    )
