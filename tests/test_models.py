"""Tests for fitted models using brute-force search, held-out data and degenerate inputs."""

import math
import random

import numpy as np
import pytest

from reviewtide.models.manipulation import fit_traffic_baseline
from reviewtide.models.share_forecast import fit_share_model
from reviewtide.models.shrinkage import fit_beta_prior
from reviewtide.models.traffic_clusters import cluster_profiles, build_hourly_profiles
from reviewtide.models.volume_forecast import forecast_latest_week
from reviewtide.operators.history import filter_usable_rows
from reviewtide.plans import learning, live
from reviewtide.plans.expected import with_views
from tests.comparison import assert_matches_sql
from tests.rows import DAY, make_df, make_stats_row, collect_sorted, make_stats_df


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


def log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(positives + alpha, total - positives + beta) - log_beta(alpha, beta)
        for total, positives in counts
    )


def assert_maximizes_likelihood(counts, alpha, beta):
    grid = np.geomspace(0.01, 1000, 16)
    neighbors = [
        np.clip([alpha * a, beta * b], 0.01, 1000)
        for a in (0.999, 1, 1.001)
        for b in (0.999, 1, 1.001)
    ]
    candidates = [*neighbors, *((a, b) for a in grid for b in grid)]
    assert (
        log_likelihood(counts, alpha, beta)
        >= max(log_likelihood(counts, *candidate) for candidate in candidates) - 1e-7
    )


@pytest.mark.parametrize(
    "counts",
    [
        [],
        [(1, 1), (1, 0), (1, 1)],
        [(9, 9), (4, 4)],
        [(9, 9), (7, 0), (5, 5)],
        [(1000, 700)] * 20,
        [(1000, 1)] * 20,
        [
            (total, int(total * random.Random(total).betavariate(3, 1.5)))
            for total in range(5000, 5200)
        ],
    ],
    ids=[
        "no urls",
        "single reviews",
        "all positive",
        "polarised",
        "alike",
        "alike and rare",
        "large counts",
    ],
)
def test_beta_prior_maximizes_likelihood_within_bounds(spark, counts):
    prior = fit_beta_prior(
        make_df(spark, counts, "num_reviews BIGINT, positives BIGINT")
    )
    assert 0.01 <= min(prior.alpha, prior.beta) and max(prior.alpha, prior.beta) <= 1000
    assert_maximizes_likelihood(counts, prior.alpha, prior.beta)


@pytest.mark.parametrize(
    "hours", [[], [5], [5, 6], [1, 2, 3, 4], [0] * 500 + [1, 2], [0, 1] * 500 + [2, 3]]
)
def test_distinct_profiles_get_separate_clusters_up_to_cluster_limit(spark, hours):
    history_df = make_stats_df(
        spark,
        [
            make_stats_row(f"u{url_index}", 20, 1.0, hour * 3600)
            for url_index, hour in enumerate(hours)
        ],
    )
    assignments = set(
        collect_sorted(
            cluster_profiles(build_hourly_profiles(filter_usable_rows(history_df))),
            "peak_hour",
            "cluster_id",
        )
    )
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == len(set(hours))
    )


def test_volume_forecast_outperforms_seasonal_naive_baseline(spark, larger_dir):
    result_df = learning.review_volume_forecast(spark, larger_dir)
    reference_sql = """WITH latest AS (SELECT max(review_day) AS day FROM daily_totals)
              SELECT grid.*, coalesce(a.num_reviews, 0) AS actual_reviews, coalesce(n.num_reviews, 0) AS naive_reviews
              FROM (SELECT DISTINCT url, (SELECT day FROM latest) - CAST(unnest(range(7)) AS INTEGER) AS review_day
                    FROM daily_totals d WHERE d.review_day <= (SELECT day FROM latest) - 7) grid
              LEFT JOIN daily_totals a ON (a.url, a.review_day) = (grid.url, grid.review_day)
              LEFT JOIN daily_totals n ON (n.url, n.review_day) = (grid.url, grid.review_day - 7)"""
    assert_matches_sql(
        result_df.drop("forecast_reviews"), with_views(reference_sql), larger_dir
    )
    actual, naive, forecast = np.array(
        collect_sorted(result_df, "actual_reviews", "naive_reviews", "forecast_reviews")
    ).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() < 0.8 * ((naive - actual) ** 2).sum()


def test_volume_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    training_rows = [
        make_stats_row("a", 20_000 if day % 7 == 2 else 10_000, 1.0, day * DAY)
        for day in range(21)
    ]

    def run_forecast(*holdout_rows):
        result_df = forecast_latest_week(
            filter_usable_rows(make_stats_df(spark, [*training_rows, *holdout_rows]))
        )
        return [
            forecast
            for _, forecast in collect_sorted(
                result_df, "review_day", "forecast_reviews"
            )
        ]

    baseline = run_forecast(make_stats_row("newcomer", 1, 1.0, 27 * DAY))
    assert baseline == pytest.approx(
        [10_000, 10_000, 20_000, 10_000, 10_000, 10_000, 10_000], rel=0.01
    )
    assert run_forecast(
        *(make_stats_row("a", 10**9, 1.0, day * DAY) for day in range(21, 28))
    ) == pytest.approx(baseline, rel=1e-12)


def test_volume_forecast_discounts_old_spikes_and_inactive_urls(spark):
    history_rows = [
        make_stats_row("flooded once", 50_000, 0.0, 9 * DAY),
        make_stats_row("newcomer", 1, 1.0, 27 * DAY),
    ]
    history_rows += [
        make_stats_row("fell silent", 50_000, 1.0, day * DAY) for day in range(14)
    ]
    result_df = forecast_latest_week(
        filter_usable_rows(make_stats_df(spark, history_rows))
    )
    max_forecasts = dict(
        collect_sorted(result_df.groupBy("url").max("forecast_reviews"))
    )
    assert max_forecasts["flooded once"] < 5 and max_forecasts["fell silent"] < 500


def test_volume_forecast_handles_far_future_outlier_date(spark):
    history_rows = [
        make_stats_row(f"u{url_index}", 5, 1.0) for url_index in range(2000)
    ] + [make_stats_row("u0", 3, 1.0, 2_900_000 * DAY)]
    result_pdf = forecast_latest_week(
        filter_usable_rows(make_stats_df(spark, history_rows))
    ).toPandas()
    assert (len(result_pdf), result_pdf.actual_reviews.sum()) == (14_000, 3)
    assert result_pdf.forecast_reviews.max() < 0.001


def test_share_model_predicts_unseen_url_from_host(spark):
    host_scores = {"good": 0.9, "bad": 0.1}
    history_rows = [
        make_stats_row(f"https://{host}/{page}", 50, score)
        for host, score in host_scores.items()
        for page in range(30)
    ]
    unseen_df = make_df(
        spark,
        zip(["https://bad/new", "https://elsewhere/", "https://good/new"]),
        "url STRING",
    )
    predictions_df = fit_share_model(
        filter_usable_rows(make_stats_df(spark, history_rows))
    ).predict(unseen_df)
    bad_host_score, unknown_host_score, good_host_score = (
        score for _, score in collect_sorted(predictions_df, "url", "predicted_score")
    )
    assert 0 < bad_host_score < unknown_host_score < good_host_score < 1


def test_flags_volume_and_score_anomalies_against_per_url_baseline(spark):
    rng = random.Random(5)
    history_rows = []
    for url, mean_volume in (("small", 3), ("busy", 300)):
        for minute in range(300):
            num_reviews = rng.randint(mean_volume * 2 // 3, mean_volume * 4 // 3)
            positives = sum(rng.random() < 0.7 for _ in range(num_reviews))
            history_rows.append(
                make_stats_row(url, num_reviews, positives / num_reviews, minute * 60)
            )
    expected_flags = {
        ("busy", 300, 210): False,
        ("busy", 300, 300): True,
        ("busy", 300, 30): True,
        ("small", 3, 1): False,
        ("small", 300, 210): True,
        ("unseen", 1, 0): False,
    }
    baseline = fit_traffic_baseline(
        filter_usable_rows(make_stats_df(spark, history_rows))
    )
    scored_df = baseline.score(
        make_df(
            spark, expected_flags, "url STRING, num_reviews BIGINT, positives BIGINT"
        )
    )
    assert {row[:3]: row.suspicious for row in scored_df.collect()} == expected_flags


def test_alarm_rate_is_not_exceeded_on_history_with_extreme_values(spark):
    history_df = filter_usable_rows(
        make_stats_df(
            spark,
            [
                make_stats_row("a", 10_000 + n * 300, float(n % 2), n * 60)
                for n in range(200)
            ],
        )
    )
    scored_df = fit_traffic_baseline(history_df, alarm_rate=0.05).score(
        history_df.select("url", "num_reviews", "positives")
    )
    assert 0 < scored_df.where("suspicious").count() <= 10
