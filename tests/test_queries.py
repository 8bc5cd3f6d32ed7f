"""End-to-end tests for the built-in queries on sample data that includes edge cases."""

import time
from datetime import datetime
from pathlib import Path

import pytest

from reviewtide.plans import deliveries, history, live, messaging, statistics, tables
from reviewtide.plans.expected import expected_sql, with_views
from reviewtide.plans.index import all_queries
from tests.comparison import assert_matches_sql, fetch
from tests.rows import sort_rows, collect_sorted

QUERIES_WITH_EXPECTED_SQL = {
    name: query for name, query in all_queries().items() if expected_sql(query)
}


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in all_queries() if f"- `{name}`: " not in readme] == []


def test_live_publish_to_stats_counts_every_review(spark, data_dir):
    start_time = datetime.fromtimestamp(int(time.time()))
    result_df = statistics.live_publish_to_stats(spark, data_dir)
    reference_sql = """SELECT url, count(*) AS num_reviews, avg((review IS NOT DISTINCT FROM 'positive')::INT) AS score
                FROM review_outbox GROUP BY url"""
    assert_matches_sql(
        result_df.select("url", "num_reviews", "score"), reference_sql, data_dir
    )
    for row in result_df.collect():
        assert 1 <= row.stats_rows <= min(row.num_reviews, 2)
        assert start_time <= row.first_date <= row.last_date <= datetime.now()


def test_published_outbox_records_round_trip_unchanged(spark, data_dir):
    result_df = messaging.publish_outbox_reviews(spark, data_dir)
    reference_sql = "SELECT outbox_id, topic, created_at AS publish_time, url, review FROM review_outbox WHERE topic <> ''"
    assert_matches_sql(
        result_df.drop("message_id", "payload_text"), reference_sql, data_dir
    )
    message_keys = collect_sorted(result_df, "topic", "message_id")
    assert len(set(message_keys)) == len(message_keys)


def test_compaction_preserves_daily_totals_and_writes_one_file_per_partition(
    spark, data_dir
):
    reference_sql = """SELECT CAST(first_date AS DATE) AS review_day, count(*) AS row_count,
                     count(DISTINCT url) AS distinct_urls, CAST(sum(num_reviews) AS BIGINT) AS num_reviews,
                     min(first_date) AS first_date, max(last_date) AS last_date, CAST(1 AS BIGINT) AS file_count
              FROM past_stats GROUP BY ALL"""
    assert_matches_sql(
        tables.stats_table_compaction(spark, data_dir),
        with_views(reference_sql),
        data_dir,
    )


def test_rolling_distinct_url_counts_are_within_tolerance(spark, data_dir):
    day_url_pairs = fetch(
        "SELECT first_date::DATE AS day, url FROM past_stats WHERE day NOTNULL AND url NOTNULL",
        data_dir,
    )

    def approx_url_count(last_day, window_days):
        return pytest.approx(
            len(
                {
                    url
                    for day, url in day_url_pairs
                    if 0 <= (last_day - day).days < window_days
                }
            ),
            rel=0.03,
        )

    days = [day for day, _ in day_url_pairs]
    expected = [
        (
            day,
            days.count(day),
            approx_url_count(day, 1),
            approx_url_count(day, 7),
            approx_url_count(day, 28),
        )
        for day in sorted(set(days))
    ]
    assert collect_sorted(history.rolling_distinct_urls(spark, data_dir)) == expected


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lag_groups = fetch(
        """SELECT topic, CAST(publish_time AS DATE), list(epoch_us(arrival_time) - epoch_us(publish_time))
           FROM deliveries GROUP BY ALL""",
        data_dir,
    )
    result_rows = collect_sorted(deliveries.delivery_lag_percentiles(spark, data_dir))
    for (topic, day, lags), row in zip(sort_rows(lag_groups), result_rows, strict=True):
        assert (*row[:4], row[-1]) == (topic, day, len(lags), min(lags), max(lags))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:7]):
            assert estimate in lags
            assert sum(lag < estimate for lag in lags) <= (quantile + 0.005) * len(lags)
            assert sum(lag <= estimate for lag in lags) >= (quantile - 0.005) * len(
                lags
            )
