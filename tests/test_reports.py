"""Tests for delivery and historical statistics reports against hand-calculated results."""

import pytest

from reviewtide.operators import boards, history, lateness, subscriptions, trends
from reviewtide.sources.inputs import INPUT_SCHEMAS
from tests.rows import (
    DAY,
    timestamp_at,
    make_df,
    make_messages_df,
    make_stats_row,
    review,
    collect_sorted,
    make_stats_df,
)

SECONDS_PER_HOUR = 3600


def date_for_day(day_offset):
    return timestamp_at(day_offset * DAY).date()


def build_usable_stats(spark, *rows):
    return history.filter_usable_rows(make_stats_df(spark, rows))


@pytest.fixture(scope="module")
def disordered(spark):
    """Return out-of-order messages. Each ID names a scenario; times are (publish, arrival) offsets in seconds."""
    times_by_id = {
        "leader": (120, 100),
        "with leader": (0, 100),
        "just late": (119, 101),
        "very late": (59, 102),
    }
    rows = [
        review("a", "positive", *seconds, message_id=message_id)
        for message_id, seconds in times_by_id.items()
    ]
    return make_messages_df(
        spark, [*rows, review("a", published=0, arrived=103, topic="other")]
    )


def test_message_is_late_once_topic_watermark_reaches_window_end(disordered):
    late_rows = collect_sorted(
        lateness.find_late_deliveries(disordered),
        "message_id",
        "window_end",
        "watermark_time",
        "late_micros",
    )
    assert late_rows == [
        ("just late", timestamp_at(120), timestamp_at(120), 0),
        ("very late", timestamp_at(60), timestamp_at(120), 60_000_000),
    ]


def test_longer_watermark_delay_drops_fewer_messages(disordered):
    late_counts = collect_sorted(
        lateness.count_late_by_delay(disordered, [0, 10, 60, 300])
    )
    assert late_counts == [
        (0, 3, 0.6, 2),
        (10, 2, 0.4, 1),
        (60, 2, 0.4, 1),
        (300, 0, 0.0, 0),
    ]


def test_hourly_backlog_counts_subscribed_messages_not_acknowledged_before_hour_boundary(
    spark,
):
    publish_times = {
        "too early": 5,
        "on the hour": 10,
        "quick": 20,
        "never": SECONDS_PER_HOUR + 1,
    }
    messages_df = make_messages_df(
        spark,
        [
            review("a", published=publish_times[message_id], message_id=message_id)
            for message_id in publish_times
        ],
    )
    subscriptions_df = make_df(
        spark, [("s", "reviews", timestamp_at(10))], INPUT_SCHEMAS["subscriptions"]
    )
    acks_df = make_df(
        spark,
        [
            ("on the hour", "s", timestamp_at(SECONDS_PER_HOUR)),
            ("quick", "s", timestamp_at(21)),
        ],
        INPUT_SCHEMAS["subscription_acks"],
    )
    backlog = collect_sorted(
        subscriptions.compute_hourly_backlog(messages_df, subscriptions_df, acks_df)
    )
    assert backlog == [
        ("s", timestamp_at(SECONDS_PER_HOUR), 1, timestamp_at(10)),
        (
            "s",
            timestamp_at(2 * SECONDS_PER_HOUR),
            1,
            timestamp_at(SECONDS_PER_HOUR + 1),
        ),
    ]


def test_daily_score_is_weighted_by_review_count(spark):
    daily_df = history.aggregate_by_url_and_day(
        build_usable_stats(
            spark,
            make_stats_row("a", 1, 1.0),
            make_stats_row("a", 5, 0.1, 60),
            make_stats_row("a", 0, 1.0),
        )
    )
    assert collect_sorted(
        daily_df, "review_day", "stats_rows", "num_reviews", "positives", "score"
    ) == [(date_for_day(0), 2, 6, 2, 1 / 3)]


def test_rolling_week_excludes_rows_outside_seven_day_window(spark):
    stats_df = build_usable_stats(
        spark,
        make_stats_row("a", 3, 1.0),
        make_stats_row("a", 1, 0.0, 6 * DAY),
        make_stats_row("b", 1, 1.0, 7 * DAY),
    )
    assert collect_sorted(
        trends.compute_rolling_week_statistics(stats_df).filter("url = 'a'").drop("url")
    )[5:] == [
        (date_for_day(5), 0, 3, 1.0, 1),
        (date_for_day(6), 1, 4, 0.75, 2),
        (date_for_day(7), 0, 1, 0.0, 1),
    ]


def test_review_weights_decay_with_one_week_half_life(spark):
    decayed_df = trends.compute_decayed_scores(
        build_usable_stats(
            spark, make_stats_row("a", 8, 1.0), make_stats_row("a", 2, 0.0, 14 * DAY)
        )
    )
    assert collect_sorted(
        decayed_df, "as_of", "score", "decayed_reviews", "decayed_score"
    ) == [(timestamp_at(14 * DAY), 0.8, 4.0, 0.5)]


def test_volume_spike_is_more_than_five_mads_above_median(spark):
    rows = (
        make_stats_row("a", volume, 1.0, day_offset * DAY)
        for day_offset, volume in enumerate([8, 9, 10, 10, 12, 20, 21])
    )
    assert collect_sorted(
        trends.detect_volume_spikes(build_usable_stats(spark, *rows))
    ) == [("a", date_for_day(6), 21, 10.0, 2.0, 5.5)]


def test_change_point_is_first_day_of_level_shift(spark):
    rows = (
        make_stats_row("a", 10, score, day_offset * DAY)
        for day_offset, score in enumerate([0.9, 0.7, 0.2, 0.1, 0.3])
    )
    assert collect_sorted(
        trends.detect_change_points(build_usable_stats(spark, *rows))
    ) == [("a", date_for_day(2), 20, 30, 0.8, 0.2)]


def test_volume_gain_and_share_rankings_break_ties_by_url(spark):
    previous_week_rows = make_stats_row("b", 1, 1.0, 6 * DAY), make_stats_row(
        "falling", 2, 1.0
    )
    stats_df = build_usable_stats(
        spark,
        *previous_week_rows,
        make_stats_row("a", 3, 1.0, 7 * DAY),
        make_stats_row("b", 4, 0.5, 13 * DAY),
    )
    assert collect_sorted(boards.rank_volume_gains(stats_df)) == [
        (1, "a", 3, 0, 3, 1.0, None),
        (2, "b", 4, 1, 3, 0.5, 1.0),
    ]
    shares = collect_sorted(
        boards.compute_volume_concentration(stats_df),
        "place",
        "url",
        "cumulative_share",
    )
    assert shares == [(1, "b", 0.5), (2, "a", 0.8), (3, "falling", 1.0)]
