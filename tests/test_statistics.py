"""Tests for batch window statistics and the backfill jobs that write them."""

from datetime import date, datetime

import pytest

from reviewtide.functions.times import window_width
from reviewtide.jobs import backfill
from reviewtide.operators.reviews import parse_and_score_reviews
from reviewtide.operators.statistics import (
    collect_window_reviews,
    compute_window_statistics,
)
from reviewtide.schemas import (
    BOUNDED_STATS_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    STATS_SCHEMA,
    STATS_COLUMNS,
)
from reviewtide.sources.tables import by_day
from reviewtide.streaming.statistics import get_rejected_statistics_table
from tests.rows import (
    DAY,
    timestamp_at,
    make_df,
    message,
    make_messages_df,
    review,
    collect_sorted,
)

SCORED_REVIEWS_SCHEMA = (
    "publish_time TIMESTAMP, url STRING, processing_time BIGINT, score DOUBLE"
)
REVIEWS_WITH_PROCESSING_DELAY = [
    review("a", "positive", 0, 1.9),
    *[review("a", "positive", 10, 12)] * 2,
    review("a", "negative", 59.999999, 63),
    review("a", "positive", 60, 61),
    review("b", "neutral", 30, 120),
]


def statistics_of(spark, rows, window_seconds=60):
    return compute_window_statistics(
        parse_and_score_reviews(make_messages_df(spark, rows)), window_seconds
    )


def test_windows_use_publish_time_and_dates_use_arrival_time(spark):
    assert collect_sorted(
        statistics_of(spark, REVIEWS_WITH_PROCESSING_DELAY), *STATS_COLUMNS
    ) == [
        ("a", 1, 1.0, timestamp_at(61), timestamp_at(61)),
        ("a", 4, 0.75, timestamp_at(1), timestamp_at(63)),
        ("b", 1, 0.0, timestamp_at(120), timestamp_at(120)),
    ]


def test_windows_are_aligned_to_the_epoch(spark):
    weekly_stats_df = statistics_of(spark, [review("a")], 7 * DAY)
    assert collect_sorted(weekly_stats_df, "window_start", "window_end") == [
        (datetime(2024, 2, 29), datetime(2024, 3, 7))
    ]


def test_window_width_truncates_fractional_seconds():
    assert window_width(90.9) == 90


@pytest.mark.parametrize("seconds", [0, 0.5, -60, 1e10, float("nan")])
def test_window_width_rejects_invalid_values(seconds):
    with pytest.raises(ValueError, match="window"):
        window_width(seconds)


def test_collect_window_reviews_sorts_and_keeps_duplicates(spark):
    base_epoch = int(timestamp_at(0).timestamp())
    window_reviews_df = collect_window_reviews(
        parse_and_score_reviews(
            make_messages_df(spark, REVIEWS_WITH_PROCESSING_DELAY[:4])
        )
    )
    assert collect_sorted(window_reviews_df) == [
        (
            timestamp_at(0),
            "a",
            4,
            f"{base_epoch + 1}:1,{base_epoch + 12}:1,{base_epoch + 12}:1,{base_epoch + 63}:0",
        )
    ]


def test_collect_window_reviews_handles_null_keys_null_times_and_adjacent_seconds(
    spark,
):
    sorted_reviews = [
        (None, 0),
        (None, 1),
        (None, 1),
        (-10, 1),
        (-9, 0),
        (-1, 0),
        (-1, 1),
        (0, 0),
        (9, 1),
        (10, 0),
        (10, 0),
    ]
    group_keys = [
        (None, None),
        (None, "a"),
        (timestamp_at(0), None),
        (timestamp_at(0), ""),
        (timestamp_at(0), "a"),
    ]
    rows = [
        (*key, second, float(score))
        for second, score in reversed(sorted_reviews)
        for key in group_keys
    ]
    expected_reviews = "0,1,1,-10:1,-9:0,-1:0,-1:1,0:0,9:1,10:0,10:0"
    assert collect_sorted(
        collect_window_reviews(make_df(spark, rows, SCORED_REVIEWS_SCHEMA))
    ) == [(*key, 11, expected_reviews) for key in group_keys]
    assert (
        collect_sorted(
            collect_window_reviews(make_df(spark, [], SCORED_REVIEWS_SCHEMA))
        )
        == []
    )


def test_collect_window_reviews_aggregates_hot_key_across_partitions(spark):
    rows = [(timestamp_at(0), "a", i % 3, float(i % 2)) for i in range(6000)]
    expected_reviews = ",".join(
        f"{second}:{score:.0f}" for _, _, second, score in sorted(rows)
    )
    assert collect_sorted(
        collect_window_reviews(
            make_df(spark, rows, SCORED_REVIEWS_SCHEMA).repartition(7)
        )
    ) == [(timestamp_at(0), "a", 6000, expected_reviews)]


def test_backfill_quarantines_duplicate_invalid_messages_and_is_idempotent_per_load_id(
    spark, deployment
):
    table = deployment.warehouse.table(
        "reviews.stats", STATS_SCHEMA, by_day("first_date")
    )
    quarantine = deployment.warehouse.table(
        "reviews.invalid", REJECTED_MESSAGE_SCHEMA, by_day("publish_time")
    )
    invalid_message = message("{")
    messages_df = make_messages_df(
        spark, [review(None), invalid_message, invalid_message]
    )
    for _ in range(2):
        backfill.append_statistics(
            messages_df,
            table,
            quarantine,
            get_rejected_statistics_table(deployment.warehouse),
            load_id="1",
        )
    assert collect_sorted(table.read()) == [
        (None, 1, 1.0, timestamp_at(0), timestamp_at(0))
    ]
    assert collect_sorted(quarantine.read()) == [(*invalid_message, "bad_json")] * 2


def test_replace_statistics_overwrites_only_affected_partitions(spark, deployment):
    table = deployment.warehouse.table(
        "reviews.hourly", BOUNDED_STATS_SCHEMA, by_day("window_start")
    )
    backfill.replace_statistics(
        make_messages_df(spark, [review("kept"), review("gone", published=DAY)]), table
    )
    for _ in range(2):
        backfill.replace_statistics(
            make_messages_df(spark, [review("new", published=DAY + 3600)]), table
        )
    assert collect_sorted(table.read(), "url", "window_start") == [
        ("kept", timestamp_at(0)),
        ("new", timestamp_at(DAY + 3600)),
    ]


def test_incremental_merge_counts_reviews_once_and_rewrites_only_affected_partitions(
    spark, deployment
):
    table = deployment.warehouse.table(
        "reviews.corrected", backfill.CORRECTED_STATS_SCHEMA, by_day("window_start")
    )
    first_day_rows = [review("a"), review("b", published=-DAY, arrived=5)]
    backfill.merge_daily_arrivals(make_messages_df(spark, first_day_rows), table)
    unaffected_folders = [
        folder for folder in table.live_folders() if folder.startswith("day=2024-02-29")
    ]
    backfill.merge_daily_arrivals(
        make_messages_df(spark, [*first_day_rows, review("a", "negative", 7, DAY)]),
        table,
    )
    assert collect_sorted(
        table.read(), "url", "num_reviews", "score", "last_date", "revisions"
    ) == [
        ("a", 2, 0.5, timestamp_at(DAY), 2),
        ("b", 1, 1.0, timestamp_at(5), 1),
    ]
    assert unaffected_folders and unaffected_folders[0] in table.live_folders()


def test_run_with_invalid_message_is_skipped_and_recorded_as_failed(spark, deployment):
    table = deployment.warehouse.table(
        "reviews.stats", STATS_SCHEMA, by_day("first_date")
    )
    failures_table = deployment.warehouse.table(
        "reviews.failures", backfill.FAILED_RUNS_SCHEMA
    )
    rows = [
        review("lost"),
        message("{}", message_id="broken"),
        review("next day", published=DAY),
    ]
    backfill.load_valid_runs(
        make_messages_df(spark, [*rows, review("other topic", topic="other")]),
        table,
        failures_table,
    )
    assert collect_sorted(table.read(), "url") == [("next day",), ("other topic",)]
    assert (
        spark.read.parquet(table.read().inputFiles()[0]).columns == table.schema.names
    )
    assert collect_sorted(failures_table.read()) == [
        ("reviews", date(2024, 3, 1), 1, "broken", "missing_url")
    ]
