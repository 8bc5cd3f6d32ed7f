"""Tests for statistics table maintenance."""

import pytest

from reviewtide.jobs import maintenance
from reviewtide.jobs.loading import get_rejects_table
from reviewtide.schemas import MESSAGE_SCHEMA, STATS_SCHEMA
from reviewtide.sources.inputs import INPUT_SCHEMAS
from reviewtide.sources.tables import Table, by_day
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


@pytest.fixture
def table(deployment):
    return deployment.warehouse.table(
        "reviews.stats", STATS_SCHEMA, by_day("first_date")
    )


def test_apply_restatements_is_idempotent(spark, deployment, table):
    table.append(
        make_stats_df(
            spark,
            [
                make_stats_row("a", 1, 1.0),
                make_stats_row("a", 2, 0.5),
                make_stats_row("kept", 1, 1.0),
            ],
        )
    )
    first_date = "2024-03-01 00:00:00"
    restated_rows = [
        (1, "a", "7", first_date),
        (2, "a", "8", "1709251200"),
        (3, "a", "n/a", first_date),
    ]
    new_rows = [(4, "b", None, first_date), (5, "c", "1", None)]
    staged_df = make_df(
        spark,
        restated_rows + new_rows,
        "row_id BIGINT, url STRING, num_reviews STRING, first_date STRING",
    )
    expected = [
        ("a", 8, None, timestamp_at(0), None),
        ("b", None, None, timestamp_at(0), None),
        make_stats_row("kept", 1, 1.0),
    ]
    rejects_table = get_rejects_table(deployment.warehouse, "reviews.stats", staged_df)
    for _ in range(2):
        maintenance.apply_restatements(staged_df, table, rejects_table)
        assert collect_sorted(table.read()) == expected
    reasons = collect_sorted(rejects_table.read().distinct(), "source.row_id", "reason")
    assert reasons == [(3, "bad_value:num_reviews"), (5, "missing:first_date")]


def test_compaction_rewrites_only_changed_partitions_and_preserves_load_ids(
    spark, table
):
    df = make_stats_df(
        spark, [make_stats_row("a", 1, 1.0), make_stats_row("a", 1, 1.0, DAY)]
    )
    for load_id in "123":
        table.append(df, load_id)
    maintenance.compact(table)
    first_day_folder, _ = table.live_folders()

    table.append(df, "3")
    table.append(make_stats_df(spark, [make_stats_row("b", 1, 1.0, DAY)]))
    maintenance.compact(table)
    assert collect_sorted(
        maintenance.summarize_daily_partitions(table), "row_count", "file_count"
    ) == [(3, 1), (4, 1)]
    assert first_day_folder in table.live_folders()


def test_rewrite_aborts_when_verification_detects_changed_row(spark, table):
    row = ("a", 1, 1.0, timestamp_at(0), None)
    table.append(make_stats_df(spark, [row]))

    def swap_dates(df):
        return df.toDF("url", "num_reviews", "score", "last_date", "first_date")

    with pytest.raises(maintenance.VerificationError):
        table.rewrite(swap_dates, verify=maintenance.require_same_rows)
    assert collect_sorted(table.read()) == [row]


def test_deduplication_removes_only_exact_duplicates(spark, table):
    table.append(
        make_stats_df(
            spark,
            [
                make_stats_row("a", 1, 1.0),
                make_stats_row("a", 1, 1.0),
                make_stats_row("a", 1, None),
            ],
        )
    )
    maintenance.deduplicate_table(table)
    assert collect_sorted(table.read()) == [
        make_stats_row("a", 1, None),
        make_stats_row("a", 1, 1.0),
    ]


def test_retention_accounts_for_every_row_and_is_idempotent(spark, deployment, table):
    recent_rows = [
        make_stats_row("a", 1, 1.0, DAY),
        make_stats_row("a", 1, 1.0, DAY + 60),
        make_stats_row("a", 1, 0.0, 7 * DAY),
    ]
    table.append(
        make_stats_df(
            spark,
            [
                make_stats_row("a", 1, 1.0),
                make_stats_row("a", 2, 0.0, 60),
                *recent_rows,
                make_stats_row("a", -1, 1.0),
            ],
        )
    )
    quarantine_table = deployment.warehouse.table("quarantine.stats", STATS_SCHEMA)
    for _ in range(2):
        maintenance.apply_retention(table, quarantine_table)
        assert collect_sorted(table.read()) == sorted(
            [*recent_rows, ("a", 3, 1 / 3, timestamp_at(0), timestamp_at(90))]
        )
        assert collect_sorted(quarantine_table.read()) == [make_stats_row("a", -1, 1.0)]


def test_purge_retains_recent_or_unacknowledged_messages(spark, deployment):
    publish_times = {
        "before anyone": -1,
        "handled": 0,
        "half handled": 1,
        "just recent": DAY,
        "newest": 2 * DAY,
    }
    archive_table = deployment.warehouse.table(
        "messages.archive", MESSAGE_SCHEMA, by_day("publish_time")
    )
    archive_table.append(
        make_messages_df(
            spark,
            [
                review("a", published=publish_times[message_id], message_id=message_id)
                for message_id in publish_times
            ],
        )
    )
    subscriptions_df = make_df(
        spark,
        [("x", "reviews", timestamp_at(0)), ("y", "reviews", timestamp_at(1))],
        INPUT_SCHEMAS["subscriptions"],
    )
    acks = [(message_id, "x", timestamp_at(0)) for message_id in publish_times] + [
        ("just recent", "y", timestamp_at(0)),
        ("half handled", "unknown", timestamp_at(0)),
    ]
    for _ in range(2):
        maintenance.purge_messages(
            archive_table,
            subscriptions_df,
            make_df(spark, acks, INPUT_SCHEMAS["subscription_acks"]),
        )
        assert collect_sorted(archive_table.read(), "message_id") == [
            ("half handled",),
            ("just recent",),
            ("newest",),
        ]
        assert spark.read.parquet(archive_table.location.path).count() == 3


def test_erase_own_replaced_preserves_files_from_previous_runs_without_restoring_rows(
    spark, table
):
    table.append(make_stats_df(spark, [make_stats_row(url, 1, 1.0) for url in "abc"]))
    previous_folders = table.live_folders()
    reopened_table = Table(table.location, STATS_SCHEMA, by_day("first_date"))
    reopened_table.rewrite(lambda df: df.filter("url != 'a'"))
    reopened_table.rewrite(lambda df: df.filter("url != 'b'"))
    reopened_table.erase_own_replaced()
    assert collect_sorted(reopened_table.read(), "url") == [("c",)]
    assert reopened_table.read(previous_folders).count() == 3
