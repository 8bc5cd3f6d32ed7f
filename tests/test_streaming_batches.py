"""Tests that streaming results do not depend on micro-batch boundaries."""

import os
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewtide.plans import live, statistics
from reviewtide.sources import folded
from reviewtide.sources.tables import Table
from reviewtide.streaming import alerts, boards, replay, windows
from reviewtide.streaming.job import StreamJob
from reviewtide.streaming.options import StreamOptions
from reviewtide.streaming.statistics import StatisticsJob
from tests.rows import (
    DAY,
    timestamp_at,
    make_messages_df,
    make_stats_row,
    review,
    collect_sorted,
    make_stats_df,
)


@pytest.fixture(scope="module")
def split_dir(data_dir, tmp_path_factory):
    """Copy the test data, splitting messages and acks into three files each so busy windows span files."""
    output_dir = tmp_path_factory.mktemp("split")
    time_columns = {
        "review_messages.parquet": "arrival_time",
        "subscription_acks.parquet": "ack_time",
    }
    shutil.copytree(
        data_dir,
        output_dir,
        dirs_exist_ok=True,
        ignore=shutil.ignore_patterns(*time_columns),
    )
    for name, time_column in time_columns.items():
        rows = pq.read_table(f"{data_dir}/{name}").sort_by(time_column)
        micros = rows[time_column].cast("int64")
        split_offsets = [
            pc.sum(pc.less(micros, int(timestamp_at(second).timestamp() * 1e6))).as_py()
            for second in (20, 3600)
        ]
        (output_dir / name).mkdir()
        for index, (start, end) in enumerate(
            zip([0, *split_offsets], [*split_offsets, len(rows)])
        ):
            file = output_dir / name / f"{index}.parquet"
            pq.write_table(rows[start:end], file)
            os.utime(file, (0, timestamp_at(index * 30 * DAY).timestamp()))
    return str(output_dir)


@pytest.fixture
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(replay, "BATCH_BYTES_PER_CORE", 1)


@pytest.fixture
def crashes(monkeypatch):
    """Crash a running job once, right after its first table write, then restart it."""
    original_adopt, crashed_load_ids = Table.adopt, []

    def commit_and_crash(table, staged, load_id=None, replaces=()):
        original_adopt(table, staged, load_id, replaces)
        if (
            table.location.spark.streams.active
            and table.has_load(load_id)
            and not crashed_load_ids
        ):
            crashed_load_ids.append(load_id)
            raise OSError("planned crash")

    def with_restart(method):
        def wrapper(job):
            try:
                method(job)
            except StreamingQueryException as error:
                assert "planned crash" in str(error)
                method(job)

        return wrapper

    monkeypatch.setattr(Table, "adopt", commit_and_crash)
    for method_name in ("catch_up", "drain"):
        monkeypatch.setattr(
            StreamJob, method_name, with_restart(getattr(StreamJob, method_name))
        )
    return crashed_load_ids


@pytest.mark.parametrize(
    "query",
    [
        live.distinct_urls_stream,
        live.review_manipulation_scores,
        statistics.live_clock_stats_stream,
    ],
)
def test_streams_without_reference_sql_match_single_batch_results(
    spark, data_dir, split_dir, request, query
):
    def collect_metrics(input_dir):
        result_df = query(spark, input_dir)
        return collect_sorted(
            result_df,
            *(
                {"window_start", "url", "num_reviews", "score", "distinct_urls"}
                & {*result_df.columns}
            ),
        )

    expected = collect_metrics(data_dir)
    request.getfixturevalue("one_file_per_batch")
    assert collect_metrics(split_dir) == expected


def publish_and_process(job, *rows):
    job.subscription.topic.publish(make_messages_df(job.spark, rows).coalesce(1))
    job.catch_up()


@pytest.fixture
def punctual_job(deployment):
    return StreamJob(
        deployment, "job", "reviews", options=StreamOptions(0, "arrival_time")
    )


def test_alert_extends_across_restarts_and_day_boundary(punctual_job):
    runs_table = alerts.add_low_score_runs_sink(punctual_job, "reviews.runs")
    for minutes in ([-2, -1], [0], [1, 3]):
        publish_and_process(
            punctual_job,
            *(review("a", "negative", minute * 60) for minute in minutes * 3),
        )
    assert collect_sorted(alerts.filter_sustained_runs(runs_table.read())) == [
        ("a", timestamp_at(-120), timestamp_at(120), 4, 12, 0.0)
    ]
    assert runs_table.read().count() == 1


def test_deduplicated_statistics_are_written_immediately_and_corrected_by_earlier_delivery(
    punctual_job,
):
    table = windows.add_deduplicated_statistics_sink(punctual_job, "reviews.stats")
    publish_and_process(
        punctual_job, review("a", published=5, arrived=30, message_id="1")
    )
    assert collect_sorted(table.read()) == [
        (timestamp_at(0), "a", 1, 1.0, timestamp_at(30), timestamp_at(30))
    ]
    publish_and_process(
        punctual_job, review("a", "negative", published=5, arrived=6, message_id="1")
    )
    publish_and_process(punctual_job, review("b", published=400 * DAY, message_id="1"))
    assert collect_sorted(table.read()) == [
        (timestamp_at(0), "a", 1, 0.0, timestamp_at(6), timestamp_at(6))
    ]
    assert punctual_job.progress.find("outputs/*/state") == []


def test_batches_write_only_changed_rows_and_are_compacted_periodically(
    spark, punctual_job, monkeypatch
):
    monkeypatch.setattr(folded, "LOADS_PER_COMPACTION", 3)
    history_df = make_stats_df(
        spark, [make_stats_row(f"u{i}", 1, 0.0) for i in range(5000)]
    )
    totals_table = boards.add_url_totals_sink(
        punctual_job, "reviews.totals", history_df
    )
    publish_and_process(punctual_job, *(review(f"u{i}") for i in range(40)))
    files = Path(totals_table.changes.location.path).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 5040

    publish_and_process(punctual_job, review("u0"))
    assert totals_table.changes.read().count() == 5000
    assert collect_sorted(
        totals_table.read().filter("url = 'u0'"),
        "num_reviews",
        "positives",
        "merge_action",
    ) == [(3, 2, "updated")]


def test_time_sliced_replay_leaves_only_latest_window_open(spark, deployment):
    messages_df = make_messages_df(
        spark, [review("a", published=day * DAY) for day in range(8)]
    )
    job = StatisticsJob(
        deployment,
        "job",
        "reviews",
        "reviews.stats",
        options=replay.INCREMENTAL_REPLAY_OPTIONS,
        on_error="skip",
    )
    slices = replay.time_slices(
        messages_df,
        3 * spark.sparkContext.defaultParallelism * replay.BATCH_BYTES_PER_CORE,
    )
    row_counts = []
    for _ in replay.deliver_in_parts(messages_df, slices, job.subscription.topic):
        job.catch_up()
        row_counts.append(job.table.read().count())
    assert row_counts == [1, 3, 5, 7]
