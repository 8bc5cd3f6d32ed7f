"""Tests for the streaming statistics job: window finalization, late data, restarts and failures."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reviewtide.deployment import Deployment
from reviewtide.schemas import STATS_SCHEMA, STATS_COLUMNS, WINDOW_STATS_SCHEMA
from reviewtide.session import session_settings
from reviewtide.sources.inputs import INPUT_SCHEMAS
from reviewtide.sources.locations import Location
from reviewtide.sources.tables import SchemaMismatchError, Table
from reviewtide.streaming.configured import (
    REJECTED_JOBS_SCHEMA,
    REJECTED_JOBS_TABLE,
    build_configured_jobs,
)
from reviewtide.streaming.job import StreamJob
from reviewtide.streaming.options import StreamOptions, query_settings
from reviewtide.streaming.statistics import StatisticsJob
from tests.rows import (
    timestamp_at,
    make_df,
    message,
    make_messages_df,
    make_stats_row,
    review,
    collect_sorted,
    make_stats_df,
)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def create_job(deployment, lateness=0, **kwargs):
    """Create a new job instance, as on process startup."""
    options = StreamOptions(lateness, "arrival_time")
    return StatisticsJob(
        deployment,
        "job",
        "reviews",
        "a.stats",
        options=options,
        schema=WINDOW_STATS_SCHEMA,
        **kwargs,
    )


def publish(deployment, *rows):
    deployment.broker.topic("reviews").publish(
        make_messages_df(deployment.spark, rows).coalesce(1)
    )


def read_output_rows(job):
    return collect_sorted(
        job.table.read(), "window_start", "url", "num_reviews", "score"
    )


def test_windows_are_written_once_and_late_reviews_dropped(deployment, caplog):
    def publish_and_run(*rows):
        publish(deployment, *rows)
        job = create_job(deployment)
        job.catch_up()
        return job

    assert (
        read_output_rows(
            publish_and_run(review("a", "positive", 10), review("a", "negative", 50))
        )
        == []
    )
    assert read_output_rows(publish_and_run(review("a", "positive", 60))) == [
        (timestamp_at(0), "a", 2, 0.5)
    ]
    job = publish_and_run(
        review("a", "positive", 20),
        review("b", "positive", 30),
        review("a", "negative", 65),
    )
    assert read_output_rows(job) == [(timestamp_at(0), "a", 2, 0.5)]
    assert "dropped rows" in caplog.text
    job.drain()
    assert read_output_rows(job) == [
        (timestamp_at(0), "a", 2, 0.5),
        (timestamp_at(60), "a", 2, 0.5),
    ]


def test_drain_is_idempotent_and_job_can_resume(deployment):
    publish(deployment, review("a", published=10))
    job = create_job(deployment, lateness=None)
    job.drain()
    job.drain()
    assert read_output_rows(job) == [(timestamp_at(0), "a", 1, 1.0)]
    publish(deployment, review("a", published=600))
    job.drain()
    assert read_output_rows(job) == [
        (timestamp_at(0), "a", 1, 1.0),
        (timestamp_at(600), "a", 1, 1.0),
    ]


def test_job_cannot_resume_with_different_window_width(deployment):
    create_job(deployment, window_seconds=60.5)
    create_job(deployment, window_seconds=60)
    with pytest.raises(ValueError, match="windows of 60 seconds"):
        create_job(deployment, window_seconds=30)


def test_scheduled_run_closes_only_elapsed_windows(deployment):
    future_offset = time.time() - timestamp_at(0).timestamp() + 3600
    publish(
        deployment,
        review("over", published=10),
        review("not over", published=future_offset),
    )
    job = create_job(deployment, lateness=None)
    job.catch_up_and_close(job.overdue_time())
    assert read_output_rows(job) == [(timestamp_at(0), "over", 1, 1.0)]


def test_invalid_messages_do_not_advance_watermark_and_are_quarantined_even_if_late(
    deployment,
):
    job = create_job(deployment)
    publish(deployment, review("a", published=610), message("{", published=9000))
    job.catch_up()
    publish(deployment, review("a", published=620), message("{}", published=0))
    job.drain()
    assert read_output_rows(job) == [(timestamp_at(600), "a", 2, 1.0)]
    assert collect_sorted(job.quarantine.read(), "reason") == [
        ("bad_json",),
        ("missing_url",),
    ]


@pytest.mark.parametrize("column", ["reason", "processing_time", "num_reviews"])
def test_batch_retry_after_crash_writes_no_duplicates(deployment, monkeypatch, column):
    original_adopt = Table.adopt

    def crash_after_writing(table, staged, load_id=None, replaces=()):
        original_adopt(table, staged, load_id, replaces)
        if table.has_load(load_id) and column in table.schema.names:
            raise OSError("lost before the checkpoint was saved")

    publish(
        deployment, review("a", published=10), review("a", published=70), message("{")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(Table, "adopt", crash_after_writing)
        create_job(deployment).catch_up()

    job = create_job(deployment)
    job.drain()
    assert read_output_rows(job) == [
        (timestamp_at(0), "a", 1, 1.0),
        (timestamp_at(60), "a", 1, 1.0),
    ]
    assert job.quarantine.read().count() == 1


def test_fail_mode_stops_on_invalid_message(spark, deployment):
    publish(deployment, review("a"), message("[]", message_id="broken"))
    job = create_job(deployment, on_error="fail")
    with pytest.raises(StreamingQueryException, match="Invalid message broken"):
        job.drain()
    assert read_output_rows(job) == []
    assert spark.streams.active == []


def test_live_job_closes_last_window_by_wall_clock_time(deployment):
    publish(deployment, review("a", published=10))
    job = create_job(deployment)
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run_until, stop_event, heartbeat_seconds=0.5)
        deadline = time.monotonic() + 120
        while not (
            job.table.live_folders() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        stop_event.set()
    future.result()
    assert read_output_rows(job) == [(timestamp_at(0), "a", 1, 1.0)]


def test_live_job_under_continuous_load_stops_without_closing_windows(
    spark, deployment
):
    job = StreamJob(deployment, "job", "reviews")
    stop_event = threading.Event()
    load_ids = []

    def publish_next_batch(batch_df, load_id):
        publish(deployment, review("a"))
        load_ids.append(load_id)
        if len(load_ids) == 3:
            stop_event.set()

    job.add_output("busy", job.watermarked(job.messages(), 60), publish_next_batch)
    publish(deployment, review("a"))
    job.run_until(stop_event, heartbeat_seconds=0.01)
    assert spark.streams.active == []
    assert job.progress.find("heartbeats/*") == []


def test_live_job_propagates_streaming_query_failure(deployment):
    publish(deployment, message("{"))
    with pytest.raises(StreamingQueryException, match="Invalid message"):
        create_job(deployment, on_error="fail").run_until(
            threading.Event(), heartbeat_seconds=0.1
        )


def test_configured_jobs_share_output_table_and_rejected_jobs_are_reported(
    spark, deployment, caplog
):
    settings = [
        (
            "minutes",
            "reviews",
            "projects/p/subscriptions/shared",
            "reviews.stats",
            None,
        ),
        (
            "hours",
            "reviews",
            "projects/p/subscriptions/shared",
            "demo-main:reviews.stats",
            3600.0,
        ),
        ("crossed", "other", "projects/p/subscriptions/shared", "reviews.stats", 60.0),
        ("nameless", "reviews", "own", "stats", 60.0),
        ("unfit", "reviews", "own", "reviews.urls", 60.0),
    ]
    deployment.warehouse.table("reviews.urls", "url STRING")
    publish(deployment, review("too early", published=5), review("a", published=70))
    jobs = build_configured_jobs(
        deployment,
        make_df(spark, settings, INPUT_SCHEMAS["job_settings"]),
        make_df(
            spark,
            [("shared", "reviews", timestamp_at(10))],
            INPUT_SCHEMAS["subscriptions"],
        ),
    )
    for job in jobs:
        job.drain()
    shared_table_rows = collect_sorted(
        jobs[0].table.read(), "job_id", "window_start", "url"
    )
    assert shared_table_rows == [
        ("hours", timestamp_at(0), "a"),
        ("minutes", timestamp_at(60), "a"),
    ]
    assert "Job crossed is refused: subscription_of_other_topic" in caplog.text
    rejected_jobs_table = deployment.warehouse.table(
        REJECTED_JOBS_TABLE, REJECTED_JOBS_SCHEMA
    )
    expected_reasons = {
        "crossed": "subscription_of_other_topic",
        "nameless": "bad_output_table",
        "unfit": "unfit_table",
    }
    assert dict(collect_sorted(rejected_jobs_table.read())) == expected_reasons


def test_job_restores_session_config(spark, deployment):
    original_conf = spark.conf.getAll
    create_job(deployment).drain()
    assert spark.conf.getAll == original_conf


def test_state_store_defaults_to_rocksdb_unless_set_in_session(spark, deployment):
    assert (
        "RocksDB"
        in query_settings(StreamOptions(), deployment.root)[STATE_STORE_PROVIDER_KEY]
    )
    with session_settings(spark, {STATE_STORE_PROVIDER_KEY: "com.example.OwnProvider"}):
        assert STATE_STORE_PROVIDER_KEY not in query_settings(
            StreamOptions(), deployment.root
        )


def test_publish_slower_than_window_plus_lateness_is_counted_and_heartbeats_stop(
    spark, deployment
):
    job = create_job(deployment, lateness=1, window_seconds=1)
    payloads_df = make_messages_df(spark, [review("slow")] * 100).select(
        "message_id", "payload"
    )
    with job.live(heartbeat_seconds=0.1) as wait_for:

        def wait_for_watermark(seconds_ahead):
            target_time = time.time() + seconds_ahead
            wait_for(lambda: job.closed_until >= target_time)

        with job.subscription.topic.publishing(payloads_df):
            wait_for_watermark(1)
        wait_for_watermark(1)
        assert collect_sorted(job.table.read(), "url", "num_reviews") == [("slow", 100)]
        wait_for_watermark(2)
        heartbeats = job.progress.find("heartbeats/*")
        wait_for_watermark(1)
        assert job.progress.find("heartbeats/*") == heartbeats
        assert len(heartbeats) == 1


def test_long_run_cleans_up_its_own_intermediate_loads_and_can_resume(deployment):
    def process_minutes(minutes):
        job = create_job(deployment)
        with job.running() as wait_until_idle:
            for minute in minutes:
                publish(deployment, review("a", published=60 * minute))
                wait_until_idle()
        return set(job.progress.find("relayed/table_load=*"))

    loads_before_restart = process_minutes([0, 1, 2, 3])
    assert len(loads_before_restart) == 2
    loads_after_restart = process_minutes([3, 4, 5])
    assert loads_before_restart < loads_after_restart and len(loads_after_restart) == 4
    expected_rows = [
        (timestamp_at(60 * minute), "a", 2 if minute == 3 else 1, 1.0)
        for minute in range(5)
    ]
    assert read_output_rows(create_job(deployment)) == expected_rows


@pytest.mark.parametrize(
    "layout", ["folder", "partitioned folder", "partitioned catalog table"]
)
def test_external_table_preserves_layout_and_rows_after_crash(
    spark, tmp_path, monkeypatch, layout
):
    deployment = Deployment(
        spark, str(tmp_path), catalog_prefix="theirs" if "catalog" in layout else None
    )
    table_path = deployment.warehouse.location("a.stats").path

    def append_external_row(url):
        df = make_stats_df(spark, [make_stats_row(url, 1, 1.0)]).select(
            *reversed(STATS_COLUMNS), F.lit("imported").alias("note")
        )
        writer = df.write.mode("append").partitionBy(
            ["note"] if "partitioned" in layout else []
        )
        if "catalog" in layout:
            spark.sql("CREATE DATABASE IF NOT EXISTS theirs_a")
            writer.saveAsTable("theirs_a.stats")
        else:
            writer.parquet(table_path)

    original_move_to = Location.move_to

    def crash_after_one_file(source, target):
        original_move_to(source, target)
        if target.path.endswith(".parquet"):
            raise OSError("lost midway")

    append_external_row("old")
    publish(deployment, *(review(url) for url in "abcd"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost midway"
    ):
        patch.setattr(Location, "move_to", crash_after_one_file)
        create_job(deployment).drain()
    append_external_row("meanwhile")
    create_job(deployment).drain()

    external_df = (
        spark.table("theirs_a.stats")
        if "catalog" in layout
        else spark.read.parquet(table_path)
    )
    assert external_df.columns == [*reversed(STATS_COLUMNS), "note"]
    imported_rows = [("meanwhile", "imported"), ("old", "imported")]
    assert (
        collect_sorted(external_df, "url", "note")
        == [(url, None) for url in "abcd"] + imported_rows
    )


@pytest.mark.parametrize(
    ("schema", "fault"),
    [
        (STATS_SCHEMA.replace("score", "mean"), "has no column score"),
        (STATS_SCHEMA.replace("BIGINT", "INT"), "holds num_reviews as int"),
        (f"{STATS_SCHEMA}, owner STRING NOT NULL", "requires owner"),
    ],
)
def test_job_rejects_output_table_with_incompatible_schema(deployment, schema, fault):
    deployment.warehouse.table("a.stats", schema)
    with pytest.raises(SchemaMismatchError, match=fault):
        create_job(deployment)
