"""A streaming job: its source subscription, sinks and run modes.

Spark's watermark advances only when rows arrive, so an idle stream would never close its last window.
A job therefore also reads *heartbeats* from its own directory. A heartbeat signals that all messages up to
a given time have been delivered. It advances the watermark to that time and is dropped before any aggregation.
"""

import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewtide.deployment import Deployment
from reviewtide.functions.times import DAY, add_seconds
from reviewtide.operators.reviews import OnError, parse_and_score_reviews
from reviewtide.operators.statistics import compute_window_statistics
from reviewtide.session import session_settings
from reviewtide.sources.broker import Topic, stream_parquet
from reviewtide.sources.locations import OwnedPaths, folder_name
from reviewtide.sources.tables import LOAD_COLUMN, Destination, Table
from reviewtide.streaming.options import StreamOptions, query_settings
from reviewtide.streaming.progress import StreamRun

BatchHandler = Callable[[DataFrame, str], None]
OutputMode = Literal["append", "update"]

EVENT_TIME_COLUMN = "event_time"
# Longer than any range of real timestamps, but small enough to add to a timestamp without overflow.
FOREVER_SECONDS = 20_000 * 365 * DAY

_START_LOCK = threading.Lock()


class StreamJob:
    """Reads one topic through a subscription, which is created if missing and named after the job by default.

    Progress is checkpointed per subscription, job and sink. A job recreated with the same
    names resumes from its checkpoints, including the state of its open windows.
    """

    def __init__(
        self,
        deployment: Deployment,
        name: str,
        topic: Topic | str,
        subscription: str | None = None,
        options: StreamOptions | None = None,
    ) -> None:
        self.name = name
        self.spark = deployment.spark
        self.warehouse = deployment.warehouse
        self.subscription = deployment.broker.subscribe(
            name if subscription is None else subscription, topic
        )
        self.options = options or StreamOptions()
        self.progress = self.subscription.location / "jobs" / folder_name(name)
        bytes_per_core = self.options.batch_bytes_per_core
        self.batch_bytes = (
            bytes_per_core
            and bytes_per_core * self.spark.sparkContext.defaultParallelism
        )
        # In live mode, every window that ends by this epoch second has been written.
        self.closed_until = -math.inf
        self._heartbeats = self.progress / "heartbeats"
        self._relay: DataStreamWriter | None = None
        self._writers: list[DataStreamWriter] = []
        self._last_window_ends: list[Column] = []
        self._open_seconds = self._step_seconds = 0
        self._run = StreamRun()

    def messages(self) -> DataFrame:
        """Return the subscription's messages as a streaming DataFrame."""
        return self.subscription.stream(self.batch_bytes)

    def reviews(self, on_error: OnError = "skip") -> DataFrame:
        """Return the stream of valid reviews, scored and timestamped with the job's processing clock."""
        return parse_and_score_reviews(self.messages(), self.options.clock, on_error)

    def relay(
        self,
        df: DataFrame,
        schema: str,
        write_batch: Callable[[DataFrame, Table, str], None],
    ) -> DataFrame:
        """Run an expensive step once, in a query upstream of all sinks, and return its output as a stream.

        ``write_batch(batch, table, load_id)`` appends the output to an intermediate table with the given ``schema``.
        The query waits for the sinks to finish the previous batch, and this backpressure keeps their batches as
        bounded as its own. A run deletes its loads once they are consumed, so the table stays small.
        """
        table = Table(self.progress / "relayed", schema)
        load_paths = OwnedPaths()

        def relay_batch(batch: DataFrame, load_id: str) -> None:
            sink_queries = self._run.queries[-len(self._writers) :]
            for query in sink_queries:
                query.processAllAvailable()
            # processAllAvailable() also returns when a query is stopped, possibly leaving loads unread.
            if all(query.isActive for query in sink_queries):
                load_paths.remove_all_but_newest()
            with load_paths.making(
                table.location / f"{LOAD_COLUMN}={folder_name(load_id)}"
            ):
                write_batch(batch, table, load_id)

        self._relay = self._writer("relay", df, relay_batch, "append")
        return stream_parquet(table.location / f"{LOAD_COLUMN}=*", schema)

    def watermarked(
        self,
        df: DataFrame,
        window_seconds: int,
        time_column: str = "publish_time",
        step_seconds: int | None = None,
    ) -> DataFrame:
        """Add ``EVENT_TIME_COLUMN``, derived from ``publish_time`` or ``arrival_time``, with the job's watermark.

        A row's window must end at most ``window_seconds`` after its timestamp truncated to the second, and at a
        multiple of ``step_seconds`` (default: ``window_seconds``). Spark's watermark starts in 1970 and would drop
        earlier rows, so event time is shifted forward by thousands of years, in multiples of the step.
        """
        step = step_seconds or window_seconds
        self._open_seconds = max(self._open_seconds, window_seconds)
        self._step_seconds = math.gcd(self._step_seconds, step)
        self._last_window_ends.append(
            F.unix_seconds(F.max(time_column)) + window_seconds
        )
        delay = (
            FOREVER_SECONDS
            if self.options.lateness_seconds is None
            else self.options.lateness_seconds
        )
        heartbeats = self.spark.readStream.text(
            self._heartbeats.make_folder().path
        ).select(
            F.timestamp_seconds(
                F.col("value").cast("bigint") + (delay + _event_time_offset(step))
            ).alias(EVENT_TIME_COLUMN),
            F.lit(True).alias("_heartbeat"),
        )
        # Referencing the event time column prevents predicate pushdown below the watermark.
        is_data = F.col("_heartbeat").isNull() | F.col(EVENT_TIME_COLUMN).isNull()
        return (
            df.withColumn(
                EVENT_TIME_COLUMN, add_seconds(time_column, _event_time_offset(step))
            )
            .unionByName(heartbeats, allowMissingColumns=True)
            .withWatermark(EVENT_TIME_COLUMN, f"{delay} seconds")
            .filter(is_data)
            .drop("_heartbeat")
        )

    def statistics(
        self,
        reviews: DataFrame,
        window_seconds: int,
        keys: Sequence[str] = ("url",),
        time_column: str = "publish_time",
        slide_seconds: int | None = None,
    ) -> DataFrame:
        """Apply :func:`compute_window_statistics` to a stream, using the job's watermark."""
        watermarked = self.watermarked(
            reviews, window_seconds, time_column, slide_seconds
        )
        window_stats = compute_window_statistics(
            watermarked, window_seconds, keys, EVENT_TIME_COLUMN, slide_seconds
        )
        offset = _event_time_offset(slide_seconds or window_seconds)
        return window_stats.withColumns(
            {
                bound: add_seconds(bound, -offset)
                for bound in ("window_start", "window_end")
            }
        )

    def append_to(self, table: Destination, sink_name: str, df: DataFrame) -> None:
        """Append each micro-batch of ``df`` to a table, exactly once."""

        def append_batch(batch: DataFrame, load_id: str) -> None:
            if table.has_load(load_id):
                # Spark commits a batch's state only if the batch is evaluated, so force a no-op write.
                batch.write.format("noop").mode("append").save()
            else:
                table.append(batch, load_id)

        self.add_output(sink_name, df, append_batch)

    def for_each_batch(
        self,
        sink_name: str,
        df: DataFrame,
        handler: BatchHandler,
        mode: OutputMode = "append",
        reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> None:
        """Stage ``reduce(batch)`` as Parquet for each micro-batch, and pass it to ``handler`` if non-empty.

        The handler can safely reread and join the staged rows. Doing so on the micro-batch itself would
        recompute the stateful operator, and Spark would estimate its size from the batch's input: all
        the windows closed by one heartbeat would appear small enough to broadcast.
        """

        def process_batch(batch: DataFrame, load_id: str) -> None:
            reduced = reduce(batch)
            with self.progress.staging() as staging_dir:
                path = (staging_dir / "rows").path
                reduced.write.parquet(path)
                staged = self.spark.read.schema(reduced.schema).parquet(path)
                if not staged.isEmpty():
                    handler(staged, load_id)

        self.add_output(sink_name, df, process_batch, mode)

    def add_output(
        self,
        sink_name: str,
        df: DataFrame,
        handler: BatchHandler,
        mode: OutputMode = "append",
    ) -> None:
        """Add a sink that calls ``handler(batch, load_id)`` per micro-batch. Retries reuse the same load ID."""
        self._writers.append(self._writer(sink_name, df, handler, mode))

    def catch_up(self) -> None:
        """Process all available messages and stop, leaving incomplete windows open."""
        with self._started(availableNow=True) as run:
            for query in run.queries[: 1 if self._relay else None]:
                query.awaitTermination()
            run.wait_until_idle()

    def drain(self) -> None:
        """Process a topic that will receive no more messages, close all windows and stop."""
        # Each batch emits the windows closed by the previous one, so only the last needs a trailing empty batch.
        with self._started(empty_batches=False, processingTime="0 seconds") as run:
            end_time = self.end_of_input()
            run.wait_until_idle()
            for _ in range(0 if end_time is None else 2):
                self._heartbeats.write_json_once(f"{uuid.uuid4().hex}.json", end_time)
                run.wait_until_idle()

    def catch_up_and_close(self, epoch_seconds: int | None) -> None:
        """Process all available messages, close the windows that end by ``epoch_seconds`` and stop."""
        if self.batch_bytes is not None or self._relay:
            # Process the backlog first, or the heartbeat would be read in the first batch and close windows early.
            self.catch_up()
        self.close_windows(epoch_seconds)
        self.catch_up()

    @contextmanager
    def running(self, trigger_seconds: float = 0) -> Iterator[Callable[[], bool]]:
        """Run the job for the duration of the ``with`` block.

        Yields a function that blocks until the job is idle, and returns False if it was stopped instead.
        """
        with self._started(processingTime=f"{trigger_seconds} seconds") as run:
            yield run.wait_until_idle

    @contextmanager
    def live(
        self, heartbeat_seconds: float = 10
    ) -> Iterator[Callable[[Callable[[], object]], None]]:
        """Run the job inside the ``with`` block, closing windows with wall-clock heartbeats whenever it is idle.

        Yields a function that blocks until a condition holds, and raises if the job fails first.
        """
        shutdown_event = threading.Event()

        def send_heartbeats(wait_until_idle: Callable[[], bool]) -> None:
            pending_watermark = -math.inf
            heartbeat_paths = OwnedPaths()
            while not shutdown_event.wait(heartbeat_seconds):
                cutoff = self.overdue_time()
                if not wait_until_idle():
                    break
                heartbeat_paths.remove_all_but_newest()
                self.closed_until, pending_watermark = (
                    pending_watermark,
                    cutoff - cutoff % (self._step_seconds or 1),
                )
                # Each heartbeat creates a file, so send at most one per step, and only while a window may be open.
                if (
                    self.closed_until
                    < self._run.state_changed_at + 2 * self._open_seconds
                ):
                    with heartbeat_paths.making(
                        self._heartbeats / _heartbeat_file(pending_watermark)
                    ):
                        self.close_windows(pending_watermark)

        def wait_for(condition: Callable[[], object]) -> None:
            while not condition():
                if heartbeat_future.done():
                    raise heartbeat_future.exception() or RuntimeError(
                        f"Job {self.name!r} was stopped from outside."
                    )
                time.sleep(0.1)

        # A busy stream may never become idle, so wait for it in a background thread.
        with ThreadPoolExecutor(1) as pool, self.running(
            heartbeat_seconds / 2
        ) as wait_until_idle:
            heartbeat_future = pool.submit(send_heartbeats, wait_until_idle)
            try:
                yield wait_for
            finally:
                shutdown_event.set()

    def run_until(
        self, stop_event: threading.Event, heartbeat_seconds: float = 10
    ) -> None:
        """Run :meth:`live` until ``stop_event`` is set."""
        with self.live(heartbeat_seconds) as wait_for:
            wait_for(stop_event.is_set)

    def close_windows(self, epoch_seconds: int | None) -> None:
        """Send a heartbeat so that the next micro-batch closes the windows that end by ``epoch_seconds``."""
        if epoch_seconds is not None and self._last_window_ends:
            self._heartbeats.write_json_once(
                _heartbeat_file(epoch_seconds), epoch_seconds
            )

    def overdue_time(self) -> int:
        """Return the late-data cutoff in epoch seconds: the current time minus the allowed lateness."""
        return int(time.time()) - (self.options.lateness_seconds or 0)

    def end_of_input(self) -> int | None:
        """Return an epoch second by which every stored message's window has ended, or None if there are no windows."""
        if not self._last_window_ends:
            return None
        return (
            self.subscription.read()
            .agg(F.array_max(F.array(*self._last_window_ends)))
            .first()[0]
        )

    def _writer(
        self, sink_name: str, df: DataFrame, handler: BatchHandler, mode: OutputMode
    ) -> DataStreamWriter:
        checkpoint = self.progress / "outputs" / folder_name(sink_name)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._run.review()
            load_id = f"{checkpoint.read_json('metadata')['id']}-{batch_id}"
            # Stateful queries disable adaptive query execution, but the batch handler needs it to handle skew.
            with session_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(batch, load_id)

        writer = df.writeStream.queryName(
            f"{self.name}/{sink_name}/{uuid.uuid4().hex[:8]}"
        ).outputMode(mode)
        return writer.option("checkpointLocation", checkpoint.path).foreachBatch(
            process_batch
        )

    @contextmanager
    def _started(
        self, empty_batches: bool = True, **trigger: object
    ) -> Iterator[StreamRun]:
        """Start all queries. Sinks downstream of a relay start before it and keep running after it terminates."""
        sink_trigger = (
            {"processingTime": trigger.get("processingTime", "0 seconds")}
            if self._relay
            else trigger
        )
        writers = [writer.trigger(**sink_trigger) for writer in self._writers]
        if self._relay:
            writers.append(self._relay.trigger(**trigger))
        settings = query_settings(self.options, self.progress)
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            empty_batches
        ).lower()
        self._run = run = StreamRun()
        with ExitStack() as stack:
            stack.callback(run.review)
            # A query copies the session's settings at startup, so override them only while the queries start.
            with _START_LOCK, session_settings(self.spark, settings):
                for writer in writers:
                    run.queries = [writer.start(), *run.queries]
                    stack.callback(run.queries[0].stop)
            yield run


def _heartbeat_file(epoch_seconds: int) -> str:
    return f"{epoch_seconds}.json"


def _event_time_offset(step_seconds: int) -> int:
    """Return the number of seconds by which event time is shifted forward, a multiple of ``step_seconds``."""
    return FOREVER_SECONDS // step_seconds * step_seconds
