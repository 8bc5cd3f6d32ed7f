"""Utilities for replaying stored messages as a stream."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.sources.broker import FolderTopic, commit_files
from reviewtide.streaming.job import StreamJob
from reviewtide.streaming.options import BATCH_BYTES_PER_CORE, StreamOptions

# For incremental replay: each part is one micro-batch, which closes the windows that end before its last message.
INCREMENTAL_REPLAY_OPTIONS = StreamOptions(
    lateness_seconds=0, clock="arrival_time", batch_bytes_per_core=None
)


def replay_options(topic: FolderTopic) -> StreamOptions:
    """Return options that replay the topic with no late messages, using ``arrival_time`` as the clock.

    The backlog is read in bounded micro-batches with the minimum allowed lateness its files require,
    so windows close during the replay and state does not grow with the backlog.
    """
    lateness_seconds = measure_max_lateness(
        topic.read(), "publish_time", "arrival_time"
    )
    return StreamOptions(lateness_seconds, "arrival_time", BATCH_BYTES_PER_CORE)


def windowless_options() -> StreamOptions:
    """Return replay options for a job without windows, which does not need lateness to be measured."""
    return StreamOptions(None, "arrival_time", BATCH_BYTES_PER_CORE)


def measure_max_lateness(df: DataFrame, *time_cols: str) -> int:
    """Return the maximum seconds a row can lag behind previously streamed files in any of ``time_cols``.

    Spark streams whole files in order of modification time, breaking ties arbitrarily.
    Only one aggregated row per modification time is sorted.
    """
    file_hash = F.xxhash64("_metadata.file_path")
    time_ranges = df.groupBy(
        F.col("_metadata.file_modification_time").alias("modified")
    ).agg(
        (F.min(file_hash) != F.max(file_hash)).alias("is_tie"),
        F.array(
            *(
                F.struct(F.min(col).alias("first"), F.max(col).alias("last"))
                for col in time_cols
            )
        ).alias("spans"),
    )
    preceding_window = (
        Window.partitionBy("clock")
        .orderBy("modified")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_seen_time = F.greatest(
        F.max("span.last").over(preceding_window),
        F.when(F.col("is_tie"), F.col("span.last")),
    )
    lags = time_ranges.select("*", F.posexplode("spans").alias("clock", "span")).select(
        (F.unix_seconds(max_seen_time) - F.unix_seconds("span.first") + 1).alias("lag")
    )
    return max(lags.agg(F.max("lag")).first()[0] or 0, 1)


def deliver_in_parts(
    messages: DataFrame, part: Column, topic: FolderTopic
) -> Iterator[bool]:
    """Publish messages to a topic one part at a time, in ascending order of the integer ``part``.

    After each part, yields whether it was the last. The messages are read and written only once.
    """
    with topic.location.staging() as staging_dir:
        messages.withColumn("part", part).write.partitionBy("part").parquet(
            staging_dir.path
        )
        partition_dirs = sorted(
            staging_dir.find("part=*"), key=lambda name: int(name.removeprefix("part="))
        )
        for partition_dir in partition_dirs:
            commit_files(staging_dir / partition_dir, topic.location)
            yield partition_dir == partition_dirs[-1]


def replay_in_parts(job: StreamJob, messages: DataFrame, part: Column) -> None:
    """Run a job once per part, each time resuming from its checkpoint. The last run closes all windows."""
    for is_last in deliver_in_parts(messages, part, job.subscription.topic):
        if is_last:
            job.catch_up_and_close(job.end_of_input())
        else:
            job.catch_up()


def time_slices(messages: DataFrame, stored_bytes: int) -> Column:
    """Return a part number that buckets messages by publish time into two or more even parts that each fit a batch."""
    batch_bytes = (
        messages.sparkSession.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    )
    num_parts = 1 + max(1, math.ceil(stored_bytes / batch_bytes))
    micros = F.unix_micros("publish_time")
    boundaries = messages.agg(
        F.percentile_approx(micros, [i / num_parts for i in range(1, num_parts)])
    ).first()[0]
    return F.size(
        F.filter(
            F.lit(sorted(set(boundaries or [0]))), lambda boundary: boundary < micros
        )
    )
