"""Additional windowed aggregations of the review stream. Each function adds a sink to a job and returns its table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.scores import positive_share
from reviewtide.functions.sketches import hll_sketch
from reviewtide.functions.times import HOUR, MINUTE, add_seconds, window_start
from reviewtide.operators.reviews import (
    score_deliveries,
    first_deliveries,
    with_processing_time,
)
from reviewtide.operators.scaling import materialize
from reviewtide.operators.statistics import merge_statistics, rollup_windows
from reviewtide.schemas import BOUNDED_STATS_SCHEMA, STATS_COLUMNS, WINDOW_TOTALS_SCHEMA
from reviewtide.sources.folded import MergeOnReadTable
from reviewtide.sources.tables import Table, by_day, by_hour
from reviewtide.streaming.job import EVENT_TIME_COLUMN, StreamJob

SESSIONS_SCHEMA = "url STRING, session_start TIMESTAMP, session_end TIMESTAMP, num_reviews BIGINT, score DOUBLE"
DISTINCT_URLS_SCHEMA = (
    "window_start TIMESTAMP, num_reviews BIGINT, distinct_urls BIGINT"
)
REVISIONS_SCHEMA = (
    "window_start TIMESTAMP, url STRING, revision INT, as_of TIMESTAMP, timing STRING, "
    "num_reviews BIGINT, score DOUBLE, positives BIGINT"
)
FIRST_DELIVERIES_SCHEMA = (
    "topic STRING, message_id STRING, arrival_time TIMESTAMP, "
    "window_start TIMESTAMP, url STRING, processing_time BIGINT, score DOUBLE"
)
REVIEWS_BY_SECOND_SCHEMA = "window_start TIMESTAMP, url STRING, processing_time BIGINT, num_reviews BIGINT, positives BIGINT"


def add_sliding_statistics_sink(
    job: StreamJob,
    output_table: str,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
) -> Table:
    """Write per-URL statistics over sliding windows."""
    table = job.warehouse.table(
        output_table, BOUNDED_STATS_SCHEMA, by_day("window_start")
    )
    job.append_to(
        table,
        output_table,
        job.statistics(job.reviews(), window_seconds, slide_seconds=slide_seconds),
    )
    return table


def add_sessions_sink(
    job: StreamJob, output_table: str, gap_seconds: int = 5 * MINUTE
) -> Table:
    """Write per-URL statistics over session windows, split at gaps longer than ``gap_seconds``."""
    table = job.warehouse.table(output_table, SESSIONS_SCHEMA, by_day("session_start"))
    sessions = (
        job.watermarked(job.reviews(), gap_seconds + 1, step_seconds=1)
        .groupBy(F.session_window(EVENT_TIME_COLUMN, f"{gap_seconds} seconds"), "url")
        .agg(
            F.min("publish_time").alias("session_start"),
            F.max("publish_time").alias("session_end"),
            F.count("*").alias("num_reviews"),
            F.avg("score").alias("score"),
        )
    )
    job.append_to(table, output_table, sessions)
    return table


def add_multi_resolution_sinks(
    job: StreamJob, output_tables: Mapping[int, str]
) -> dict[int, Table | MergeOnReadTable]:
    """Write one statistics table per window width; every width must be a multiple of the smallest.

    Only the smallest windows are held in state. As they close, their sums are appended to the rollup
    tables, so all tables cover the same reviews after every batch.
    """
    base_width, *rollup_widths = sorted(output_tables)
    if any(width % base_width for width in rollup_widths):
        raise ValueError(
            f"The widths {rollup_widths} must be multiples of {base_width}."
        )
    tables = {
        width: job.warehouse.table(name, WINDOW_TOTALS_SCHEMA, by_day("window_start"))
        for width, name in output_tables.items()
    }
    rollup_tables = {
        width: MergeOnReadTable(
            tables[width], lambda df: merge_statistics(df, "window_start", "url")
        )
        for width in rollup_widths
    }

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        tables[base_width].append(batch_df, load_id)
        for width, table in rollup_tables.items():
            table.add(rollup_windows(batch_df, width), load_id)

    job.for_each_batch(
        output_tables[base_width],
        job.statistics(job.reviews(), base_width),
        write_batch,
    )
    return tables | rollup_tables


def add_deduplicated_statistics_sink(
    job: StreamJob, output_table: str, window_seconds: int = MINUTE
) -> MergeOnReadTable:
    """Write statistics deduplicated to each message's earliest delivery, with no time limit between duplicates.

    The stream is stateless. First deliveries are stored in the table ``<output_table>_firsts``, and each batch
    appends deltas for new messages and for the rare delivery that supersedes a later one already counted. Reviews
    are counted per second of processing time, so a retraction also corrects the first and last date.
    """
    deliveries_table = job.warehouse.table(
        f"{output_table}_firsts", FIRST_DELIVERIES_SCHEMA, by_day("arrival_time")
    )
    counts_table = job.warehouse.table(
        output_table, REVIEWS_BY_SECOND_SCHEMA, by_day("window_start")
    )
    dedup_table = MergeOnReadTable(deliveries_table, first_deliveries)
    stats_table = MergeOnReadTable(
        counts_table, _sum_deltas_by_second, _rollup_seconds_to_windows
    )
    join_keys = ["topic", "message_id"]

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        existing_df = first_deliveries(
            deliveries_table.read().join(batch_df, join_keys, "left_semi")
        )
        joined_df = batch_df.join(
            existing_df.select(*join_keys, F.struct("*").alias("known")),
            join_keys,
            "left",
        )
        upserts = materialize(
            joined_df.filter(
                F.isnull("known")
                | (F.col("arrival_time") < F.col("known.arrival_time"))
            )
        )
        additions = upserts.drop("known").withColumn("num_reviews", F.lit(1))
        retractions = upserts.filter(F.isnotnull("known")).select(
            "known.*", F.lit(-1).alias("num_reviews")
        )
        deltas = additions.unionByName(retractions).filter(F.isnotnull("score"))
        positives = F.col("num_reviews") * F.col("score").cast("bigint")
        # Write the deduplication table last, so a batch retried between the two writes computes the same deltas.
        stats_table.add(
            _sum_deltas_by_second(deltas.withColumn("positives", positives)), load_id
        )
        dedup_table.add(upserts, load_id)

    deliveries = with_processing_time(
        score_deliveries(job.messages()), job.options.clock
    )
    deliveries = deliveries.withColumn(
        "window_start", window_start("publish_time", window_seconds)
    )
    job.for_each_batch(
        output_table,
        deliveries.select(*deliveries_table.schema.names),
        write_batch,
        reduce=first_deliveries,
    )
    return stats_table


def add_distinct_urls_sink(
    job: StreamJob, output_table: str, window_seconds: int = HOUR
) -> Table:
    """Write exact review counts and approximate distinct URL counts, using one HyperLogLog sketch per window."""
    table = job.warehouse.table(
        output_table, DISTINCT_URLS_SCHEMA, by_day("window_start")
    )
    counts = (
        job.watermarked(job.reviews().filter(F.col("url").isNotNull()), window_seconds)
        .groupBy(F.window(EVENT_TIME_COLUMN, f"{window_seconds} seconds"))
        .agg(
            window_start(F.min("publish_time"), window_seconds).alias("window_start"),
            F.count("*").alias("num_reviews"),
            F.hll_sketch_estimate(hll_sketch("url")).alias("distinct_urls"),
        )
    )
    job.append_to(table, output_table, counts)
    return table


def add_window_revisions_sink(
    job: StreamJob,
    output_table: str,
    window_seconds: int = HOUR,
    slot_seconds: int = 10 * MINUTE,
) -> Table:
    """Write a changelog with the running totals of every window updated in each arrival-time slot.

    The watermark is based on arrival time, so a review is never too late for its window. Only open
    slots are held in state; previous totals are read from the hourly changelog partitions a batch affects.
    """
    table = job.warehouse.table(output_table, REVISIONS_SCHEMA, by_hour("window_start"))
    reviews = job.reviews().withColumn(
        "published_in", window_start("publish_time", window_seconds)
    )
    slot_stats = job.statistics(
        reviews, slot_seconds, ["published_in", "url"], "arrival_time"
    ).select(
        F.col("published_in").alias("window_start"),
        "url",
        F.col("window_end").alias("as_of"),
        "num_reviews",
        "positives",
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        changelog = table.read(table.folders_touched_by(batch_df))
        changed_keys = batch_df.select(F.struct("window_start", "url").alias("key"))
        changelog = changelog.join(
            changed_keys, F.struct("window_start", "url") == F.col("key"), "left_semi"
        )
        table.append(
            _compute_next_revisions(changelog, batch_df, window_seconds).hint(
                "rebalance", "window_start"
            ),
            load_id,
        )

    job.for_each_batch(output_table, slot_stats, write_batch)
    return table


def _compute_next_revisions(
    changelog: DataFrame, slot_stats: DataFrame, window_seconds: int
) -> DataFrame:
    cumulative_cols = ("revision", "num_reviews", "positives")
    latest_df = changelog.groupBy("window_start", "url").agg(
        *(F.max(name).alias(name) for name in cumulative_cols)
    )
    # The latest logged revision has a null as_of here, so it sorts first and seeds the running totals.
    cumulative_window = Window.partitionBy("window_start", "url").orderBy("as_of")
    window_end = add_seconds("window_start", window_seconds)
    timing = F.when(F.col("as_of") < window_end, "early").when(
        F.col("as_of") > window_end, "late"
    )
    return (
        slot_stats.withColumn("revision", F.lit(1))
        .unionByName(latest_df, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in cumulative_cols}
        )
        .filter(F.col("as_of").isNotNull())
        .select("*", positive_share(), timing.otherwise("on_time").alias("timing"))
    )


def _sum_deltas_by_second(deltas: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("num_reviews", "positives"))
    totals = deltas.groupBy("window_start", "url", "processing_time").agg(*sum_exprs)
    return totals.filter((F.col("num_reviews") != 0) | (F.col("positives") != 0))


def _rollup_seconds_to_windows(seconds: DataFrame) -> DataFrame:
    partial_stats = seconds.withColumns(
        dict.fromkeys(
            ["first_date", "last_date"], F.timestamp_seconds("processing_time")
        )
    )
    return merge_statistics(partial_stats, "window_start", "url").select(
        "window_start", *STATS_COLUMNS
    )
