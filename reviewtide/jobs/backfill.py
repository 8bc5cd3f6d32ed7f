"""Batch backfills of review statistics from stored messages."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.times import HOUR, MINUTE, utc_date
from reviewtide.operators.reviews import (
    parse_reviews,
    parse_and_score_reviews,
    with_processing_time,
    with_score,
)
from reviewtide.operators.scaling import materialize
from reviewtide.operators.statistics import merge_statistics, compute_window_statistics
from reviewtide.schemas import MESSAGE_COLUMNS, STATS_COLUMNS, WINDOW_TOTALS_SCHEMA
from reviewtide.session import run_concurrently
from reviewtide.sources.tables import LOAD_COLUMN, Destination, Table, route_to_tables

CORRECTED_STATS_SCHEMA = f"{WINDOW_TOTALS_SCHEMA}, revisions INT"
FAILED_RUNS_SCHEMA = "topic STRING, publish_day DATE, invalid_rows BIGINT, message_id STRING, reason STRING"

_RUN_KEY = ["topic", "publish_day"]


def append_statistics(
    messages_df: DataFrame,
    table: Destination,
    quarantine_table: Table,
    rejects_table: Table,
    window_seconds: float = MINUTE,
    load_id: str | None = None,
) -> None:
    """Append window statistics for ``messages_df`` to ``table`` and invalid messages to ``quarantine_table``.

    Rows with a null in a required column go to ``rejects_table``.
    All outputs come from a single scan: each invalid message passes through the aggregation as its own group.
    Its duplicates are counted per input partition to avoid skew, then exploded back into individual rows.
    """
    is_valid = F.col("reason").isNull()
    message_struct = F.struct(
        *MESSAGE_COLUMNS, "reason", F.spark_partition_id().alias("partition")
    )
    parsed_df = _parse_and_score_messages(messages_df).withColumn(
        "invalid", F.when(~is_valid, message_struct)
    )
    stats_df = compute_window_statistics(
        parsed_df, window_seconds, ["url", "invalid"]
    ).select("*", "invalid.*")
    repeat_count = F.when(is_valid, 1).otherwise(F.col("num_reviews").cast("int"))
    exploded_df = stats_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(True), repeat_count))
    )
    conformed_df = table.fit(exploded_df, STATS_COLUMNS).withColumn(
        "table_folder", F.lit(table.location.path)
    )
    table_index = (
        F.when(~is_valid, 1).when(F.col("violation").isNotNull(), 2).otherwise(0)
    )
    tables = (
        [table, quarantine_table, rejects_table]
        if table.required_columns
        else [table, quarantine_table]
    )
    route_to_tables(conformed_df, table_index, tables, load_id)


def replace_statistics(
    messages_df: DataFrame, table: Table, window_seconds: float = HOUR
) -> None:
    """Overwrite the daily partitions of ``table`` covered by ``messages_df``, so reruns are idempotent."""
    table.replace_partitions(
        compute_window_statistics(parse_and_score_reviews(messages_df), window_seconds)
    )


def merge_increment(totals_df: DataFrame, table: Table, increment_id: str) -> None:
    """Merge incremental window statistics into a ``CORRECTED_STATS_SCHEMA`` table, once per ``increment_id``."""

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            new_df.withColumn("revisions", F.lit(1)).select(*existing_df.columns)
        )
        return merge_statistics(
            combined_df,
            "window_start",
            "url",
            also=[F.sum("revisions").alias("revisions")],
        )

    table.merge(totals_df, merge_totals, increment_id)


def merge_daily_arrivals(
    messages_df: DataFrame, table: Table, window_seconds: float = HOUR
) -> None:
    """Merge one complete arrival day at a time, so late-arriving reviews update their original windows.

    Messages are parsed once for all days. Days already merged into the table are skipped.
    """
    reviews_df = parse_and_score_reviews(messages_df).withColumn(
        "arrived", utc_date("arrival_time")
    )
    totals_df = compute_window_statistics(
        reviews_df, window_seconds, ["url", "arrived"]
    )
    with table.location.staging() as staging_dir:
        totals_df.write.partitionBy("arrived").parquet(staging_dir.path)
        reader = messages_df.sparkSession.read.schema(totals_df.drop("arrived").schema)
        for partition in staging_dir.find("arrived=*"):
            merge_increment(
                reader.parquet((staging_dir / partition).path),
                table,
                partition.replace("=", "-"),
            )


def load_valid_runs(
    messages_df: DataFrame,
    table: Table,
    failures_table: Table,
    load_id: str | None = None,
) -> DataFrame:
    """Load per-minute statistics for each run (topic and day), skipping runs that contain an invalid message.

    Each valid run is committed as a separate load to the standard statistics ``table``. Each failed run is recorded
    in ``failures_table`` (``FAILED_RUNS_SCHEMA``) with one sample invalid message. Returns a report of every run
    and what it wrote to ``table``.
    """
    load_id = load_id or uuid.uuid4().hex
    validation_error = F.when(
        F.col("reason").isNotNull(), F.struct("message_id", "reason")
    )
    parsed_df = _parse_and_score_messages(messages_df).withColumn(
        "offence", validation_error
    )
    stats_df = materialize(
        compute_window_statistics(parsed_df, MINUTE, ["topic", "url", "offence"])
        .withColumn("publish_day", utc_date("window_start"))
        .select(*_RUN_KEY, *table.schema.names, "offence")
    )
    failed_runs_df = (
        stats_df.filter(F.col("offence").isNotNull())
        .groupBy(*_RUN_KEY)
        .agg(
            F.sum("num_reviews").alias("invalid_rows"),
            F.min("offence").alias("offence"),
        )
    )
    failures_table.append(failed_runs_df.select("*", "offence.*"), load_id)
    run_load_id = F.concat_ws(
        "-", "publish_day", F.sha2(F.concat_ws("/", F.lit(load_id), "topic"), 256)
    ).alias(LOAD_COLUMN)
    valid_df = stats_df.join(
        failures_table.read_load(load_id), _RUN_KEY, "left_anti"
    ).select(run_load_id, *table.schema.names)
    with table.location.staging() as staging_dir:
        output_df = valid_df.withColumns(
            {name: table.partitioning.value for name in table.partition_columns}
        )
        writer = output_df.hint("rebalance", LOAD_COLUMN).write.partitionBy(
            LOAD_COLUMN, *table.partition_columns
        )
        writer.parquet(staging_dir.path)
        runs = staging_dir.find(f"{LOAD_COLUMN}=*")
        run_concurrently(
            messages_df.sparkSession,
            [
                partial(table.adopt, staging_dir / run, run.partition("=")[2])
                for run in runs
            ],
        )
    return _build_run_report(
        stats_df,
        table.scan().join(
            stats_df.select(*_RUN_KEY).distinct().select("*", run_load_id), LOAD_COLUMN
        ),
    )


def _build_run_report(stats_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    count_columns = ("deliveries", "invalid_rows", "rows_written", "reviews_written")
    num_reviews = F.col("num_reviews")
    received_df = stats_df.select(
        *_RUN_KEY,
        num_reviews.alias("deliveries"),
        F.when(F.col("offence").isNotNull(), num_reviews).alias("invalid_rows"),
    )
    written_df = loaded_df.select(
        *_RUN_KEY, F.lit(1).alias("rows_written"), num_reviews.alias("reviews_written")
    )
    return (
        received_df.unionByName(written_df, allowMissingColumns=True)
        .groupBy(*_RUN_KEY)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .filter(F.col("deliveries") > 0)
        .select(
            *_RUN_KEY,
            *count_columns[:2],
            (F.col("invalid_rows") == 0).alias("loaded"),
            *count_columns[2:],
        )
    )


def _parse_and_score_messages(messages_df: DataFrame) -> DataFrame:
    return with_processing_time(with_score(parse_reviews(messages_df)), "arrival_time")
