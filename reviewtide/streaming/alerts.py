"""Alerts computed from closed windows. Each ``add_*`` function adds a sink to a job and returns its table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.scores import (
    has_low_positive_share,
    positive_share,
    share_z_score,
)
from reviewtide.functions.times import HOUR, MINUTE
from reviewtide.models.manipulation import TrafficBaseline
from reviewtide.operators.history import aggregate_by_url, filter_usable_rows
from reviewtide.operators.scaling import materialize
from reviewtide.sources.folded import MergeOnReadTable
from reviewtide.sources.tables import Table, by_day
from reviewtide.streaming.job import StreamJob

LOW_SCORE_RUNS_SCHEMA = "url STRING, alert_start TIMESTAMP, alert_end TIMESTAMP, low_minutes INT, num_reviews BIGINT, positives BIGINT"
DEVIATIONS_SCHEMA = "window_start TIMESTAMP, url STRING, num_reviews BIGINT, score DOUBLE, baseline DOUBLE, z_score DOUBLE"
MANIPULATION_SCORES_SCHEMA = (
    "window_start TIMESTAMP, url STRING, num_reviews BIGINT, score DOUBLE, usual_reviews DOUBLE, "
    "usual_score DOUBLE, flood_score DOUBLE, stuffing_score DOUBLE, manipulation_score DOUBLE, suspicious BOOLEAN"
)


def add_low_score_runs_sink(
    job: StreamJob, output_table: str, min_reviews: int = 3, max_share: float = 0.25
) -> MergeOnReadTable:
    """Maintain one row per URL and run of consecutive low-score minutes. See :func:`filter_sustained_runs`.

    Each micro-batch appends its own runs, and adjacent runs are merged on read.
    """
    table = MergeOnReadTable(
        job.warehouse.table(output_table, LOW_SCORE_RUNS_SCHEMA, by_day("alert_start")),
        _merge_adjacent_runs,
    )
    low_score_minutes = (
        job.statistics(job.reviews().filter(F.col("url").isNotNull()), MINUTE)
        .filter(has_low_positive_share(min_reviews, max_share))
        .withColumnsRenamed({"window_start": "alert_start", "window_end": "alert_end"})
        .withColumn("low_minutes", F.lit(1))
    )
    job.for_each_batch(
        output_table,
        low_score_minutes,
        lambda batch, load_id: table.add(_merge_adjacent_runs(batch), load_id),
    )
    return table


def filter_sustained_runs(runs: DataFrame, min_minutes: int = 3) -> DataFrame:
    """Return the runs long enough to alert on. Shorter runs are stored too, as later batches may extend them."""
    return (
        runs.filter(F.col("low_minutes") >= min_minutes)
        .select("*", positive_share())
        .drop("positives")
    )


def add_baseline_deviations_sink(
    job: StreamJob,
    output_table: str,
    history: DataFrame,
    window_seconds: int = HOUR,
    min_reviews: int = 10,
) -> Table:
    """Write each URL's z-score against its historical baseline, for windows with at least ``min_reviews``.

    The baseline uses add-one (Laplace) smoothing so that it is never exactly 0 or 1.
    """
    table = job.warehouse.table(output_table, DEVIATIONS_SCHEMA, by_day("window_start"))
    baseline = (F.col("positives") + 1) / (F.col("num_reviews") + 2)
    baselines = materialize(
        aggregate_by_url(filter_usable_rows(history)).select(
            "url", baseline.alias("baseline")
        )
    )
    window_stats = job.statistics(job.reviews(), window_seconds)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        z_score = share_z_score(F.col("score"), F.col("baseline"), F.col("num_reviews"))
        table.append(
            batch.join(baselines, "url").withColumn("z_score", z_score), load_id
        )

    job.for_each_batch(
        output_table,
        window_stats.filter(F.col("num_reviews") >= min_reviews),
        write_batch,
    )
    return table


def add_manipulation_scores_sink(
    job: StreamJob, output_table: str, baseline: TrafficBaseline
) -> Table:
    """Score each URL's one-minute windows for flooding and vote stuffing as they close."""
    table = job.warehouse.table(
        output_table, MANIPULATION_SCORES_SCHEMA, by_day("window_start")
    )
    reviews = job.reviews().filter(F.col("url").isNotNull())
    job.for_each_batch(
        output_table,
        job.statistics(reviews, MINUTE).select(
            "window_start", "url", "num_reviews", "positives", "score"
        ),
        lambda batch, load_id: table.append(baseline.score(batch), load_id),
    )
    return table


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs per URL. Skew is bounded because each URL has at most one row per minute."""
    url_window = Window.partitionBy("url").orderBy("alert_start")
    is_new_run = ~F.lag("alert_end").over(url_window).eqNullSafe(F.col("alert_start"))
    return (
        runs.withColumn("is_new_run", is_new_run)
        .withColumn("run", F.count_if("is_new_run").over(url_window))
        .groupBy("url", "run")
        .agg(
            F.min("alert_start").alias("alert_start"),
            F.max("alert_end").alias("alert_end"),
            *(
                F.sum(name).alias(name)
                for name in ("low_minutes", "num_reviews", "positives")
            ),
        )
    )
