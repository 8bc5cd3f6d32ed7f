"""Tables updated incrementally from reviews. Each ``add_*`` function adds a sink to a job and returns its table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.times import HOUR
from reviewtide.operators.history import aggregate_by_url, filter_usable_rows
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.operators.statistics import merge_statistics, summarize
from reviewtide.sources.catalog import write_bucketed
from reviewtide.sources.folded import MergeOnReadTable
from reviewtide.sources.tables import Table, by_day
from reviewtide.streaming.job import StreamJob

URL_TOTALS_SCHEMA = (
    "url STRING, num_reviews BIGINT, positives BIGINT, score DOUBLE, first_date TIMESTAMP, "
    "last_date TIMESTAMP, merge_action STRING"
)
TOP_URLS_SCHEMA = "window_start TIMESTAMP, place INT, url STRING, num_reviews BIGINT, score DOUBLE, window_share DOUBLE"
NEW_URLS_SCHEMA = "url STRING, topic STRING, message_id STRING, publish_time TIMESTAMP, arrival_time TIMESTAMP, score DOUBLE"


def add_url_totals_sink(
    job: StreamJob, output_table: str, history: DataFrame
) -> MergeOnReadTable:
    """Maintain lifetime totals per URL, seeded once from ``history`` and upserted from the stream.

    ``merge_action`` is ``kept`` (history only), ``inserted`` (stream only) or ``updated`` (both).
    """
    table = MergeOnReadTable(
        job.warehouse.table(output_table, URL_TOTALS_SCHEMA), _merge_url_totals
    )
    initial_totals = aggregate_by_url(filter_usable_rows(history)).withColumn(
        "merge_action", F.lit("kept")
    )
    table.add(initial_totals, load_id="seed")
    job.for_each_batch(
        output_table,
        job.reviews().filter(F.col("url").isNotNull()),
        table.add,
        reduce=lambda reviews: summarize(reviews, "url").withColumn(
            "merge_action", F.lit("inserted")
        ),
    )
    return table


def add_top_urls_sink(
    job: StreamJob, output_table: str, top_n: int = 10, window_seconds: int = HOUR
) -> Table:
    """Maintain a leaderboard of the ``top_n`` most reviewed URLs per window, updated every micro-batch.

    Counts never decrease, so only the current leaderboard and the updated URLs need to be ranked.
    """
    table = job.warehouse.table(output_table, TOP_URLS_SCHEMA, by_day("window_start"))
    order_by = [F.desc("num_reviews"), F.asc("url")]

    def update_leaderboard(leaderboard: DataFrame, updates: DataFrame) -> DataFrame:
        is_total = F.col("url").isNull()
        totals = updates.filter(is_total).select(
            "window_start", F.col("num_reviews").alias("total")
        )
        top_updates = top_n_per_group(
            updates.filter(~is_total), ["window_start"], order_by, top_n
        )
        candidates = top_updates.unionByName(leaderboard, allowMissingColumns=True)
        latest_counts = top_n_per_group(
            candidates, ["window_start", "url"], order_by, 1
        )
        return (
            top_n_per_group(latest_counts, ["window_start"], order_by, top_n)
            .join(totals, "window_start", "left")
            .withColumn(
                "window_share",
                F.coalesce(F.col("num_reviews") / F.col("total"), "window_share"),
            )
        )

    # Duplicate each review under a null URL so that the same aggregation yields the window total.
    reviews = job.reviews().filter(F.col("url").isNotNull())
    exploded_reviews = reviews.withColumn("url", F.explode(F.array("url", F.lit(None))))
    counts = job.statistics(exploded_reviews, window_seconds).select(
        "window_start", "url", "num_reviews", "score"
    )
    job.for_each_batch(
        output_table,
        counts,
        lambda updates, load_id: table.merge(updates, update_leaderboard, load_id),
        "update",
    )
    return table


def add_new_urls_sink(
    job: StreamJob, output_table: str, history: DataFrame
) -> MergeOnReadTable:
    """Record the first review, by arrival time, of each URL that is not in ``history``.

    A URL is written again only if a later batch contains an earlier review.
    """
    table = MergeOnReadTable(
        job.warehouse.table(output_table, NEW_URLS_SCHEMA), _get_first_reviews
    )
    known_urls = write_bucketed(history.select("url").distinct(), ["url"], job.progress)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        existing = table.changes.read().join(batch, "url", "left_semi")
        first_reviews = _get_first_reviews(existing.unionByName(batch)).select(
            existing.columns
        )
        table.add(first_reviews.subtract(existing), load_id)

    job.for_each_batch(
        output_table,
        job.reviews().filter(F.col("url").isNotNull()),
        write_batch,
        reduce=lambda reviews: _get_first_reviews(reviews).join(
            known_urls, "url", "left_anti"
        ),
    )
    return table


def _merge_url_totals(parts: DataFrame) -> DataFrame:
    action = F.col("merge_action")
    merged_action = (
        F.when(F.every(action == "kept"), "kept")
        .when(F.every(action == "inserted"), "inserted")
        .otherwise("updated")
    )
    return merge_statistics(parts, "url", also=[merged_action.alias("merge_action")])


def _get_first_reviews(reviews: DataFrame) -> DataFrame:
    first_review = F.min(
        F.struct("arrival_time", "topic", "message_id", "publish_time", "score")
    )
    return (
        reviews.groupBy("url").agg(first_review.alias("first")).select("url", "first.*")
    )
