"""Volume and score trends per URL. All functions expect statistics already filtered by ``filter_usable_rows``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.scores import positive_share
from reviewtide.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    DAYS_PER_WEEK,
    micros_between,
    window_start,
)
from reviewtide.operators.history import aggregate_by_url_and_day, latest_day


def compute_rolling_week_statistics(stats: DataFrame) -> DataFrame:
    """Compute trailing seven-day statistics per URL and day, including days without reviews."""
    age = F.col("age")
    return (
        aggregate_by_url_and_day(stats)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1))))
        .withColumn("review_day", F.date_add("review_day", age))
        .filter(F.col("review_day") <= latest_day(stats))
        .groupBy("url", "review_day")
        .agg(
            F.sum(F.when(age == 0, F.col("num_reviews")).otherwise(0)).alias(
                "day_reviews"
            ),
            F.sum("num_reviews").alias("week_reviews"),
            (F.sum("positives") / F.sum("num_reviews")).alias("week_score"),
            F.count("*").cast("int").alias("active_days"),
        )
    )


def detect_volume_spikes(
    stats: DataFrame, min_days: int = 7, mad_threshold: float = 5
) -> DataFrame:
    """Return the days when a URL's volume is over ``mad_threshold`` median absolute deviations above its median."""

    def median(values: Column) -> Column:
        sorted_values = F.sort_array(values)
        size = F.size(values)
        return (
            sorted_values[F.shiftright(size - 1, 1)] / 2
            + sorted_values[F.shiftright(size, 1)] / 2
        )

    median_volume = F.col("usual_reviews")
    volumes = F.col("days.num_reviews")
    return (
        aggregate_by_url_and_day(stats)
        .groupBy("url")
        .agg(F.collect_list(F.struct("review_day", "num_reviews")).alias("days"))
        .filter(F.size("days") >= min_days)
        .withColumn("usual_reviews", median(volumes))
        .withColumn(
            "spread",
            median(F.transform(volumes, lambda volume: F.abs(volume - median_volume))),
        )
        .select("url", F.inline("days"), median_volume, "spread")
        .withColumn(
            "excess",
            (F.col("num_reviews") - median_volume) / F.greatest("spread", F.lit(1)),
        )
        .filter(F.col("excess") > mad_threshold)
    )


def compute_decayed_scores(
    stats: DataFrame, half_life_days: float = DAYS_PER_WEEK
) -> DataFrame:
    """Compute each URL's exponentially decayed score as of its latest row.

    Rows are weighted relative to the start of their day, and days relative to the URL's latest row.
    This avoids both a second pass over the rows and weights that could overflow.
    """
    half_life_micros = float(half_life_days * DAY * MICROS_PER_SECOND)

    def decayed_sum(value_col: str, time_col: str, as_of_col: str) -> Column:
        return F.sum(
            F.col(value_col)
            * F.pow(0.5, micros_between(time_col, as_of_col) / half_life_micros)
        )

    unweighted_sums = [F.sum(name).alias(name) for name in ("num_reviews", "positives")]
    daily_stats = (
        stats.withColumn("day_start", window_start("first_date", DAY))
        .groupBy("url", "day_start")
        .agg(
            *unweighted_sums,
            F.max("first_date").alias("latest"),
            decayed_sum("num_reviews", "first_date", "day_start").alias("day_reviews"),
            decayed_sum("positives", "first_date", "day_start").alias("day_positives"),
        )
    )
    decayed_score = F.least(
        F.col("decayed_positives") / F.col("decayed_reviews"), F.lit(1.0)
    )
    return (
        daily_stats.withColumn("as_of", F.max("latest").over(Window.partitionBy("url")))
        .groupBy("url", "as_of")
        .agg(
            *unweighted_sums,
            decayed_sum("day_reviews", "day_start", "as_of").alias("decayed_reviews"),
            decayed_sum("day_positives", "day_start", "as_of").alias(
                "decayed_positives"
            ),
        )
        .withColumn("decayed_score", decayed_score)
        .select(
            "url",
            "as_of",
            "num_reviews",
            "positives",
            positive_share(),
            "decayed_reviews",
            "decayed_score",
        )
    )


def detect_change_points(stats: DataFrame) -> DataFrame:
    """Find each URL's change point: the day that best separates its earlier and later scores.

    Maximizes the cumulative sum (CUSUM) of deviations from the URL's overall score, using integer arithmetic.
    """
    by_url = Window.partitionBy("url")
    preceding_days = by_url.orderBy("review_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_totals = {}
    for name, column in (("reviews", "num_reviews"), ("positives", "positives")):
        segment_totals[f"{name}_before"] = F.sum(column).over(preceding_days)
        segment_totals[f"{name}_after"] = F.sum(column).over(by_url) - F.sum(
            column
        ).over(preceding_days)

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(19,0)")

    cusum = F.abs(
        multiply("positives_before", "reviews_after")
        - multiply("positives_after", "reviews_before")
    )
    return (
        aggregate_by_url_and_day(stats)
        .withColumns(segment_totals)
        .filter(F.col("reviews_before").isNotNull())
        .withColumn(
            "place", F.row_number().over(by_url.orderBy(cusum.desc(), "review_day"))
        )
        .filter(F.col("place") == 1)
        .select(
            "url",
            F.col("review_day").alias("change_day"),
            "reviews_before",
            "reviews_after",
            (F.col("positives_before") / F.col("reviews_before")).alias("score_before"),
            (F.col("positives_after") / F.col("reviews_after")).alias("score_after"),
        )
    )
