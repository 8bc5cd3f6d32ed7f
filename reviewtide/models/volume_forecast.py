"""One-week-ahead forecast of daily review volume per URL.

The model forecasts a weekly total and distributes it using the URL's day-of-week seasonality. Both are
regularized by a daily pseudo-count (the ``caution`` column): low-volume URLs shrink toward their long-run
level with no seasonality, while high-volume URLs keep their recent level and full seasonality. The
pseudo-count is tuned by backtesting. Spikes are clipped first, and days before a URL's first review are excluded.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.times import DAYS_PER_WEEK
from reviewtide.operators.history import aggregate_by_url_and_day, latest_day
from reviewtide.operators.scaling import materialize

REGULARIZATION_GRID = (25.0, 100.0, 400.0)
# Daily volume is capped at the URL's weekly peak * SPIKE_FACTOR + SPIKE_ALLOWANCE.
SPIKE_FACTOR = 1.3
SPIKE_ALLOWANCE = 10


def forecast_latest_week(usable_stats: DataFrame) -> DataFrame:
    """Forecast the latest seven days from earlier data, alongside actuals and a previous-week naive baseline."""
    volumes = materialize(_daily_volumes(usable_stats))
    pseudo_count = _select_regularization(
        _forecast_holdout(volumes, 2 * DAYS_PER_WEEK, REGULARIZATION_GRID)
    )
    return _forecast_holdout(volumes, DAYS_PER_WEEK, [pseudo_count]).select(
        "url", "review_day", "actual_reviews", "naive_reviews", "forecast_reviews"
    )


def _daily_volumes(usable_stats: DataFrame) -> DataFrame:
    """Collect each URL's nonzero daily ``volumes``, with ``age`` in days before the table's ``latest_day``."""
    return (
        aggregate_by_url_and_day(usable_stats)
        .withColumn("latest_day", latest_day(usable_stats))
        .withColumn("age", F.date_diff("latest_day", "review_day"))
        .groupBy("url", "latest_day")
        .agg(
            F.collect_list(F.struct("age", "num_reviews")).alias("volumes"),
            F.max("age").alias("oldest"),
        )
    )


def _select_regularization(backtest: DataFrame) -> float:
    """Return the pseudo-count with the lowest squared error, or the largest one if the backtest is empty."""
    # Cast to single precision so that ties are not broken by floating-point summation order.
    error = (
        F.sum((F.col("forecast_reviews") - F.col("actual_reviews")) ** 2)
        .cast("float")
        .alias("error")
    )
    best = (
        backtest.groupBy("caution")
        .agg(error)
        .orderBy("error", F.desc("caution"))
        .first()
    )
    return best.caution if best else max(REGULARIZATION_GRID)


def _forecast_holdout(
    volumes: DataFrame, holdout_days: int, pseudo_counts: Sequence[float]
) -> DataFrame:
    """Hold out the latest days and forecast their first week, returning one row per URL, pseudo-count and day."""
    pseudo_count = F.col("caution")
    train_days = F.col("oldest") + (1 - holdout_days)
    # The weekly peak is the n-th largest daily volume, where n is the number of training weeks, rounded up.
    weekly_peak = F.get(
        F.sort_array("known.num_reviews", asc=False),
        ((train_days - 1) / DAYS_PER_WEEK).cast("int"),
    )
    volume_cap = F.zeroifnull(weekly_peak) * SPIKE_FACTOR + SPIKE_ALLOWANCE

    def sum_clipped(age_filter: Callable[[Column], Column]) -> Column:
        """Sum clipped training volumes whose age, relative to the last training day, passes ``age_filter``."""
        matching_days = F.filter(
            "known", lambda day: age_filter(day.age - holdout_days)
        )
        return _array_sum(
            F.transform(matching_days, lambda day: F.least(day.num_reviews, "ceiling"))
        )

    def seasonal_factor(weekday: Column) -> Column:
        total = sum_clipped(lambda age: age % DAYS_PER_WEEK == weekday)
        num_days = F.ceil((train_days - weekday) / DAYS_PER_WEEK)
        return (total + pseudo_count) / (F.col("usual_day") * num_days + pseudo_count)

    def volume_at(age: Column) -> Column:
        return F.zeroifnull(
            F.get(
                "volumes.num_reviews",
                F.array_position("volumes.age", age).cast("int") - 1,
            )
        )

    overall_avg = F.col("usual_day")
    recent_avg = F.col("recent_day")
    recent_weight = F.greatest(overall_avg, recent_avg) / (
        F.greatest(overall_avg, recent_avg) + pseudo_count
    )
    age = F.col("weekday") + (holdout_days - DAYS_PER_WEEK)
    return (
        volumes.filter(train_days > 0)
        .withColumn(
            "known",
            F.sort_array(F.filter("volumes", lambda day: day.age >= holdout_days)),
        )
        .withColumn("ceiling", volume_cap)
        .withColumn(
            "usual_day",
            sum_clipped(lambda age: age >= 0)
            / F.greatest(train_days, F.lit(DAYS_PER_WEEK)),
        )
        .withColumn(
            "recent_day", sum_clipped(lambda age: age < DAYS_PER_WEEK) / DAYS_PER_WEEK
        )
        .withColumn("caution", F.explode(F.lit(list(pseudo_counts))))
        .withColumn(
            "rhythm", F.transform(F.lit(list(range(DAYS_PER_WEEK))), seasonal_factor)
        )
        .withColumn(
            "level",
            (overall_avg + recent_weight * (recent_avg - overall_avg))
            * DAYS_PER_WEEK
            / _array_sum(F.col("rhythm")),
        )
        .select("*", F.posexplode("rhythm").alias("weekday", "factor"))
        .select(
            "url",
            pseudo_count,
            F.date_sub("latest_day", age).alias("review_day"),
            volume_at(age).alias("actual_reviews"),
            volume_at(age + DAYS_PER_WEEK).alias("naive_reviews"),
            (F.col("level") * F.col("factor")).alias("forecast_reviews"),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
