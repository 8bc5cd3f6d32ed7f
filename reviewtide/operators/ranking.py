"""Rank rows without sorting an entire table or a skewed group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.operators.scaling import materialize


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank in ``place``.

    Spark applies a limit on ``row_number`` inside each task before the shuffle, so a skewed group
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add ``place`` and the ``running_total`` and ``grand_total`` of ``value_col``. The ordering must have no ties.

    Rows are range-partitioned. Each partition is numbered independently and offset by the totals
    of the preceding partitions. The offsets table has one row per shuffle partition.
    """
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    cumulative_window = Window.orderBy("_range")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.sum(value_col).alias("amount"))
        .select(
            "_range",
            (F.sum("rows").over(cumulative_window) - F.col("rows")).alias(
                "_rows_before"
            ),
            (F.sum("amount").over(cumulative_window) - F.col("amount")).alias(
                "_amount_before"
            ),
            F.sum("amount").over(global_window).alias("grand_total"),
        )
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(partition_window)).alias("place"),
        (F.col("_amount_before") + F.sum(value_col).over(partition_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
