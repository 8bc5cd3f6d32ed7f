"""Utilities for handling large inputs and data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reviewtide.session import shared_folder

BROADCAST_BYTES = 64 * 1024 * 1024
MAX_SETTINGS_ROWS = 100_000
HOT_KEY_THRESHOLD = 0.01
SALT_COLUMN = "_salt"
NUM_SALT_BUCKETS = 1024
COPIES_PER_CHUNK = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, measured as uncompressed JSON, is small enough to broadcast."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and hint a broadcast join if it is small, otherwise a sort-merge join.

    Adaptive query execution (AQE) would also detect the size, but only after starting to shuffle the other side.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def collect_settings(settings: DataFrame) -> list[Row]:
    """Collect a manually maintained configuration table to the driver, raising if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = settings.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"A settings table may hold at most {MAX_SETTINGS_ROWS} rows.")
    return rows


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching every key whose row share exceeds ``HOT_KEY_THRESHOLD``, and at most 100 keys.

    Detection takes one pass over the key columns and shuffles only a small summary per task.
    """
    key_hash = F.xxhash64(*keys)
    return key_hash.isin(
        df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_THRESHOLD)
        .first()[0]
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], is_hot: Column, how: str
) -> DataFrame:
    """Perform an inner or left join, salting hot keys in ``df`` to distribute their rows across tasks.

    ``lookup`` must have few rows per key. AQE also splits skewed partitions, but it measures
    compressed size and so misses skew caused by large numbers of identical rows.
    """
    return (
        salt_rows(df, is_hot)
        .join(salt_lookup(lookup, is_hot), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def salt_rows(df: DataFrame, is_hot: Column) -> DataFrame:
    """Add the salt column to the large side of a :func:`salted_join`."""
    num_salts = shuffle_partitions(df.sparkSession)
    return df.withColumn(
        SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )


def salt_lookup(lookup: DataFrame, is_hot: Column) -> DataFrame:
    """Salt the lookup side of a :func:`salted_join`, replicating hot-key rows for every salt value."""
    num_salts = shuffle_partitions(lookup.sparkSession)
    return lookup.withColumn(
        SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to a single task.

    ``aggregations`` maps each output column to ``(F.sum | F.min | F.max, column)``. Groups are salted with a hash
    of ``spread_by``, and only the partial aggregates are combined. Keys must not be null.
    """
    salted = df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, SALT_COLUMN)
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregations.items()
            }
        )
    )
    return salted.join(group_totals, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing large counts across tasks."""
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk_size)))
    )
    chunk_end = F.least(F.col("_first") + (chunk_size - 1), F.col(count_col))
    # An explicit partition count stops AQE from coalescing these small partitions before the explode.
    return (
        chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn("_copy", F.explode(F.sequence("_first", chunk_end)))
        .drop(count_col, "_first", "_copy")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
