"""Spark runtime helpers for the corpus operators: code distribution, intermediate storage and skew-safe joins."""

import io
import math
import pickle
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache, reduce
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.operators.scaling import (
    fits_broadcast,
    build_hot_key_condition,
    materialize,
    salted_join,
    shuffle_partitions,
)
from reviewtide.session import session_settings, shared_folder

Summary = TypeVar("Summary")
FAN_IN = 16
# ASCII whitespace, for use in a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    _distribute_package_once(spark.sparkContext, shared_folder(spark))


@cache
def _distribute_package_once(sc: SparkContext, shared_dir: str) -> None:
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    file_system, path = _get_hadoop_fs_and_path(
        sc, f"{shared_dir}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with closing(file_system.create(path)) as stream:
        stream.write(zip_buffer.getvalue())
    sc.addPyFile(file_system.makeQualified(path).toString())


def _get_hadoop_fs_and_path(sc: SparkContext, location: str):
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class Workspace:
    """Stores a run's intermediate tables in a new subdirectory of the shared folder, so they survive executor loss."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
        self._names: dict[DataFrame, str] = {}
        self._catalog_entries: list[str] = []

    def save(
        self, df: DataFrame, *partition_by: str, spread_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back.

        Data partitioned on ``spread_by`` with :func:`repartition_for_compute` is bucketed, so it keeps its partitioning
        on read without a shuffle. Spark only supports bucketing for catalog tables, so these are registered there.
        """
        name = uuid.uuid4().hex
        path = f"{self._folder}/{name}"
        writer = df.write.partitionBy(*partition_by).options(**_TABLE_OPTIONS)
        if spread_by:
            table_name = f"spark_catalog.default.corpus_{name}"
            self._catalog_entries.append(table_name)
            file_system, location = _get_hadoop_fs_and_path(
                self.spark.sparkContext, path
            )
            writer.option("path", file_system.makeQualified(location).toString())
            writer.bucketBy(shuffle_partitions(self.spark), spread_by).saveAsTable(
                table_name, "parquet"
            )
            # Alias the columns because a union ignores the partitioning of table-qualified columns.
            saved_df = self.spark.table(table_name).select(
                *(F.col(column).alias(column) for column in df.columns)
            )
        else:
            writer.parquet(path)
            saved_df = self.spark.read.schema(df.schema).parquet(path)
        self._names[saved_df] = name
        return saved_df

    def drop(self, saved_df: DataFrame, partition: str = "") -> None:
        """Delete the files of a table returned by :meth:`save`, or of one of its ``column=value`` partitions."""
        self._remove(f"{self._names[saved_df]}/{partition}")

    def close(self) -> None:
        for table_name in self._catalog_entries:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self._remove("")

    def _remove(self, relative_path: str) -> None:
        file_system, path = _get_hadoop_fs_and_path(
            self.spark.sparkContext, f"{self._folder}/{relative_path}"
        )
        file_system.delete(path, True)


# A single row can be several megabytes, so check the writer's buffer size after every row and use
# small row groups to bound reader memory.
_TABLE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a :class:`Workspace` that is deleted on exit. While it is open, each action cleans up its shuffle files."""
    distribute_package(spark)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        with closing(Workspace(spark)) as scratch:
            yield scratch


def serialize(value: Any) -> bytes:
    """Pickle and compress task-local data for storage in a binary column."""
    return zstandard.compress(pickle.dumps(value, pickle.HIGHEST_PROTOCOL), 1)


def deserialize(payload: bytes) -> Any:
    return pickle.loads(zstandard.decompress(payload))


def tree_aggregate(
    df: DataFrame,
    summarize_partition: Callable[[Iterator[pa.RecordBatch]], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Aggregate ``df`` into one bounded-size summary, merging per-partition summaries with a tree reduction."""
    distribute_package(df.sparkSession)

    def compute_partial(batches):
        yield pa.record_batch({"summary": [serialize(summarize_partition(batches))]})

    def merge_partials(batches):
        summaries = (
            deserialize(summary.as_py())
            for batch in batches
            for summary in batch["summary"]
        )
        if (initial := next(summaries, None)) is not None:
            yield pa.record_batch(
                {"summary": [serialize(reduce(merge, summaries, initial))]}
            )

    summaries, num_partitions = df.mapInArrow(compute_partial, "summary BINARY"), max(
        2, shuffle_partitions(df.sparkSession)
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_partials, "summary BINARY"
        )
    result_rows = summaries.collect()
    return (
        deserialize(result_rows[0].summary)
        if result_rows
        else summarize_partition(iter(()))
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.Table]:
    """Rebatch a task's rows in order, yielding a table as soon as its size reaches or exceeds ``target_size``."""
    buffer, buffered_size = [], 0
    for batch in batches:
        start = 0
        for row_index, size in enumerate(get_row_sizes(batch).tolist()):
            buffered_size += size
            if buffered_size >= target_size:
                yield pa.Table.from_batches([*buffer, batch[start : row_index + 1]])
                buffer = []
                buffered_size = 0
                start = row_index + 1
        buffer.append(batch[start:])
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key. Broadcast it if it is small enough; otherwise salt the hot keys."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(
        df, lookup, join_keys, build_hot_key_condition(df, join_keys), how
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def to_lossless_json(row: Column) -> Column:
    """Serialize a struct to JSON for hashing. Keep microseconds, as the default milliseconds would cause collisions."""
    return F.to_json(row, _MICROSECOND_TIMESTAMP_OPTIONS)


def row_struct() -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unwrap_row_struct(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the struct from :func:`row_struct` and add ``new_columns``, replacing any columns with the same name."""
    row = reduce(
        lambda acc, name: acc.withField(name, new_columns[name]),
        new_columns,
        F.col("row"),
    )
    return df.select(row.alias("row")).select("row.*")
