"""Read a landing directory where each file is one message, regardless of its name, age or size.

Spark's file sources list files on a single node, and skip empty files and names starting with a dot
or an underscore. To avoid this, executor tasks list and read the files through PyArrow file systems.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewtide.operators.scaling import materialize, shuffle_partitions
from reviewtide.sources.locations import Location

# A task emits a record batch once its buffered file contents reach this size.
BATCH_BYTES = 16 << 20
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


def read_message_folder(folder: Location) -> DataFrame:
    """Read files recursively, one row per file: relative ``file_path``, ``file_bytes`` and ``modified_at``."""
    return read_files(folder, list_files(folder))


def list_files(folder: Location) -> DataFrame:
    """List each file's relative ``file_path`` and ``modified_at``, scanning each directory level in parallel."""
    uri = _arrow_uri(folder)
    num_partitions = shuffle_partitions(folder.spark)

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for parent in (
            path for batch in batches for path in batch["parent"].to_pylist()
        ):
            file_infos = file_system.get_file_info(fs.FileSelector(f"{root}/{parent}"))
            entries = [
                dict(
                    zip(
                        _LISTING_SCHEMA.names,
                        (
                            parent + entry.base_name,
                            (entry.mtime_ns or 0) // 1000,
                            not entry.is_file,
                        ),
                    )
                )
                for entry in file_infos
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield from pa.Table.from_pylist(entries, _LISTING_SCHEMA).to_batches(10_000)

    parents_df = folder.spark.range(0, 1, numPartitions=1).select(
        F.lit("").alias("parent")
    )
    listing_df = None
    while True:
        level_df = materialize(
            parents_df.mapInArrow(list_folders, from_arrow_schema(_LISTING_SCHEMA))
        )
        listing_df = level_df if listing_df is None else listing_df.union(level_df)
        if level_df.where("is_folder").isEmpty():
            return listing_df.where(~F.col("is_folder")).drop("is_folder")
        parents_df = (
            level_df.where("is_folder")
            .select(F.concat("file_path", F.lit("/")).alias("parent"))
            .repartition(num_partitions)
        )


def read_files(folder: Location, listing_df: DataFrame) -> DataFrame:
    """Add ``file_bytes`` to the output of :func:`list_files`. Fails if a file was deleted after being listed."""
    uri = _arrow_uri(folder)

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                with file_system.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].add_column(
                        1, "file_bytes", pa.array(contents)
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = listing_df.select("file_path", "modified_at").repartition(
        shuffle_partitions(folder.spark), "file_path"
    )
    return repartitioned_df.mapInArrow(
        read_contents, "file_path STRING, file_bytes BINARY, modified_at TIMESTAMP"
    )


def _arrow_uri(folder: Location) -> str:
    return re.sub(r"\As3[an]:", "s3:", folder.encoded_uri)
