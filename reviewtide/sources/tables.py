"""Parquet tables with atomic, idempotent writes that tolerate retried or interrupted jobs.

Spark writes each *load* to a hidden staging directory, which is then moved to ``<partition>/table_load=<id>``.
Readers ignore the load until a final rename commits it. A load whose ID is already committed is
skipped, making retries idempotent. A load may list older directories that it replaces; these are
excluded from reads but stay on disk until deleted. Reading one partition does not list the others.

Any number of jobs may append concurrently, alongside at most one job that replaces rows.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reviewtide.functions.conversions import require_not_null
from reviewtide.functions.times import HOUR, utc_date, window_index
from reviewtide.operators.scaling import materialize
from reviewtide.sources.locations import Location, OwnedPaths, folder_name

LOAD_COLUMN = "table_load"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DECLARATION_FILE = "_declaration.json"
_REPLACES_FILE = "_replaces.json"
_PENDING_FOLDER = "_pending"
_LOAD_MARKERS_FOLDER = "_loads"


class SchemaMismatchError(ValueError):
    """Raised when an existing table does not match the expected schema or layout."""


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A partition column and the expression that derives it. ``recipe`` is the serializable spec to rebuild it."""

    name: str
    data_type: DataType
    value: Column
    recipe: list


def by_day(time: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning("day", DateType(), utc_date(time), ["day", time])


def by_hour(time: str) -> Partitioning:
    """Partition by a timestamp column's hours since the epoch."""
    return Partitioning("hour", LongType(), window_index(time, HOUR), ["hour", time])


def by_hash(key: str, num_buckets: int) -> Partitioning:
    """Partition by the hash of a key column."""
    return Partitioning(
        "bucket",
        IntegerType(),
        F.pmod(F.xxhash64(key), F.lit(num_buckets)),
        ["hash", key, num_buckets],
    )


class Destination(ABC):
    """A directory-backed sink with a ``schema``, to which each load is appended exactly once."""

    location: Location
    schema: StructType

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    def has_load(self, load_id: str | None) -> bool:
        return load_id is not None and self._receipt(folder_name(load_id)).exists()

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows without a shuffle, matching columns by name."""
        if self.has_load(load_id):
            return
        with self.location.staging() as staging_dir:
            self._write(df, staging_dir)
            self.adopt(staging_dir, load_id)

    def fit(self, df: DataFrame, expected_columns: Iterable[str]) -> DataFrame:
        """Add missing table columns to ``df`` as nulls, and flag nulls in required columns in ``violation``.

        Raises :class:`SchemaMismatchError` if the table lacks any of ``expected_columns``, a column's type
        differs, or ``df`` lacks a required column.
        """
        input_types = dict(df.dtypes)
        errors = [
            f"has no column {name}"
            for name in expected_columns
            if name not in self.schema.names
        ]
        for field in self.schema:
            if input_types.get(field.name) not in (None, field.dataType.simpleString()):
                errors.append(
                    f"holds {field.name} as {field.dataType.simpleString()}, not {input_types[field.name]}"
                )
            elif field.name not in input_types and not field.nullable:
                errors.append(f"requires {field.name}")
        if errors:
            raise SchemaMismatchError(f"{self.location.path} {' and '.join(errors)}.")
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.schema
            if field.name not in input_types
        }
        null_checks = [
            F.when(F.isnull(name), f"missing:{name}") for name in self.required_columns
        ]
        return df.withColumns(
            {
                **null_columns,
                "violation": F.coalesce(*null_checks, F.lit(None).cast("string")),
            }
        )

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @abstractmethod
    def adopt(self, staging_dir: Location, load_id: str | None = None) -> None:
        """Commit a staging directory written by Spark as a load of this table."""

    @abstractmethod
    def _write(self, df: DataFrame, staging_dir: Location) -> None:
        """Write ``df`` to ``staging_dir`` in the layout that :meth:`adopt` expects."""

    def _commit(
        self,
        staging_dir: Location,
        load_name: str,
        iter_moves: Callable[[Location], Iterable[tuple[str, str]]],
    ) -> None:
        """Commit a load using the (source, target) paths from ``iter_moves``, resuming any interrupted attempt."""
        pending_dir = self.location / _PENDING_FOLDER / load_name
        if not (is_retry := pending_dir.exists()):
            staging_dir.move_to(pending_dir)
        for source_path, target_path in iter_moves(pending_dir):
            target = self.location / target_path
            with nullcontext() if is_retry else self._own_files.making(target):
                (pending_dir / source_path).move_to(target)
        pending_dir.move_to(self._receipt(load_name))

    @cached_property
    def _own_files(self) -> OwnedPaths:
        return OwnedPaths()

    def _receipt(self, load_name: str) -> Location:
        return self.location / _LOAD_MARKERS_FOLDER / load_name

    def _typed(self, df: DataFrame) -> DataFrame:
        columns = (
            F.col(f"`{field.name}`") if field.nullable else require_not_null(field.name)
            for field in self.schema
        )
        return df.select(*columns).to(self.schema.toNullable())


class Table(Destination):
    """A Parquet table, created if missing. An existing table must match the declared layout, and keeps its rows."""

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning
        self.partition_columns = [partitioning.name] if partitioning else []
        self._read_note = cache(location.read_json)
        if has_external_files(location):
            raise SchemaMismatchError(f"{location.path} holds files of another tool.")
        declared_layout = {
            "columns": self.schema.toDDL(),
            "partitioned_by": partitioning.recipe if partitioning else [],
        }
        stored_layout = location.write_json_once(_DECLARATION_FILE, declared_layout)
        if stored_layout != declared_layout:
            raise SchemaMismatchError(
                f"{location.path} exists as {stored_layout}, but is declared as {declared_layout}."
            )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the declared columns, optionally from only the given live ``folders``."""
        return self.scan(folders).select(*self.schema.names)

    def scan(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the same rows as :meth:`read`, including the partition and ``table_load`` columns."""
        partition_fields = [
            StructField(name, self.partitioning.data_type)
            for name in self.partition_columns
        ]
        schema = StructType(
            [*self.schema, *partition_fields, StructField(LOAD_COLUMN, StringType())]
        )
        return read_folders(
            self.location, self.live_folders() if folders is None else folders, schema
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of one load, excluding any that have been replaced."""
        return self.read(
            [
                folder
                for folder in self.live_folders()
                if parse_load_id(folder) == folder_name(load_id)
            ]
        )

    def live_folders(
        self, partition_values: Iterable[object] | None = None
    ) -> list[str]:
        """Return the relative directories holding the current rows, optionally filtered by ``partition_values``."""
        committed, replaced = self._folders(partition_values)
        return sorted(committed - replaced)

    def folders_touched_by(self, df: DataFrame) -> list[str]:
        """Return the live directories of the partitions affected by ``df``."""
        if not self.partitioning:
            return self.live_folders()
        partition_value = F.coalesce(
            self.partitioning.value.cast("string"), F.lit(NULL_PARTITION)
        )
        return self.live_folders(df.agg(F.collect_set(partition_value)).first()[0])

    def replaced_folders(self) -> list[str]:
        """Return the directories that are no longer read. A retention policy may delete their Parquet files."""
        committed, replaced = self._folders(None)
        return sorted(committed & replaced)

    def erase_own_replaced(self) -> None:
        """Delete replaced partition directories written by this instance. Reads still using them will fail.

        A directory is retained while its replacement manifest lists an older directory that is still on disk.
        """
        replaced = set(self.replaced_folders())
        manifests = {folder: f"{folder}/{_REPLACES_FILE}" for folder in replaced}
        self._own_files.remove(
            self.location / folder
            for folder, manifest in manifests.items()
            if not (self.location / manifest).exists()
            or replaced.isdisjoint(self._read_note(manifest))
        )

    def replace_partitions(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if self.has_load(load_id):
            return
        with self.location.staging() as staging_dir:
            self._write(df, staging_dir, balanced=True)
            partition_values = [
                partition_dir.partition("=")[2]
                for partition_dir in staging_dir.find("*=*")
            ]
            self.adopt(
                staging_dir, load_id, replaces=self.live_folders(partition_values)
            )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(current_df, changes_df)``."""
        if not self.has_load(load_id):
            self.rewrite(
                lambda current_df: merge_fn(current_df, changes_df),
                load_id,
                self.folders_touched_by(changes_df),
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
        folders: Sequence[str] | None = None,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Replace the rows in the given live ``folders`` (all by default) with ``transform(current_df)``.

        ``verify(current_df, staged_df)`` may raise to abort the rewrite. Loads appended
        concurrently are preserved.
        """
        if self.has_load(load_id):
            return
        folders = self.live_folders() if folders is None else folders
        current_df = self.read(folders)
        with self.location.staging() as staging_dir:
            self._write(transform(current_df), staging_dir, balanced=True)
            if verify:
                verify(
                    current_df,
                    read_folders(staging_dir, self._parts_of(staging_dir), self.schema),
                )
            self.adopt(staging_dir, load_id, replaces=folders)

    def adopt(
        self,
        staging_dir: Location,
        load_id: str | None = None,
        replaces: Sequence[str] = (),
    ) -> None:
        """Commit a staging directory as a load. Partitioned tables expect one subdirectory per partition."""
        if self.has_load(load_id) or not (replaces or self._parts_of(staging_dir)):
            return
        load_name = folder_name(load_id or uuid.uuid4().hex)
        for partition, folders in groupby(sorted(replaces), partition_of):
            folders = list(folders)
            if not set(folders) <= set(
                self.live_folders([partition.partition("=")[2]])
            ):
                raise RuntimeError(
                    f"Another job has replaced rows of {self.location.path} in the meantime."
                )
            (staging_dir / partition).write_json_once(_REPLACES_FILE, folders)

        def iter_moves(pending_dir: Location) -> Iterable[tuple[str, str]]:
            for partition_dir in self._parts_of(pending_dir):
                yield partition_dir, f"{self.partitioning.name}={partition_dir.partition('=')[2]}/{LOAD_COLUMN}={load_name}"

        if self.partitioning:
            self._commit(staging_dir, load_name, iter_moves)
        else:
            staging_dir.move_to(self._receipt(load_name))

    def _receipt(self, load_name: str) -> Location:
        return (
            super()._receipt(load_name)
            if self.partitioning
            else self.location / f"{LOAD_COLUMN}={load_name}"
        )

    def _folders(
        self, partition_values: Iterable[object] | None
    ) -> tuple[set[str], set[str]]:
        """Return the directories of committed loads, and the directories that those loads replace."""
        patterns = [f"{LOAD_COLUMN}=*"]
        if self.partitioning:
            partition_values = ["*"] if partition_values is None else partition_values
            patterns = [
                f"{self.partitioning.name}={value}/{LOAD_COLUMN}=*"
                for value in partition_values
            ]
        pending_loads = set((self.location / _PENDING_FOLDER).find("*"))
        load_folders = [
            folder for pattern in patterns for folder in self.location.find(pattern)
        ]
        pending_loads.update((self.location / _PENDING_FOLDER).find("*"))
        committed = {
            folder
            for folder in load_folders
            if parse_load_id(folder) not in pending_loads
        }
        manifests = (
            path
            for pattern in patterns
            for path in self.location.find(f"{pattern}/{_REPLACES_FILE}")
        )
        return committed, {
            folder
            for path in manifests
            if path.rpartition("/")[0] in committed
            for folder in self._read_note(path)
        }

    def _parts_of(self, load_dir: Location) -> list[str]:
        if self.partitioning:
            return load_dir.find("*=*")
        return [""] if load_dir.exists() else []

    def _write(
        self, df: DataFrame, staging_dir: Location, balanced: bool = False
    ) -> None:
        df = self._typed(df).withColumns(
            {name: self.partitioning.value for name in self.partition_columns}
        )
        if balanced:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_columns)
        df.write.partitionBy(self.partition_columns).parquet(staging_dir.path)


def partition_of(folder: str) -> str:
    """Return the ``column=value`` prefix of a load directory, or an empty string if the table is unpartitioned."""
    return folder.rpartition("/")[0]


def parse_load_id(folder: str) -> str:
    return folder.rpartition("=")[2]


def read_table_layout(location: Location) -> tuple[str, Partitioning | None] | None:
    """Return the schema and partitioning of the :class:`Table` at ``location``, or ``None`` if there is none."""
    if not (location / _DECLARATION_FILE).exists():
        return None
    layout = location.read_json(_DECLARATION_FILE)
    kind, *args = layout["partitioned_by"] or [None]
    return layout["columns"], (
        {"day": by_day, "hour": by_hour, "hash": by_hash}[kind](*args) if kind else None
    )


def has_external_files(location: Location) -> bool:
    """Return whether a directory has content visible to Spark but is not a :class:`Table`."""
    declaration = location / _DECLARATION_FILE
    # Check again in case a concurrent job created and populated the table during the listing.
    return (
        not declaration.exists()
        and bool(location.find("[!_.]*"))
        and not declaration.exists()
    )


def read_folders(
    base_dir: Location, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories in a single scan. ``schema`` may include partition columns under ``base_dir``."""
    if not folders:
        return empty_dataframe(base_dir.spark, schema)
    reader = base_dir.spark.read.schema(schema).option("basePath", base_dir.path)
    return reader.parquet(*((base_dir / folder).path for folder in folders)).select(
        *schema.names
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(field.dataType) for field in schema))
        .toDF(*schema.names)
        .limit(0)
    )


def route_to_tables(
    df: DataFrame,
    table_index: Column,
    tables: Sequence[Destination],
    load_id: str | None = None,
) -> None:
    """Append each row to the table at its ``table_index`` in ``tables``, evaluating ``df`` only once.

    ``df`` must contain the columns of all tables. Each table receives values only for the columns it declares.
    """
    if all(table.has_load(load_id) for table in tables):
        return
    df = df.withColumn("table_choice", table_index.cast("int"))
    if not all(isinstance(table, Table) for table in tables):
        # An external table's files must match its schema exactly, so write each table separately.
        df = materialize(df)
        for index, table in enumerate(tables):
            table.append(df.filter(F.col("table_choice") == index), load_id)
        return

    def null_if_undeclared(name: str) -> Column:
        table_indices = [
            index for index, table in enumerate(tables) if name in table.schema.names
        ]
        return F.when(F.col("table_choice").isin(table_indices), F.col(name)).alias(
            name
        )

    partition_values = F.array(
        *(
            table.partitioning.value.cast("string") if table.partitioning else F.lit("")
            for table in tables
        )
    )
    columns = map(
        null_if_undeclared,
        dict.fromkeys(name for table in tables for name in table.schema.names),
    )
    with tables[0].location.staging() as staging_dir:
        routed_df = df.select(
            "table_choice",
            F.get(partition_values, "table_choice").alias("table_part"),
            *columns,
        )
        routed_df.write.partitionBy("table_choice", "table_part").parquet(
            staging_dir.path
        )
        for index, table in reversed(list(enumerate(tables))):
            load_dir = staging_dir / f"table_choice={index}"
            table.adopt(
                (
                    load_dir
                    if table.partitioning
                    else load_dir / f"table_part={NULL_PARTITION}"
                ),
                load_id,
            )
