"""Plain Parquet or ORC tables created and still used by an external tool."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide.sources.locations import Location, folder_name
from reviewtide.sources.tables import Destination, SchemaMismatchError

FORMATS = ("parquet", "orc")


@dataclass
class ExternalTable(Destination):
    """An externally managed table. Loads follow its layout and leave its definition and existing files unchanged.

    Loads are not atomic: external readers see files appear one at a time. Retries do not add duplicate files.
    """

    location: Location
    schema: StructType
    partition_columns: list[str]
    format: str = "parquet"
    sql_name: str | None = None

    @classmethod
    def in_folder(cls, location: Location) -> ExternalTable:
        """Open a Parquet directory, inferring partition columns from ``column=value`` subdirectories."""
        partition_columns, folder = [], location
        while partitions := folder.find("[!_.]*=*"):
            partition_columns.append(partitions[0].partition("=")[0])
            folder = folder / partitions[0]
        return cls(
            location,
            location.spark.read.parquet(location.path).schema,
            partition_columns,
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, sql_name: str) -> ExternalTable:
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {sql_name} AS JSON").first()[0]
        )
        provider = metadata.get("provider", "").lower()
        if provider not in FORMATS or metadata.get("bucket_columns"):
            raise SchemaMismatchError(
                f"{sql_name} is not a plain Parquet or ORC table."
            )
        location = Location(spark, metadata["location"])
        partition_columns = metadata.get("partition_columns", [])
        return cls(
            location,
            spark.table(sql_name).schema,
            partition_columns,
            provider,
            sql_name,
        )

    def read(self) -> DataFrame:
        spark = self.location.spark
        if self.sql_name:
            return spark.table(self.sql_name)
        return (
            spark.read.schema(self.schema).format(self.format).load(self.location.path)
        )

    def adopt(self, staging_dir: Location, load_id: str | None = None) -> None:
        spark = self.location.spark
        if (
            self.has_load(load_id)
            or spark.read.schema(self.schema)
            .format(self.format)
            .load(staging_dir.path)
            .isEmpty()
        ):
            return

        def iter_moves(pending_dir: Location) -> Iterable[tuple[str, str]]:
            yield from (
                (file, file)
                for file in pending_dir.find(
                    "*=*/" * len(self.partition_columns) + "part-*"
                )
            )
            # Recover partitions before the load is marked as committed, so a failure here can be retried.
            if self.sql_name and self.partition_columns:
                spark.catalog.recoverPartitions(self.sql_name)

        self._commit(staging_dir, folder_name(load_id or uuid.uuid4().hex), iter_moves)
        if self.sql_name:
            spark.catalog.refreshTable(self.sql_name)

    def _write(self, df: DataFrame, staging_dir: Location) -> None:
        self._typed(df).write.partitionBy(self.partition_columns).format(
            self.format
        ).save(staging_dir.path)
