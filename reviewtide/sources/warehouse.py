"""Tables addressed as ``PROJECT:DATASET.TABLE`` or ``DATASET.TABLE`` and created on first use."""

import hashlib
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewtide.functions.conversions import is_full_match
from reviewtide.sources.catalog import CatalogTable, sql_name
from reviewtide.sources.foreign import ExternalTable
from reviewtide.sources.locations import Location, folder_name
from reviewtide.sources.tables import (
    LOAD_COLUMN,
    Destination,
    Partitioning,
    Table,
    has_external_files,
    read_folders,
    read_table_layout,
)

# PROJECT:DATASET.TABLE, with the project optional.
_TABLE_NAME_PATTERN = r"(?:([A-Za-z0-9_-]+):)?([A-Za-z0-9_]+)\.([A-Za-z0-9_]+)"
FOLDER_COLUMNS = ("project", "dataset", "table")


class TableName(NamedTuple):
    project_id: str
    dataset_id: str
    table_id: str

    @property
    def folder(self) -> str:
        """The table's path relative to the warehouse root."""
        return "/".join(
            f"{column}={folder_name(part)}"
            for column, part in zip(FOLDER_COLUMNS, self)
        )


@dataclass(frozen=True)
class Warehouse:
    """A directory tree of projects, datasets and tables.

    With a ``catalog_prefix``, each dataset is also a database in Spark's catalog; in the default
    project it is named ``<prefix>_<dataset>``, or just ``<dataset>`` if the prefix is empty.
    """

    root: Location
    default_project: str
    catalog_prefix: str | None = None

    def parse_name(self, name: str) -> TableName:
        match = re.fullmatch(_TABLE_NAME_PATTERN, name)
        if match is None:
            raise ValueError(
                f"{name!r} is neither PROJECT:DATASET.TABLE nor DATASET.TABLE."
            )
        return TableName(match[1] or self.default_project, match[2], match[3])

    def parse_name_column(self, name: Column) -> dict[str, Column]:
        """Parse a column into the :class:`TableName` fields, all null for a null or malformed name."""
        project, dataset, table = (
            F.regexp_extract(name, rf"\A{_TABLE_NAME_PATTERN}", group)
            for group in (1, 2, 3)
        )
        parts = (
            F.when(project == "", self.default_project).otherwise(project),
            dataset,
            table,
        )
        is_valid = is_table_name(name)
        return {
            field: F.when(is_valid, part)
            for field, part in zip(TableName._fields, parts)
        }

    def table(
        self,
        name: TableName | str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Open a table, creating it and its dataset if missing. An existing table's layout must match exactly."""
        name = self._parsed(name)
        if self.catalog_prefix is None:
            return Table(self.location(name), schema, partitioning)
        return CatalogTable(
            self.location(name), schema, partitioning, *self._catalog_name(name)
        )

    def existing(self, name: TableName | str) -> Destination | None:
        """Open an existing table, including one created externally. Return None if it does not exist."""
        name, spark = self._parsed(name), self.root.spark
        if layout := read_table_layout(self.location(name)):
            return self.table(name, *layout)
        if self.catalog_prefix is not None and spark.catalog.tableExists(
            self.sql_name(name)
        ):
            return ExternalTable.in_catalog(spark, self.sql_name(name))
        return (
            ExternalTable.in_folder(self.location(name))
            if has_external_files(self.location(name))
            else None
        )

    def output(
        self,
        name: TableName | str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ) -> Destination:
        """Return the :meth:`existing` table as is, or create one with the given schema and partitioning."""
        return self.existing(name) or self.table(name, schema, partitioning)

    def location(self, name: TableName | str) -> Location:
        return self.root / self._parsed(name).folder

    def sql_name(self, name: TableName | str) -> str:
        """Return the table's qualified SQL name. Applies only when ``catalog_prefix`` is set."""
        return sql_name(*self._catalog_name(self._parsed(name)))

    def read_loads(self, load_id: str, schema: StructType) -> DataFrame:
        """Read one load across all unpartitioned tables in a single scan, adding the ``FOLDER_COLUMNS``.

        At least one table must contain the load.
        """
        read_schema = StructType(
            [*schema, *(StructField(name, StringType()) for name in FOLDER_COLUMNS)]
        )
        table_glob = "/".join(f"{column}=*" for column in FOLDER_COLUMNS)
        return read_folders(
            self.root,
            [f"{table_glob}/{LOAD_COLUMN}={folder_name(load_id)}"],
            read_schema,
        )

    def _parsed(self, name: TableName | str) -> TableName:
        return self.parse_name(name) if isinstance(name, str) else name

    def _catalog_name(self, name: TableName) -> tuple[str, str]:
        project = "" if name.project_id == self.default_project else name.project_id
        database = "_".join(
            filter(None, [self.catalog_prefix, project, name.dataset_id])
        )
        return _to_catalog_identifier(database), _to_catalog_identifier(name.table_id)


def is_table_name(name: Column) -> Column:
    return is_full_match(name, _TABLE_NAME_PATTERN)


def _to_catalog_identifier(name: str) -> str:
    """Sanitize a name to the catalog's lowercase format, appending a hash to avoid collisions if it changes."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", name.lower())[:100]
    return (
        name
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )
