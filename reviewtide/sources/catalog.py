"""Tables registered in the Spark catalog so that they can be queried with SQL."""

import hashlib
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reviewtide.operators.scaling import shuffle_partitions
from reviewtide.sources.locations import Location
from reviewtide.sources.tables import LOAD_COLUMN, NULL_PARTITION, Partitioning, Table


class CatalogTable(Table):
    """A :class:`Table` that can be queried by name in SQL.

    The name refers to a view over the declared columns of an external table, whose partitions are the live
    directories. The view excludes partitions being added or dropped, so each load becomes visible atomically.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        partitioning: Partitioning | None,
        database: str,
        name: str,
    ) -> None:
        self.sql_name = sql_name(database, name)
        self._loads = sql_name(database, f"{name}__loads")
        sql = location.spark.sql
        table_exists = location.spark.catalog.tableExists
        # The digest identifies whether an existing catalog entry belongs to this location.
        self._digest = hashlib.sha256(location.uri.encode()).hexdigest()
        for existing_table in filter(table_exists, (self.sql_name, self._loads)):
            if (
                sql(f"SHOW TBLPROPERTIES {existing_table} (digest)").first().value
                != self._digest
            ):
                raise ValueError(
                    f"The catalog already has another table named {existing_table}."
                )
        super().__init__(location, schema, partitioning)
        partition_defs = [
            f"{name} {partitioning.data_type.simpleString()}"
            for name in self.partition_columns
        ]
        sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {_sql_literal(location.uri.rpartition('/')[0])}"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self._loads} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join([*partition_defs, f'{LOAD_COLUMN} STRING'])}) "
            f"LOCATION {_sql_literal(location.uri)} TBLPROPERTIES (digest = '{self._digest}')"
        )
        self._list_partitions()

    def adopt(
        self,
        staging_dir: Location,
        load_id: str | None = None,
        replaces: Sequence[str] = (),
    ) -> None:
        super().adopt(staging_dir, load_id, replaces)
        self._list_partitions()

    def _list_partitions(self) -> None:
        sql = self.location.spark.sql
        registered = {
            row.partition for row in sql(f"SHOW PARTITIONS {self._loads}").collect()
        }
        live = set(self.live_folders())
        if live - registered:
            self._show_all_but(live - registered)
            sql(
                f"ALTER TABLE {self._loads} ADD IF NOT EXISTS {' '.join(map(_partition_spec, live - registered))}"
            )
        self._show_all_but(registered - live)
        if registered - live:
            sql(
                f"ALTER TABLE {self._loads} DROP IF EXISTS {', '.join(map(_partition_spec, registered - live))}"
            )

    def _show_all_but(self, excluded_partitions: Collection[str]) -> None:
        columns = (*self.partition_columns, LOAD_COLUMN)
        path_expr = " || '/' || ".join(
            f"'{name}=' || coalesce(string({name}), '{NULL_PARTITION}')"
            for name in columns
        )
        view_query = (
            f"SELECT {', '.join(map(sql_name, self.schema.names))} FROM {self._loads}"
        )
        if excluded_partitions:
            view_query += f" WHERE {path_expr} NOT IN ({', '.join(map(_sql_literal, excluded_partitions))})"
        sql = self.location.spark.sql
        # Avoid CREATE OR REPLACE, which would briefly drop the view.
        sql(
            f"CREATE VIEW IF NOT EXISTS {self.sql_name} TBLPROPERTIES (digest = '{self._digest}') AS {view_query}"
        )
        sql(f"ALTER VIEW {self.sql_name} AS {view_query}")


def write_bucketed(
    df: DataFrame,
    keys: Sequence[str],
    folder: Location,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` under ``folder`` as a sorted, bucketed table, so a join on ``keys`` shuffles only the other side.

    Bucketing requires catalog metadata, so each ``folder`` has one external table pointing to its latest
    copy. Returns that table as a DataFrame.
    """
    spark = df.sparkSession
    name = f"reviewtide_buckets_{hashlib.sha256(folder.uri.encode()).hexdigest()[:32]}"
    num_buckets = shuffle_partitions(spark)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = (
        df.repartition(num_buckets, *keys)
        .write.partitionBy(*partition_by)
        .bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        name, "parquet", path=(folder / f"buckets-{uuid.uuid4().hex}").uri
    )
    return spark.table(name)


def sql_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _partition_spec(folder: str) -> str:
    pairs = (part.split("=") for part in folder.split("/"))
    values = (
        f"{name} = {'NULL' if value == NULL_PARTITION else _sql_literal(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(values)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
