"""Provision tables from schema declarations and load rows from external producers."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.operators.declarations import (
    Field,
    validate_schema_declarations,
    conform_rows,
    declared_schema,
)
from reviewtide.operators.scaling import (
    broadcast_if_small,
    collect_settings,
    materialize,
)
from reviewtide.session import run_concurrently
from reviewtide.sources.locations import folder_name_column
from reviewtide.sources.tables import (
    NULL_PARTITION,
    SchemaMismatchError,
    Table,
    route_to_tables,
)
from reviewtide.sources.warehouse import FOLDER_COLUMNS, TableName, Warehouse

# Fields of the statistics table, as declared in its schema sheet.
STATS_FIELDS = (
    Field("url", "STRING", "REQUIRED"),
    Field("num_reviews", "INTEGER"),
    Field("score", "FLOAT"),
    Field("first_date", "TIMESTAMP"),
    Field("last_date", "TIMESTAMP"),
)
MAX_DESTINATIONS_PER_BATCH = 1024

_LOG = logging.getLogger(__name__)


@dataclass
class ProvisioningResult:
    """The validated ``fields``, the provisioned ``tables``, and the schema errors of ``mismatched`` tables."""

    fields: DataFrame
    tables: dict[str, Table] = field(default_factory=dict)
    mismatched: dict[str, str] = field(default_factory=dict)


def provision_tables(
    schema_sheets_df: DataFrame, warehouse: Warehouse, dataset: str
) -> ProvisioningResult:
    """Create each missing table that has a valid schema declaration. Existing tables are never modified."""
    result = ProvisioningResult(validate_schema_declarations(schema_sheets_df))
    fields_by_table: dict[str, list[Field]] = {}
    for row in sorted(
        collect_settings(result.fields.filter("table_created")),
        key=lambda row: row.field_position,
    ):
        fields_by_table.setdefault(row.table_name, []).append(
            Field(row.field_name, row.field_type, row.field_mode)
        )
    for name, fields in fields_by_table.items():
        try:
            full_name = TableName(warehouse.default_project, dataset, name)
            result.tables[name] = warehouse.table(full_name, declared_schema(fields))
        except SchemaMismatchError as error:
            _LOG.warning("%s", error)
            result.mismatched[name] = str(error)
    return result


def find_non_stats_sheets(schema_sheets_df: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``problem`` of each sheet that does not declare exactly the statistics columns."""
    expected_fields = F.lit(
        [f"{field.name} {field.data_type.simpleString()}" for field in STATS_FIELDS]
    )
    declarations = validate_schema_declarations(schema_sheets_df).groupBy("table_name")
    declarations = declarations.agg(
        F.min("problem").alias("problem"),
        F.collect_list(F.concat_ws(" ", "field_name", "column_type")).alias("fields"),
    )
    missing_fields = F.array_except(expected_fields, F.coalesce("fields", F.array()))
    problem = F.coalesce(
        "problem",
        F.concat(F.lit("lacks "), F.get(missing_fields, 0)),
        F.concat(
            F.lit("adds "), F.array_min(F.array_except("fields", expected_fields))
        ),
    )
    all_tables_df = (
        schema_sheets_df.select("table_name")
        .distinct()
        .join(declarations, "table_name", "left")
    )
    return all_tables_df.select("table_name", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def get_rejects_table(warehouse: Warehouse, output_table: str, df: DataFrame) -> Table:
    """Return the rejects table for ``output_table``, which stores each full source row and its rejection reason."""
    return warehouse.table(
        f"{output_table}_rejects",
        StructType().add("reason", "string").add("source", df.schema),
    )


def load_rows(
    df: DataFrame,
    fields: Sequence[Field],
    warehouse: Warehouse,
    output_table: str,
    load_id: str | None = None,
) -> tuple[Table, Table]:
    """Append rows that conform to the declared schema and route the rest to a rejects table. Returns both tables."""
    table = warehouse.table(output_table, declared_schema(fields))
    rejects_table = get_rejects_table(warehouse, output_table, df)
    route_to_tables(
        conform_rows(df, fields),
        F.col("reason").isNotNull(),
        [table, rejects_table],
        load_id,
    )
    return table, rejects_table


def route_rows(
    df: DataFrame,
    warehouse: Warehouse,
    unrouted_table: Table,
    load_id: str | None = None,
) -> DataFrame:
    """Append each row unchanged to the table named in its ``output_table``, falling back to ``unrouted_table``.

    A single partitioned write stages all rows, and each destination then commits its own partition. Returns the
    rows read back from storage, with the ``project_id``, ``dataset_id`` and ``table_id`` they were read from.
    """
    load_id = load_id or uuid.uuid4().hex
    name_parts = warehouse.parse_name_column(F.col("output_table"))
    folder_columns = dict(
        zip(FOLDER_COLUMNS, (folder_name_column(F.col(part)) for part in name_parts))
    )
    routes_df = (
        materialize(df.select("output_table").distinct())
        .withColumns(name_parts)
        .withColumns(folder_columns)
        .dropna()
    )
    destinations_df = routes_df.drop("output_table").distinct()

    routed_df = df.join(
        broadcast_if_small(routes_df.drop(*name_parts)), "output_table", "left"
    )
    with warehouse.root.staging() as staging_dir:
        routed_df.hint("rebalance", *folder_columns).write.partitionBy(
            *folder_columns
        ).parquet(staging_dir.path)
        unrouted_table.adopt(
            staging_dir
            / "/".join(f"{column}={NULL_PARTITION}" for column in folder_columns),
            load_id,
        )

        def commit(table_name: TableName) -> None:
            warehouse.table(table_name, df.schema).adopt(
                staging_dir / table_name.folder, load_id
            )

        commits = (
            partial(commit, TableName(*row))
            for row in destinations_df.select(*name_parts).toLocalIterator()
        )
        while batch := list(islice(commits, MAX_DESTINATIONS_PER_BATCH)):
            run_concurrently(df.sparkSession, batch)

    if destinations_df.isEmpty():
        return unrouted_table.read_load(load_id).withColumns(
            dict.fromkeys(name_parts, F.lit(None).cast("string"))
        )
    loaded_df = warehouse.read_loads(load_id, df.schema)
    enriched_df = loaded_df.join(
        broadcast_if_small(destinations_df), list(folder_columns)
    ).drop(*folder_columns)
    return enriched_df.unionByName(
        unrouted_table.read_load(load_id), allowMissingColumns=True
    )
