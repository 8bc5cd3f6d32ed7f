"""Queries that create, load and maintain tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.jobs import loading, maintenance
from reviewtide.operators import declarations, history
from reviewtide.operators.reviews import parse_and_score_reviews
from reviewtide.operators.scaling import materialize
from reviewtide.operators.statistics import compute_window_statistics
from reviewtide.plans.runs import (
    STATS_TABLE,
    create_deployment_with_history,
    create_deployment,
)
from reviewtide.schemas import STATS_SCHEMA, STATS_COLUMNS
from reviewtide.sources.inputs import read_input
from reviewtide.sources.tables import by_day


def provision_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every table with a valid declared schema, and report each field's type or validation error."""
    warehouse = create_deployment(spark, in_catalog=True).warehouse
    result = loading.provision_tables(
        read_input(spark, data_dir, "schema_fields"), warehouse, "reviews"
    )
    return result.fields.drop("field_type", "field_mode")


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged rows to the statistics table's declared types, adding a rejection reason to invalid rows."""
    conformed_df = declarations.conform_rows(
        read_input(spark, data_dir, "staged_stats"), loading.STATS_FIELDS
    )
    return conformed_df.select("source.row_id", *STATS_COLUMNS, "reason")


def declared_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged row against its target table's declared schema and return all violations."""
    return declarations.find_schema_violations(
        read_input(spark, data_dir, "staged_stats"),
        read_input(spark, data_dir, "schema_fields"),
    )


def load_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows that conform to the schema into a new statistics table and return its contents."""
    staged_df = read_input(spark, data_dir, "staged_stats")
    table, _ = loading.load_rows(
        staged_df, loading.STATS_FIELDS, create_deployment(spark).warehouse, STATS_TABLE
    )
    return table.read()


def load_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical statistics into a catalog table with a required ``url`` column, and read it by its SQL name."""
    warehouse = create_deployment(spark, in_catalog=True).warehouse
    history_df = read_input(spark, data_dir, "stats_history")
    table, _ = loading.load_rows(
        history_df, loading.STATS_FIELDS, warehouse, STATS_TABLE
    )
    return spark.table(table.sql_name).select(*STATS_COLUMNS)


def append_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-minute statistics for the stored deliveries to a table of historical statistics."""
    table = create_deployment_with_history(spark, data_dir).warehouse.output(
        STATS_TABLE, STATS_SCHEMA
    )
    table.append(
        compute_window_statistics(
            parse_and_score_reviews(read_input(spark, data_dir, "review_messages"))
        )
    )
    return table.read()


def route_rows_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each staged row to its target table, and report which table, if any, it was written to."""
    warehouse = create_deployment(spark).warehouse
    staged_df = read_input(spark, data_dir, "staged_stats")
    routing_df = loading.route_rows(
        staged_df,
        warehouse,
        warehouse.table("quarantine.unrouted_rows", staged_df.schema),
    )
    return routing_df.select(
        "row_id",
        F.col("table_id").isNotNull().alias("routed"),
        "project_id",
        "dataset_id",
        "table_id",
    )


def staged_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged restatements into a copy of the historical statistics, recording each row's merge action."""
    warehouse = create_deployment(spark).warehouse
    table = warehouse.table(
        STATS_TABLE, maintenance.MERGED_STATS_SCHEMA, by_day("first_date")
    )
    table.append(
        read_input(spark, data_dir, "stats_history").withColumn(
            "merge_action", F.lit("kept")
        )
    )
    staged_df = read_input(spark, data_dir, "staged_stats")
    maintenance.apply_restatements(
        staged_df, table, loading.get_rejects_table(warehouse, STATS_TABLE, staged_df)
    )
    return table.read()


def stats_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the files in a copy of the historical statistics and summarize each daily partition."""
    table = create_deployment(spark).warehouse.table(
        STATS_TABLE, STATS_SCHEMA, by_day("first_date")
    )
    table.append(read_input(spark, data_dir, "stats_history"))
    maintenance.compact(table)
    return maintenance.summarize_daily_partitions(table)


def stats_retention_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample a copy of the historical statistics to one row per URL and day, except for the latest week."""
    warehouse = create_deployment(spark).warehouse
    table = warehouse.table(STATS_TABLE, maintenance.STATS_WITH_GRAIN_SCHEMA)
    table.append(
        read_input(spark, data_dir, "stats_history").withColumn(
            "grain", F.lit("window")
        )
    )
    maintenance.apply_retention(
        table, warehouse.table("quarantine.url_stats", STATS_SCHEMA)
    )
    return table.read()


def stats_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical statistics rows that fail integrity checks, with every rule they violate."""
    return history.find_integrity_violations(
        read_input(spark, data_dir, "stats_history")
    )


def stats_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical statistics without exact duplicates, and return each row with its occurrence count."""
    deduplicated_df = materialize(
        history.count_duplicates(read_input(spark, data_dir, "stats_history"))
    )
    create_deployment(spark).warehouse.table(STATS_TABLE, STATS_SCHEMA).append(
        deduplicated_df
    )
    return deduplicated_df
