"""Input tables in a data directory, each stored as ``NAME.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.schemas import MESSAGE_SCHEMA, STATS_SCHEMA
from reviewtide.sources.locations import Location
from reviewtide.sources.message_files import read_message_folder

INPUT_SCHEMAS = {
    "review_messages": MESSAGE_SCHEMA,
    "subscriptions": "subscription_name STRING, topic STRING, created_at TIMESTAMP",
    "subscription_acks": "message_id STRING, subscription_name STRING, ack_time TIMESTAMP",
    "message_files": "file_path STRING, file_bytes BINARY, modified_at TIMESTAMP",
    "review_outbox": "outbox_id BIGINT, topic STRING, url STRING, review STRING, created_at TIMESTAMP",
    "stats_history": STATS_SCHEMA,
    "staged_stats": (
        "row_id BIGINT, output_table STRING, url STRING, num_reviews STRING, score STRING, "
        "first_date STRING, last_date STRING, remark STRING"
    ),
    "schema_fields": "table_name STRING, sheet_row INT, field_name STRING, field_type STRING, field_mode STRING",
    "job_settings": (
        "job_id STRING, topic STRING, input_subscription STRING, output_table STRING, window_interval DOUBLE"
    ),
}


def input_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_SCHEMAS`` tables from a single Parquet file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        input_location(spark, data_dir, name).path
    )


def read_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending files from the ``message_files`` directory if it exists, otherwise from the Parquet table."""
    folder = Location(spark, str(data_dir)) / "message_files"
    return (
        read_message_folder(folder)
        if folder.exists()
        else read_input(spark, data_dir, "message_files")
    )
