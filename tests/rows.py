"""Helpers for building test rows and small DataFrames."""

import json
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewtide.schemas import MESSAGE_SCHEMA, STATS_SCHEMA

START = datetime(2024, 3, 1)
DAY = 86400

_ids = count()


def timestamp_at(offset_seconds):
    """Return the UTC timestamp `offset_seconds` after START."""
    return START + timedelta(seconds=offset_seconds)


def message(payload, published=0, arrived=None, topic="reviews", message_id=None):
    payload = payload.encode() if isinstance(payload, str) else payload
    arrived = published if arrived is None else arrived
    return (
        message_id or f"m{next(_ids)}",
        topic,
        payload,
        timestamp_at(published),
        timestamp_at(arrived),
    )


def review(url, label="positive", published=0, arrived=None, **message_kwargs):
    return message(
        json.dumps({"url": url, "review": label}), published, arrived, **message_kwargs
    )


def make_stats_row(url, num_reviews, score, offset_seconds=0):
    """Build a row for the statistics table."""
    return (
        url,
        num_reviews,
        score,
        timestamp_at(offset_seconds),
        timestamp_at(offset_seconds + 30),
    )


def make_df(spark, rows, ddl):
    """Create a JVM-backed DataFrame via Arrow so that reading it does not start a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_messages_df(spark, rows):
    return make_df(spark, rows, MESSAGE_SCHEMA)


def make_stats_df(spark, rows):
    return make_df(spark, rows, STATS_SCHEMA)


def collect_sorted(df, *columns):
    """Collect rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(tuple(row) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
