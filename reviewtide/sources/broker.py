"""Topics and subscriptions.

A topic is an append-only directory of Parquet messages (or a Kafka topic, see ``kafka``). A
subscription is a named binding to one topic, and stores its consumers' checkpoints.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.conversions import require_not_null
from reviewtide.operators.scaling import collect_settings
from reviewtide.schemas import MESSAGE_SCHEMA, MESSAGE_COLUMNS
from reviewtide.sources.locations import Location, folder_name, folder_name_column


class SubscriptionConflictError(ValueError):
    """Raised when a subscription is already bound to a different topic."""


class Topic(Protocol):
    """A named, append-only sequence of messages."""

    name: str

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with ``message_id`` and ``payload`` columns, raising on failure.

        If the ``publish_time`` column is absent, it defaults to the time the messages are committed.
        """

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream all messages, optionally limiting each micro-batch to roughly ``batch_bytes``."""


@dataclass(frozen=True)
class FolderTopic:
    """A :class:`Topic` backed by a Parquet directory. Reads also accept a single file."""

    name: str
    location: Location

    def publish(self, messages: DataFrame) -> None:
        with self.publishing(messages):
            pass

    @contextmanager
    def publishing(self, messages: DataFrame) -> Iterator[None]:
        """Stage the messages on entry, and commit them if the block exits without an error."""
        with self.location.staging() as staging_dir:
            _require_message_columns(
                messages.withColumn("topic", F.lit(self.name))
            ).write.parquet(staging_dir.path)
            yield
            commit_files(staging_dir, self.location)

    def read(self) -> DataFrame:
        return _fill_missing_timestamps(read_parquet(self.location, MESSAGE_SCHEMA))

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        return _fill_missing_timestamps(
            stream_parquet(self.location, MESSAGE_SCHEMA, batch_bytes)
        )


@dataclass(frozen=True)
class Subscription:
    """A view of a topic's messages published at or after ``created_micros``, or all of them if it is unset."""

    name: str
    topic: Topic
    location: Location
    created_micros: int | None = None

    def read(self) -> DataFrame:
        return self._owed(self.topic.read())

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        return self._owed(self.topic.stream(batch_bytes))

    def _owed(self, messages: DataFrame) -> DataFrame:
        if self.created_micros is None:
            return messages
        return messages.filter(
            F.col("publish_time") >= F.timestamp_micros(F.lit(self.created_micros))
        )


@dataclass(frozen=True)
class Broker:
    """A file-based message broker that creates topics and subscriptions on first use."""

    root: Location

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(
            name, (self.root / "topics" / f"name={folder_name(name)}").make_folder()
        )

    def publish(self, messages: DataFrame) -> None:
        """Route messages by their ``topic`` column, in a single write that produces few files per topic."""
        routed_df = _require_message_columns(messages).withColumn(
            "name", folder_name_column(F.col("topic"))
        )
        with (self.root / "topics").staging() as staging_dir:
            routed_df.hint("rebalance", "name").write.partitionBy("name").parquet(
                staging_dir.path
            )
            for folder in staging_dir.find("name=*"):
                commit_files(staging_dir / folder, self.root / "topics" / folder)

    def read(self) -> DataFrame:
        """Read the messages from all topics."""
        reader = self.root.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return _fill_missing_timestamps(
            reader.parquet((self.root / "topics").make_folder().path)
        )

    def subscribe(
        self, name: str, topic: Topic | str, created_micros: int | None = None
    ) -> Subscription:
        """Get or create a subscription. An existing one keeps its original start time and checkpoints."""
        topic = self.topic(topic) if isinstance(topic, str) else topic
        location = self.root / "subscriptions" / folder_name(name)
        binding = location.write_json_once(
            "binding.json", {"topic": topic.name, "created_micros": created_micros}
        )
        if binding["topic"] != topic.name:
            raise SubscriptionConflictError(
                f"Subscription {name!r} belongs to topic {binding['topic']!r}, not {topic.name!r}."
            )
        return Subscription(name, topic, location, binding["created_micros"])

    def subscribe_all(self, subscriptions: DataFrame) -> list[Subscription]:
        """Get or create a subscription for each row of ``subscription_name``, ``topic`` and ``created_at``."""
        settings_df = subscriptions.select(
            "subscription_name", "topic", F.unix_micros("created_at")
        )
        return [self.subscribe(*row) for row in collect_settings(settings_df)]


def read_parquet(location: Location, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a batch DataFrame."""
    return (
        location.spark.read.schema(schema)
        .options(**_listing_options(location))
        .parquet(location.path)
    )


def stream_parquet(
    location: Location, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or the existing and newly added files in a directory."""
    reader = location.spark.readStream.schema(schema).options(
        **_listing_options(location)
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "3650000d")
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(location.path)


def commit_files(staging_dir: Location, target_dir: Location) -> None:
    """Atomically move staged files into a timestamped batch directory under ``target_dir``.

    Unlike an append-mode write, this is safe with concurrent producers.
    """
    staging_dir.move_to(
        target_dir.make_folder() / f"batch-{time.time_ns() // 1000}-{uuid.uuid4().hex}"
    )


def _listing_options(location: Location) -> dict[str, bool]:
    """Use partition discovery for partitioned paths, and recursive lookup for other directories or a single file."""
    return {"recursiveFileLookup": not location.find("*=*")}


def _require_message_columns(messages: DataFrame) -> DataFrame:
    """Select the five message columns and fail on nulls, which downstream windowing would silently drop.

    Timestamp columns that the producer omits are stored as nulls and set by :func:`_fill_missing_timestamps`.
    """
    missing_time_cols = {"publish_time", "arrival_time"} - set(messages.columns)
    null_ts = F.lit(None).cast("timestamp")
    return messages.select(
        *(
            null_ts.alias(name) if name in missing_time_cols else require_not_null(name)
            for name in MESSAGE_COLUMNS
        )
    )


def _fill_missing_timestamps(messages: DataFrame) -> DataFrame:
    """Default ``publish_time`` to the :func:`commit_files` time, and ``arrival_time`` to ``publish_time``.

    Using the commit time prevents a slow producer's messages from being treated as late data.
    """
    commit_micros = r"try_cast(regexp_extract(_metadata.file_path, r'/batch-(\d+)-\w+/[^/]+$') AS BIGINT)"
    publish_expr = f"coalesce(publish_time, timestamp_micros({commit_micros}))"
    return messages.selectExpr(
        *MESSAGE_COLUMNS[:3],
        f"{publish_expr} AS publish_time",
        f"coalesce(arrival_time, {publish_expr}) AS arrival_time",
    )
