"""Publish files and review records to topics.

A message id is the publishing run id plus the source row key. It is unique within its topic,
stable across Spark task retries, and can be traced to the source row without a join.
"""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.json_text import decode_utf8
from reviewtide.operators.reviews import decode_payloads, parse_reviews
from reviewtide.operators.scaling import materialize
from reviewtide.sources.broker import Broker, FolderTopic, Topic
from reviewtide.sources.locations import Location
from reviewtide.sources.message_files import list_files, read_files
from reviewtide.sources.tables import Table


@dataclass(frozen=True)
class Publication:
    """A single publishing run, identified by its message id prefix."""

    prefix: str = field(default_factory=lambda: f"{uuid.uuid4().hex}:")

    def message_id(self, key_col: str) -> Column:
        return F.concat(F.lit(self.prefix), F.col(key_col).cast("string")).alias(
            "message_id"
        )

    def find(self, messages: DataFrame) -> DataFrame:
        """Filter to this run's messages and add the ``source_key`` parsed from each message id."""
        run_messages = messages.filter(F.col("message_id").startswith(self.prefix))
        return run_messages.withColumn(
            "source_key", F.substr("message_id", F.lit(len(self.prefix) + 1))
        )


def review_json() -> Column:
    """Serialize ``url`` and ``review`` as a JSON object. Nulls are included because a missing key is invalid."""
    return F.to_json(F.struct("url", "review"), {"ignoreNullFields": "false"})


def publish_texts(
    df: DataFrame, topic: Topic, key_col: str, text: Column
) -> Publication:
    """Eagerly publish each row's ``text`` as UTF-8, without validation. ``key_col`` values must be unique."""
    publication = Publication()
    topic.publish(
        df.select(publication.message_id(key_col), text.cast("binary").alias("payload"))
    )
    return publication


def publish_text_files(files: DataFrame, topic: Topic) -> Publication:
    """Publish each valid UTF-8 file as one message, with line endings normalized to LF."""
    text_files = files.withColumn("text", F.expr(decode_utf8("file_bytes"))).filter(
        F.col("text").isNotNull()
    )
    return publish_texts(
        text_files, topic, "file_path", F.regexp_replace("text", r"\r\n?", "\n")
    )


def publish_new_files(
    source_dir: Location, topic: Topic, checkpoint_dir: Location
) -> None:
    """Publish text files not yet recorded in ``checkpoint_dir``, with at-least-once delivery."""
    published_files = Table(checkpoint_dir, "file_path STRING")
    new_files = materialize(
        list_files(source_dir).join(published_files.read(), "file_path", "left_anti")
    )
    if not new_files.isEmpty():
        publish_text_files(read_files(source_dir, new_files), topic)
        published_files.append(new_files)


def build_file_receipts(
    files: DataFrame, topic: FolderTopic, publication: Publication
) -> DataFrame:
    """Return each file's publish status and the payload read back from the topic."""
    messages = decode_payloads(publication.find(topic.read())).withColumnRenamed(
        "source_key", "file_path"
    )
    return files.join(messages, "file_path", "left").select(
        "file_path",
        F.col("message_id").isNotNull().alias("published"),
        F.col("payload_text").alias("message_text"),
        "payload_bytes",
    )


def publish_raw_files(files: DataFrame, topic: Topic) -> Publication:
    """Publish each file's raw bytes, using its modification time as the publish time."""
    publication = Publication()
    topic.publish(
        files.select(
            publication.message_id("file_path"),
            F.col("file_bytes").alias("payload"),
            F.col("modified_at").alias("publish_time"),
        )
    )
    return publication


def build_outbox_messages(outbox: DataFrame, publication: Publication) -> DataFrame:
    """Convert outbox review records to messages, using their creation time as the publish time."""
    return outbox.select(
        publication.message_id("outbox_id"),
        "topic",
        review_json().cast("binary").alias("payload"),
        F.col("created_at").alias("publish_time"),
    )


def publish_outbox(
    outbox: DataFrame, broker: Broker, dead_letter_table: Table
) -> Publication:
    """Publish each record to its topic. Records without a topic are appended to ``dead_letter_table``."""
    publication = Publication()
    has_topic = F.coalesce(F.col("topic") != "", F.lit(False))
    dead_letter_table.append(outbox.filter(~has_topic))
    broker.publish(build_outbox_messages(outbox.filter(has_topic), publication))
    return publication


def read_outbox_receipts(broker: Broker, publication: Publication) -> DataFrame:
    """Read the published records back from their topics and parse them as a consumer would."""
    return parse_reviews(decode_payloads(publication.find(broker.read()))).select(
        F.col("source_key").cast("bigint").alias("outbox_id"),
        "topic",
        "message_id",
        "publish_time",
        "payload_text",
        "url",
        "review",
    )
