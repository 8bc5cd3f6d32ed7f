"""Kafka-backed topics. Reading and writing require the ``spark-sql-kafka-0-10`` package on the cluster."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The Kafka source limits micro-batches by message count, not bytes.
_TYPICAL_MESSAGE_BYTES = 128
_ID_KEY = "message_id="


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Configure it with ``LogAppendTime`` so that the broker sets publish times."""

    spark: SparkSession
    name: str
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        to_records(messages).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def read(self) -> DataFrame:
        return from_records(
            self.spark.read.format("kafka")
            .options(**self._options(subscribe=self.name))
            .load()
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        if batch_bytes is not None:
            options.setdefault(
                "maxOffsetsPerTrigger",
                str(max(1, batch_bytes // _TYPICAL_MESSAGE_BYTES)),
            )
        return from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by message ID to avoid partition skew from hot URLs."""
    return messages.select(
        F.concat(F.lit(_ID_KEY), "message_id").alias("key"),
        F.col("payload").alias("value"),
    )


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Tombstones become empty payloads.

    Records written by :func:`to_records` keep their message ID. Keys from other producers may not be unique,
    so their records are identified by partition and offset.
    """
    key = F.col("key").cast("string")
    id_from_key = F.when(
        key.startswith(_ID_KEY), F.substr(key, F.lit(len(_ID_KEY) + 1))
    )
    return records.select(
        F.coalesce(id_from_key, F.concat_ws("-", "partition", "offset")).alias(
            "message_id"
        ),
        "topic",
        F.coalesce("value", F.lit(b"")).alias("payload"),
        F.col("timestamp").alias("publish_time"),
        F.current_timestamp().alias("arrival_time"),
    )
