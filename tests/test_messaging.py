"""Tests for topics, subscriptions, drop folders and publishing."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewtide.jobs import publishing
from reviewtide.plans.messaging import publish_message_files
from reviewtide.session import run_concurrently, session_settings
from reviewtide.sources import kafka
from reviewtide.sources.broker import SubscriptionConflictError
from reviewtide.sources.inputs import INPUT_SCHEMAS
from reviewtide.sources.locations import Location
from reviewtide.sources.message_files import read_message_folder
from reviewtide.streaming.deliveries import Acknowledgements, add_received_messages_sink
from reviewtide.streaming.job import StreamJob
from tests.rows import timestamp_at, make_df, make_messages_df, review, collect_sorted

# All file contents, including the invalid UTF-8 bytes, are synthetic test data.
FILES = {
    "a.json": b'{\r\n "url": "a",\r "review": "positive"\r\n}\n',
    "deep/er/a b+c%20.txt": b"\xef\xbb\xbfnot json",
    "deep/k=v/empty file": b"",
    "_b.json": b"b",
    ".c.json": b"c",
    "_sub/d.json": b"d",
    "deep/no text": b"\xff\xfe",
}


@pytest.fixture
def drop_folder(tmp_path):
    for relative_path, content in FILES.items():
        file = tmp_path / "in box" / "message_files" / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (0, timestamp_at(5).timestamp()))
    return tmp_path / "in box" / "message_files"


def test_read_message_folder_returns_one_row_per_file(spark, drop_folder):
    files_df = read_message_folder(Location(spark, str(drop_folder)))
    assert collect_sorted(files_df, "file_path", "file_bytes") == sorted(FILES.items())
    assert collect_sorted(files_df, "modified_at") == [(timestamp_at(5),)] * len(FILES)


def test_text_files_are_published_with_normalized_line_endings(spark, drop_folder):
    assert collect_sorted(publish_message_files(spark, str(drop_folder.parent))) == [
        (".c.json", True, "c", 1),
        ("_b.json", True, "b", 1),
        ("_sub/d.json", True, "d", 1),
        ("a.json", True, '{\n "url": "a",\n "review": "positive"\n}\n', 39),
        ("deep/er/a b+c%20.txt", True, "\ufeffnot json", 11),
        ("deep/k=v/empty file", True, "", 0),
        ("deep/no text", False, None, None),
    ]


def test_new_files_are_published_once_regardless_of_modification_time(
    spark, deployment, drop_folder
):
    topic = deployment.broker.topic("files")
    folder = Location(spark, str(drop_folder))
    publishing.publish_new_files(folder, topic, deployment.root / "published")
    (drop_folder / "copied").write_bytes(b"old")
    os.utime(drop_folder / "copied", (0, 0))
    for _ in range(2):
        publishing.publish_new_files(folder, topic, deployment.root / "published")
    paths = [
        message_id.partition(":")[2]
        for (message_id,) in collect_sorted(topic.read(), "message_id")
    ]
    assert sorted(paths) == sorted({*FILES, "copied"} - {"deep/no text"})


def test_republishing_outbox_appends_messages_with_new_ids(spark, deployment):
    records = [
        (1, "t", "a", None, timestamp_at(0)),
        (2, "", "b", None, timestamp_at(0)),
        (3, None, "c", None, timestamp_at(0)),
    ]
    outbox_df = make_df(spark, records, INPUT_SCHEMAS["review_outbox"])
    quarantine_table = deployment.warehouse.table("quarantine.outbox", outbox_df.schema)
    for _ in range(2):
        publication = publishing.publish_outbox(
            outbox_df, deployment.broker, quarantine_table
        )
        assert collect_sorted(
            publishing.read_outbox_receipts(deployment.broker, publication), "outbox_id"
        ) == [(1,)]
    payloads_by_id = dict(
        collect_sorted(deployment.broker.topic("t").read(), "message_id", "payload")
    )
    assert list(payloads_by_id.values()) == [b'{"url":"a","review":null}'] * 2
    assert collect_sorted(quarantine_table.read().distinct()) == records[1:]


def test_failed_publish_raises_and_commits_no_messages(spark, deployment):
    topic = deployment.broker.topic("reviews")
    with pytest.raises(PySparkException, match="no publish_time"):
        topic.publish(
            make_messages_df(
                spark, [review("a"), ("m", "reviews", b"", None, timestamp_at(0))]
            ).repartition(2)
        )
    assert topic.read().count() == 0


def test_producers_can_publish_concurrently(spark, deployment):
    messages_df = make_messages_df(spark, [review("a"), review("a", topic="other")])
    run_concurrently(spark, [lambda: deployment.broker.publish(messages_df)] * 6)
    assert collect_sorted(deployment.broker.read().groupBy("topic").count()) == [
        ("other", 6),
        ("reviews", 6),
    ]


def test_subscription_topic_and_creation_time_are_immutable(deployment):
    deployment.broker.subscribe("reader", "reviews", created_micros=5)
    assert deployment.broker.subscribe("reader", "reviews").created_micros == 5
    with pytest.raises(SubscriptionConflictError):
        deployment.broker.subscribe("reader", "other")


def test_consumers_resume_independently_and_skip_acknowledged_messages(
    spark, deployment
):
    broker = deployment.broker

    def consume(subscription_name):
        job = StreamJob(deployment, subscription_name, "reviews")
        received_table = add_received_messages_sink(
            job, "messages.received", acknowledgements
        )
        job.catch_up()
        return [
            row[0]
            for row in collect_sorted(
                received_table.read().filter(
                    F.col("subscription_name") == subscription_name
                ),
                "message_id",
            )
        ]

    broker.publish(
        make_messages_df(
            spark, [review("a", message_id="1"), review("a", message_id="2")]
        )
    )
    acks_df = make_df(
        spark, [("1", "slow", timestamp_at(0))], INPUT_SCHEMAS["subscription_acks"]
    )
    acknowledgements = Acknowledgements(acks_df, broker.read(), broker.root)
    assert consume("quick") == ["1", "2"]
    broker.publish(
        make_messages_df(
            spark, [review("a", message_id="3"), review("a", topic="other")]
        )
    )
    assert consume("quick") == ["1", "2", "3"]
    assert consume("slow") == ["2", "3"]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            acknowledgements.unhandled(broker.read(), "slow")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange") == 1


def test_kafka_round_trip_preserves_message_id_and_payload(spark):
    sent_df = make_messages_df(spark, [review("a")])
    kafka_metadata = {
        "topic": F.lit("t"),
        "partition": F.lit(3),
        "offset": F.lit(41),
        "timestamp": F.lit(timestamp_at(9)),
    }
    received_df = kafka.from_records(
        kafka.to_records(sent_df).withColumns(kafka_metadata)
    )
    assert received_df.dtypes == sent_df.dtypes
    assert collect_sorted(received_df.drop("arrival_time")) == [
        (sent_df.first().message_id, "t", sent_df.first().payload, timestamp_at(9))
    ]
    external_records_df = kafka.to_records(sent_df).withColumns(
        {**kafka_metadata, "key": F.lit("any url")}
    )
    assert kafka.from_records(external_records_df).first().message_id == "3-41"
