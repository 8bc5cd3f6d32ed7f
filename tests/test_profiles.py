"""Tests for per-URL message sampling."""

from hashlib import sha256

from reviewtide.operators.profiles import sample_messages
from reviewtide.session import session_settings
from tests.rows import message, make_messages_df, review, collect_sorted


def digest_of(message_id):
    return sha256(f"reviews:{message_id}".encode()).digest()


def test_full_digest_breaks_ties_on_prefix_collision(spark):
    first_id, second_id = "m45954", "m42503"
    assert digest_of(first_id)[:4] == digest_of(second_id)[:4] and digest_of(
        first_id
    ) < digest_of(second_id)
    for message_ids in ([first_id, second_id], [second_id, first_id]):
        messages_df = make_messages_df(
            spark, [review("a", message_id=message_id) for message_id in message_ids]
        )
        assert collect_sorted(sample_messages(messages_df, per_url=1)) == [
            ("a", 1, "reviews", first_id, 1.0, 2.0)
        ]


def test_null_and_empty_urls_are_sampled_separately_and_duplicates_count_once(spark):
    ids_by_url = {None: [f"n{index}" for index in range(40)], "": ["e1", "e2"]}
    rows = [
        review(url, message_id=message_id)
        for url in ids_by_url
        for message_id in ids_by_url[url]
    ]
    assert collect_sorted(
        sample_messages(make_messages_df(spark, rows * 2)),
        "url",
        "draw",
        "message_id",
        "weight",
    ) == [
        (url, rank, message_id, weight)
        for url, weight in [(None, 8.0), ("", 1.0)]
        for rank, message_id in enumerate(sorted(ids_by_url[url], key=digest_of)[:5], 1)
    ]


def test_only_first_delivery_of_message_is_sampled(spark):
    # The malformed payload is synthetic test data.
    malformed_first_rows = [
        message("{", message_id="x"),
        review("a", arrived=5, message_id="x"),
    ]
    tied_arrival_rows = [
        review("c", "negative", 1, 9, message_id="y"),
        review("b", "positive", 2, 9, message_id="y"),
    ]
    null_key_row = (None, None, *review("d")[2:])
    messages_df = make_messages_df(
        spark, [*malformed_first_rows, *tied_arrival_rows, null_key_row, null_key_row]
    )
    assert collect_sorted(sample_messages(messages_df)) == [
        ("c", 1, "reviews", "y", 0.0, 1.0),
        ("d", 1, None, None, 1.0, 1.0),
    ]
    assert collect_sorted(sample_messages(make_messages_df(spark, []))) == []


def test_sampling_shuffles_candidates_once_without_digests(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sample_messages(make_messages_df(spark, [review("a"), review("b")])).explain()
    post_shuffle_plan, candidates_plan, counts_plan = capsys.readouterr().out.split(
        "Exchange"
    )
    assert "unhex(" in post_shuffle_plan and "unhex(" not in candidates_plan
    assert "WindowGroupLimit" in candidates_plan and "partial_count" in counts_plan
