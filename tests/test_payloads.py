"""Tests for payload decoding, parsing and scoring. The malformed payloads are synthetic test data."""

import codecs
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from reviewtide.operators.recovery import transcode_payloads
from reviewtide.operators.reviews import (
    parse_reviews,
    parse_and_score_reviews,
    parse_valid_reviews,
    with_key_types,
    with_score,
)
from reviewtide.plans.messaging import recovered_reviews
from tests.comparison import fetch
from tests.odd_rows import PAYLOADS
from tests.rows import sort_rows, message, make_messages_df, review, collect_sorted

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def reference_parse(payload):
    """Parse a payload with the standard library and return (url, review, review_type, reason)."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return None, None, None, "invalid_utf8"
    except ValueError:
        return None, None, None, "bad_json"
    if not isinstance(parsed, dict):
        return None, None, None, "bad_json"
    for key in ("url", "review"):
        if key not in parsed:
            return None, None, None, f"missing_{key}"
    if not isinstance(parsed["url"], str | None):
        return None, None, None, "bad_url_type"
    label = parsed["review"]
    return (
        parsed["url"],
        label if isinstance(label, str) else None,
        JSON_TYPES.get(type(label), "null"),
        None,
    )


def assert_matches_reference_parser(spark, payloads):
    parsed_df = parse_reviews(
        make_messages_df(spark, map(message, payloads)).repartition(8)
    )
    rows = (
        parsed_df.select("payload", "url", "review", "review_type", "reason")
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(payloads)
    for payload, *actual in map(dict.values, rows):
        assert tuple(actual) == reference_parse(payload), payload


def test_edge_case_payloads_return_expected_score_or_rejection_reason(spark):
    rows = [
        message(payload, message_id=f"{index:03}")
        for index, (payload, _) in enumerate(PAYLOADS)
    ]
    scored_rows = collect_sorted(
        with_score(parse_reviews(make_messages_df(spark, rows))),
        "message_id",
        "reason",
        "url",
        "score",
    )
    assert [reason or (url, score) for _, reason, url, score in scored_rows] == [
        expected for _, expected in PAYLOADS
    ]


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(1)
    seed_payloads = [
        payload
        for payload in (message(payload)[2] for payload, _ in PAYLOADS)
        if len(payload) < 200
    ]
    seed_payloads = [payload for payload in seed_payloads if b"\\ud" not in payload]
    fragments = [bytes([byte]) for byte in b'"\\{}[],: \n\t\x00\x7f\xc3\xff01-.eE']
    fragments += [
        b'"url"',
        b',"review":',
        b"null",
        b'\\"',
        b"\\\\",
        b',"url":"b"',
        b'{"end":0}',
        "é\u2028".encode(),
    ]

    def make_fuzzed_payload():
        payload = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randint(0, len(payload))
            payload = (
                payload[:offset]
                + rng.choice([b"", *fragments])
                + payload[offset + rng.choice([0, 0, 1, 3]) :]
            )
        return payload

    assert_matches_reference_parser(
        spark, [make_fuzzed_payload() for _ in range(30_000)]
    )


def test_oversized_json_fields_are_parsed_in_any_order(spark):
    nested_array = "[" * 1100 + '"]"' + "]" * 1100
    long_key = "k" * 60_000
    extra_fields = [
        f'"n":{"7" * 1500}',
        f'"{long_key}":1',
        f'"x":{{"{long_key}" : 1}}',
        f'"x":{nested_array}',
        f'"review":{nested_array}',
    ]
    extra_fields += [
        f'"x":{nested_array[:-1]}}}',
        f'"{long_key}\\q":1',
        f'"x":["{long_key}":1]',
    ]
    templates = ['{{"url":"a","review":"b",{}}}', '{{{},"review":"b","url":"a"}}']
    assert_matches_reference_parser(
        spark,
        [template.format(field) for field in extra_fields for template in templates],
    )
    key_types = (
        with_key_types(
            make_messages_df(
                spark, [message(f'{{"{long_key}":{nested_array},"key":1}}')]
            )
        )
        .first()
        .key_types
    )
    assert dict(key_types) == {long_key: "array", "key": "number"}


def test_urls_with_unpaired_surrogates_remain_distinct(spark):
    urls = [
        "?",
        "\\ud800",
        "\\ud801",
        "\\udc00",
        "\\ud800\\udc00",
        "\\udc00\\ud800",
        "\\\\ud800",
    ]
    parsed_df = parse_valid_reviews(
        make_messages_df(
            spark, [message(f'{{"url":"{url}","review":1}}') for url in urls]
        )
    )
    assert parsed_df.select("url").distinct().count() == len(urls)


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=4,
)
json_reviews = st.builds(
    json.dumps,
    st.fixed_dictionaries(
        {"url": st.text() | json_values, "review": json_values},
        optional={"note": json_values},
    ),
    ensure_ascii=st.booleans(),
    sort_keys=st.booleans(),
    indent=st.sampled_from([None, 2]),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(json_reviews, min_size=15, max_size=30))
def test_generated_json_matches_reference_parser(spark, payloads):
    assert_matches_reference_parser(spark, payloads)


def test_transcodes_only_well_formed_payloads_with_bom(spark):
    text = '{"url":"é😀\u00d8","review":"positive"}'
    bom_payloads = {
        encoding: f"\ufeff{text}".encode(encoding)
        for encoding in ("UTF-8", "UTF-16LE", "UTF-16BE")
    }
    skipped_payloads = [
        bom_payloads["UTF-16LE"][:-1],
        bom_payloads["UTF-16BE"] + b"\xd8\x00",
        bom_payloads["UTF-8"] + b"\xff",
        text.encode(),
    ]
    transcoded_df = transcode_payloads(
        make_messages_df(
            spark, map(message, [*bom_payloads.values(), *skipped_payloads])
        )
    )
    assert collect_sorted(transcoded_df, "encoding", "payload") == [
        (encoding, text.encode()) for encoding in sorted(bom_payloads)
    ]


def test_recovered_reviews_match_reference_parser(spark, data_dir):
    expected = []
    for message_id, payload in fetch(
        "SELECT message_id, payload FROM review_messages", data_dir
    ):
        if payload.startswith(
            (codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
        ):
            url, label, _, reason = reference_parse(
                payload.decode(json.detect_encoding(payload)).encode()
            )
            expected += (
                [] if reason else [(message_id, url, float(label == "positive"))]
            )
    assert expected
    assert collect_sorted(
        recovered_reviews(spark, data_dir), "message_id", "url", "score"
    ) == sort_rows(expected)


def test_fail_mode_reports_message_id_even_when_all_columns_are_pruned(spark):
    messages_df = make_messages_df(
        spark, [review("a"), message("{", message_id="broken")]
    )
    with pytest.raises(
        PySparkException, match="Invalid message broken in topic reviews: bad_json"
    ):
        parse_valid_reviews(messages_df, on_error="fail").count()


def test_unknown_error_mode_raises(spark):
    with pytest.raises(ValueError, match="on_error"):
        parse_and_score_reviews(make_messages_df(spark, []), on_error="ignore")
