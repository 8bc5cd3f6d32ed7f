"""Parse message payloads into scored reviews. Parsing and scoring are row-wise and support batch and streaming."""

import re
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.json_text import (
    decode_utf8,
    json_type,
    key_types,
    mark_strings,
    get_member,
    parse_object,
    string_value,
)
from reviewtide.functions.scores import POSITIVE, score_label

OnError = Literal["skip", "fail"]

# Fast path: most producers send a URL, then a review, then optionally a few scalars, with no escapes.
# Such a payload is known to be valid and bypasses the JSON parser, which is several times more
# expensive. The capture group spans from the URL's first character to the review's last.
# Malformed UTF-8 decodes to U+FFFD, which the pattern excludes. Enumerated characters match faster than ranges.
_UNESCAPED_ASCII = "".join(
    chr(code) for code in range(0x20, 0x80) if chr(code) not in '"\\'
)
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_TEXT_PATTERN = rf"[{re.escape(_UNESCAPED_ASCII)}\x{{80}}-\x{{D7FF}}]*"
_EXTRA_FIELD_PATTERN = rf'"(?!url"|review"){_TEXT_PATTERN}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:"{_TEXT_PATTERN}"|[1-9][0-9]*|true|false|null)'
_REVIEW_PREFIX_PATTERN = (
    rf'\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}"url"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}'
    rf'"({_TEXT_PATTERN}"{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}"review"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"{_TEXT_PATTERN})"{_WHITESPACE_PATTERN}'
)
_MINIMAL_REVIEW_PATTERN = rf"{_REVIEW_PREFIX_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
_FAST_PATH_REVIEW_PATTERN = rf"{_REVIEW_PREFIX_PATTERN}(?:,{_WHITESPACE_PATTERN}{_EXTRA_FIELD_PATTERN}{_WHITESPACE_PATTERN})*+\}}{_WHITESPACE_PATTERN}\z"

_PARSE_RESULT_SQL = f"""CASE
    WHEN _plain != '' THEN (substring_index(_plain, '"', 1), substring_index(_plain, '"', -1), 'string', NULL)
    WHEN _text IS NULL THEN (NULL, NULL, NULL, 'invalid_utf8')
    WHEN _parsed IS NULL THEN (NULL, NULL, NULL, 'bad_json')
    WHEN _url IS NULL THEN (NULL, NULL, NULL, 'missing_url')
    WHEN _review IS NULL THEN (NULL, NULL, NULL, 'missing_review')
    WHEN {json_type("_url")} NOT IN ('string', 'null') THEN (NULL, NULL, NULL, 'bad_url_type')
    ELSE ({string_value("_url")}, {string_value("_review")}, {json_type("_review")}, NULL) END"""


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` and ``payload_text``, which is null for malformed UTF-8."""
    return messages.withColumns(
        {
            "payload_bytes": F.length("payload").cast("bigint"),
            "payload_text": F.expr(decode_utf8("payload")),
        }
    )


def parse_reviews(messages: DataFrame) -> DataFrame:
    """Add ``url``, ``review``, ``review_type`` and ``reason`` to every message.

    A valid payload is one strict UTF-8 JSON object with the keys ``url`` (a string or null) and
    ``review`` (any value); its ``reason`` is null. ``review`` is null unless the value is a string.
    For an invalid payload only ``reason`` is set, to the first of these that applies: ``invalid_utf8``,
    ``bad_json``, ``missing_url``, ``missing_review`` or ``bad_url_type``.
    """
    parsed = (
        messages.withColumn(
            "_plain", F.regexp_extract("payload", _FAST_PATH_REVIEW_PATTERN, 1)
        )
        .withColumn("_text", F.expr(f"IF(_plain = '', {decode_utf8('payload')}, NULL)"))
        .withColumn("_marked", F.expr(mark_strings("_text")))
        .withColumn("_parsed", F.expr(parse_object("_marked")))
        .withColumns(
            {f"_{key}": F.expr(get_member("_parsed", key)) for key in ("url", "review")}
        )
    )
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would repeat the parse.
    return parsed.select(
        *messages.columns,
        F.expr(
            f"inline(array({_PARSE_RESULT_SQL})) AS (url, review, review_type, reason)"
        ),
    )


def with_key_types(messages: DataFrame) -> DataFrame:
    """Add ``key_types``: each top-level ``key_name`` with its ``json_type``, or null for non-object payloads."""
    minimal_types = "array(('url' AS key_name, 'string' AS json_type), ('review' AS key_name, 'string' AS json_type))"
    return (
        messages.withColumn(
            "_is_bare", F.col("payload").cast("string").rlike(_MINIMAL_REVIEW_PATTERN)
        )
        .withColumn("_text", F.expr(f"IF(_is_bare, NULL, {decode_utf8('payload')})"))
        .withColumn("_marked", F.expr(mark_strings("_text")))
        .withColumn("_parsed", F.expr(parse_object("_marked")))
        .select(
            *messages.columns,
            F.expr(
                f"explode(array(IF(_is_bare, {minimal_types}, {key_types('_parsed')}))) AS key_types"
            ),
        )
    )


def parse_valid_reviews(messages: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Parse messages and drop invalid ones. With ``on_error="fail"``, an invalid message fails the job instead."""
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}.")
    is_valid = F.col("reason").isNull()
    if on_error == "fail":
        # Raise inside a filter, because the optimizer would prune an unused column along with its error.
        error_message = F.format_string(
            "Invalid message %s in topic %s: %s", "message_id", "topic", "reason"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return parse_reviews(messages).filter(is_valid).drop("reason")


def with_score(
    reviews: DataFrame, label_col: str = "review", positive_label: str = POSITIVE
) -> DataFrame:
    """Add ``score``: 1.0 where ``label_col`` exactly matches ``positive_label``, otherwise 0.0."""
    return reviews.withColumn("score", score_label(F.col(label_col), positive_label))


def with_processing_time(df: DataFrame, time_col: str | None = None) -> DataFrame:
    """Add ``processing_time`` in whole epoch seconds, from ``time_col`` if given, otherwise the current timestamp.

    Spark evaluates the current timestamp once per query or micro-batch.
    """
    return df.withColumn(
        "processing_time", F.unix_seconds(time_col or F.current_timestamp())
    )


def parse_and_score_reviews(
    messages: DataFrame,
    time_col: str | None = "arrival_time",
    on_error: OnError = "skip",
) -> DataFrame:
    """Return the valid messages with ``url``, ``score`` and ``processing_time``."""
    return with_processing_time(
        with_score(parse_valid_reviews(messages, on_error)), time_col
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries, keeping the earliest one for each message.

    Partial aggregation collapses duplicates before the shuffle, so this scales to any number of redeliveries.
    """
    other_cols = [
        name
        for name in deliveries.columns
        if name not in ("topic", "message_id", "arrival_time")
    ]
    return (
        deliveries.groupBy("topic", "message_id")
        .agg(F.min(F.struct("arrival_time", *other_cols)).alias("first"))
        .select("topic", "message_id", "first.*")
    )


def score_deliveries(messages: DataFrame) -> DataFrame:
    """Replace each delivery's payload with ``url`` and ``score``. ``score`` is null for invalid payloads."""
    score = F.when(F.col("reason").isNull(), score_label(F.col("review")))
    return parse_reviews(messages).select(
        "topic",
        "message_id",
        "publish_time",
        "arrival_time",
        "url",
        score.alias("score"),
    )
