"""Recover quarantined messages, using only transformations that preserve their content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.conversions import is_full_match


def transcode_payloads(messages: DataFrame) -> DataFrame:
    """Return well-formed messages that have a byte order mark as plain UTF-8, with their original ``encoding``."""
    payload = F.col("payload")
    # Decoding malformed UTF-16 would fail the job, so validate its code units as hex digits first.
    is_valid_utf16le = is_full_match(
        F.hex(payload), "(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+"
    )
    is_valid_utf16be = is_full_match(
        F.hex(payload), "(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+"
    )
    encodings = {
        "UTF-8": F.startswith(payload, F.lit(b"\xef\xbb\xbf"))
        & F.is_valid_utf8(payload.cast("string")),
        "UTF-16LE": F.startswith(payload, F.lit(b"\xff\xfe")) & is_valid_utf16le,
        "UTF-16BE": F.startswith(payload, F.lit(b"\xfe\xff")) & is_valid_utf16be,
    }
    text_with_bom = F.coalesce(
        *(
            F.when(F.col("encoding") == name, F.decode(payload, name))
            for name in encodings
        )
    )
    return (
        messages.withColumn(
            "encoding",
            F.coalesce(
                *(F.when(condition, name) for name, condition in encodings.items())
            ),
        )
        .filter(F.col("encoding").isNotNull())
        .withColumn("payload", F.substr(text_with_bom, F.lit(2)).cast("binary"))
    )
