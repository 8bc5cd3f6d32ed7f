"""Strict value validation and type conversion. Input is not trimmed, and malformed strings become null.

A plain cast would accept ``" 7"``, ``"0.5f"`` or ``"NaN"``, so each format is checked with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = rf"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def require_not_null(column_name: str) -> Column:
    """Return the column unchanged, but fail the job on a null, since Parquet does not enforce NOT NULL."""
    return F.coalesce(column_name, F.raise_error(f"A row has no {column_name}.")).alias(
        column_name
    )


def to_integer(text: Column) -> Column:
    """Parse 1 to 18 digits with an optional minus sign as a bigint."""
    return F.when(is_full_match(text, r"-?[0-9]{1,18}"), text.try_cast("bigint"))


def to_float(text: Column) -> Column:
    """Parse a finite JSON number as a double."""
    number = text.try_cast("double")
    is_number = is_full_match(
        text, r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    )
    return F.when(is_number & (F.abs(number) < float("inf")), number)


def to_decimal(text: Column) -> Column:
    """Parse a decimal with up to 29 integer digits and 9 fractional digits."""
    return F.when(
        is_full_match(text, r"-?[0-9]{1,29}(?:\.[0-9]{1,9})?"),
        text.try_cast("decimal(38,9)"),
    )


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return F.when(is_full_match(text, "(?i:true|false)"), text.try_cast("boolean"))


def to_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def to_local_time(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` string as a timestamp without time zone."""
    return F.when(
        is_full_match(text, _DATETIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def to_timestamp(text: Column) -> Column:
    """Parse epoch seconds (1 to 10 digits) or a valid UTC timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    from_seconds = F.timestamp_seconds(
        F.when(is_full_match(text, "[0-9]{1,10}"), text.try_cast("bigint"))
    )
    from_text = F.when(
        is_full_match(text, _DATETIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
    return F.coalesce(from_seconds, from_text)
