"""Epoch-aligned tumbling windows, computed from epoch seconds so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
DAYS_PER_WEEK = 7
MICROS_PER_SECOND = 1_000_000
MAX_WINDOW_SECONDS = 1_000_000_000


def window_width(seconds: float) -> int:
    """Validate a window width and truncate it to whole seconds."""
    if not 1 <= seconds < MAX_WINDOW_SECONDS + 1:
        raise ValueError(
            f"A window must be 1 to {MAX_WINDOW_SECONDS} seconds wide, not {seconds}."
        )
    return int(seconds)


def window_index(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the number of complete windows between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the inclusive start of the window containing ``timestamp``."""
    return F.timestamp_seconds(window_index(timestamp, window_seconds) * window_seconds)


def window_end(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the exclusive end of the window containing ``timestamp``."""
    return F.timestamp_seconds(
        (window_index(timestamp, window_seconds) + 1) * window_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(window_index(timestamp, HOUR), F.lit(DAY // HOUR)).cast("int")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
