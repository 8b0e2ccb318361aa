"""Strict column expressions for parsing delimited text lines.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python in the data path. The rules are
deliberately strict: a number is an optional ``-`` followed by digits (no
spaces, no ``+``) that fits in 64 bits, and a date must be a real calendar
time written exactly in the expected pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_INTEGER = r"^-?[0-9]+\z"
ACCESS_LOG_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Largest distance from the epoch, in seconds, that a timestamp in microseconds can hold.
MAX_EPOCH_SECONDS = 9_223_372_036_854
ACCESS_LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def tokens(line: Column | str, sep: str) -> Column:
    """Split at every separator, keeping empty tokens (a doubled separator gives one)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, sep, -1)


def token(parts: Column, i: int) -> Column:
    """Token ``i`` counting from 0, null when the line is too short."""
    return F.get(parts, i)


def strict_long(text: Column) -> Column:
    """A decimal integer within 64 bits, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """A decimal integer within 32 bits, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("int"))


def epoch_seconds(text: Column) -> Column:
    """Seconds since the epoch as a decimal integer, null if no timestamp can hold them."""
    secs = strict_long(text)
    return F.when(secs.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def is_strict_long(text: Column) -> Column:
    return F.coalesce(strict_long(text).isNotNull(), F.lit(False))


def access_log_time(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` read in the session zone (UTC), null unless a real time."""
    return F.when(
        text.rlike(ACCESS_LOG_TIME),
        F.try_to_timestamp(text, F.lit(ACCESS_LOG_TIME_FORMAT)),
    )


def epoch_seconds_text(ts: Column) -> Column:
    """Whole seconds since the epoch as decimal text."""
    return F.unix_seconds(ts).cast("string")


def csv_field(value: Column) -> Column:
    """A value as comma-separated text: numbers in plain decimal, null as empty."""
    return F.coalesce(value.cast("string"), F.lit(""))
