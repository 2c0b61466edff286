"""Time expressions pinned to UTC, whatever the session time zone.

All stored times, times written inside uploads and documents, and the
reporting cut-off are UTC; parsing them in the session's zone would shift
them on a session configured otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``utc("2026-04-27 00:00:00")``."""
    return F.to_timestamp(F.lit(text.strip() + "Z"))


def utc_text(col: Column, pattern: str | None = None) -> Column:
    """Text read as a UTC time (null when it does not parse); ``pattern`` is a
    datetime pattern without a zone, or None for ISO-like text with an
    optional fraction."""
    stamped = F.concat(col, F.lit("Z"))
    if pattern is None:
        return F.try_to_timestamp(stamped)
    return F.try_to_timestamp(stamped, F.lit(pattern + "X"))


def utc_seconds_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, fractions cut off."""
    second = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.when(ts.isNotNull(), F.concat_ws(" ", utc_day(ts).cast("string"), clock))


def utc_string(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, which :func:`utc_text` reads back exactly."""
    micros = F.format_string("%06d", F.pmod(F.unix_micros(ts), F.lit(1_000_000)))
    return F.when(ts.isNotNull(), F.concat_ws(".", utc_seconds_text(ts), micros))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))
