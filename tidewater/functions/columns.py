"""Column expressions used across jobs: text, time, arrays and null rendering.

All are built-in Spark expressions (JVM side, inside whole-stage code
generation); none is a Python function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(text: Column, sep: str = " ") -> Column:
    """Text before the first ``sep``, or all of it."""
    return F.substring_index(text, sep, 1)


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp keeping milliseconds."""
    return F.timestamp_millis(ms)


def millis_to_second_ts(ms: Column) -> Column:
    """Epoch milliseconds truncated toward minus infinity to whole seconds."""
    return F.timestamp_seconds(F.floor(ms / 1000))


def local_text(ts: Column, tz: str, pattern: str) -> Column:
    """Wall-clock text of a UTC timestamp in zone ``tz``."""
    return F.date_format(F.from_utc_timestamp(ts, tz), pattern)


def array_head(arr: Column) -> Column:
    """First element; null for a null or empty array."""
    return F.try_element_at(arr, F.lit(1))


def array_prefix(arr: Column, n: int) -> Column:
    """First ``n`` elements (the whole array when shorter; null stays null)."""
    return F.slice(arr, 1, n)


def render_nulls(value: Column, token: str = "\\N") -> Column:
    """A value as text, null becoming ``token``."""
    return F.coalesce(value.cast("string"), F.lit(token))


def window_bounds(window: Column, precision_ms: bool = True) -> list[Column]:
    """Start, end and row time of a window struct; row time is end minus 1 ms
    (millisecond event times) or minus 1 microsecond (``window_time``)."""
    end = window["end"]
    row_time = end - F.expr("INTERVAL 1 MILLISECOND") if precision_ms else F.window_time(window)
    return [window["start"].alias("window_start"), end.alias("window_end"), row_time.alias("row_time")]
