"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    next_day,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_MILLI = 1_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), MICROS_PER_MILLI)


def add_millis(timestamp: Column | str, millis: Column) -> Column:
    """Add ``millis`` milliseconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + millis * MICROS_PER_MILLI)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_monday(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return date_sub(next_day(utc_date(timestamp), "Monday"), 7)
