"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def date_array(dates: Sequence[date]) -> Column:
    """Build an array literal from a short list of dates."""
    return array(*map(lit, dates)).cast("array<date>")


def day_position(date_col: str, dates: Sequence[date]) -> Column:
    """Return the 1-based position of a date in a short list of dates, or 0 if it is not found."""
    return array_position(date_array(dates), col(date_col)).cast("int")


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_micros(unix_date(date_col) * MICROS_PER_DAY)


def lookback_start(run_date: Column | str, lookback_days: int = 1) -> Column:
    """Return the start of an incremental run's lookback window, by default midnight UTC on the previous day."""
    return utc_midnight(date_sub(run_date, lookback_days))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        _floor_div(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def ceil_to_date(timestamp: Column | str) -> Column:
    """Return the first UTC date that starts at or after the timestamp."""
    return date_from_unix_date(
        (-_floor_div(-unix_micros(timestamp), MICROS_PER_DAY)).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return _floor_div(micros_between(start, end), MICROS_PER_SECOND)
