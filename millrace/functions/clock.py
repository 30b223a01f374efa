"""UTC time arithmetic. Calculations use epoch values, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_S = 1_000_000

# The last millisecond of the year 9999.
LAST_CALENDAR_MS = 253_402_300_799_999

TIME_PARTS = ("year", "month", "day", "hour")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Stays exact beyond the 53-bit precision of a double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(ts: Column | str, period_s: int) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor_div(unix_seconds(ts), period_s)


def period_start(ts: Column | str, period_s: int = MINUTE_S) -> Column:
    """Return the start of the half-open, epoch-aligned period that contains ``ts``."""
    epoch_s = unix_seconds(ts)
    return timestamp_seconds(epoch_s - pmod(epoch_s, lit(period_s)))


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_S)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_S


def in_calendar(epoch_ms_col: str) -> Column:
    """Check whether epoch milliseconds fall in the years 1970 to 9999. Unset device clocks fall outside this range."""
    return col(epoch_ms_col).between(0, LAST_CALENDAR_MS)


def time_parts(epoch_ms_col: str) -> dict[str, Column]:
    """Extract the UTC year, month, day and hour from epoch milliseconds. All are null outside the years 1970 to 9999."""
    valid_ms = when(in_calendar(epoch_ms_col), col(epoch_ms_col))
    date = date_from_unix_date(floor_div(valid_ms, DAY_S * 1000).cast("int"))
    hour = pmod(floor_div(valid_ms, HOUR_S * 1000), lit(24)).cast("int")
    return dict(zip(TIME_PARTS, (year(date), month(date), dayofmonth(date), hour)))
