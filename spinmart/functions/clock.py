"""Calendar arithmetic on epoch milliseconds, always in UTC whatever the session's zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MS = 1000 * HOUR_SECONDS
DAY_MS = 1000 * DAY_SECONDS
# A timestamp counts microseconds in 64 bits.
MAX_TIMESTAMP_MS = 2**63 // 1000
# A device that has lost its clock counts from 1970 again.
UNSET_CLOCK_THRESHOLD_MS = DAY_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division toward minus infinity, exact for any bigint."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return quotient - (value % divisor < 0).cast("int")


def epoch_second(millis: str = "ts") -> Column:
    """Whole seconds, cut toward zero: -1500 ms is second -1."""
    return F.call_function("div", F.col(millis), F.lit(1000))


def epoch_day(millis: str = "ts") -> Column:
    """Days since 1970-01-01."""
    return floor_div(epoch_second(millis), DAY_SECONDS)


def timestamp_from_seconds(second: Column) -> Column:
    """The zoneless timestamp of an epoch second."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + second * F.expr(
        "INTERVAL '1' SECOND"
    )


def fits_timestamp(millis: str = "ts") -> Column:
    """False for absurd values, such as nanoseconds logged by mistake."""
    return F.col(millis).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def event_time(millis: str = "ts") -> Column:
    """The time in whole seconds, or null if no timestamp can hold it."""
    return F.when(fits_timestamp(millis), timestamp_from_seconds(epoch_second(millis)))


def event_date(millis: str = "ts") -> Column:
    return F.date_from_unix_date(epoch_day(millis).try_cast("int"))


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def weekday(time: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return F.dayofweek(time) - 1


def calendar_fields(time: Column) -> dict[str, Column]:
    """The attributes of the time dimension. `week` is the ISO week, `year` the calendar year."""
    return {
        "hour": F.hour(time),
        "day": F.dayofmonth(time),
        "week": F.weekofyear(time),
        "month": F.month(time),
        "year": F.year(time),
        "weekday": weekday(time),
    }
