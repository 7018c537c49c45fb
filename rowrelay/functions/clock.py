"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def day_number(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return floor_div(F.unix_millis(timestamp), DAY_MS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(day_number(timestamp))


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(F.unix_millis(timestamp), HOUR_MS)


def hour_start(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of `epoch_hour`."""
    return F.timestamp_millis(epoch_hour * HOUR_MS)


def is_weekend(epoch_hour: Column) -> Column:
    """Check whether `epoch_hour` falls on a Saturday or Sunday in UTC."""
    return F.weekday(F.date_from_unix_date(floor_div(epoch_hour, 24).cast("int"))) >= 5


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return int(datetime.combine(day, time(), timezone.utc).timestamp()) * 1000
