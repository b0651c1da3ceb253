"""Time handling: epoch milliseconds to zoneless timestamps and calendar parts.

Every timestamp in the warehouse is TIMESTAMP_NTZ holding UTC wall time, so no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC,
# the range a Spark timestamp can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_in_range(ms: Column) -> Column:
    return (ms >= F.lit(MIN_EPOCH_MS)) & (ms <= F.lit(MAX_EPOCH_MS))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """UTC wall time of epoch milliseconds as TIMESTAMP_NTZ; NULL outside the timestamp range."""
    shifted = F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))
    return F.when(epoch_ms_in_range(ms), shifted)


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of UTC wall time.

    Made from the parts of the timestamp: a difference of two timestamps would be taken in
    the session's time zone and jump with its summer time.
    """
    seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1000 + F.floor(F.extract(F.lit("SECOND"), ts) * 1000).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of a zoneless timestamp."""
    return F.to_date(ts)


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour, staying zoneless."""
    hours = F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)
    return F.timestamp_add("HOUR", hours, F.expr(_EPOCH))


def bucket_start(ts: Column, seconds: int) -> Column:
    """The timestamp truncated to a multiple of `seconds` since the epoch, staying zoneless."""
    if seconds == 3600:
        return hour_start(ts)
    steps = F.floor(timestamp_to_epoch_ms(ts) / (1000 * seconds))
    return F.timestamp_add("SECOND", steps * seconds, F.expr(_EPOCH))


def weekday_sunday_zero(ts: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1


def iso_week_start(d: Column) -> Column:
    """Monday of the ISO week that holds date `d`."""
    return F.date_sub(d, F.weekday(d))


def calendar_parts(ts: Column) -> list[Column]:
    """hour, day, week (ISO), month, year (calendar) and weekday of a timestamp."""
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday_sunday_zero(ts).alias("weekday"),
    ]
