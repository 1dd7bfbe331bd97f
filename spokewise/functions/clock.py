"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts some
timestamps around DST transitions. These functions use whole wall-clock seconds since 1970-01-01
instead, so results are the same in every session and grouping keys are plain integers.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofweek,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_seconds,
    unix_timestamp,
    when,
)

from spokewise.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "America/New_York"
EPOCH = date(1970, 1, 1)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_SUNDAY, _SATURDAY = 1, 7


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal that allows predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def epoch() -> Column:
    """Return the epoch as a wall-clock timestamp."""
    return midnight(EPOCH)


def to_clock_second(time: ColumnOrName) -> Column:
    """Convert ``time`` to wall-clock seconds since the epoch, rounded down."""
    time = as_column(time)
    # unix_timestamp truncates towards zero, which would round up before 1970.
    adjusted = time - expr("INTERVAL '0.999999' SECOND")
    return unix_timestamp(when(time < epoch(), adjusted).otherwise(time))


def time_bucket(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the bucket of width ``bucket_seconds`` that contains ``time``."""
    return floor(to_clock_second(time) / bucket_seconds)


def clock_hour(time: ColumnOrName) -> Column:
    """Convert ``time`` to wall-clock hours since the epoch, rounded down."""
    return time_bucket(time, HOUR)


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add whole wall-clock seconds to ``time``, preserving fractional seconds."""
    return timestamp_add("SECOND", lit(seconds), time)


def from_clock_second(second: ColumnOrName) -> Column:
    """Convert seconds since the epoch to a wall-clock timestamp."""
    return add_seconds(epoch(), as_column(second))


def from_clock_hour(hour: ColumnOrName) -> Column:
    """Convert hours since the epoch to a wall-clock timestamp."""
    return timestamp_add("HOUR", hour, epoch())


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in wall-clock seconds, flooring each to the second first."""
    return to_clock_second(end) - to_clock_second(start)


def month_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the first date of its month."""
    return trunc(time, "month")


def week_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the Monday of its week."""
    return trunc(time, "week")


def is_weekend(time: ColumnOrName) -> Column:
    """Check whether ``time`` falls on a Saturday or Sunday."""
    return dayofweek(time).isin(_SUNDAY, _SATURDAY)


NUM_HOUR_SLOTS = 48


def hour_slot(time: ColumnOrName) -> Column:
    """Return the hour-of-day slot of ``time``: 0 to 23 on weekdays, 24 to 47 on weekends."""
    return F.hour(time) + 24 * is_weekend(time).cast("int")


def to_utc_second(local_second: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert local wall-clock seconds to UTC epoch seconds.

    Ambiguous times resolve to their first occurrence; times in a DST gap use the earlier offset.
    """
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_second), zone))


def to_local_second(utc_second: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert UTC epoch seconds to local wall-clock seconds."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(utc_second), zone))
