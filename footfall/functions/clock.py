"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Log timestamps have no time zone. Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` would convert
them through the session time zone and shift values that fall in a daylight saving time transition. These
expressions return the same result in every session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

EPOCH = date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def moment(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def span(**timedelta_kwargs: float) -> Column:
    """Create an interval literal from ``timedelta`` keyword arguments."""
    return expr(
        f"INTERVAL '{timedelta(**timedelta_kwargs).total_seconds():.6f}' SECOND"
    )


def start_of_day(day: Column) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return day.cast("timestamp_ntz")


def time_bucket_start(minutes: int, time: Column | str = "time") -> Column:
    """Return the start of the tumbling window containing a timestamp. Rows with a null timestamp are dropped."""
    return window(time, f"{minutes} minutes")["start"]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor(_interval_to_seconds(end - start)).cast("long")


def epoch_micros(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01."""
    return (_interval_to_seconds(time - moment(EPOCH)) * MICROS_PER_SECOND).cast("long")


def to_instant(time: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Needed for watermarks, which only accept zone-aware timestamps."""
    return timestamp_micros(epoch_micros(time))


def to_wall_clock(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. Inverse of :func:`to_instant`."""
    return moment(EPOCH) + span(microseconds=1) * unix_micros(instant)


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(20,6)")
