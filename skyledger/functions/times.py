"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps around daylight saving time transitions. These helpers use interval arithmetic only.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Midnight on a Monday before any supported timestamp, so bucket indices are never negative.
_ORIGIN = datetime(1, 1, 1)


def as_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(value).isoformat(' ')}'")


def interval(length: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL {length // MICROSECOND} MICROSECONDS")


def steps_between(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Count the whole ``step`` intervals between two timestamps."""
    return F.call_function("div", as_column(end) - as_column(start), interval(step))


def step_number(timestamp: Column | str, step: timedelta) -> Column:
    """Return the sequential index of the ``step``-sized time bucket containing ``timestamp``."""
    return steps_between(timestamp_ntz_literal(_ORIGIN), timestamp, step)


def step_start(bucket_index: Column | str, step: timedelta) -> Column:
    """Return the start timestamp of the given time bucket."""
    return timestamp_ntz_literal(_ORIGIN) + interval(step) * as_column(bucket_index)


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Truncate ``timestamp`` to a multiple of ``step``, such as a second or an hour."""
    return step_start(step_number(timestamp, step), step)


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def explode_periods(date_col: str, *grains: str) -> Column:
    """Explode a date into one (``grain``, ``period_start``) row per grain: day, week (starting Monday) or month."""
    period_starts = {
        grain: F.col(date_col) if grain == "day" else F.trunc(date_col, grain)
        for grain in grains
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return F.inline(F.array(*periods))
