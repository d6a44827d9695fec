"""Tick and schedule arithmetic on timestamps, done on epoch microseconds.

Working on microseconds since the epoch keeps every boundary in UTC whatever the session
time zone is, and keeps the expressions native (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    return F.unix_micros(_col(c).cast("timestamp"))


def tick_end(ts: str | Column, seconds: float) -> Column:
    """End of the epoch-aligned tick ``[end - seconds, end)`` that holds ``ts``."""
    step = F.lit(int(round(seconds * MICROS_PER_SECOND)))
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, step) + step)


def latest_daily_at_or_before(ts: str | Column, hour_utc: int) -> Column:
    """The latest ``hour_utc``:00 UTC at or before ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m - F.lit(hour_utc * 3600 * MICROS_PER_SECOND), F.lit(MICROS_PER_DAY)))


def earliest_daily_at_or_after(ts: str | Column, hour_utc: int) -> Column:
    """The earliest ``hour_utc``:00 UTC at or after ``ts``."""
    m = micros(ts)
    past = F.pmod(m - F.lit(hour_utc * 3600 * MICROS_PER_SECOND), F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(F.when(past == 0, m).otherwise(m - past + F.lit(MICROS_PER_DAY)))


def load_in_effect(ts: str | Column, start: str | Column, hour_utc: int) -> Column:
    """For a schedule that loads at ``start`` and then daily at ``hour_utc``:00 UTC, the load a
    row stamped ``ts`` (at or after ``start``) uses: the latest load at or before it."""
    return F.greatest(_col(start).cast("timestamp"), latest_daily_at_or_before(ts, hour_utc))


def first_load_seeing(ts: str | Column, start: str | Column, hour_utc: int) -> Column:
    """The first load of that schedule that sees a row added at ``ts``: ``start`` when the row
    is already there, else the next daily load at or after it."""
    s = _col(start).cast("timestamp")
    return F.when(_col(ts) <= s, s).otherwise(earliest_daily_at_or_after(ts, hour_utc))


def time_parts(ts: str | Column) -> list[Column]:
    """``hour`` (0 to 23), ``minute`` and ``second`` of a timestamp on the UTC clock, whatever
    the session time zone is."""
    in_day = F.pmod(micros(ts), F.lit(MICROS_PER_DAY))
    hour_us, minute_us = F.lit(3600 * MICROS_PER_SECOND), F.lit(60 * MICROS_PER_SECOND)
    return [F.floor(in_day / hour_us).cast("int").alias("hour"),
            F.floor(F.pmod(in_day, hour_us) / minute_us).cast("int").alias("minute"),
            F.floor(F.pmod(in_day, minute_us) / F.lit(MICROS_PER_SECOND)).cast("int").alias("second")]
