"""Strict event-time parsing and whole-unit gaps, all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape of an event time: date, one space, time, nothing else.
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_event_time(ts: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text (``TS_FORMAT``) as UTC, or null.

    The text must match the layout exactly (no padding, fraction, ``T`` or
    zone) and name a real calendar date and time; anything else is null rather
    than an error, so one bad line cannot fail a job.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    # Once the layout is fixed by the pattern, a cast parses it (as UTC, the
    # session zone) and turns impossible dates and times into null.
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp"))


def epoch_seconds(t: Column | str) -> Column:
    c = F.col(t) if isinstance(t, str) else t
    return F.unix_seconds(c)


def gap_seconds(earlier: Column | str, later: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return epoch_seconds(later) - epoch_seconds(earlier)


def whole_units(seconds: Column, unit_seconds: int = 60) -> Column:
    """Whole units in a signed number of seconds, truncated toward zero."""
    return F.when(seconds >= 0, F.floor(seconds / unit_seconds)).otherwise(
        -F.floor(-seconds / unit_seconds)
    ).cast("bigint")


def utc_day(t: Column | str) -> Column:
    c = F.col(t) if isinstance(t, str) else t
    return F.to_date(c)
