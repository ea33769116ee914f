"""HHMM clock decoding, time-of-day text and UTC shifts, as Column expressions.

Clock columns hold local times as HHMM integers: 1345 is 13:45 and midnight
at the end of the day is written 2400. Everything is integer minutes, so the
expressions stay in whole-stage code generation and agree exactly with any
other engine doing the same arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hours(c: Column | str) -> Column:
    """``c div 100`` as an int (truncating, like SQL integer division)."""
    c = _col(c)
    return ((c - c % 100) / 100).cast("int")


def hhmm_minutes(c: Column | str) -> Column:
    """Plain decoding ``(c div 100) * 60 + c mod 100`` with no validation (975 gives 615)."""
    c = _col(c)
    return clock_hours(c) * 60 + c % 100


def valid_clock(c: Column | str) -> Column:
    """True for 0..2400 with minutes 0-59; NULL for a NULL clock."""
    c = _col(c)
    return (c >= 0) & (c <= 2400) & (c % 100 <= 59)


def clock_minutes(c: Column | str) -> Column:
    """Minutes after midnight of a valid clock (2400 is 1440); NULL if invalid or NULL."""
    return F.when(valid_clock(c), hhmm_minutes(c))


def clock_text(c: Column | str, strict: bool = False) -> Column:
    """'HH:MM:00' for a valid clock ('24:00:00' for 2400); NULL if invalid or NULL.

    With ``strict`` an invalid (non-NULL) clock raises an error instead.
    """
    c = _col(c)
    text = F.when(valid_clock(c), F.format_string("%02d:%02d:00", clock_hours(c), c % 100))
    if strict:
        bad = F.raise_error(F.concat(F.lit("invalid HHMM clock: "), c.cast("string")))
        text = text.when(c.isNotNull(), bad)
    return text


def minutes_text(m: Column | str) -> Column:
    """'HH:MM:00' for a minute of the day; NULL stays NULL."""
    m = _col(m)
    return F.when(m.isNotNull(),
                  F.format_string("%02d:%02d:00", ((m - m % 60) / 60).cast("int"), m % 60))


def offset_minutes(tz_hours: Column | str) -> Column:
    """A UTC offset in hours as whole minutes (5.5 gives 330); NULL stays NULL."""
    return F.round(_col(tz_hours) * 60).cast("int")


def utc_minutes(local_minutes: Column | str, offset: Column | str) -> Column:
    """Local minute of day shifted to UTC, wrapped into 0..1439; NULL if either is NULL."""
    return F.pmod(_col(local_minutes) - _col(offset), F.lit(MINUTES_PER_DAY))


def elapsed_interval(minutes: Column | str) -> Column:
    """Whole minutes as an ``interval day to second``."""
    return F.make_dt_interval(F.lit(0), F.lit(0), _col(minutes), F.lit(0))


def rolled_duration(arr_minutes: Column, dep_minutes: Column, rollover: bool = True) -> Column:
    """``arr - dep``, plus one day when negative if ``rollover`` (overnight arrival)."""
    raw = arr_minutes - dep_minutes
    if not rollover:
        return raw
    return F.when(raw < 0, raw + MINUTES_PER_DAY).otherwise(raw)
