"""Join helpers: size-checked broadcast and point-in-interval joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension that is hinted for broadcast. Above it the
# planner keeps its own choice (sort-merge, or a runtime broadcast when
# adaptive execution measures the side as small).
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of a dimension table, so it is
    cheap for the reference lists it is meant for.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    A side that has grown past the bound is left to the planner (sort-merge
    join with adaptive skew splitting) instead of being shipped to every task.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def valid_window(start: Column, end: Column) -> Column:
    """True when an inclusive date window is usable: both ends known, end not before start."""
    return start.isNotNull() & end.isNotNull() & (end >= start)


def window_days(intervals: DataFrame, start: str, end: str, last: Column, day: str = "day") -> DataFrame:
    """One row per day of each usable inclusive window ``[start, end]``, up to the day ``last``.

    ``last`` is the latest day that can match, so an open-ended window such as
    one that ends in the year 9999 has no more days than the data.

    Turning windows into days makes a point-in-window match an equi-join on
    (key, day): it emits exactly the matching pairs and never a key-only
    product of points and windows, so a product with many lines and many
    promotions does not blow up one task.
    """
    s, e = F.col(start), F.col(end)
    usable = intervals.where(valid_window(s, e) & (s <= last))
    return usable.withColumn(day, F.explode(F.sequence(s, F.least(e, last))))
