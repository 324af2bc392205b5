"""Date and duration expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as ``decimal(18,4)``.

    The difference is taken in whole microseconds and divided in decimal
    arithmetic, then rounded to four places with halves away from zero, so
    0.00005 hours (180,000 microseconds) rounds up to 0.0001.  Null if either
    side is null; negative differences stay negative.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20,0)")
    hours = micros / F.lit(MICROS_PER_HOUR).cast("decimal(20,0)")
    return F.round(hours, 4).cast("decimal(18,4)")


def period_of(ts: Column | str, cutover: dt.datetime) -> Column:
    """``'pre'`` before ``cutover``, ``'post'`` at or after it, null for a null date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    boundary = F.lit(cutover).cast("timestamp_ntz")
    return F.when(ts < boundary, F.lit("pre")).when(ts >= boundary, F.lit("post"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(ts.cast("date"), "month")


def mean_hours(hours: Column | str) -> Column:
    """Mean of non-null decimal hours as a double; null when there are none.

    The sum is exact in decimal and the one division happens in double, so
    the mean is not first rounded to the decimal average's eight places.
    """
    hours = F.col(hours) if isinstance(hours, str) else hours
    n = F.count(hours)
    return F.when(n > 0, F.sum(hours).cast("double") / n)
