"""Trip durations at the three precisions the stores use.

All work on ``timestamp_ntz`` values and never consult the session time zone:

- whole milliseconds, truncated toward zero (the document store's subtraction);
- whole epoch seconds of each end, floored, then subtracted (the Spark job's
  ``unix_timestamp`` difference, so 00:00:00.9 to 00:00:01.1 is one second);
- exact microseconds, for interval means.

Sums are kept in integers and divided once, so results do not depend on the
order in which partial aggregates are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
_MICROS_PER_SECOND = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` as exact seconds, a ``decimal(38, 6)``; null when either is null.

    Computed as an interval and cast to seconds, which never consults the
    session time zone (``timestamp_diff`` on zone-free timestamps shifts by an
    hour across a daylight-saving change of the session zone).
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(38,6)")


def duration_micros(start: str | Column, end: str | Column) -> Column:
    """End minus start in microseconds; null when either end is null."""
    return (seconds_between(start, end) * F.lit(_MICROS_PER_SECOND)).cast("long")


def duration_millis(start: str | Column, end: str | Column) -> Column:
    """End minus start in whole milliseconds, truncated toward zero."""
    return (seconds_between(start, end) * F.lit(1000)).cast("long")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    return duration_micros(F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 with the fraction dropped (floor)."""
    return F.floor(seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts)).cast("long")


def rounded_mean_micros(total: Column, count: Column) -> Column:
    """``total / count`` rounded to the nearest integer, halves up; null if count is 0.

    Evaluated in ``decimal(38, 0)`` after aggregation, so doubling the sum
    cannot overflow even when the sum of microseconds nears the long range.
    """
    s = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    a = s * 2 + n
    b = n * 2
    return F.when(count > 0, ((a - F.pmod(a, b)) / b).cast("long"))


def micros_to_interval(micros: Column) -> Column:
    """A whole number of microseconds as a day-to-second interval."""
    seconds = (micros.cast("decimal(38,0)") / F.lit(_MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
