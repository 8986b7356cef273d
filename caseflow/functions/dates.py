"""Date predicates and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.text import col


def overlaps(start: str | Column, end: str | Column,
             t1: str | Column = "t1", t2: str | Column = "t2") -> Column:
    """Interval [start, end] meets [t1, t2]; a NULL bound is open."""
    s, e = col(start), col(end)
    return (s.isNull() | (s <= col(t2))) & (e.isNull() | (e >= col(t1)))


def within(d: str | Column, t1: str | Column = "t1", t2: str | Column = "t2") -> Column:
    """Date falls inside [t1, t2], both ends included; unknown for a NULL date, which
    no filter lets pass.  A plain comparison, so literal bounds reach the scan."""
    return col(d).between(col(t1), col(t2))


def _month_key(d: Column) -> Column:
    # One number per calendar day that orders like the date and spaces months 32 apart.
    return (F.year(d) * 12 + F.month(d)) * 32 + F.dayofmonth(d)


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from start to end; the day of month decides."""
    diff = _month_key(col(end)) - _month_key(col(start))
    return F.when(diff >= 0, F.floor(diff / 32)).otherwise(-F.floor(-diff / 32)).cast("int")


def whole_years(start: str | Column, end: str | Column) -> Column:
    """Whole years from start to end (e.g. age on a date)."""
    m = whole_months(start, end)
    return F.when(m >= 0, F.floor(m / 12)).otherwise(-F.floor(-m / 12)).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    return F.datediff(col(end), col(start))
