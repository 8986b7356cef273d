"""Reporting periods carried as data.

Every period-dependent operator works on rows tagged with ``period``, ``t1`` and
``t2`` columns, and puts ``period`` in every key, window partition and join.  A
report over twelve months is therefore one Spark plan over the source tables,
not twelve rebuilds.  For a single window the three columns are literals, which
Catalyst folds into the scan's pushed filters; for several periods, dated rows
meet the (small, parameter-sized) period table by calendar month.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import overlaps, within
from caseflow.sources.tables import growing

PERIOD_SCHEMA = T.StructType([
    T.StructField("period", T.StringType(), False),
    T.StructField("t1", T.DateType(), False),
    T.StructField("t2", T.DateType(), False),
    T.StructField("period_index", T.IntegerType(), False),
])

PERIOD_COLUMNS = ("period", "t1", "t2")


def as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


@dataclass(frozen=True)
class Periods:
    """An ordered set of labelled reporting windows ``[t1, t2]`` (ends included)."""

    rows: tuple[tuple[str, date, date], ...]

    def __post_init__(self):
        if not self.rows:
            raise ValueError("at least one period is required")
        labels = [r[0] for r in self.rows]
        if len(set(labels)) != len(labels):
            raise ValueError("period labels must be unique")
        for label, t1, t2 in self.rows:
            if t1 > t2:
                raise ValueError(f"period {label}: t1 {t1} is after t2 {t2}")

    @classmethod
    def window(cls, t1: date | str, t2: date | str, label: str | None = None) -> "Periods":
        t1, t2 = as_date(t1), as_date(t2)
        return cls(((label or f"{t1.isoformat()} to {t2.isoformat()}", t1, t2),))

    @classmethod
    def calendar(cls, start: date | str, end: date | str, interval: str = "month") -> "Periods":
        """Calendar months, quarters or years meeting [start, end], clipped at both ends."""
        start, end = as_date(start), as_date(end)
        if start > end:
            raise ValueError("start is after end")
        rows = []
        cursor = start
        while cursor <= end:
            if interval == "month":
                first = cursor.replace(day=1)
                last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
                label = f"{calendar.month_name[first.month]} {first.year}"
            elif interval == "quarter":
                q = (cursor.month - 1) // 3
                first = date(cursor.year, 3 * q + 1, 1)
                last_month = 3 * q + 3
                last = date(cursor.year, last_month, calendar.monthrange(cursor.year, last_month)[1])
                label = f"Q{q + 1} {cursor.year}"
            elif interval == "year":
                last = date(cursor.year, 12, 31)
                label = str(cursor.year)
            else:
                raise ValueError(f"unknown interval {interval!r}; use month, quarter or year")
            rows.append((label, max(cursor, start), min(last, end)))
            cursor = last + timedelta(days=1)
        return cls(tuple(rows))

    @property
    def single(self) -> bool:
        return len(self.rows) == 1

    @property
    def span(self) -> tuple[date, date]:
        """First and last day of all periods."""
        return min(r[1] for r in self.rows), max(r[2] for r in self.rows)

    @property
    def labels(self) -> list[str]:
        return [r[0] for r in self.rows]

    def frame(self, spark: SparkSession) -> DataFrame:
        """The period table: ``period, t1, t2, period_index`` (calendar order)."""
        data = [(label, t1, t2, i) for i, (label, t1, t2) in enumerate(self.rows)]
        return spark.createDataFrame(data, PERIOD_SCHEMA)

    def tag(self, df: DataFrame, start: str | Column | None = None,
            end: str | Column | None = None, at: str | Column | None = None) -> DataFrame:
        """Attach ``period, t1, t2`` to rows of ``df``.

        With ``start``/``end`` only rows whose interval overlaps the period are
        kept (a NULL bound is open); with ``at`` only rows whose date falls in the
        period (a NULL date falls in none).  Without them every row is paired
        with every period.
        """
        def keep(t1: Column, t2: Column) -> Column | None:
            if at is not None:
                return within(at, t1, t2)
            if start is not None:
                return overlaps(start, end, t1, t2)
            return None

        if self.single:
            label, t1, t2 = self.rows[0]
            tagged = df.withColumns({"period": F.lit(label), "t1": F.lit(t1), "t2": F.lit(t2)})
            cond = keep(F.col("t1"), F.col("t2"))
            return tagged if cond is None else tagged.where(cond)
        if start is None and at is None:
            # The period table is sized by the report's parameters, never by the data.
            return df.crossJoin(F.broadcast(self.frame(df.sparkSession).drop("period_index")))
        return self._tag_by_month(df, start, end, at, keep)

    def month_frame(self, spark: SparkSession) -> DataFrame:
        """One row per period and calendar month it touches (``_month``: first day)."""
        return (self.frame(spark).drop("period_index")
                .withColumn("_month", F.explode(F.sequence(
                    F.trunc("t1", "month"), F.trunc("t2", "month"), F.expr("INTERVAL 1 MONTH")))))

    def _tag_by_month(self, df: DataFrame, start, end, at, keep) -> DataFrame:
        """Tag dated rows through an equi-join on calendar months.

        The periods' first and last date limit the scan.  A dated row meets the periods of its month.  An interval row is expanded
        to the months it spans within the periods' overall range and meets each
        overlapping period once, at the first month of their overlap.
        """
        spark = df.sparkSession
        per = F.broadcast(self.month_frame(spark))
        first = min(r[1] for r in self.rows).replace(day=1)
        last = max(r[2] for r in self.rows)
        if at is not None:
            day = at if isinstance(at, Column) else F.col(at)
            keyed = df.where(day.between(F.lit(min(r[1] for r in self.rows)), F.lit(last))) \
                .withColumn("_month", F.trunc(day, "month"))
            joined = keyed.join(per, "_month").where(keep(F.col("t1"), F.col("t2")))
            return joined.drop("_month")
        s = start if isinstance(start, Column) else F.col(start)
        e = end if isinstance(end, Column) else F.col(end)
        lo = F.greatest(F.trunc(F.coalesce(s, F.lit(first)), "month"), F.lit(first))
        # A row whose end precedes its start still reaches its start month.
        hi = F.least(F.greatest(F.coalesce(e, F.lit(last)), F.coalesce(s, F.lit(first))),
                     F.lit(last))
        keyed = (df.where(lo <= hi)
                 .withColumn("_month", F.explode(F.sequence(lo, F.trunc(hi, "month"),
                                                           F.expr("INTERVAL 1 MONTH")))))
        joined = keyed.join(per, "_month").where(keep(F.col("t1"), F.col("t2")))
        overlap_start = F.trunc(F.greatest(F.coalesce(s, F.col("t1")), F.col("t1")), "month")
        return joined.where(F.col("_month") == overlap_start).drop("_month")

    def fill(self, df: DataFrame, zero_columns: list[str] | tuple[str, ...],
             keys: DataFrame | None = None) -> DataFrame:
        """Give every period (and every row of ``keys``) a row, with zero counts.

        Global aggregates of an empty population return one row of zeros per
        period; fixed bands appear even when empty.
        """
        spark = df.sparkSession
        base = self.frame(spark).select("period", "period_index")
        join_cols = ["period"]
        if keys is not None:
            base = base.crossJoin(F.broadcast(keys))
            join_cols += [c for c in keys.columns if c != "key_order"]
        # Spark's driver sets aside up to 64 MB for a table that it broadcasts by text keys, however few its rows.
        out = base.join(growing(df), join_cols, "left")
        return out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
                                for c in zero_columns})


def drop_period(df: DataFrame) -> DataFrame:
    """Result of a single-window run: the period columns removed."""
    return df.drop(*[c for c in ("period", "t1", "t2", "period_index") if c in df.columns])
