"""Ad hoc SQL over the source and derived tables of one window.

The user's query runs in Spark SQL; ``:t1`` and ``:t2`` are bound as named
parameters, and the tables are visible as temporary views of this session.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from caseflow.operators import cohorts as C
from caseflow.plans.periods import Periods, as_date, drop_period
from caseflow.sources.schemas import TABLES
from caseflow.sources.tables import Sources


def register_views(src: Sources, t1: date | str, t2: date | str) -> list[str]:
    """Register the source tables and the derived tables of [t1, t2] as views."""
    periods = Periods.window(t1, t2)
    cohort = C.period_cohort(src, periods)
    views = {name: src.table(name) for name in TABLES}
    views.update({
        "episode_spine": C.episode_spine(src),
        "period_cohort": drop_period(cohort),
        "program_cohort": drop_period(C.program_cohort(cohort)),
        "open_cohort": C.open_cohort(src),
        "funding_spans": C.funding_spans(src),
        "service_staffing": C.service_staffing(src),
        "stint_counts": C.stint_counts(src),
        "stint_spans": C.stint_spans(src),
        "case_ledger": C.case_ledger(src),
    })
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def adhoc_sql(src: Sources, query: str, t1: date | str, t2: date | str) -> DataFrame:
    register_views(src, t1, t2)
    return src.spark.sql(query, args={"t1": as_date(t1), "t2": as_date(t2)})
