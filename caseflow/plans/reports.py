"""Reports: titled sets of metrics evaluated over one window or a series of
calendar periods, laid out long or side by side.

A spec maps a title to ``(metric, arguments)``, optionally nested one level by
section.  The spec is checked against the metric catalogue before any Spark
work.  Aggregate metrics become long rows ``(period, section, title, row_key,
measure, value)``; listings stay separate DataFrames.  Because every metric
carries the period as a column, a report over twelve months is one plan per
metric over the source tables, not twelve rebuilds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from caseflow.plans.catalogue import METRICS, Metric, ReportContext
from caseflow.plans.periods import Periods
from caseflow.session import materialize
from caseflow.sources.tables import Sources

LONG_COLUMNS = ("period", "section", "title", "row_key", "measure", "value")


@dataclass(frozen=True)
class Entry:
    section: str | None
    title: str
    metric: str
    args: Mapping

    @property
    def spec(self) -> Metric:
        return METRICS[self.metric]


def parse_spec(spec: Mapping) -> list[Entry]:
    """Flatten and validate a report spec; unknown metrics or arguments raise
    ``ValueError`` before anything runs."""
    entries: list[Entry] = []

    def add(section, title, value):
        if not (isinstance(value, tuple) and len(value) in (1, 2) and isinstance(value[0], str)):
            raise ValueError(f"{title!r}: expected (metric, arguments), got {value!r}")
        metric, args = value[0], (value[1] if len(value) == 2 else {})
        if metric not in METRICS:
            raise ValueError(f"{title!r}: unknown metric {metric!r}")
        if not isinstance(args, Mapping):
            raise ValueError(f"{title!r}: arguments must be a mapping")
        METRICS[metric].check_args(metric, args)
        entries.append(Entry(section, title, metric, dict(args)))

    for key, value in spec.items():
        if isinstance(value, Mapping):
            for title, inner in value.items():
                add(key, title, inner)
        else:
            add(None, key, value)
    keys = [(e.section, e.title) for e in entries]
    if len(set(keys)) != len(keys):
        raise ValueError("titles must be unique within a section")
    return entries


def to_long(df: DataFrame, entry: Entry) -> DataFrame:
    """Long rows of one aggregate metric: its declared keys as ``row_key`` and one
    row per declared measure, values as text."""
    keys = entry.spec.key_columns(entry.args)
    measures = entry.spec.measure_columns(entry.args)
    row_key = F.concat_ws("; ", *[F.concat(F.lit(f"{k}="), F.coalesce(
        F.col(k).cast("string"), F.lit("NULL"))) for k in keys]) if keys else F.lit("")
    wide = df.select("period", row_key.alias("row_key"),
                     *[F.col(m).cast("string").alias(m) for m in measures])
    long = wide.unpivot(["period", "row_key"], list(measures), "measure", "value")
    return long.select("period", F.lit(entry.section).cast("string").alias("section"),
                       F.lit(entry.title).alias("title"), "row_key", "measure", "value")


@dataclass
class Report:
    """Result of a report run: the long table, each listing, the entries that
    produced them and the parts that failed (with the error).  ``stored`` is true
    if the long table has been computed and written already."""

    periods: Periods
    entries: list[Entry]
    table: DataFrame | None
    listings: dict[tuple[str | None, str], DataFrame] = field(default_factory=dict)
    failures: dict[tuple[str | None, str], str] = field(default_factory=dict)
    stored: bool = False

    def measures_in_order(self) -> list[str]:
        seen: list[str] = []
        for e in self.entries:
            if e.spec.kind == "metric":
                for m in e.spec.measure_columns(e.args):
                    if m not in seen:
                        seen.append(m)
        return seen


def run_report(src: Sources, periods: Periods, spec: Mapping,
               share: str | None = "checkpoint", isolate: bool = False) -> Report:
    """Evaluate ``spec`` over ``periods``.

    The period cohort is built once and shared by the metrics (see
    ``ReportContext``; by default it is checkpointed to the shared folder).
    Each metric is built on its own; one whose plan fails is recorded in
    ``failures`` and the others still run.  With ``isolate`` each metric's
    long rows are also computed on their own and written to the shared
    checkpoint folder, so a metric failing while it runs is reported the same
    way instead of failing the whole table.
    """
    entries = parse_spec(spec)
    ctx = ReportContext(src, periods, share=share)
    parts, listings, failures = {}, {}, {}
    for entry in entries:
        key = (entry.section, entry.title)
        try:
            df = entry.spec.build(ctx, **entry.args)
            if entry.spec.kind == "listing":
                # Reading the schema analyses the plan, so a broken listing fails here.
                df.schema
                listings[key] = df
            else:
                parts[key] = to_long(df, entry)
        except (PySparkException, Py4JJavaError, ValueError, KeyError, TypeError) as err:
            failures[key] = f"{type(err).__name__}: {err}"
    table = _stack(parts, failures) if isolate else _union(list(parts.values()))
    return Report(periods, entries, table, listings, failures, stored=isolate)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    table = None
    for part in parts:
        table = part if table is None else table.unionByName(part)
    return table


def _stack(parts: dict, failures: dict) -> DataFrame | None:
    """All metrics, each computed by a job of its own and written to the shared
    checkpoint folder.  Failing ones are left out and recorded in ``failures``.

    In a joint job Spark would plan all metrics anew after each stage of any of them.
    """
    kept = []
    for key, part in parts.items():
        try:
            kept.append(materialize(part, "report-part"))
        except (PySparkException, Py4JJavaError) as err:
            failures[key] = f"{type(err).__name__}: {err}"
    return _union(kept)


def report_table(src: Sources, t1: date | str, t2: date | str, spec: Mapping,
                 share: str | None = "checkpoint", isolate: bool = False) -> Report:
    """One window; the long table has no period column."""
    report = run_report(src, Periods.window(t1, t2), spec, share, isolate)
    if report.table is not None:
        report.table = report.table.drop("period")
    return report


def report_by_period(src: Sources, start: date | str, end: date | str, interval: str,
                     spec: Mapping, share: str | None = "checkpoint",
                     isolate: bool = False) -> Report:
    """Every calendar month, quarter or year meeting [start, end], clipped at both ends."""
    return run_report(src, Periods.calendar(start, end, interval), spec, share, isolate)


def compare_periods(report: Report) -> DataFrame:
    """Periods side by side: one row per (section, title, row_key) and a column
    ``<period>_<measure>`` per period (calendar order) and measure (metric order).

    The columns come from the declared periods and measures, so the layout never
    depends on which cells the data fills; empty cells are NULL.
    """
    if report.table is None:
        raise ValueError("the report has no aggregate metrics")
    labels = [f"{p}_{m}" for p in report.periods.labels for m in report.measures_in_order()]
    cells = report.table.withColumn("_cell", F.concat_ws("_", "period", "measure"))
    return (cells.groupBy("section", "title", "row_key").pivot("_cell", labels)
            .agg(F.first("value")))


def titled(*metrics: str | tuple[str, Mapping]) -> dict[str, tuple[str, Mapping]]:
    """Spec entries titled by each metric's name and arguments."""
    pairs = [(m, {}) if isinstance(m, str) else m for m in metrics]
    return {", ".join([name.replace("_", " "), *(f"{k} {v}" for k, v in args.items())]): (name, args)
            for name, args in pairs}


_GRANT = {"grant": "idhs"}
FUNDER_QUARTERLY_SPEC = {
    "people": titled(
        ("grant_age_bands", _GRANT), ("grant_demographic_counts", _GRANT | {"column": "gender"}),
        ("grant_demographic_counts", _GRANT | {"column": "race"}), ("grant_enrollment", _GRANT),
        ("grant_languages", _GRANT)),
    "work": titled(
        ("grant_referrals", _GRANT), ("grant_referrals", _GRANT | {"by_internal_external": True}),
        ("grant_service_detail", _GRANT), ("incident_breakdown", {"cpic": False}),
        ("incident_breakdown", {"cpic": True}), "incident_responses", "incident_sources",
        "plan_completion_at_exit", "screening_answers"),
}

_LIVE = {"timeframe": "live", "grouping_cols": ("case_type",)}
DATA_DIGEST_SPEC = titled(
    "caseload_flow",
    ("case_breakdown", _LIVE | {"wide_col": "class_type"}),
    ("case_breakdown", _LIVE | {"wide_col": "violent"}),
    ("case_breakdown", {"timeframe": "ended", "ranking_method": "highest_outcome",
                        "grouping_cols": ("case_outcomes",)}),
    *((metric, {"session_type": kind} | extra) for kind in ("Case Management", "Outreach")
      for metric, extra in (("contact_cadence", {}), ("contact_counts", {}),
                            ("contact_counts", {"distinct_participants": False}))),
    ("crisis_rates", {"cutoff": 2, "pick": "min"}),
    ("enrollment_counts", {"by": ("service_type",)}),
    "goal_progress",
    ("plan_compliance", {"service_days_cutoff": 45}),
    "program_combinations",
    ("referral_breakdown", {"cm_only": True}),
    "repeat_cases",
    ("school_work_outcomes", {"age_threshold": 19}),
    ("time_to_referral", {"staff_only": True, "cm_only": True}),
)

REFERRAL_MEETING_SPEC = {
    "figures": titled("closures_by_staff", "custody_summary", "residence",
                      ("severity_by_team", {"attorneys": False}), ("severity_by_team", {"attorneys": True})),
    "people to follow up": titled("audit_unstaffed_services", "incident_log",
                                  ("lapsed_contacts", {"successful_sessions": True}), "missing_plans",
                                  "unassessed_outreach"),
}
