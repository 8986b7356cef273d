"""Reports: spec validation, failure isolation, one plan over many periods,
side-by-side layout and the export and snapshot sinks."""

import pytest
from pyspark.sql import functions as F

from caseflow.plans import jobs
from caseflow.plans import reports as P
from caseflow.plans.periods import Periods
from caseflow.sources import sinks as S
from caseflow.sources.tables import load_tables
from tests.oracle import as_bag

SPEC = {
    "people": {"by program": ("enrollment_counts", {"by": ("program_type",)}),
               "flow": ("caseload_flow", {})},
    "incidents": ("incident_sources", {}),
    "log": ("incident_log", {}),
}


@pytest.fixture(scope="module")
def src(spark, root):
    return load_tables(spark, f"{root}/sf0.001")


def test_unknown_metric_or_argument_fails_before_any_work():
    with pytest.raises(ValueError, match="unknown metric"):
        P.parse_spec({"x": ("no_such_metric", {})})
    with pytest.raises(ValueError, match="no parameters"):
        P.parse_spec({"x": ("caseload_flow", {"bogus": 1})})


def test_failing_metric_is_reported_apart(src):
    spec = {"bad": ("demographic_counts", {"column": "zip"}), "good": ("caseload_flow", {})}
    report = P.report_table(src, "2024-01-01", "2024-12-31", spec)
    assert list(report.failures) == [(None, "bad")]
    assert report.table.where(F.col("title") == "good").count() > 0


def test_listings_are_kept_apart(src):
    report = P.report_table(src, "2024-01-01", "2024-12-31", SPEC)
    assert set(report.listings) == {(None, "log")}
    assert report.table.where(F.col("title") == "log").count() == 0


def test_series_equals_separate_single_period_runs(src):
    series = P.report_by_period(src, "2024-01-10", "2024-03-31", "month", SPEC).table
    for label, t1, t2 in Periods.calendar("2024-01-10", "2024-03-31", "month").rows:
        single = P.report_table(src, t1, t2, SPEC).table
        got = as_bag(series.where(F.col("period") == label).drop("period").collect())
        assert got == as_bag(single.collect()), label


def test_compare_layout_comes_from_the_spec(src):
    report = P.report_by_period(src, "2024-01-01", "2024-06-30", "quarter", SPEC)
    wide = P.compare_periods(report)
    measures = ["count", "cpic", "non_cpic"]
    assert wide.columns == ["section", "title", "row_key"] + [
        f"{p}_{m}" for p in ("Q1 2024", "Q2 2024") for m in measures]
    long_rows = report.table.count()
    filled = sum(sum(v is not None for v in r[3:]) for r in wide.collect())
    assert filled == long_rows


def test_row_keys_spell_out_nulls(src):
    spec = {"grants": ("enrollment_counts", {"by": ("grant_type",)})}
    keys = {r.row_key for r in P.report_table(src, "2024-01-01", "2024-12-31", spec).table
            .collect()}
    assert "grant_type=NULL" in keys


def test_export_writes_parts_and_replaces_only_them(spark, src, tmp_path):
    base = str(tmp_path / "export")
    report = P.report_table(src, "2024-01-01", "2024-12-31", SPEC)
    manifest = {(r.section, r.title, r.kind): r.rows
                for r in S.export_report(spark, report, base).collect()}
    expected = {(r.section, r.title): r["count"]
                for r in report.table.groupBy("section", "title").count().collect()}
    for (section, title), n in expected.items():
        assert manifest[(section, title, "metric")] == n
    assert manifest[(None, "log", "listing")] == report.listings[(None, "log")].count()
    smaller = P.report_table(src, "2024-06-01", "2024-06-30", {"incidents": ("incident_sources", {})})
    S.export_report(spark, smaller, base)
    stored = spark.read.parquet(f"{base}/metrics")
    assert stored.where(F.col("title") == "flow").count() == expected[("people", "flow")]


def test_snapshot_counts_match_the_queries_and_rebuild_one_period(spark, root, tmp_path):
    data = f"{root}/sf0.001"
    src = load_tables(spark, data)
    base = str(tmp_path / "snap")
    periods = Periods.calendar("2024-01-01", "2024-02-29", "month")
    out = {(r.table_name, r.period): r.rows
           for r in S.snapshot_derived_tables(src, periods, base).collect()}
    assert out[("stint_spans", None)] == jobs.stint_spans(spark, data).count()
    assert out[("period_cohort", "February 2024")] == jobs.period_cohort(
        spark, data, "2024-02-01", "2024-02-29").count()
    feb = Periods.calendar("2024-02-01", "2024-02-29", "month")
    S.snapshot_derived_tables(src, feb, base, tables=["period_cohort"])
    stored = spark.read.parquet(f"{base}/period_cohort").groupBy("period").count().collect()
    assert {r.period: r["count"] for r in stored} == {
        "January 2024": out[("period_cohort", "January 2024")],
        "February 2024": out[("period_cohort", "February 2024")]}


def test_a_metric_failing_while_it_runs_does_not_stop_the_report(src, monkeypatch):
    from caseflow.plans import catalogue

    def explode_at_run_time(ctx):
        # A made-up metric whose plan is valid but whose execution fails.
        df = ctx.cohort.groupBy("period").count()
        return df.withColumn("count", F.raise_error(F.lit("made-up failure")).cast("bigint"))

    monkeypatch.setitem(catalogue.METRICS, "failing_metric",
                        catalogue.Metric(explode_at_run_time, (), ("count",)))
    spec = {"bad": ("failing_metric", {}), "good": ("caseload_flow", {})}
    report = P.report_table(src, "2024-01-01", "2024-12-31", spec, isolate=True)
    assert list(report.failures) == [(None, "bad")]
    assert report.table.where(F.col("title") == "good").count() > 0


def test_the_meeting_pack_has_all_ten_parts(spark, root):
    rows = jobs.referral_meeting_report(spark, f"{root}/sf0.001").collect()
    assert {(r.section, r.title) for r in rows} == {
        (section, title) for section, part in P.REFERRAL_MEETING_SPEC.items() for title in part}
    assert len({r.title for r in rows}) == 10


def test_emptied_parts_and_yearly_periods_are_replaced(spark, src, tmp_path):
    base, spec = str(tmp_path / "e"), {"a/b": ("incident_breakdown", {}), "a b": ("incident_breakdown", {})}
    S.export_report(spark, P.report_table(src, "2019-01-01", "2025-12-31", spec), base)
    later = P.report_table(src, "2031-01-01", "2031-12-31", {"a/b": ("closures_by_staff", {})})
    assert [r.rows for r in S.export_report(spark, later, base).collect()] == [0]
    stored = spark.read.parquet(f"{base}/metrics")
    assert {r.title for r in stored.select("title").distinct().collect()} == {"a b"}
    years = S.snapshot_derived_tables(src, Periods.calendar("2023-01-01", "2024-12-31", "year"),
                                      str(tmp_path / "s"), ["period_cohort"]).collect()
    assert len(years) == 2 and all(r.rows > 0 for r in years)
