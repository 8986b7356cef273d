"""Hand-worked cases for boundaries, NULLs, ties, repeats and mixed case."""

from datetime import date

from pyspark.sql import functions as F

from caseflow.functions.dates import whole_months, whole_years
from caseflow.operators import cohorts as C
from caseflow.operators import contacts as K
from caseflow.operators import enrollment as E
from caseflow.plans.periods import Periods, drop_period
from tests.builders import d, sources
from tests.oracle import as_bag

WINDOW = Periods.window("2024-01-01", "2024-12-31")


def test_whole_months_follow_the_day_of_month(spark):
    rows = [(d("2024-01-31"), d("2024-02-29"), 0, 0), (d("2024-01-15"), d("2024-02-15"), 1, 0),
            (d("2000-03-05"), d("2024-03-04"), 287, 23), (d("2024-03-05"), d("2024-01-05"), -2, 0)]
    df = spark.createDataFrame(rows, "a date, b date, m int, y int")
    got = df.select("m", "y", whole_months("a", "b").alias("gm"),
                    whole_years("a", "b").alias("gy")).collect()
    assert all(r.m == r.gm and r.y == r.gy for r in got)


def _people():
    return [{"participant_id": 1, "first_name": "Ana", "gender": "Female", "race": "Black"},
            {"participant_id": 2, "first_name": "Bo", "gender": "male ", "race": "black"}]


def test_masked_grants_keep_their_rows_and_repeats(spark):
    src = sources(
        spark, participants=_people(),
        programs=[{"program_id": 10, "participant_id": 1, "program_type": "CHD ",
                   "program_start": d("2023-05-01")}],
        services=[{"service_id": 100, "program_id": 10, "participant_id": 1,
                   "service_type": "Case Management", "service_start": d("2023-05-01")}],
        service_grants=[
            {"service_id": 100, "grant_id": 1000, "grant_type": "IDHS VP",
             "grant_start": d("2022-01-01"), "grant_end": d("2023-06-30"),
             "service_start": d("2023-05-01")},
            {"service_id": 100, "grant_id": 1001, "grant_type": "IDHS VP",
             "grant_start": d("2021-01-01"), "grant_end": d("2022-06-30"),
             "service_start": d("2023-05-01")},
            {"service_id": 100, "grant_id": None, "grant_type": "dropped",
             "service_start": d("2023-05-01")}])
    cohort = drop_period(C.period_cohort(src, WINDOW)).collect()
    # Both grants miss 2024: two identical masked rows stay; the NULL grant id row drops.
    assert len(cohort) == 2
    assert all(r.grant_id is None and r.grant_type is None for r in cohort)
    counts = E.enrollment_counts(C.period_cohort(src, WINDOW), WINDOW, ("grant_type",)).collect()
    assert [(r.grant_type, r["count"]) for r in counts] == [(None, 1)]


def test_stints_after_an_open_program(spark):
    programs = [
        {"program_id": 1, "participant_id": 7, "program_start": d("2020-01-01"),
         "program_end": None},
        {"program_id": 2, "participant_id": 7, "program_start": d("2021-01-01"),
         "program_end": d("2021-06-01")},
        {"program_id": 3, "participant_id": 7, "program_start": d("2021-07-01"),
         "program_end": d("2021-08-01")},
        {"program_id": 4, "participant_id": 7, "program_start": None},
    ]
    src = sources(spark, programs=programs)
    # An open previous program never starts a new count, but always starts a new span.
    assert C.stint_counts(src).collect()[0].stint_count == 2
    spans = sorted((r.stint_num, r.stint_start, r.stint_end)
                   for r in C.stint_spans(src).collect())
    assert spans == [(1, d("2020-01-01"), None), (2, d("2021-01-01"), d("2021-06-01")),
                     (3, d("2021-07-01"), d("2021-08-01"))]


def test_flow_statuses_sum_to_total(spark, root):
    from caseflow.sources.tables import load_tables
    src = load_tables(spark, f"{root}/sf0.01")
    flow = {r.status: r["count"] for r in E.caseload_flow(C.period_cohort(src, WINDOW), WINDOW).collect()}
    parts = [flow.get(s, 0) for s in ("continuing", "started", "started_ended", "ended")]
    assert sum(parts) == flow["TOTAL"]


def test_contacts_count_each_day_once_and_ignore_case(spark):
    sessions = [
        {"participant_id": 1, "session_date": d("2024-03-01"), "contact_type": "Case Management",
         "successful_contact": "yes"},
        {"participant_id": 1, "session_date": d("2024-03-01"), "contact_type": "case management ",
         "successful_contact": "No"},
        {"participant_id": 1, "session_date": d("2024-03-08"), "contact_type": "Case Management",
         "successful_contact": None},
        {"participant_id": 1, "session_date": None, "contact_type": "Case Management",
         "successful_contact": "Yes"},
    ]
    src = sources(
        spark, participants=_people(), case_sessions=sessions,
        programs=[{"program_id": 10, "participant_id": 1, "program_type": "CHD",
                   "program_start": d("2024-02-01")}],
        services=[{"service_id": 100, "program_id": 10, "participant_id": 1,
                   "service_type": "Case Management", "service_start": d("2024-02-01")}])
    cohort = C.period_cohort(src, WINDOW)
    row = drop_period(K.casework_summary(src, cohort)).collect()[0]
    assert (row.total_sessions, row.total_attempts) == (1, 2)
    assert (row.latest_session, row.latest_attempt) == (d("2024-03-01"), d("2024-03-08"))
    assert row.linkage_count == 0 and row.latest_linkage is None


def test_results_survive_repartitioning(spark, root):
    from caseflow.sources.tables import load_tables
    src = load_tables(spark, f"{root}/sf0.01")
    shuffled = src.with_tables(case_sessions=src.case_sessions.repartition(13),
                               programs=src.programs.repartition(3))
    a = K.contact_counts(src, C.period_cohort(src, WINDOW), WINDOW).collect()
    b = K.contact_counts(shuffled, C.period_cohort(shuffled, WINDOW), WINDOW).collect()
    assert a == b


def test_exact_repeat_rows_do_not_change_counts(spark, root):
    from caseflow.sources.tables import load_tables
    src = load_tables(spark, f"{root}/sf0.01")
    doubled = src.with_tables(case_sessions=src.case_sessions.unionByName(src.case_sessions),
                              linkages=src.linkages.unionByName(src.linkages))
    for build in (lambda s: K.casework_summary(s, C.period_cohort(s, WINDOW)),
                  lambda s: K.contact_counts(s, C.period_cohort(s, WINDOW), WINDOW,
                                             distinct_participants=False)):
        assert as_bag(build(src).collect()) == as_bag(build(doubled).collect())


def test_distinct_estimate_within_tolerance(spark, root):
    from caseflow.sources.tables import load_tables
    src = load_tables(spark, f"{root}/sf0.1")
    est = {r.month: r.people for r in K.enrollment_distinct_estimate(src).collect()}
    exact = {r.month: r.n for r in src.case_sessions.where(F.col("session_date").isNotNull())
             .groupBy(F.trunc("session_date", "month").alias("month"))
             .agg(F.countDistinct("participant_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert est[month] == n
        else:
            assert abs(est[month] - n) <= 0.05 * n


def test_calendar_periods_are_clipped_and_labelled():
    months = Periods.calendar("2024-01-15", "2024-03-10", "month").rows
    assert months == (("January 2024", date(2024, 1, 15), date(2024, 1, 31)),
                      ("February 2024", date(2024, 2, 1), date(2024, 2, 29)),
                      ("March 2024", date(2024, 3, 1), date(2024, 3, 10)))
    quarters = Periods.calendar("2024-02-01", "2024-12-31", "quarter").labels
    assert quarters == ["Q1 2024", "Q2 2024", "Q3 2024", "Q4 2024"]
    assert Periods.calendar("2023-06-01", "2024-02-01", "year").labels == ["2023", "2024"]


def test_mediation_outcomes_by_period(spark):
    from caseflow.operators.mediations import mediation_outcomes
    # Made-up mediation records for the test.
    rows = [(d("2024-01-05"), "Resolved"), (d("2024-02-10"), "Resolved"),
            (d("2024-02-11"), None), (None, "Withdrawn"), (d("2023-12-31"), "Resolved")]
    df = spark.createDataFrame(rows, "mediation_start date, mediation_outcome string")
    months = Periods.calendar("2024-01-01", "2024-02-29", "month")
    got = {(r.period, r.mediation_outcome): r["count"]
           for r in mediation_outcomes(df, months).collect()}
    assert got == {("January 2024", "Resolved"): 1, ("February 2024", "Resolved"): 1,
                   ("February 2024", None): 1}
    total = {(r.mediation_outcome, r["count"])
             for r in mediation_outcomes(df, Periods.window("2024-01-01", "2024-01-31"),
                                         timeframe=False).collect()}
    assert total == {("Resolved", 3), (None, 1), ("Withdrawn", 1)}


def test_catalog_sources_are_cast_to_the_declared_schema(spark, root):
    from caseflow.sources.tables import load_tables
    incidents = spark.read.parquet(f"{root}/sf0.001/critical_incidents.parquet")
    incidents.createOrReplaceGlobalTempView("critical_incidents")
    src = load_tables(spark, database="global_temp")
    got = src.critical_incidents
    assert got.schema.simpleString() == incidents.schema.simpleString()
    assert got.count() == incidents.count()


def test_many_periods_tag_as_single_windows_do(spark, root):
    from caseflow.sources.tables import load_tables
    src = load_tables(spark, f"{root}/odd")
    quarters = Periods.calendar("2019-02-01", "2020-06-30", "quarter")
    programs = src.programs.select("program_id", "program_start", "program_end")
    incidents = src.critical_incidents.select("incident_id", "incident_date")
    for build in (lambda p: p.tag(programs, "program_start", "program_end"),
                  lambda p: p.tag(incidents, at="incident_date")):
        apart = sum((as_bag(build(Periods.window(t1, t2, label)).collect())
                     for label, t1, t2 in quarters.rows), type(as_bag([]))())
        together = as_bag(build(quarters).select(*build(Periods.window("2019-01-01", "2019-01-02")).columns)
                          .collect())
        assert together == apart and sum(apart.values()) > 0


def test_cohort_of_many_months_equals_the_cohorts_of_each(spark):
    """With open, reversed and missing dates, repeated funding and rows that meet in a month but not each other."""
    dates = [None, d("2023-12-31"), d("2024-01-10"), d("2024-01-31"), d("2024-02-20"), d("2024-04-01")]
    spans = [(a, b) for a in dates for b in dates]
    programs = [{"program_id": i, "participant_id": i % 7, "program_type": "CHD", "program_start": a, "program_end": b}
                for i, (a, b) in enumerate(spans)]
    services = [{"service_id": i * 100 + k, "program_id": i, "participant_id": i % 7, "service_start": a, "service_end": b}
                for i in range(len(spans)) for k, (a, b) in enumerate(spans)]
    grants = [{"service_id": s["service_id"], "grant_id": g, "grant_start": a, "grant_end": b}
              for s in services[::5] for g, (a, b) in ((1, spans[9]), (1, spans[9]), (2, spans[0]), (None, spans[0]))]
    src = sources(spark, programs=programs + [{"program_id": 99}], services=services, service_grants=grants,
                  participants=[{"participant_id": i, "gender": None} for i in range(6)])
    months = Periods.calendar("2024-01-05", "2024-03-20")
    want = [r for label, t1, t2 in months.rows for r in C.period_cohort(src, Periods.window(t1, t2, label)).collect()]
    assert want and as_bag(C.period_cohort(src, months).collect()) == as_bag(want)
