"""Physical plans: no Python UDFs, date filters reach the scans, and nested-loop
joins appear only against the small period and band tables."""

import re

import pytest

from caseflow.plans import jobs

CHECKED = ["period_cohort", "enrollment_counts", "casework_summary", "contact_counts",
           "crisis_rates", "grant_age_bands", "audit_case_worklist", "monthly_enrollment_series",
           "severity_by_team", "school_work_outcomes"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_in_the_plan(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert marker not in plan


def test_window_dates_are_pushed_to_the_scans(spark, root):
    plan = _plan(jobs.period_cohort(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [Or(IsNull(program_start)" in plan
    assert "PushedFilters: [Or(IsNull(service_start)" in plan


def test_dated_rows_meet_the_periods_without_nested_loops(spark, root):
    plan = _plan(jobs.monthly_period_cohort(spark, f"{root}/sf0.001"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_rows_are_repeated_for_periods_after_their_joins(spark, root):
    lines = _plan(jobs.monthly_period_cohort(spark, f"{root}/sf0.001")).split("\n")
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and re.search("/(programs|services|service_grants)[.]", line)]
    assert len(scans) == 3
    for i in scans:
        above = _ancestors(lines, i)
        assert above.index("SortMergeJoin") < above.index("Generate")


def test_window_bounds_reach_the_contact_log(spark, root):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = _plan(jobs.contact_counts(spark, f"{root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThanOrEqual(session_date" in plan and "LessThanOrEqual(session_date" in plan


@pytest.mark.parametrize("name,column", [
    ("completed_education", "end_date"), ("school_work_starts", "start_date"), ("referral_breakdown", "linked_date"),
    ("grant_referrals", "linked_date"), ("grant_mental_health", "start_date"), ("referral_outcomes", "end_date")])
def test_window_bounds_reach_the_referrals(spark, root, name, column):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    scans = [line for line in plan.split("\n") if "FileScan" in line and "/linkages." in line]
    assert scans and all(f"GreaterThanOrEqual({column},2024-01-01)" in line for line in scans)


def test_report_bounds_reach_the_facts_of_many_periods(spark, root):
    from caseflow.plans import reports
    from caseflow.sources.tables import load_tables
    spec = {"contacts": ("contact_counts", {}), "referrals": ("referral_breakdown", {}), "mix": ("assessment_mix", {})}
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = _plan(reports.report_by_period(
            load_tables(spark, f"{root}/sf0.001"), "2024-02-01", "2024-09-30", "month", spec).table)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    for column in ("session_date", "linked_date", "assessment_date"):
        assert f"GreaterThanOrEqual({column},2024-02-01)" in plan and f"LessThanOrEqual({column},2024-09-30)" in plan


def _ancestors(lines, index):
    """Operator names above line ``index`` in a printed plan tree, nearest first."""
    def depth(line):
        return next(i for i, ch in enumerate(line) if ch.isalpha())

    out, level = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if line.strip() and depth(line) < level:
            out.append(re.search(r"[A-Za-z]\w*", line).group(0))
            level = depth(line)
    return out


REDUCED = [("grant_session_topics", "case_sessions"), ("grant_touchpoints", "case_sessions"),
           ("contact_counts", "case_sessions"), ("casework_summary", "case_sessions"),
           ("contact_cadence", "case_sessions"), ("crisis_rates", "assessments"),
           ("screening_answers", "assessments"), ("domain_improvement", "assessments"),
           ("grant_mental_health", "linkages"), ("time_to_referral", "linkages"),
           ("referral_coverage", "linkages"), ("school_work_outcomes", "linkages"),
           ("grant_schooling_by_gender", "linkages"), ("completed_education", "linkages"),
           ("casework_summary", "linkages"), ("current_custody", "custody_statuses")]


@pytest.mark.parametrize("name,table", REDUCED)
def test_large_tables_are_reduced_before_any_join(spark, root, name, table):
    """A participant holding much of a table adds days (or referrals), not rows:
    every scan of the table is aggregated before it meets a join."""
    lines = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001")).split("\n")
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and f"/{table}." in line]
    assert scans
    for i in scans:
        above = _ancestors(lines, i)
        joins = [k for k, op in enumerate(above) if "Join" in op]
        aggregates = [k for k, op in enumerate(above) if "Aggregate" in op]
        assert aggregates and (not joins or aggregates[0] < joins[0]), (name, above[:8])


def test_no_table_is_sent_whole_to_every_executor(spark, tmp_path):
    """Tables are joined by shuffle however small their files are."""
    from caseflow.sources.schemas import SCHEMAS
    for name in ("participants", "programs", "services", "service_grants", "court_cases"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = _plan(jobs.diversion_cohort(spark, str(tmp_path)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_periods_are_compared_from_stored_metrics(spark, tmp_path):
    """No metric is left to compute in the plan that lays periods side by side."""
    from caseflow.sources.schemas import SCHEMAS
    for name in SCHEMAS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    spec = {"flow": ("caseload_flow", {}), "people": ("enrollment_counts", {})}
    plan = _plan(jobs.compare_periods(spark, str(tmp_path), spec=spec))
    assert "Join" not in plan and "programs.parquet" not in plan


def test_events_of_a_timeline_are_shuffled_once(spark, tmp_path):
    """The months' counts are taken from the events that are numbered, not from the tables again."""
    from caseflow.sources.schemas import SCHEMAS
    for name in SCHEMAS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse shows in the plan before it runs
    try:
        plan = _plan(jobs.participant_timeline(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"\bUnion\b", plan)) == 1 and "ReusedExchange" in plan


def test_repeated_contacts_are_found_by_digests_of_32_bytes(spark):
    """Descriptions (made up here) tell contacts apart; their digests are shuffled as bytes, not as text twice as long."""
    from caseflow.operators.contacts import distinct_sessions
    from tests.builders import frame
    texts = ["call", "call", "mail", "", None, None]
    found = distinct_sessions(frame(spark, "case_sessions", [{"participant_id": 1, "description": t} for t in texts]))
    assert sorted(str(r.description) for r in found.collect()) == ["", "None", "call", "mail"]
    assert "unhex(sha2(" in _plan(found)
