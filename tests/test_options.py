"""Options of the metrics, empty inputs, and reports whose parts fail, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from caseflow.operators import assessments as A
from caseflow.operators import courts as J
from caseflow.operators import enrollment as E
from caseflow.operators import grants as G
from caseflow.operators import referrals as R
from caseflow.plans import reports as P
from caseflow.plans.periods import Periods
from caseflow.sources import sinks as S
from caseflow.sources import validate as V
from caseflow.sources.tables import load_tables
from caseflow.streaming import upsert as UP
from tests.builders import d, sources

YEAR = Periods.window("2024-01-01", "2024-12-31", "2024")
COHORT = ("period string, t1 date, t2 date, participant_id long, program_type string, service_type string, program_start date, "
          "program_end date, service_start date, service_end date, close_reason string, age int, birth_date date, new_client string")


def members(spark, *people):
    """Cohort rows of (participant_id, service_type, program_start)."""
    return spark.createDataFrame([("2024", d("2024-01-01"), d("2024-12-31"), i, "CHD", kind, start, None, start, None, None, 20,
                                   d("2000-01-01"), "new") for i, kind, start in people], COHORT)


@pytest.fixture(scope="module")
def cohort(spark):
    return members(spark, (1, "Case Management", d("2024-02-01")), (2, "Outreach", d("2023-02-01")), (3, None, d("2024-03-01")))


def test_grant_referrals_of_case_managed_people(spark, cohort):
    links = [{"linkage_id": i, "participant_id": 1 + i % 2, "linkage_type": "Food", "linked_date": d("2024-05-01")} for i in range(5)]
    src = sources(spark, linkages=links + links)
    assert [r.new_links for r in G.referrals(src, cohort).collect()] == [5]
    assert [r.new_links for r in G.referrals(src, cohort, cm_only=True).collect()] == [3]


def test_referral_breakdown_by_who_began_it_and_how_it_stands(spark, cohort):
    made = {"participant_id": 1, "linkage_type": "Food", "linked_date": d("2024-05-01")}
    src = sources(spark, linkages=[made | {"linkage_id": 1}, made | {"linkage_id": 2, "client_initiated": "Yes"},
                                   made | {"linkage_id": 3, "start_date": d("2024-05-02")},
                                   made | {"linkage_id": 4, "start_date": d("2024-05-02"), "end_date": d("2024-06-01")}])
    stints = spark.createDataFrame([(1, 1, d("2024-02-01"))], "participant_id long, stint_num long, stint_start date")

    def count(**options):
        return sum(r["count"] for r in R.referral_breakdown(src, cohort, stints, **options).collect())

    assert (count(), count(staff_only=False), count(started=True), count(still_open=True)) == (3, 4, 2, 2)
    assert count(started=True, still_open=True) == 1


def test_cases_are_counted_instead_of_people(spark, cohort):
    stages = [("RJCC", d("2024-02-01"), None)]
    ledger = spark.createDataFrame(
        [(i, 1, start, outcome, d("2024-06-01"), stages) for i, start, outcome in (
            (1, d("2023-01-01"), "Dismissed"), (2, d("2024-02-01"), "Dismissed"), (3, d("2024-03-01"), "Found Guilty"))],
        "mycase_id long, participant_id long, case_start date, case_outcome string, case_outcome_date date, "
        "stages array<struct<stage: string, stage_start: date, stage_end: date>>")
    assert tuple(J.repeat_cases(ledger, cohort, YEAR).first())[1:] == (1, 1, 1)
    assert tuple(J.repeat_cases(ledger, cohort, YEAR, by_case=True).first())[1:] == (3, 2, 2)
    assert tuple(J.diversion_outcomes(ledger, cohort, YEAR).first())[1:] == (1, 1, 1, 1)
    assert tuple(J.diversion_outcomes(ledger, cohort, YEAR, by_case=True).first())[1:] == (3, 3, 2, 1)


def test_plans_screenings_and_ages_of_other_members(spark, cohort):
    answers = ("Yes",) + (None,) * 9
    src = sources(spark, assessments=[{"participant_id": i, "assessment_form": "Outreach Eligibility", "assessment_date": d("2024-04-01"),
                                       "eligibility_answers": answers} for i in (1, 2, 3)])
    assert A.screening_answers(src, cohort, YEAR).first().total == 1
    assert A.screening_answers(src, cohort, YEAR, outreach_only=False).first().total == 3
    assert A.screening_answers(src, cohort, YEAR, new_clients=True, outreach_only=False).first().total == 2
    assert [r.total_participants for r in A.plan_compliance(src, cohort).collect()] == [1]
    assert sum(r.total_participants for r in A.plan_compliance(src, cohort, cm_only=False).collect()) == 3
    ages = {r.age_group: r.current_age for r in E.age_profile(cohort, YEAR, new_clients=True).collect()}
    assert ages == {"juvenile": 0, "emerging adult": 2, "adult": 0, "missing": 0}


def test_improvement_within_the_period(spark, cohort):
    src = sources(spark, assessments=[{"participant_id": 2, "assessment_form": "ASSM", "assessment_date": d(day), "score": score}
                                      for day, score in (("2023-03-01", 20), ("2023-09-01", 30), ("2024-05-01", 10))])

    def found(**options):
        return {r.assm_domain: r.total_clients for r in A.domain_improvement(src, cohort, YEAR, **options).collect()}

    assert found() == {"Have an ASSM": 1, "Multiple ASSMs": 1, "sum": 1}
    assert found(timeframe=True) == {"Have an ASSM": 1, "Multiple ASSMs": 1}


def test_fixed_rows_of_empty_windows(spark):
    nobody = members(spark).limit(0)
    assert [(r.status, r["count"]) for r in E.caseload_flow(nobody, YEAR).collect()] == [("TOTAL", 0)]
    assert {r.assm_domain: r.total_clients for r in A.domain_improvement(sources(spark), nobody, YEAR).collect()} == {
        "Have an ASSM": 0, "Multiple ASSMs": 0}


def test_empty_tables_load_and_merge(spark, tmp_path):
    from caseflow.sources.schemas import SCHEMAS
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    summary = V.load_sources(load_tables(spark, str(tmp_path / "in"), check_schema=True), str(tmp_path / "out")).collect()
    assert [tuple(r)[1:] for r in summary] == [(0, 0, 0)] * len(SCHEMAS)
    assert UP.read_linkages(spark, str(tmp_path / "none")).count() == 0


def test_a_listing_that_fails_while_it_runs_is_reported_apart(spark, root, tmp_path):
    spec = {"log": ("incident_log", {}), "flow": ("caseload_flow", {}), "plans": ("missing_plans", {})}
    report = P.report_table(load_tables(spark, f"{root}/sf0.001"), "2024-01-01", "2024-12-31", spec, isolate=True)
    report.listings[None, "log"] = report.listings[None, "log"].withColumn("broken", F.raise_error(F.lit("made-up failure")))
    manifest = {r.title: r.kind for r in S.export_report(spark, report, str(tmp_path)).collect()}
    assert manifest == {"flow": "metric", "plans": "listing"}
    assert list(report.failures) == [(None, "log")]
