"""Hand-worked rows for counts that depend on missing dates, spelling and teams."""

from caseflow.operators import courts as J
from caseflow.operators import grants as G
from caseflow.operators import referrals as R
from caseflow.operators.staffing import staff_caseloads
from caseflow.plans.periods import Periods
from tests.builders import d, sources

YEAR = Periods.window("2024-01-01", "2024-12-31", "2024")


def grant_rows(spark, *people):
    rows = [("2024", d("2024-01-01"), d("2024-12-31"), i, birth, start, "new", None) for i, birth, start in people]
    return spark.createDataFrame(rows, "period string, t1 date, t2 date, participant_id long, birth_date date, "
                                 "grant_start date, new_client string, discharged_client string")


def test_only_an_unknown_birth_date_is_a_missing_age(spark):
    rows = grant_rows(spark, (1, None, d("2024-02-01")), (2, d("2000-01-01"), None),
                      (3, d("2000-01-01"), d("2024-02-01")))
    found = {r.age_range: r.new for r in G._band_counts(
        rows, YEAR, G.GRANT_AGE_BANDS, "age_range", new=G.is_new()).collect()}
    assert found["MISSING"] == 1 and sum(found.values()) == 2


def test_safety_work_before_a_later_form_counts_and_contact_types_ignore_case(spark):
    src = sources(spark, assessments=[
        {"participant_id": 1, "assessment_form": "Safety Assessment", "assessment_date": d("2024-03-01")},
        {"participant_id": 1, "assessment_form": "Safety Assessment", "assessment_date": d("2025-03-01")}],
        case_sessions=[{"participant_id": i, "session_date": d("2024-04-01"), "contact_type": kind,
                        "successful_contact": "Yes"} for i, kind in ((1, "Case Management"), (2, "case management "))])
    rows = grant_rows(spark, (1, None, None), (2, None, None))
    found = {r.detail_service_type: r.new for r in G.touchpoints(src, rows, YEAR).collect()}
    assert found[G.TOUCHPOINTS[3]] == 1
    assert found["case management"] == 2


def test_a_staff_member_has_one_caseload_per_role(spark):
    src = sources(spark, staff_assignments=[
        {"assigned_staff_id": i, "participant_id": i, "full_name": "Ann Example", "staff_type": kind}
        for i, kind in ((1, "Case Manager"), (2, "case manager "))])
    found = staff_caseloads(src, grant_rows(spark, (1, None, None), (2, None, None))).collect()
    assert [(r.staff_type, r.caseload) for r in found] == [("case manager", 2)]


def test_split_columns_compare_whole_values(spark):
    ledger = spark.createDataFrame(
        [(i, 1, violent) for i, violent in enumerate(("Yes", "no ", "Unknown", "not yes", None))],
        "mycase_id long, participant_id long, violent string")
    found = J.case_breakdown(ledger, grant_rows(spark, (1, None, None)), wide_col="violent").first()
    assert (found.first_bucket, found.second_bucket, found.missing) == (1, 1, 3)


def test_referral_counts_can_be_limited_to_case_managed_members(spark):
    src = sources(spark, linkages=[
        {"linkage_id": i, "participant_id": i, "linkage_type": "Education", "linked_date": d("2024-03-01"),
         "start_date": d("2024-03-01")} for i in (1, 2, 3)])
    kinds = ((1, "case management"), (2, "Legal"), (3, None))
    cohort = spark.createDataFrame(
        [("2024", d("2024-01-01"), d("2024-12-31"), i, kind, d("2024-02-01")) for i, kind in kinds],
        "period string, t1 date, t2 date, participant_id long, service_type string, program_start date")
    for cm_only, people in ((False, 3), (True, 1)):
        assert [r.participants for r in R.school_work_starts(src, cohort, cm_only).collect()] == [people]
        row = R.time_to_referral(src, cohort, YEAR, cm_only=cm_only).first()
        assert (row.total_clients, row.first_3) == (people, people)
