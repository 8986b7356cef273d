"""Runnable jobs: one function per report query, taking ``(spark, source_dir)``.

Each job binds the source tables stored under ``source_dir``, builds the
population it needs for a single reporting window and returns the lazy result
DataFrame with the query's published columns.  Windows and options are keyword
arguments; when a window is not given, the job runs on calendar year 2024.
Multi-period work (``report_by_period``, ``monthly_*``) runs every period in
one plan.
"""

from __future__ import annotations

import logging
import secrets
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import assessments as A
from caseflow.operators import audits as U
from caseflow.operators import cohorts as C
from caseflow.operators import contacts as K
from caseflow.operators import courts as J
from caseflow.operators import enrollment as E
from caseflow.operators import evaluation as X
from caseflow.operators import grants as G
from caseflow.operators import histories as H
from caseflow.operators import identity as N
from caseflow.operators import incidents as I
from caseflow.operators import mediations as M
from caseflow.operators import referrals as R
from caseflow.operators import staffing as W
from caseflow.plans import adhoc as Q
from caseflow.plans import reports as P
from caseflow.plans.periods import Periods, drop_period
from caseflow.session import checkpoint_root, materialize
from caseflow.sources import sinks as S
from caseflow.sources import validate as V
from caseflow.streaming import sessions as ST
from caseflow.streaming import upsert as UP
from caseflow.sources.schemas import ELIGIBILITY_QUESTIONS
from caseflow.sources.tables import Sources, load_tables

SAMPLE_T1 = date(2024, 1, 1)
SAMPLE_T2 = date(2024, 12, 31)


LOG = logging.getLogger("caseflow")


def _log_failures(what: str, failures: dict) -> None:
    """Failed parts are reported apart from the rows, which still cover the rest."""
    for name, error in failures.items():
        LOG.warning("%s failed: %s: %s", what, name, error)


def _bind(spark: SparkSession, source_dir: str, t1, t2) -> tuple[Sources, Periods]:
    periods = Periods.window(t1, t2)
    return load_tables(spark, source_dir).reporting(*periods.span), periods


def _out(df: DataFrame, columns: Sequence[str], order: Sequence | None = None) -> DataFrame:
    out = drop_period(df)
    if order:
        out = out.orderBy(*order)
    return out.select(*columns)


# ---------------------------------------------------------------- cohorts

def episode_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per program, each of its services and each funded grant of that service."""
    return C.episode_spine(load_tables(spark, source_dir))


def period_cohort(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Spine rows whose program and service overlap the period, with demographics."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return C.period_cohort(src, periods).select(*C.PERIOD_COHORT_COLUMNS)


def program_cohort(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Period cohort rows of the core programs (CHD, navigation, violence prevention)."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(C.program_cohort(C.period_cohort(src, periods)),
                ["participant_id", "program_id", "program_type", "service_id", "service_type",
                 "grant_id", "grant_type"])


def open_cohort(spark, source_dir) -> DataFrame:
    """Spine rows whose program, service and funding are all open today (no window)."""
    return C.open_cohort(load_tables(spark, source_dir))


def participant_teams(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Teams of each open participant's case manager, outreach worker and attorney."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return drop_period(C.participant_teams(src, C.period_cohort(src, periods)))


def funding_spans(spark, source_dir) -> DataFrame:
    """Effective funded span of every program, service and grant level."""
    return C.funding_spans(load_tables(spark, source_dir))


def service_staffing(spark, source_dir) -> DataFrame:
    """Staff serving each service, matched by role and dates; flags newest services."""
    return C.service_staffing(load_tables(spark, source_dir)).select(
        "participant_id", "service_id", "service_type", "assigned_staff", "staff_start",
        "staff_end", "latest_service")


def stint_counts(spark, source_dir) -> DataFrame:
    """Separate enrollment stints per participant."""
    return C.stint_counts(load_tables(spark, source_dir))


def stint_spans(spark, source_dir) -> DataFrame:
    """Islands of overlapping programs per participant, with first start and last end."""
    return C.stint_spans(load_tables(spark, source_dir))


def case_ledger(spark, source_dir) -> DataFrame:
    """Court cases tied to an enrollment, excluding traffic, with class labels."""
    return C.case_ledger(load_tables(spark, source_dir)).select(*C.CASE_LEDGER_COLUMNS)


def diversion_cohort(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Period cohort rows of people in court diversion during the period."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(C.diversion_cohort(src, C.period_cohort(src, periods)),
                ["participant_id", "program_id", "program_type", "service_id", "service_type",
                 "grant_id", "program_count"])


def grant_cohort(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs") -> DataFrame:
    """Period cohort rows funded by one grant, labelled new/continuing and by discharge."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(C.grant_cohort(C.period_cohort(src, periods), grant),
                ["participant_id", "program_id", "service_id", "service_type", "grant_id",
                 "grant_start", "new_client", "discharged_client"])


# ---------------------------------------------------------------- enrollment

def enrollment_counts(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                      by: Sequence[str] = E.TYPE_COLUMNS) -> DataFrame:
    """Distinct people enrolled, overall or by any of program, service and grant type."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(E.enrollment_counts(C.period_cohort(src, periods), periods, by),
                [*by, "count"])


def demographic_counts(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, column="race",
                       new_clients=False) -> DataFrame:
    """People per race or gender; case-blind spellings form one group."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(E.demographic_counts(C.period_cohort(src, periods), column, new_clients),
                ["value", "count"])


def program_combinations(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """People per distinct set of program types held in the period."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(E.program_combinations(C.period_cohort(src, periods)), ["prog", "count"])


def caseload_flow(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """People continuing, started, ended or started-and-ended in the period."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(E.caseload_flow(C.period_cohort(src, periods), periods), ["status", "count"],
                order=["status_order", "status"])


def residence(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, new_clients=False) -> DataFrame:
    """People per home community, from each person's primary address."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(E.residence(src, C.period_cohort(src, periods), new_clients),
                ["community", "count"])


def age_profile(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, age=18, new_clients=False) -> DataFrame:
    """Members by age band on three clocks: stored, at program start, at window start."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(E.age_profile(C.period_cohort(src, periods), periods, age, new_clients),
                ["age_group", "current_age", "enrollment_age", "stint_start_age"],
                order=["key_order"])


# ---------------------------------------------------------------- incidents

def incident_sources(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Incidents notified through CPIC versus other channels; NULL channel in neither."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(I.incident_sources(src, periods), ["cpic", "non_cpic"])


def incident_responses(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Incidents in the period and how many staff responded to."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(I.incident_responses(src, periods), ["total_incidents", "responded_incidents"])


def incident_log(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Incidents whose notification date is in the period (no channel filter)."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(I.incident_log(src, periods), list(I.INCIDENT_LOG_COLUMNS))


def fatal_incident_reach(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """People involved in fatal incidents in the period, per incident type."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(I.fatal_incident_reach(src, periods), ["type_incident", "total_ppl"])


def incident_breakdown(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, cpic=True) -> DataFrame:
    """CPIC incidents by type, fatal versus non-fatal; or other incidents by channel."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(I.incident_breakdown(src, periods, cpic),
                ["type_incident", "fatal", "non_fatal", "how_hear", "count"])


# ---------------------------------------------------------------- several periods

def monthly_period_cohort(spark, source_dir, start=SAMPLE_T1, end=SAMPLE_T2) -> DataFrame:
    """Period cohort for every calendar month of [start, end], clipped, in one plan."""
    src = load_tables(spark, source_dir)
    periods = Periods.calendar(start, end, "month")
    return C.period_cohort(src, periods).select(
        "period", "participant_id", "program_id", "service_id", "grant_id", "program_type",
        "service_type", "grant_type")


def monthly_enrollment_series(spark, source_dir, start=SAMPLE_T1, end=SAMPLE_T2) -> DataFrame:
    """People per month and program type over a range of months, with a TOTAL row per month."""
    src = load_tables(spark, source_dir)
    periods = Periods.calendar(start, end, "month")
    out = E.monthly_enrollment_series(C.period_cohort(src, periods), periods)
    return out.select("period", "program_type", F.col("count"))


# ---------------------------------------------------------------- contacts

def _cohort(spark, source_dir, t1, t2):
    src, periods = _bind(spark, source_dir, t1, t2)
    return src, periods, C.period_cohort(src, periods)


def casework_summary(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Referral, plan and contact activity of each open case-management enrollment."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(K.casework_summary(src, cohort), list(K.CASEWORK_COLUMNS))


def missing_plans(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Open case-managed enrollments whose plan was never updated."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(K.missing_plans(K.casework_summary(src, cohort)),
                ["participant_id", "cm_start", "linkage_count", "latest_linkage", "isp_start"])


def lapsed_contacts(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                    successful_sessions=True) -> DataFrame:
    """Enrollments with no referral, plan update or contact in the 31 days before t1."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(K.lapsed_contacts(K.casework_summary(src, cohort), successful_sessions),
                ["participant_id", "cm_start", "latest_linkage", "isp_update", "latest_contact"])


def contact_counts(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                   session_type="Case Management", distinct_participants=True) -> DataFrame:
    """Members in a service type and their attempted and successful contacts of it."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(K.contact_counts(src, cohort, periods, session_type, distinct_participants),
                ["total_parts", "session_attempts", "successful_sessions"])


def contact_cadence(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                    session_type="Case Management") -> DataFrame:
    """Services banded by days per successful contact of their type."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(K.contact_cadence(src, cohort, session_type), ["session_rate", "count"])


def closures_by_staff(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """People whose case-management service closed in the window, per case manager."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(K.closures_by_staff(src, periods, C.episode_spine(src)),
                ["staff_name", "closed_clients"])


def late_entry_audit(spark, source_dir, lag_days=30) -> DataFrame:
    """Contacts and referrals keyed more than lag_days after they happened."""
    return K.late_entry_audit(load_tables(spark, source_dir), lag_days)


def enrollment_distinct_estimate(spark, source_dir) -> DataFrame:
    """Estimated distinct participants with contacts per month."""
    return K.enrollment_distinct_estimate(load_tables(spark, source_dir))


# ---------------------------------------------------------------- referrals

def completed_education(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Members' education referrals that ended successfully in the period."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(R.completed_education(src, cohort),
                ["linkage_id", "participant_id", "linkage_org", "comments"])


def referral_outcomes(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Members' referrals that ended in the period, by end status."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(R.referral_outcomes(src, cohort), ["end_status", "linkages", "participants"])


def staff_caseloads(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Distinct cohort people per staff member and role whose assignment overlaps the window."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(W.staff_caseloads(src, cohort), ["staff_name", "staff_type", "caseload"])


def school_work_starts(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, cm_only=False) -> DataFrame:
    """Members who started an education, employment or workforce referral, by type."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(R.school_work_starts(src, cohort, cm_only), ["linkage_type", "participants"])


def time_to_referral(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, staff_only=True,
                     cm_only=False) -> DataFrame:
    """Members referred within 3, 6 and 9 whole months of program start, and lately."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(R.time_to_referral(src, cohort, periods, staff_only, cm_only=cm_only),
                ["total_clients", "has_links", "first_3", "first_6", "first_9", "this_month"])


def referral_breakdown(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, group="linkage_type",
                       distinct_clients=False, timeframe=True, cm_only=False, staff_only=True,
                       started=False, still_open=False) -> DataFrame:
    """Members' staff-initiated referrals since their latest stint began, by a column."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    out = R.referral_breakdown(src, cohort, C.stint_spans(src), group, distinct_clients,
                               timeframe, cm_only, periods, staff_only, started, still_open)
    return _out(out, ["group", "count"])


def referral_coverage(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, timeframe=True,
                      new_client_threshold=45, cm_only=True) -> DataFrame:
    """Share of members with a staff referral since program start, by newness and custody."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(R.referral_coverage(src, cohort, timeframe, new_client_threshold, cm_only),
                ["newness", "custody_status", "total_clients", "linked_clients",
                 "linked_percentage"])


def school_work_outcomes(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, just_cm=True,
                         age_threshold=18, new_client_threshold=45) -> DataFrame:
    """School and job status at intake against new school and job referrals."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    out = R.school_work_outcomes(src, cohort, just_cm, age_threshold, new_client_threshold)
    return _out(out, ["age_group", "newness", "custody_status", "total_clients",
                      "began_enrolled", "school_links", "newly_enrolled", "began_employed",
                      "job_links", "newly_employed"])


# ---------------------------------------------------------------- assessments and plans

def outreach_summary(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Per outreach service: counts and latest dates of the person's outreach forms."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.outreach_summary(src, cohort), list(A.OUTREACH_SUMMARY_COLUMNS))


def unassessed_outreach(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Open outreach services whose person never completed any outreach form."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.unassessed_outreach(A.outreach_summary(src, cohort), cohort),
                ["participant_id", "service_id", "first_name", "last_name", "outreach_start"])


def crisis_rates(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, cutoff=2, pick="min") -> DataFrame:
    """Share of people in crisis on each life domain of their first ASSM after enrolling."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.crisis_rates(src, cohort, periods, cutoff, pick),
                ["domain", "crisis_scores", "total_participants", "crisis_percentage"])


def domain_improvement(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, timeframe=False) -> DataFrame:
    """People whose ASSM score improved on each domain and in total since their first ASSM."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.domain_improvement(src, cohort, periods, timeframe), ["assm_domain", "total_clients"])


def improvement_by_goal(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """People with repeated ASSMs and a plan who improved on the domains their goals name."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.improvement_by_goal(src, cohort),
                ["domain", "total_participants", "improved_score"])


def score_changes(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, timeframe=True,
                  min_score=None) -> DataFrame:
    """Per form type, reassessed people whose last score fell, held or rose from the first."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.score_changes(src, cohort, timeframe, min_score),
                ["assessment_type", "total_reassessed", "lowered", "remained", "increased"])


def assessment_mix(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, timeframe=True,
                   distinct_clients=False) -> DataFrame:
    """Assessments of members by category: asset, risk, protective, eligibility, safety."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.assessment_mix(src, cohort, timeframe, distinct_clients),
                ["assessment_category", "count"])


def screening_answers(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                      new_clients=False, outreach_only=True) -> DataFrame:
    """On each outreach member's latest eligibility screening, people answering yes per question."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.screening_answers(src, cohort, periods, new_clients, outreach_only),
                ["total", *ELIGIBILITY_QUESTIONS])


def goal_progress(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Plan goals of case-managed members by latest status, per goal domain."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.goal_progress(src, cohort),
                ["goal_domain", "in_progress", "completed", "discontinued", "not_yet_started"])


def plan_completion_at_exit(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Discharged case-managed people by the share of their plan goals completed."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.plan_completion_at_exit(src, cohort), ["percent_complete", "count"])


def plan_compliance(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                    service_days_cutoff=45, cm_only=True) -> DataFrame:
    """Whether case-managed members who need a plan and an assessment have both."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(A.plan_compliance(src, cohort, service_days_cutoff, cm_only),
                ["eligibility", "total_participants", "completed_needs", "just_assm", "just_isp",
                 "missing_both"])


def plan_status_list(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Each member's latest program of every type, with custody, assessment and plan dates."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return drop_period(A.plan_status_list(src, cohort))


# ---------------------------------------------------------------- people and their histories

def duplicate_participants(spark, source_dir) -> DataFrame:
    """Pairs of participant records that are probably one person."""
    return N.duplicate_participants(load_tables(spark, source_dir))


def participant_merge(spark, source_dir, base_path=None) -> DataFrame:
    """Write all record tables anew with one id per person; return everyone's id and moved records."""
    return N.merge_participants(load_tables(spark, source_dir), base_path or _run_folder(spark, "merged-people"))


def participant_timeline(spark, source_dir) -> DataFrame:
    """Every dated event of every participant in order, with the days since the one before."""
    return H.participant_timeline(load_tables(spark, source_dir))


def time_in_program(spark, source_dir, t2=SAMPLE_T2) -> DataFrame:
    """Share of programs of each type still going after each number of days, as of t2."""
    return drop_period(H.time_in_program(load_tables(spark, source_dir), Periods.window(t2, t2)))


def funding_coverage(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Days of each service in the window that one grant, several grants or none paid for."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return drop_period(H.funding_coverage(src, periods))


def evaluation_extract(spark, source_dir, secret=None, k=10, base_path=None) -> DataFrame:
    """Write de-identified records for outside evaluators and return the people in them.

    Without a ``secret`` a new one is drawn, so study ids can't be matched with another extract.
    """
    return X.evaluation_extract(load_tables(spark, source_dir), base_path or _run_folder(spark, "evaluation"),
                                secret or secrets.token_hex(32), k)


def mediation_outcomes(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, timeframe=True) -> DataFrame:
    """Mediations begun in the window, counted by how they ended."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(M.mediation_outcomes(src.table("mediations"), periods, timeframe), ["mediation_outcome", "count"])


# ---------------------------------------------------------------- court cases

def current_custody(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Custody status of each member at each program start, from the latest record near it."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(J.current_custody(src, cohort),
                ["participant_id", "program_start", "custody_status", "custody_status_date"])


def repeat_cases(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, by_case=False) -> DataFrame:
    """Members with a case, with a later case, and with a later case starting in the window."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(J.repeat_cases(C.case_ledger(src), cohort, periods, by_case),
                ["total_clients", "total_rearrested", "timeframe_rearrested"])


def diversion_outcomes(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, timeframe=True,
                       by_case=False) -> DataFrame:
    """Members in court diversion: enrolled, completed, and completed with a dismissal or not."""
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return _out(J.diversion_outcomes(C.case_ledger(src), cohort, periods, timeframe, by_case),
                ["total_enrolled", "total_completed", "successfully_completed",
                 "unsuccessfully_completed"])


def case_breakdown(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, timeframe="live",
                   case_stage=None, ranking_method="highest_felony",
                   grouping_cols=("class_type", "fel_reduction"), wide_col=None) -> DataFrame:
    """Members' ledger cases, listed or counted by chosen columns and options."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    out = J.case_breakdown(C.case_ledger(src), cohort, timeframe, case_stage, ranking_method,
                           grouping_cols, wide_col)
    return drop_period(out)


def severity_by_team(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, attorneys=False) -> DataFrame:
    """Live cases at each member's most severe charge class, per team, with a Total row."""
    src, _, cohort = _cohort(spark, source_dir, t1, t2)
    teams = C.participant_teams(src, cohort)
    return _out(J.severity_by_team(C.case_ledger(src), cohort, teams, attorneys),
                ["group", "felony_x", "felony_1", "felony_2_4", "misdemeanor_a", "total"])


# ---------------------------------------------------------------- audits

def audit_unserved_programs(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """CHD and navigation programs open on or after t1 with no service recorded."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(U.unserved_programs(src, periods),
                ["program_id", "participant_id", "program_type", "program_start", "program_end",
                 *U.NAME_COLUMNS])


def audit_unfunded_services(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """CHD services with no funding, or still open while all their funding ended."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(U.unfunded_services(src, periods),
                ["service_id", "program_id", "participant_id", "service_type", "service_start",
                 "service_end", "reason", "first_name", "last_name"])


def audit_unstaffed_services(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                             active_only=True) -> DataFrame:
    """Each person's latest service of a type whose staffing is 'MISSING'."""
    src, periods = _bind(spark, source_dir, t1, t2)
    return _out(U.unstaffed_services(src, periods, C.service_staffing(src), active_only),
                ["participant_id", "service_type", "service_start", "first_name", "last_name"])


def audit_orphan_assignments(spark, source_dir) -> DataFrame:
    """Active assignments of people with open services but none of the implied type."""
    return U.orphan_assignments(load_tables(spark, source_dir))


def _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases):
    src, periods = _bind(spark, source_dir, t1, t2)
    scope = U.CaseScope(active_only, new_cases)
    return src, scope.apply(src, C.case_ledger(src), periods)


def audit_missing_case_number(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, active_only=True,
                              new_cases=False) -> DataFrame:
    """Scoped court cases whose case number is recorded as the text NAN."""
    _, cases = _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases)
    return _out(U.missing_case_number(cases),
                ["mycase_id", "participant_id", "attorney", "case_name", "item"])


def audit_unlinked_cases(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, active_only=True,
                         new_cases=False) -> DataFrame:
    """Scoped court cases that are not linked to a legal record."""
    _, cases = _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases)
    return _out(U.unlinked_cases(cases),
                ["mycase_id", "participant_id", "attorney", "case_name", "item"])


def audit_missing_charge_class(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, active_only=True,
                               new_cases=False) -> DataFrame:
    """Scoped cases missing their pre-trial or (once sentenced) post-trial charge class."""
    _, cases = _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases)
    return _out(U.missing_charge_class(cases),
                ["mycase_id", "participant_id", "attorney", "case_status", "item"])


def audit_undated_outcomes(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, active_only=True,
                           new_cases=False) -> DataFrame:
    """Scoped court cases with an outcome but no outcome date."""
    _, cases = _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases)
    return _out(U.undated_outcomes(cases),
                ["mycase_id", "participant_id", "attorney", "case_outcome", "item"])


def audit_attorney_mismatch(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, active_only=True,
                            new_cases=False) -> DataFrame:
    """Scoped cases whose court attorney is not the legal staff of the client system."""
    src, cases = _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases)
    return _out(U.attorney_mismatch(src, cases, C.service_staffing(src)),
                ["mycase_id", "participant_id", "attorney", "assigned_staff", "item"])


def audit_custody(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, active_only=True,
                  new_cases=False) -> DataFrame:
    """Scoped cases whose custody record contradicts the sentence, or is undated."""
    src, cases = _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases)
    return _out(U.custody_conflicts(src, cases),
                ["mycase_id", "participant_id", "attorney", "case_name", "item", "explanation"])


def _case_audit_checks(src: Sources) -> dict:
    """The court-case audits stacked by the worklist, by label."""
    staffing = C.service_staffing(src)
    return {
        "missing case number": U.missing_case_number,
        "custody": lambda cases: U.custody_conflicts(src, cases),
        "attorney mismatch": lambda cases: U.attorney_mismatch(src, cases, staffing),
        "unlinked case": U.unlinked_cases,
        "missing charge class": U.missing_charge_class,
        "undated outcome": U.undated_outcomes,
    }


def audit_case_worklist(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, active_only=True,
                        new_cases=False) -> DataFrame:
    """All court-case audit findings in one worklist per attorney."""
    src, cases = _scoped_cases(spark, source_dir, t1, t2, active_only, new_cases)
    cases = materialize(cases, "scoped-cases")
    worklist = U.case_worklist(src, cases, _case_audit_checks(src))
    _log_failures("audit checks", worklist.failures)
    return _out(worklist.rows, ["attorney", "participant_id", "mycase_id", "name", "item",
                                "explanation"])


# ---------------------------------------------------------------- grant reports

def _grant(spark, source_dir, t1, t2, grant):
    src, periods, cohort = _cohort(spark, source_dir, t1, t2)
    return src, periods, cohort, C.grant_cohort(cohort, grant)


def grant_demographic_profile(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                              grant="idhs") -> DataFrame:
    """People by race, gender and age band: continuing, new and discharged."""
    _, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.demographic_profile(rows, periods),
                ["category", "value", "continuing", "new", "discharged"])


def grant_mental_health(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs") -> DataFrame:
    """Grant people with a mental-health or therapy referral made or started in the window."""
    src, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.mental_health(src, rows, periods), ["linkages_made", "linkages_started"])


def grant_enrollment(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs") -> DataFrame:
    """People in total and per service type: new, continuing and discharged."""
    _, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.enrollment(rows, periods),
                ["service_type", "clients", "new", "continuing", "discharged"])


def grant_demographic_counts(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs",
                             column="race") -> DataFrame:
    """People per race or gender value (as stored), new and continuing."""
    _, _, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.demographic_counts(rows, column), ["value", "new", "continuing"])


def grant_languages(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs") -> DataFrame:
    """People per newness and primary language."""
    _, _, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.languages(rows), ["new_client", "language_primary", "count"])


def grant_age_bands(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs",
                    cvi=False) -> DataFrame:
    """People per age band at grant start, new and continuing (age per row)."""
    _, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.age_bands(rows, periods, cvi), ["age_range", "new", "continuing"],
                order=["key_order"])


def grant_youth_age_bands(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                          grant="idhs") -> DataFrame:
    """People per youth age band at grant start, new and continuing."""
    _, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.youth_age_bands(rows, periods), ["age_range", "new", "continuing"],
                order=["key_order"])


def grant_new_client_ages(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                          grant="idhs") -> DataFrame:
    """New people per age band at grant start."""
    _, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.new_client_ages(rows, periods), ["age_group", "count"], order=["key_order"])


def grant_age_by_gender(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs") -> DataFrame:
    """New people per age band and gender (male, female, other, missing)."""
    _, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.age_by_gender(rows, periods),
                ["age_range", "male", "female", "other", "missing"], order=["key_order"])


def grant_referrals(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs",
                    by_internal_external=False, cm_only=False) -> DataFrame:
    """Staff referrals linked in the window by type, for new and continuing grant people."""
    src, _, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.referrals(src, rows, by_internal_external, cm_only), ["group", "new_links", "cont_links"])


def grant_in_kind(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs") -> DataFrame:
    """Services the grant's people received under other (non-NULL) grants."""
    _, _, cohort, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.in_kind(rows, cohort, grant), ["detail_service_type", "new", "continuing"])


def grant_touchpoints(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2, grant="idhs") -> DataFrame:
    """Grant people with plan, assessment, screening, safety and contact activity in the window."""
    src, periods, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.touchpoints(src, rows, periods), ["detail_service_type", "new", "continuing"])


def grant_session_topics(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                         grant="idhs") -> DataFrame:
    """People per topic of their successful sessions in the period."""
    src, _, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.session_topics(src, rows), ["detail_service_type", "new", "continuing"])


def grant_service_detail(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                         grant="idhs") -> DataFrame:
    """In-kind services, touchpoints and session topics of grant people in one labelled table."""
    src, periods, cohort, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.service_detail(src, rows, cohort, periods, grant),
                ["data_source", "detail_service_type", "new", "continuing"])


def grant_schooling_by_gender(spark, source_dir, t1=SAMPLE_T1, t2=SAMPLE_T2,
                              grant="idhs") -> DataFrame:
    """New grant people by gender: currently in school and the others."""
    src, _, _, rows = _grant(spark, source_dir, t1, t2, grant)
    return _out(G.schooling_by_gender(src, rows), ["gender", "in_school", "other"])


# ---------------------------------------------------------------- reports and sinks

REPORT_T1, REPORT_T2 = date(2024, 8, 1), date(2024, 8, 31)
QUARTER_T1, QUARTER_T2 = date(2024, 7, 1), date(2024, 9, 30)


def _run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder for this run's output under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/caseflow-{kind}/{uuid.uuid4().hex}"


def _report_rows(report: P.Report) -> DataFrame:
    _log_failures("report metrics", report.failures)
    if report.table is None:
        raise RuntimeError(f"no report metric produced rows: {report.failures}")
    return report.table


def report_table(spark, source_dir, t1=REPORT_T1, t2=REPORT_T2,
                 spec=P.DATA_DIGEST_SPEC) -> DataFrame:
    """The long table of a report spec over one window (by default the monthly data digest).

    Listings are written as tables of their own under the shared folder.
    """
    report = P.report_table(load_tables(spark, source_dir), t1, t2, spec, isolate=True)
    S.write_listings(report, _run_folder(spark, "listings"))
    return _report_rows(report).select("section", "title", "row_key", "measure", "value")


def report_by_period(spark, source_dir, start=date(2024, 1, 15), end=date(2024, 6, 30),
                     interval="month", spec=P.DATA_DIGEST_SPEC) -> DataFrame:
    """A report spec over every calendar month, quarter or year of a range, with the period."""
    report = P.report_by_period(load_tables(spark, source_dir), start, end, interval, spec,
                                isolate=True)
    return _report_rows(report).select(*P.LONG_COLUMNS)


def compare_periods(spark, source_dir, start=date(2024, 1, 1), end=date(2024, 12, 31),
                    interval="quarter", spec=P.DATA_DIGEST_SPEC) -> DataFrame:
    """A report over several calendar periods side by side, one column per period and measure."""
    report = P.report_by_period(load_tables(spark, source_dir), start, end, interval, spec, isolate=True)
    _report_rows(report)
    return P.compare_periods(report)


def export_report(spark, source_dir, t1=QUARTER_T1, t2=QUARTER_T2,
                  spec=P.FUNDER_QUARTERLY_SPEC, base_path=None) -> DataFrame:
    """Write a report's long table and listings to shared storage and return the manifest."""
    report = P.report_table(load_tables(spark, source_dir), t1, t2, spec, isolate=True)
    manifest = S.export_report(spark, report, base_path or _run_folder(spark, "reports"))
    _log_failures("report parts", report.failures)
    return manifest


def funder_quarterly_report(spark, source_dir, t1=QUARTER_T1, t2=QUARTER_T2) -> DataFrame:
    """The funder's quarterly report: enrollment, demographics, referrals, services."""
    return report_table(spark, source_dir, t1, t2, P.FUNDER_QUARTERLY_SPEC)


def data_digest_report(spark, source_dir, t1=REPORT_T1, t2=REPORT_T2) -> DataFrame:
    """The monthly digest of enrollment, contact, referral, assessment and case metrics."""
    return report_table(spark, source_dir, t1, t2, P.DATA_DIGEST_SPEC)


def referral_meeting_report(spark, source_dir, t1=REPORT_T1, t2=REPORT_T2) -> DataFrame:
    """The monthly referral meeting pack: five metrics, and five lists of people or
    incidents to follow up, each with its number of rows and the folder it was written to."""
    report = P.report_table(load_tables(spark, source_dir), t1, t2, P.REFERRAL_MEETING_SPEC, isolate=True)
    folder = _run_folder(spark, "listings")
    lists = spark.createDataFrame(
        [(section, title, f"folder={folder}", "rows", str(rows))
         for section, title, _, rows in S.write_listings(report, folder)],
        "section string, title string, row_key string, measure string, value string")
    return _report_rows(report).select("section", "title", "row_key", "measure", "value").unionByName(lists)


def snapshot_derived_tables(spark, source_dir, start=date(2024, 1, 1), end=date(2024, 3, 31),
                            interval="month", base_path=None) -> DataFrame:
    """Store the derived tables per period so later reports read them instead of rebuilding."""
    return S.snapshot_derived_tables(load_tables(spark, source_dir),
                                     Periods.calendar(start, end, interval),
                                     base_path or _run_folder(spark, "snapshots"))


def load_sources(spark, source_dir, out_path=None) -> DataFrame:
    """Validate every source table, store valid and quarantined rows apart, return the counts."""
    return V.load_sources(load_tables(spark, source_dir, check_schema=True),
                          out_path or _run_folder(spark, "validated"))


ADHOC_EXAMPLE = """
SELECT c.program_type, count(DISTINCT c.participant_id) AS people,
       count(DISTINCT CASE WHEN c.program_start BETWEEN :t1 AND :t2
                           THEN c.participant_id END) AS new_people
FROM period_cohort c
GROUP BY c.program_type
"""


def adhoc_sql(spark, source_dir, query=ADHOC_EXAMPLE, t1=SAMPLE_T1, t2=SAMPLE_T2) -> DataFrame:
    """Run a Spark SQL query over the source and derived tables of a window."""
    return Q.adhoc_sql(load_tables(spark, source_dir), query, t1, t2)


# ---------------------------------------------------------------- streams and merges

def session_stream_tally(spark, source_dir, output_path=None) -> DataFrame:
    """Attempted and successful contacts per participant and month, from a restartable stream."""
    base = output_path or _run_folder(spark, "session-tally")
    query = ST.start_session_tally(spark, f"{source_dir.rstrip('/')}/case_sessions.parquet",
                                   f"{base}/tally", f"{base}/checkpoint")
    query.awaitTermination()
    return ST.read_session_tally(spark, f"{base}/tally")


def linkage_upsert(spark, source_dir, target_path=None, buckets=16) -> DataFrame:
    """Replay the referral table as yearly batches of ``entered_at`` into a merged
    table, merging the last batch twice."""
    target = target_path or f"{_run_folder(spark, 'linkages')}/target"
    links = load_tables(spark, source_dir).linkages
    years = sorted(r["y"] for r in links.select(F.year("entered_at").alias("y"))
                   .distinct().collect())
    batches = [links.where(F.year("entered_at") == y) for y in years]
    for batch in batches + batches[-1:]:
        UP.merge_linkages(spark, target, batch, buckets)
    return UP.read_linkages(spark, target)
