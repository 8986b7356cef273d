"""The catalogue of report metrics: how to build each one over a report's
context, its key columns and its measures.

Every metric keeps the ``period`` column, so one report over many periods is
one Spark plan per metric.  Keys and measures are declared, never read from
the data, so the long and side-by-side layouts of a report depend only on its
spec.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from caseflow.operators import assessments as A
from caseflow.operators import audits as U
from caseflow.operators import cohorts as C
from caseflow.operators import contacts as K
from caseflow.operators import courts as J
from caseflow.operators import enrollment as E
from caseflow.operators import grants as G
from caseflow.operators import incidents as I
from caseflow.operators import referrals as R
from caseflow.operators import staffing as W
from caseflow.plans.periods import Periods
from caseflow.session import materialize
from caseflow.sources.schemas import ELIGIBILITY_QUESTIONS
from caseflow.sources.tables import Sources, growing


class ReportContext:
    """Shared inputs of one report: the sources, the periods and the derived
    tables metrics build on, each built once per report.

    ``share`` decides how the period cohort, read by nearly every metric, is
    shared: ``None`` rebuilds it inside each metric's plan; ``"persist"`` keeps
    it in executor memory and disk while the report runs (a lost executor only
    means recomputing its partitions); ``"checkpoint"`` stores it once as Parquet in
    the session's shared checkpoint folder and cuts its lineage, so every metric
    reads the stored rows and a lost executor never recomputes the cohort.
    """

    def __init__(self, src: Sources, periods: Periods, share: str | None = None):
        if share not in (None, "persist", "checkpoint"):
            raise ValueError("share must be None, 'persist' or 'checkpoint'")
        self.src, self.periods, self.share = src.reporting(*periods.span), periods, share
        self._grants: dict[str, DataFrame] = {}
        self._cases: dict[tuple[bool, bool], DataFrame] = {}
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.share == "persist":
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept.append(df)
        elif self.share == "checkpoint":
            df = materialize(df, "report-input")
        return growing(df)

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    @cached_property
    def cohort(self) -> DataFrame:
        return self._keep(C.period_cohort(self.src, self.periods))

    @cached_property
    def spine(self) -> DataFrame:
        return C.episode_spine(self.src)

    @cached_property
    def ledger(self) -> DataFrame:
        return C.case_ledger(self.src)

    @cached_property
    def stints(self) -> DataFrame:
        return C.stint_spans(self.src)

    @cached_property
    def staffing(self) -> DataFrame:
        return C.service_staffing(self.src)

    @cached_property
    def casework(self) -> DataFrame:
        return K.casework_summary(self.src, self.cohort)

    @cached_property
    def outreach(self) -> DataFrame:
        return A.outreach_summary(self.src, self.cohort)

    @cached_property
    def teams(self) -> DataFrame:
        return C.participant_teams(self.src, self.cohort)

    def grant_rows(self, alias: str) -> DataFrame:
        if alias not in self._grants:
            self._grants[alias] = C.grant_cohort(self.cohort, alias)
        return self._grants[alias]

    def cases(self, active_only: bool = True, new_cases: bool = False) -> DataFrame:
        scope = (active_only, new_cases)
        if scope not in self._cases:
            self._cases[scope] = self._keep(U.CaseScope(*scope).apply(self.src, self.ledger, self.periods))
        return self._cases[scope]


Keys = tuple[str, ...] | Callable[..., tuple[str, ...]]


@dataclass(frozen=True)
class Metric:
    """A report metric.  ``kind`` is 'metric' (aggregate rows that go into the
    long report table) or 'listing' (detail rows written as their own table)."""

    build: Callable[..., DataFrame]
    keys: Keys = ()
    measures: Keys = ()
    kind: str = "metric"

    def params(self) -> dict:
        sig = inspect.signature(self.build)
        return {n: p.default for n, p in list(sig.parameters.items())[1:]}

    def check_args(self, name: str, args: Mapping) -> None:
        unknown = set(args) - set(self.params())
        if unknown:
            raise ValueError(f"metric {name} has no parameters {sorted(unknown)}")

    def _resolve(self, value: Keys, args: Mapping) -> tuple[str, ...]:
        if callable(value):
            return tuple(value(**{**self.params(), **args}))
        return tuple(value)

    def key_columns(self, args: Mapping) -> tuple[str, ...]:
        return self._resolve(self.keys, args)

    def measure_columns(self, args: Mapping) -> tuple[str, ...]:
        return self._resolve(self.measures, args)


def _case_groups(grouping_cols=(), **_):
    out = []
    for g in grouping_cols:
        out += ["case_outcome", "sentence", "probation_type"] if g == "case_outcomes" else [g]
    return out


def _case_measures(wide_col=None, **_):
    return ("first_bucket", "second_bucket", "missing") if wide_col else ("count",)


GRANT_AGE_MEASURES = ("new", "continuing")


METRICS: dict[str, Metric] = {
    # enrollment and demographics
    "enrollment_counts": Metric(
        lambda ctx, by=(): E.enrollment_counts(ctx.cohort, ctx.periods, by),
        keys=lambda by=(), **_: tuple(by), measures=("count",)),
    "demographic_counts": Metric(
        lambda ctx, column="race", new_clients=False: E.demographic_counts(
            ctx.cohort, column, new_clients), ("value",), ("count",)),
    "program_combinations": Metric(lambda ctx: E.program_combinations(ctx.cohort),
                                   ("prog",), ("count",)),
    "caseload_flow": Metric(lambda ctx: E.caseload_flow(ctx.cohort, ctx.periods), ("status",), ("count",)),
    "residence": Metric(
        lambda ctx, new_clients=False, group_by="community": E.residence(
            ctx.src, ctx.cohort, new_clients, group_by),
        keys=lambda group_by="community", **_: (group_by,), measures=("count",)),
    "age_profile": Metric(lambda ctx, age=18, new_clients=False: E.age_profile(
        ctx.cohort, ctx.periods, age, new_clients),
                          ("age_group",), ("current_age", "enrollment_age", "stint_start_age")),
    # incidents
    "incident_sources": Metric(lambda ctx: I.incident_sources(ctx.src, ctx.periods),
                               (), ("cpic", "non_cpic")),
    "incident_responses": Metric(lambda ctx: I.incident_responses(ctx.src, ctx.periods),
                                 (), ("total_incidents", "responded_incidents")),
    "fatal_incident_reach": Metric(lambda ctx: I.fatal_incident_reach(ctx.src, ctx.periods),
                                   ("type_incident",), ("total_ppl",)),
    "incident_breakdown": Metric(
        lambda ctx, cpic=True: I.incident_breakdown(ctx.src, ctx.periods, cpic),
        keys=lambda cpic=True, **_: ("type_incident",) if cpic else ("how_hear",),
        measures=lambda cpic=True, **_: ("fatal", "non_fatal") if cpic else ("count",)),
    "incident_log": Metric(lambda ctx: I.incident_log(ctx.src, ctx.periods), kind="listing"),
    # contacts
    "contact_counts": Metric(
        lambda ctx, session_type="Case Management", distinct_participants=True:
        K.contact_counts(ctx.src, ctx.cohort, ctx.periods, session_type, distinct_participants),
        (), ("total_parts", "session_attempts", "successful_sessions")),
    "contact_cadence": Metric(
        lambda ctx, session_type="Case Management": K.contact_cadence(ctx.src, ctx.cohort,
                                                                      session_type),
        ("session_rate",), ("count",)),
    "closures_by_staff": Metric(lambda ctx: K.closures_by_staff(ctx.src, ctx.periods, ctx.spine),
                                ("staff_name",), ("closed_clients",)),
    "casework_summary": Metric(lambda ctx: ctx.casework, kind="listing"),
    "missing_plans": Metric(lambda ctx: K.missing_plans(ctx.casework), kind="listing"),
    "lapsed_contacts": Metric(
        lambda ctx, successful_sessions=True: K.lapsed_contacts(ctx.casework,
                                                                successful_sessions),
        kind="listing"),
    # referrals
    "completed_education": Metric(lambda ctx: R.completed_education(ctx.src, ctx.cohort),
                                  kind="listing"),
    "referral_outcomes": Metric(lambda ctx: R.referral_outcomes(ctx.src, ctx.cohort),
                                ("end_status",), ("linkages", "participants")),
    "staff_caseloads": Metric(lambda ctx: W.staff_caseloads(ctx.src, ctx.cohort),
                              ("staff_name", "staff_type"), ("caseload",)),
    "school_work_starts": Metric(lambda ctx, cm_only=False: R.school_work_starts(ctx.src, ctx.cohort, cm_only),
                                 ("linkage_type",), ("participants",)),
    "time_to_referral": Metric(
        lambda ctx, staff_only=True, cm_only=False: R.time_to_referral(
            ctx.src, ctx.cohort, ctx.periods, staff_only, cm_only=cm_only),
        (), ("total_clients", "has_links", "first_3", "first_6", "first_9", "this_month")),
    "referral_breakdown": Metric(
        lambda ctx, group="linkage_type", distinct_clients=False, timeframe=True, cm_only=False,
        staff_only=True, started=False, still_open=False:
        R.referral_breakdown(ctx.src, ctx.cohort, ctx.stints, group, distinct_clients, timeframe,
                             cm_only, ctx.periods, staff_only, started, still_open),
        ("group",), ("count",)),
    "referral_coverage": Metric(
        lambda ctx, timeframe=True, new_client_threshold=45, cm_only=True:
        R.referral_coverage(ctx.src, ctx.cohort, timeframe, new_client_threshold, cm_only),
        ("newness", "custody_status"), ("total_clients", "linked_clients", "linked_percentage")),
    "school_work_outcomes": Metric(
        lambda ctx, just_cm=True, age_threshold=18, new_client_threshold=45:
        R.school_work_outcomes(ctx.src, ctx.cohort, just_cm, age_threshold,
                               new_client_threshold),
        ("age_group", "newness", "custody_status"),
        ("total_clients", "began_enrolled", "school_links", "newly_enrolled", "began_employed",
         "job_links", "newly_employed")),
    # assessments and plans
    "outreach_summary": Metric(lambda ctx: ctx.outreach, kind="listing"),
    "unassessed_outreach": Metric(lambda ctx: A.unassessed_outreach(ctx.outreach, ctx.cohort),
                                  kind="listing"),
    "crisis_rates": Metric(
        lambda ctx, cutoff=2, pick="min": A.crisis_rates(ctx.src, ctx.cohort, ctx.periods,
                                                         cutoff, pick),
        ("domain",), ("crisis_scores", "total_participants", "crisis_percentage")),
    "domain_improvement": Metric(lambda ctx, timeframe=False: A.domain_improvement(
        ctx.src, ctx.cohort, ctx.periods, timeframe),
                                 ("assm_domain",), ("total_clients",)),
    "improvement_by_goal": Metric(lambda ctx: A.improvement_by_goal(ctx.src, ctx.cohort),
                                  ("domain",), ("total_participants", "improved_score")),
    "score_changes": Metric(
        lambda ctx, timeframe=True, min_score=None: A.score_changes(ctx.src, ctx.cohort,
                                                                    timeframe, min_score),
        ("assessment_type",), ("total_reassessed", "lowered", "remained", "increased")),
    "assessment_mix": Metric(
        lambda ctx, timeframe=True, distinct_clients=False: A.assessment_mix(
            ctx.src, ctx.cohort, timeframe, distinct_clients),
        ("assessment_category",), ("count",)),
    "screening_answers": Metric(
        lambda ctx, new_clients=False, outreach_only=True: A.screening_answers(
            ctx.src, ctx.cohort, ctx.periods, new_clients, outreach_only),
        (), ("total", *ELIGIBILITY_QUESTIONS)),
    "goal_progress": Metric(lambda ctx: A.goal_progress(ctx.src, ctx.cohort), ("goal_domain",),
                            ("in_progress", "completed", "discontinued", "not_yet_started")),
    "plan_completion_at_exit": Metric(lambda ctx: A.plan_completion_at_exit(ctx.src, ctx.cohort),
                                      ("percent_complete",), ("count",)),
    "discharged_without_plan": Metric(
        lambda ctx: A.discharged_without_plan(ctx.src, ctx.cohort), kind="listing"),
    "plan_compliance": Metric(
        lambda ctx, service_days_cutoff=45, cm_only=True: A.plan_compliance(
            ctx.src, ctx.cohort, service_days_cutoff, cm_only),
        ("eligibility",),
        ("total_participants", "completed_needs", "just_assm", "just_isp", "missing_both")),
    "plan_status_list": Metric(lambda ctx: A.plan_status_list(ctx.src, ctx.cohort), kind="listing"),
    # court cases
    "current_custody": Metric(lambda ctx: J.current_custody(ctx.src, ctx.cohort),
                              kind="listing"),
    "custody_summary": Metric(
        lambda ctx: J.custody_summary(J.current_custody(ctx.src, ctx.cohort)),
        ("custody_status",), ("count",)),
    "repeat_cases": Metric(lambda ctx, by_case=False: J.repeat_cases(
        ctx.ledger, ctx.cohort, ctx.periods, by_case),
                           (), ("total_clients", "total_rearrested", "timeframe_rearrested")),
    "diversion_outcomes": Metric(
        lambda ctx, timeframe=True, by_case=False: J.diversion_outcomes(
            ctx.ledger, ctx.cohort, ctx.periods, timeframe, by_case),
        (), ("total_enrolled", "total_completed", "successfully_completed",
             "unsuccessfully_completed")),
    "case_breakdown": Metric(
        lambda ctx, timeframe=None, case_stage=None, ranking_method=None, grouping_cols=(),
        wide_col=None: J.case_breakdown(ctx.ledger, ctx.cohort, timeframe, case_stage,
                                        ranking_method, grouping_cols, wide_col),
        keys=_case_groups, measures=_case_measures),
    "severity_by_team": Metric(
        lambda ctx, attorneys=False: J.severity_by_team(ctx.ledger, ctx.cohort, ctx.teams,
                                                        attorneys),
        ("group",), ("felony_x", "felony_1", "felony_2_4", "misdemeanor_a", "total")),
    # audits
    "audit_unserved_programs": Metric(lambda ctx: U.unserved_programs(ctx.src, ctx.periods),
                                      kind="listing"),
    "audit_unfunded_services": Metric(lambda ctx: U.unfunded_services(ctx.src, ctx.periods),
                                      kind="listing"),
    "audit_unstaffed_services": Metric(
        lambda ctx, active_only=True: U.unstaffed_services(ctx.src, ctx.periods, ctx.staffing,
                                                           active_only), kind="listing"),
    "audit_orphan_assignments": Metric(lambda ctx: U.orphan_assignments(ctx.src),
                                       kind="listing"),
    "audit_missing_case_number": Metric(
        lambda ctx, active_only=True, new_cases=False: U.missing_case_number(
            ctx.cases(active_only, new_cases)), kind="listing"),
    "audit_unlinked_cases": Metric(
        lambda ctx, active_only=True, new_cases=False: U.unlinked_cases(
            ctx.cases(active_only, new_cases)), kind="listing"),
    "audit_missing_charge_class": Metric(
        lambda ctx, active_only=True, new_cases=False: U.missing_charge_class(
            ctx.cases(active_only, new_cases)), kind="listing"),
    "audit_undated_outcomes": Metric(
        lambda ctx, active_only=True, new_cases=False: U.undated_outcomes(
            ctx.cases(active_only, new_cases)), kind="listing"),
    "audit_attorney_mismatch": Metric(
        lambda ctx, active_only=True, new_cases=False: U.attorney_mismatch(
            ctx.src, ctx.cases(active_only, new_cases), ctx.staffing), kind="listing"),
    "audit_custody": Metric(
        lambda ctx, active_only=True, new_cases=False: U.custody_conflicts(
            ctx.src, ctx.cases(active_only, new_cases)), kind="listing"),
    # grant reports
    "grant_enrollment": Metric(
        lambda ctx, grant="idhs": G.enrollment(ctx.grant_rows(grant), ctx.periods),
        ("service_type",), ("clients", "new", "continuing", "discharged")),
    "grant_demographic_profile": Metric(
        lambda ctx, grant="idhs": G.demographic_profile(ctx.grant_rows(grant), ctx.periods),
        ("category", "value"), ("continuing", "new", "discharged")),
    "grant_demographic_counts": Metric(
        lambda ctx, grant="idhs", column="race": G.demographic_counts(ctx.grant_rows(grant),
                                                                      column),
        ("value",), ("new", "continuing")),
    "grant_languages": Metric(lambda ctx, grant="idhs": G.languages(ctx.grant_rows(grant)),
                              ("new_client", "language_primary"), ("count",)),
    "grant_age_bands": Metric(
        lambda ctx, grant="idhs", cvi=False: G.age_bands(ctx.grant_rows(grant), ctx.periods, cvi),
        ("age_range",), GRANT_AGE_MEASURES),
    "grant_youth_age_bands": Metric(
        lambda ctx, grant="idhs": G.youth_age_bands(ctx.grant_rows(grant), ctx.periods),
        ("age_range",), GRANT_AGE_MEASURES),
    "grant_new_client_ages": Metric(
        lambda ctx, grant="idhs": G.new_client_ages(ctx.grant_rows(grant), ctx.periods),
        ("age_group",), ("count",)),
    "grant_age_by_gender": Metric(
        lambda ctx, grant="idhs": G.age_by_gender(ctx.grant_rows(grant), ctx.periods),
        ("age_range",), ("male", "female", "other", "missing")),
    "grant_mental_health": Metric(
        lambda ctx, grant="idhs": G.mental_health(ctx.src, ctx.grant_rows(grant), ctx.periods),
        (), ("linkages_made", "linkages_started")),
    "grant_referrals": Metric(
        lambda ctx, grant="idhs", by_internal_external=False, cm_only=False: G.referrals(
            ctx.src, ctx.grant_rows(grant), by_internal_external, cm_only),
        ("group",), ("new_links", "cont_links")),
    "grant_in_kind": Metric(
        lambda ctx, grant="idhs": G.in_kind(ctx.grant_rows(grant), ctx.cohort, grant),
        ("detail_service_type",), GRANT_AGE_MEASURES),
    "grant_touchpoints": Metric(
        lambda ctx, grant="idhs": G.touchpoints(ctx.src, ctx.grant_rows(grant), ctx.periods),
        ("detail_service_type",), GRANT_AGE_MEASURES),
    "grant_session_topics": Metric(
        lambda ctx, grant="idhs": G.session_topics(ctx.src, ctx.grant_rows(grant)),
        ("detail_service_type",), GRANT_AGE_MEASURES),
    "grant_service_detail": Metric(
        lambda ctx, grant="idhs": G.service_detail(ctx.src, ctx.grant_rows(grant), ctx.cohort,
                                                   ctx.periods, grant),
        ("data_source", "detail_service_type"), GRANT_AGE_MEASURES),
    "grant_schooling_by_gender": Metric(
        lambda ctx, grant="idhs": G.schooling_by_gender(ctx.src, ctx.grant_rows(grant)),
        ("gender",), ("in_school", "other")),
}
