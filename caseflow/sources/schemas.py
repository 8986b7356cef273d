"""Declared schemas of the twelve source tables.

Dates are ``date``; ``entered_at`` is a timestamp without zone; ids are
``bigint``.  Category text is kept as stored (mixed case, stray spaces); the
operators compare it trimmed and case-blind.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ADDRESS = _struct(("address_id", L), ("civicore_address_id", L), ("primary_address", I),
                  ("address1", S), ("city", S), ("state", S), ("zip", S), ("community", S))

# The fourteen life domains of the ASSM form, in form order.
ASSM_DOMAINS = ("edu_adult", "edu_juv", "employment", "family_relations", "peer_relations",
                "legal", "community_involvement", "mental_health", "substance_abuse",
                "safety", "housing", "food", "life_skills", "mobility")

# The ten yes/no questions of the outreach eligibility screening, in form order.
ELIGIBILITY_QUESTIONS = ("asi", "jsi", "rvv", "orvv", "vab", "fasi",
                         "violent_felony_conviction", "known_potential_safety_concerns",
                         "experienced_trauma", "benefit_from_outreach")

SCHEMAS: dict[str, T.StructType] = {
    "participants": _struct(
        ("participant_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("race", S),
        ("birth_date", D), ("age", I), ("language_primary", S), ("case_managers", S),
        ("outreach_workers", S), ("attorneys", S), ("intake_date", D),
        ("currently_enrolled", S), ("currently_employed", S),
        ("addresses", T.ArrayType(ADDRESS, True))),
    "programs": _struct(
        ("program_id", L), ("participant_id", L), ("program_type", S), ("program_status", S),
        ("program_start", D), ("program_end", D), ("close_reason", S)),
    "services": _struct(
        ("service_id", L), ("program_id", L), ("participant_id", L), ("service_type", S),
        ("service_status", S), ("service_start", D), ("service_end", D)),
    "service_grants": _struct(
        ("service_id", L), ("grant_id", L), ("grant_type", S), ("grant_start", D),
        ("grant_end", D), ("service_start", D)),
    "staff_assignments": _struct(
        ("assigned_staff_id", L), ("participant_id", L), ("full_name", S), ("staff_type", S),
        ("staff_team", S), ("staff_start_date", D), ("staff_end_date", D), ("staff_active", S)),
    "case_sessions": _struct(
        ("participant_id", L), ("session_date", D), ("contact_type", S),
        ("successful_contact", S), ("focus_contact", S), ("description", S), ("entered_at", TS)),
    "linkages": _struct(
        ("linkage_id", L), ("participant_id", L), ("linkage_type", S), ("internal_program", S),
        ("internal_external", S), ("linkage_org", S), ("client_initiated", S),
        ("linked_date", D), ("start_date", D), ("end_date", D), ("end_status", S),
        ("comments", S), ("entered_at", TS)),
    "assessments": _struct(
        ("participant_id", L), ("assessment_form", S), ("assessment_date", D), ("score", I),
        ("domain_scores", _struct(*[(d, I) for d in ASSM_DOMAINS])),
        ("eligibility_answers", _struct(*[(q, S) for q in ELIGIBILITY_QUESTIONS])),
        ("time_of_assessment", S)),
    "service_plans": _struct(
        ("isp_id", L), ("participant_id", L), ("isp_start", D), ("latest_update", D),
        ("goals", T.ArrayType(_struct(("goal_domain", S), ("latest_status", S)), True))),
    "custody_statuses": _struct(
        ("custody_status_id", L), ("participant_id", L), ("custody_status", S),
        ("custody_status_date", D)),
    "court_cases": _struct(
        ("mycase_id", L), ("participant_id", L), ("legal_id", L), ("case_id", S),
        ("case_name", S), ("attorney", S), ("case_start", D), ("case_end", D),
        ("arrest_date", D), ("case_status", S), ("case_type", S), ("violent", S),
        ("class_prior_to_trial_plea", S), ("class_after_trial_plea", S), ("case_outcome", S),
        ("case_outcome_date", D), ("sentence", S), ("probation_type", S),
        ("stages", T.ArrayType(_struct(("stage", S), ("stage_start", D), ("stage_end", D)), True))),
    "critical_incidents": _struct(
        ("incident_id", L), ("incident_date", D), ("notification_date", D),
        ("time_notification", S), ("type_incident", S), ("how_hear", S), ("how_notified", S),
        ("did_staff_respond", S), ("num_individuals", I), ("num_living", I),
        ("num_deceased", I), ("retaliation_future", S), ("comments", S)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables beside the client and court records, not linked to people.
OTHER_SCHEMAS: dict[str, T.StructType] = {
    "mediations": _struct(("mediation_id", L), ("mediation_start", D), ("mediation_outcome", S)),
}
