"""Data-quality audits: records staff must fix, one row per finding.

The client-record audits look for programs without services, services without
funding or staff, and staff without a matching service.  The court-case audits
share one case scope over the case ledger and return the attorney, the case
and a fixed ``item`` message, so that ``case_worklist`` can stack them into one
list per attorney.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from caseflow.functions.rules import PRISON_SENTENCES, SENTENCED_STATUSES
from caseflow.functions.text import contains_ci, equals_ci, is_yes, norm
from caseflow.operators.cohorts import core_program
from caseflow.plans.periods import Periods
from caseflow.session import materialize
from caseflow.sources.tables import Sources

NAME_COLUMNS = ("first_name", "last_name", "case_managers", "outreach_workers", "attorneys")


def _names(src: Sources, *columns: str) -> DataFrame:
    return src.participants.select("participant_id", *columns)


def _running(periods: Periods, rows: DataFrame, *ends: str) -> DataFrame:
    """Rows in each period that begins before any of their ends; whenever they began."""
    end = F.least(*ends) if len(ends) > 1 else F.col(ends[0])
    return periods.tag(rows, F.lit(None).cast("date"), end)


def unserved_programs(src: Sources, periods: Periods) -> DataFrame:
    """CHD and navigation programs open on or after t1 with no service recorded."""
    programs = _running(
        periods, src.programs.where(F.coalesce(contains_ci("program_type", "chd", "community navigation"),
                                      F.lit(False)))
        .select("program_id", "participant_id", "program_type", "program_start", "program_end"),
        "program_end")
    unserved = programs.join(src.services.select("program_id"), "program_id", "left_anti")
    return unserved.join(_names(src, *NAME_COLUMNS), "participant_id", "left")


def unfunded_services(src: Sources, periods: Periods) -> DataFrame:
    """CHD services with no funding, or still open while all their funding ended."""
    programs = src.programs.where(F.coalesce(contains_ci("program_type", "chd"), F.lit(False))) \
        .select("program_id", "program_end")
    services = _running(periods, src.services.join(programs, "program_id"), "program_end", "service_end")
    funding = (src.service_grants.where(F.col("grant_id").isNotNull())
               .groupBy("service_id")
               .agg(F.count(F.lit(1)).alias("_grants"),
                    F.count_if(F.col("grant_end").isNull()).alias("_open_grants")))
    rows = services.join(funding, "service_id", "left")
    reason = (F.when(F.col("_grants").isNull(), F.lit("no grant"))
              .when(F.col("service_end").isNull() & (F.col("_open_grants") == 0),
                    F.lit("grant ended")))
    flagged = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.join(_names(src, "first_name", "last_name"), "participant_id", "left")


def unstaffed_services(src: Sources, periods: Periods, staffing: DataFrame,
                       active_only: bool = True) -> DataFrame:
    """Each person's latest service of a type whose staffing is 'MISSING'."""
    rows = staffing.where((F.col("latest_service") == 1)
                          & F.coalesce(equals_ci("assigned_staff", "missing"), F.lit(False)))
    programs = src.services.select("service_id", "program_id").join(
        src.programs.select("program_id", "program_end"), "program_id")
    rows = rows.join(programs, "service_id")
    if active_only:
        rows = rows.where(F.col("program_end").isNull() & F.col("service_end").isNull())
    rows = _running(periods, rows, "program_end", "service_end")
    rows = rows.select("period", "participant_id", "service_type", "service_start").distinct()
    return rows.join(_names(src, "first_name", "last_name"), "participant_id", "left")


def implied_service(role: str | Column) -> Column:
    """Service type a staff role implies: case manager, attorney, else outreach."""
    r = F.lower(F.col(role) if isinstance(role, str) else role)
    return (F.when(F.coalesce(r.contains("case manager"), F.lit(False)), F.lit("Case Management"))
            .when(F.coalesce(r.contains("attorney"), F.lit(False)), F.lit("Legal"))
            .otherwise(F.lit("Outreach")))


def orphan_assignments(src: Sources) -> DataFrame:
    """Active assignments of people with open services but none of the implied type."""
    active = (src.staff_assignments
              .where(is_yes("staff_active") & F.col("staff_end_date").isNull())
              .select("assigned_staff_id", "participant_id",
                      F.col("full_name").alias("staff_name"), "staff_type", "staff_start_date",
                      implied_service("staff_type").alias("service_type")))
    open_services = (src.services.where(F.col("service_end").isNull())
                     .join(src.programs.where(F.col("program_end").isNull())
                           .select("program_id"), "program_id", "left_semi")
                     .select("participant_id", F.trim("service_type").alias("_type")))
    per_person = open_services.groupBy("participant_id").agg(
        F.array_sort(F.collect_set("_type")).alias("_types"),
        F.collect_set(F.lower("_type")).alias("_keys"))
    rows = active.join(per_person, "participant_id")
    flagged = rows.where(~F.array_contains("_keys", F.lower("service_type")))
    return flagged.select("assigned_staff_id", "participant_id", "service_type",
                          F.when(F.size("_types") > 0, F.array_join("_types", ", "))
                          .alias("active_services"), "staff_name",
                          "staff_type", "staff_start_date")


# ---------------------------------------------------------------- court-case audits

@dataclass(frozen=True)
class CaseScope:
    """Which ledger cases the court audits look at.

    ``active_only`` keeps people with an open Legal service in an open program;
    ``new_cases`` keeps cases started in the window, otherwise cases live in it.
    Case ids in ``excluded_cases`` are left out.
    """

    active_only: bool = True
    new_cases: bool = False
    excluded_cases: tuple[str, ...] = field(default_factory=tuple)

    def apply(self, src: Sources, ledger: DataFrame, periods: Periods) -> DataFrame:
        # A case is live until its outcome is dated, or without one until it ends.
        cases = (periods.tag(ledger, at="case_start") if self.new_cases else periods.tag(
            ledger, "case_outcome_date", F.coalesce("case_outcome_date", "case_end")))
        if self.active_only:
            legal = (src.services.where(F.col("service_end").isNull()
                                        & F.coalesce(equals_ci("service_type", "legal"),
                                                     F.lit(False)))
                     .join(src.programs.where(F.col("program_end").isNull())
                           .select("program_id"), "program_id", "left_semi")
                     .select("participant_id").distinct())
            cases = cases.join(legal, "participant_id", "left_semi")
        if self.excluded_cases:
            cases = cases.where(~F.coalesce(F.trim("case_id").isin(*self.excluded_cases),
                                            F.lit(False)))
        return cases


CASE_AUDIT_COLUMNS = ("period", "mycase_id", "participant_id", "attorney")


def missing_case_number(cases: DataFrame) -> DataFrame:
    return (cases.where(F.coalesce(equals_ci("case_id", "nan"), F.lit(False)))
            .select(*CASE_AUDIT_COLUMNS, "case_name",
                    F.lit("Case number missing").alias("item")))


def unlinked_cases(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col("legal_id").isNull())
            .select(*CASE_AUDIT_COLUMNS, "case_name",
                    F.lit("Case not linked to legal record").alias("item")))


def missing_charge_class(cases: DataFrame) -> DataFrame:
    """Linked cases without a pre-trial class; sentenced cases without a post-trial
    class.  A case can give both findings."""
    findings = F.array(
        F.when(F.col("legal_id").isNotNull() & F.col("class_prior_to_trial_plea").isNull(),
               F.lit("Missing pre-trial class")),
        F.when(F.coalesce(contains_ci("case_status", *SENTENCED_STATUSES), F.lit(False))
               & F.col("class_after_trial_plea").isNull(),
               F.lit("Missing post-trial class")))
    return (cases.select(*CASE_AUDIT_COLUMNS, "case_status", "case_name",
                         F.explode(F.array_compact(findings)).alias("item"))
            .select(*CASE_AUDIT_COLUMNS, "case_status", "item", "case_name"))


def undated_outcomes(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col("case_outcome").isNotNull() & F.col("case_outcome_date").isNull())
            .select(*CASE_AUDIT_COLUMNS, "case_outcome", "case_name",
                    F.lit("Outcome date missing").alias("item")))


def attorney_mismatch(src: Sources, cases: DataFrame, staffing: DataFrame) -> DataFrame:
    """Cases whose court attorney is absent from the staff of the person's open
    Legal service in a core program.

    The last word of the trimmed court attorney must occur (case-blind) in the
    service's staff names; no such service, or staff 'MISSING', is reported as
    missing in the client system.  One row per flagged case and service.
    """
    core = src.programs.where(core_program()).select("program_id")
    legal = (src.services.where(F.col("service_end").isNull()
                                & F.coalesce(equals_ci("service_type", "legal"), F.lit(False)))
             .join(core, "program_id", "left_semi").select("service_id"))
    staff = (staffing.join(legal, "service_id", "left_semi")
             .select("participant_id", "service_id", "assigned_staff"))
    rows = (cases.where(F.col("attorney").isNotNull())
            .join(staff, "participant_id", "left")
            .withColumn("_word", F.lower(F.substring_index(F.trim("attorney"), " ", -1))))
    item = (F.when(F.col("service_id").isNull() | equals_ci("assigned_staff", "missing"),
                   F.lit("Missing in client system"))
            .when(F.instr(F.lower("assigned_staff"), F.col("_word")) == 0,
                  F.lit("Attorney differs")))
    return (rows.withColumn("item", item).where(F.col("item").isNotNull())
            .select(*CASE_AUDIT_COLUMNS, "assigned_staff", "item", "case_name"))


def custody_conflicts(src: Sources, cases: DataFrame) -> DataFrame:
    """People whose custody record contradicts their latest decided case.

    The custody record is the person's highest-id row.  People with no dated
    custody row are flagged on each scoped case.  On the case with the latest
    outcome date: a prison sentence dated after a status other than in custody,
    and in custody without a prison sentence, are flagged with an explanation.
    """
    custody = src.custody_statuses.groupBy("participant_id").agg(
        F.max_by(F.struct("custody_status", "custody_status_date"), "custody_status_id")
        .alias("_c"),
        F.count(F.col("custody_status_date")).alias("_dated"))
    rows = cases.join(custody, "participant_id", "left")
    undated = (rows.where(F.coalesce(F.col("_dated"), F.lit(0)) == 0)
               .select(*CASE_AUDIT_COLUMNS, "case_name",
                       F.lit("No dated custody status").alias("item"),
                       F.lit(None).cast("string").alias("explanation")))
    w = Window.partitionBy("period", "participant_id")
    latest = (rows.where(F.col("_dated") > 0)
              .withColumn("_last", F.max("case_outcome_date").over(w))
              .where(F.col("case_outcome_date") == F.col("_last")))
    status, status_date = F.col("_c.custody_status"), F.col("_c.custody_status_date")
    prison = F.coalesce(norm("sentence").isin(*PRISON_SENTENCES), F.lit(False))
    in_custody = F.coalesce(equals_ci(status, "in custody"), F.lit(False))
    explanation = F.concat(F.lit("Custody status '"), F.coalesce(status, F.lit("NULL")),
                           F.lit("' on "), F.coalesce(status_date.cast("string"), F.lit("no date")),
                           F.lit("; outcome '"), F.coalesce("case_outcome", F.lit("NULL")),
                           F.lit("' with sentence '"), F.coalesce("sentence", F.lit("NULL")),
                           F.lit("' on "), F.col("case_outcome_date").cast("string"))
    item = (F.when(prison & ~in_custody & (F.col("case_outcome_date") > status_date),
                   F.lit("Prison sentence but not in custody"))
            .when(in_custody & ~prison, F.lit("In custody without prison sentence")))
    conflicts = (latest.withColumn("item", item).where(F.col("item").isNotNull())
                 .select(*CASE_AUDIT_COLUMNS, "case_name", "item",
                         explanation.alias("explanation")))
    return undated.unionByName(conflicts)


def _union(parts: list[DataFrame]) -> DataFrame:
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def _run_apart(src: Sources, stacked: DataFrame, parts: dict, failures: dict) -> DataFrame:
    """Run all checks in one job, written to the shared checkpoint folder; if it
    fails, run each check on its own and leave out (and record) the failing ones."""
    try:
        return materialize(stacked, "worklist")
    except (PySparkException, Py4JJavaError) as err:
        first_error = err
    kept = []
    for label, part in parts.items():
        try:
            kept.append(materialize(part, "worklist-part"))
        except (PySparkException, Py4JJavaError) as err:
            failures[label] = f"{type(err).__name__}: {err}"
    if len(kept) == len(parts):
        raise first_error
    if not kept:
        raise RuntimeError(f"every audit check failed: {failures}")
    return _union(kept)


@dataclass
class Worklist:
    """Stacked audit findings, and the checks that failed to run."""

    rows: DataFrame
    failures: dict[str, str]


def case_worklist(src: Sources, cases: DataFrame,
                  checks: Mapping[str, Callable[[DataFrame], DataFrame]],
                  isolate: bool = True) -> Worklist:
    """Stack the findings of each check, one list per attorney.

    Each check is built on its own: one that fails, whether while its plan is
    built or (with ``isolate``) while it runs, is reported in ``failures`` and
    the others still produce rows.  With ``isolate`` the stacked rows are
    written to the shared checkpoint folder in one job; only if that job fails
    are the checks run one by one to find and leave out the failing ones.  ``name`` is the case name, else the
    client's first and last name; ``explanation`` is NULL for checks without one.
    """
    parts, failures = {}, {}
    for label, check in checks.items():
        try:
            found = check(cases)
            if "explanation" not in found.columns:
                found = found.withColumn("explanation", F.lit(None).cast("string"))
            parts[label] = found.select(*CASE_AUDIT_COLUMNS, "case_name", "item", "explanation")
        except (PySparkException, Py4JJavaError, ValueError, KeyError, TypeError) as err:
            failures[label] = f"{type(err).__name__}: {err}"
    if not parts:
        raise RuntimeError(f"every audit check failed: {failures}")
    stacked = _union(list(parts.values()))
    if isolate:
        stacked = _run_apart(src, stacked, parts, failures)
    people = src.participants.select(
        "participant_id", F.concat_ws(" ", "first_name", "last_name").alias("_client"))
    out = (stacked.join(people, "participant_id", "left")
           .withColumn("name", F.coalesce("case_name", "_client")))
    return Worklist(out.select("period", "attorney", "participant_id", "mycase_id", "name",
                               "item", "explanation"), failures)
