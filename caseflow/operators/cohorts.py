"""Cohorts and derived tables: the populations every report is computed over.

The episode spine flattens program -> service -> funding; the period cohort
keeps the spine rows active in each reporting period with the participant's
demographics.  Period-dependent outputs carry ``period, t1, t2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import overlaps, within
from caseflow.functions.rules import (CASE_UNRELATED_PROGRAMS, CHARGE_CLASS_RANK, CORE_PROGRAMS,
                                      GRANT_ALIASES, ROLE_TO_SERVICE, UNKNOWN_CLASS_RANK)
from caseflow.functions.text import contains_ci, equals_ci, is_yes, norm
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources, growing

PROGRAM_COLUMNS = ("participant_id", "program_id", "program_type", "program_start", "program_end")
SERVICE_COLUMNS = ("service_id", "program_id", "service_type", "service_start", "service_end")
GRANT_COLUMNS = ("grant_id", "grant_type", "grant_start", "grant_end")
SPINE_COLUMNS = (*PROGRAM_COLUMNS, "service_id", "service_type", "service_start", "service_end",
                 *GRANT_COLUMNS)
DEMOGRAPHIC_COLUMNS = ("first_name", "last_name", "gender", "race", "age", "birth_date",
                       "language_primary", "case_managers", "outreach_workers", "attorneys")
PERIOD_COHORT_COLUMNS = (*SPINE_COLUMNS, *DEMOGRAPHIC_COLUMNS)
# The cohort also carries the program's close reason for the flow report.
COHORT_COLUMNS = ("period", "t1", "t2", *PERIOD_COHORT_COLUMNS, "close_reason")


def _funding(src: Sources) -> DataFrame:
    return (src.service_grants.where(F.col("grant_id").isNotNull())
            .select("service_id", *GRANT_COLUMNS))


def episode_spine(src: Sources) -> DataFrame:
    """One row per program, each of its services and each funded grant of that service.

    Programs without services and services without funding keep one row with
    NULL lower levels; funding rows without a grant id are dropped.
    """
    programs = src.programs.select(*PROGRAM_COLUMNS)
    services = src.services.select(*SERVICE_COLUMNS)
    return (programs.join(services, "program_id", "left")
            .join(_funding(src), "service_id", "left")
            .select(*SPINE_COLUMNS))


def period_cohort(src: Sources, periods: Periods) -> DataFrame:
    """Spine rows whose program and service overlap the period, with demographics.

    Funding that misses the period is masked (grant columns set to NULL) and the
    row kept.  A single window's date tests reach both Parquet scans.  Over several
    periods, programs, services and funding are joined first and then repeated for
    each period they overlap, so those joins shuffle a row once, not once per period.
    """
    programs = src.programs.select(*PROGRAM_COLUMNS, "close_reason")
    services = src.services.select(*SERVICE_COLUMNS)
    if periods.single:
        programs = periods.tag(programs, "program_start", "program_end")
        services = periods.tag(services, "service_start", "service_end")
        rows = programs.join(services.drop("t1", "t2"), ["program_id", "period"], "inner")
        rows = rows.join(_funding(src), "service_id", "left")
    else:
        first, last = map(F.lit, periods.span)
        rows = (programs.where(overlaps("program_start", "program_end", first, last))
                .join(services.where(overlaps("service_start", "service_end", first, last)), "program_id", "inner")
                .join(_funding(src), "service_id", "left"))
        rows = periods.tag(rows, "program_start", "program_end").where(overlaps("service_start", "service_end"))
    live = overlaps("grant_start", "grant_end")
    rows = rows.withColumns({c: F.when(live, F.col(c)) for c in GRANT_COLUMNS})
    people = src.participants.select("participant_id", *DEMOGRAPHIC_COLUMNS)
    return rows.join(people, "participant_id", "inner").select(*COHORT_COLUMNS)


def core_program(c: str | Column = "program_type") -> Column:
    return F.coalesce(contains_ci(c, *CORE_PROGRAMS), F.lit(False))


def program_cohort(cohort: DataFrame) -> DataFrame:
    """Period cohort rows of the core programs (CHD, navigation, violence prevention)."""
    return cohort.where(core_program())


def open_cohort(src: Sources) -> DataFrame:
    """Spine rows whose program, service and funding are all open today (no window)."""
    spine = episode_spine(src)
    open_rows = spine.where(
        F.col("service_id").isNotNull() & F.col("grant_id").isNotNull()
        & F.col("program_end").isNull() & F.col("service_end").isNull()
        & F.col("grant_end").isNull())
    people = src.participants.select("participant_id")
    return open_rows.join(people, "participant_id", "left_semi").select(
        "participant_id", "program_id", "program_type", "service_id", "service_type",
        "grant_id", "grant_type")


def role_service_type(role: str | Column) -> Column:
    """Service type (lower case) that a staff role serves; NULL for other roles."""
    key = norm(role)
    expr = None
    for r, service in ROLE_TO_SERVICE.items():
        expr = (F.when(key == r, F.lit(service.lower())) if expr is None
                else expr.when(key == r, F.lit(service.lower())))
    return expr


def service_staffing(src: Sources) -> DataFrame:
    """Staff serving each service, matched by role and dates; flags newest services.

    An assignment fits when it starts no more than 99 days before the service,
    starts by the service's end and has not ended before the service began.
    Open fitting assignments are kept, else those ending last.
    """
    services = src.services.select("participant_id", "service_id", "service_type",
                                   "service_start", "service_end")
    staff = (src.staff_assignments
             .select("participant_id", "full_name", "staff_start_date", "staff_end_date",
                     role_service_type("staff_type").alias("type_key"))
             .where(F.col("type_key").isNotNull()))
    fit = (services.withColumn("type_key", norm("service_type"))
           .join(staff, ["participant_id", "type_key"], "inner")
           .where((F.col("staff_start_date") >= F.date_sub("service_start", 99))
                  & (F.col("service_end").isNull()
                     | (F.col("staff_start_date") <= F.col("service_end")))
                  & (F.col("staff_end_date").isNull()
                     | (F.col("staff_end_date") >= F.col("service_start")))))
    w = Window.partitionBy("service_id")
    kept = (fit.withColumn("_any_open", F.max(F.col("staff_end_date").isNull().cast("int")).over(w))
            .withColumn("_last_end", F.max("staff_end_date").over(w))
            .where(F.when(F.col("_any_open") == 1, F.col("staff_end_date").isNull())
                   .otherwise(F.col("staff_end_date") == F.col("_last_end"))))
    names = (kept.where(F.col("full_name").isNotNull())
             .groupBy("service_id", "full_name")
             .agg(F.max("staff_start_date").alias("name_start"))
             .groupBy("service_id")
             .agg(F.array_sort(F.collect_list(
                 F.struct((-F.unix_date("name_start")).alias("k"), F.col("full_name").alias("n"))))
                 .alias("_names")))
    spans = kept.groupBy("service_id").agg(F.min("staff_start_date").alias("staff_start"),
                                           F.max("staff_end_date").alias("staff_end"))
    newest = Window.partitionBy("participant_id", norm("service_type"))
    out = (services.join(spans, "service_id", "left").join(names, "service_id", "left")
           .withColumn("assigned_staff", F.coalesce(
               F.array_join(F.transform("_names", lambda x: x["n"]), ", "), F.lit("MISSING")))
           .withColumn("latest_service", F.when(
               F.col("service_start") == F.max("service_start").over(newest), F.lit(1))))
    return out.select("participant_id", "service_id", "service_type", "service_start",
                      "service_end", "assigned_staff", "staff_start", "staff_end",
                      "latest_service")


def funding_spans(src: Sources) -> DataFrame:
    """Effective funded span of every program, service and grant level.

    A missing bound inherits from the parent level; an end later than the
    parent's end is clipped to it when the parent's end is after the start.
    """
    programs = src.programs.select(*PROGRAM_COLUMNS)
    services = src.services.select(*SERVICE_COLUMNS)
    funding = (src.service_grants
               .where(F.col("grant_id").isNotNull()
                      & (F.col("grant_end").isNull()
                         | (F.col("grant_end") > F.col("service_start"))))
               .select("service_id", *GRANT_COLUMNS))
    rows = programs.join(services, "program_id", "left").join(funding, "service_id", "left")
    start = F.coalesce("grant_start", "service_start", "program_start")
    rows = rows.withColumn("start_date", start)

    def clip(end: Column, parent_end: Column) -> Column:
        return F.when((end > parent_end) & (parent_end > F.col("start_date")), parent_end) \
            .otherwise(end)

    service_end = clip(F.coalesce(F.col("service_end"), F.col("program_end")), F.col("program_end"))
    rows = rows.withColumn("_service_end", service_end)
    grant_end = clip(F.coalesce(F.col("grant_end"), F.col("_service_end")), F.col("_service_end"))
    end = (F.when(F.col("grant_id").isNotNull(), grant_end)
           .when(F.col("service_id").isNotNull(), F.col("_service_end"))
           .otherwise(F.col("program_end")))
    return rows.select(
        "participant_id", "program_id", "service_id", "grant_id", "program_type",
        F.when(F.col("service_id").isNull(), F.lit("NO_SERVICE"))
        .otherwise(F.col("service_type")).alias("service_type"),
        F.when(F.col("grant_id").isNull(), F.lit("NO_GRANT"))
        .otherwise(F.col("grant_type")).alias("grant_type"),
        "start_date", end.alias("end_date"))


def _ordered_programs(src: Sources) -> DataFrame:
    w = Window.partitionBy("participant_id").orderBy("program_start", "program_id")
    return (src.programs.where(F.col("program_start").isNotNull())
            .select("participant_id", "program_id", "program_start", "program_end")
            .withColumn("_prev_end", F.lag("program_end").over(w)))


def stint_counts(src: Sources) -> DataFrame:
    """Separate enrollment stints per participant.

    A program starting strictly after the previous program's end begins a new
    stint; an open previous program never does.
    """
    rows = _ordered_programs(src)
    new = F.coalesce(F.col("program_start") > F.col("_prev_end"), F.lit(False)).cast("bigint")
    return rows.groupBy("participant_id").agg((F.lit(1) + F.sum(new)).alias("stint_count"))


def stint_spans(src: Sources) -> DataFrame:
    """Islands of overlapping programs per participant, with first start and last end.

    A program begins a stint unless the previous program's end is known and on
    or after its start, so a program after an open one begins a stint.
    """
    rows = _ordered_programs(src)
    begins = (~F.coalesce(F.col("_prev_end") >= F.col("program_start"), F.lit(False))).cast("bigint")
    w = (Window.partitionBy("participant_id").orderBy("program_start", "program_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = rows.withColumn("stint_num", F.sum(begins).over(w))
    return numbered.groupBy("participant_id", "stint_num").agg(
        F.min("program_start").alias("stint_start"), F.max("program_end").alias("stint_end"))


def charge_rank(c: str | Column) -> Column:
    key = norm(c)
    expr = None
    for name, rank in CHARGE_CLASS_RANK.items():
        expr = F.when(key == name, F.lit(rank)) if expr is None else expr.when(key == name, F.lit(rank))
    return expr.otherwise(F.lit(UNKNOWN_CLASS_RANK))


def case_ledger(src: Sources) -> DataFrame:
    """Court cases tied to an enrollment, excluding traffic, with class labels.

    A case is kept when its person has a single stint, or when some program
    (other than diversion or navigation) runs alongside it: the case starts no
    more than 59 days before the program (or is undated), ends after the program
    starts (or is open), and the program ends after the case starts (or is open).
    All court-case columns are kept for the audits and metrics built on it.
    """
    cases = (src.court_cases
             .where(F.col("case_name").isNotNull() & F.col("case_id").isNotNull()
                    & ~contains_ci("case_name", "traffic") & ~contains_ci("case_id", "tr"))
             .withColumn("case_start", F.coalesce("case_start", "arrest_date")))
    stints = stint_counts(src)
    programs = (src.programs
                .where(F.coalesce(~norm("program_type").isin(*CASE_UNRELATED_PROGRAMS),
                                  F.lit(True)))
                .select(F.col("participant_id").alias("_pid"), "program_start", "program_end"))
    keyed = cases.select("mycase_id", "participant_id", "case_start", "case_end")
    # Ids of cases that run alongside a program; a semi-join keeps each case once.
    tied = keyed.join(
        programs,
        (keyed["participant_id"] == programs["_pid"])
        & (keyed["case_start"].isNull()
           | (keyed["case_start"] >= F.date_sub(programs["program_start"], 59)))
        & (keyed["case_end"].isNull() | (keyed["case_end"] > programs["program_start"]))
        & (programs["program_end"].isNull() | (programs["program_end"] > keyed["case_start"])),
        "left_semi").select("mycase_id", F.lit(True).alias("_tied"))
    kept = (cases.join(stints, "participant_id", "left").join(growing(tied), "mycase_id", "left")
            .where((F.col("stint_count") == 1) | F.coalesce(F.col("_tied"), F.lit(False)))
            .drop("stint_count", "_tied"))
    prior, post = F.col("class_prior_to_trial_plea"), F.col("class_after_trial_plea")
    lowered = F.lower(prior)
    class_type = (F.when(lowered.startswith("felony"), F.lit("Felony"))
                  .when(lowered.startswith("misdemeanor"), F.lit("Misdemeanor"))
                  .otherwise(F.lit("Missing")))
    reduction = (F.when(prior.isNull(), F.lit("missing"))
                 .when(post.isNull(), F.lit("missing post"))
                 .when(charge_rank(prior) < charge_rank(post), F.lit("reduced"))
                 .when(charge_rank(prior) > charge_rank(post), F.lit("increased"))
                 .otherwise(F.lit("remained")))
    return kept.withColumns({"class_type": class_type, "fel_reduction": reduction})


CASE_LEDGER_COLUMNS = ("mycase_id", "participant_id", "legal_id", "case_id", "case_start",
                       "case_end", "case_outcome", "case_outcome_date", "class_type",
                       "fel_reduction")


def diversion_cohort(src: Sources, cohort: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Period cohort rows of people in court diversion during the period."""
    ledger = ledger if ledger is not None else case_ledger(src)
    people = cohort.select("period", "t1", "t2", "participant_id").distinct()
    cases = ledger.select("participant_id", "case_outcome", "case_status", "stages")
    staged = (cases.select("participant_id", F.explode("stages").alias("s"))
              .where(contains_ci(F.col("s.stage"), "rjcc"))
              .select("participant_id", F.col("s.stage_start").alias("stage_start"),
                      F.col("s.stage_end").alias("stage_end")))
    by_stage = (growing(people).join(staged, "participant_id")
                .where((F.col("stage_start") < F.col("t2"))
                       & (F.col("stage_end").isNull() | within("stage_end")))
                .select("period", "participant_id"))
    by_label = (cases.where(F.coalesce(contains_ci("case_outcome", "diverted"), F.lit(False))
                            | F.coalesce(contains_ci("case_status", "divers"), F.lit(False)))
                .select("participant_id").distinct()
                .join(growing(people), "participant_id").select("period", "participant_id"))
    qualified = by_stage.unionByName(by_label).distinct()
    w = Window.partitionBy("period", "participant_id")
    rows = (cohort.join(growing(qualified), ["period", "participant_id"], "left_semi")
            .withColumn("program_count", F.size(F.collect_set(norm("program_type")).over(w)))
            .withColumn("_null_types", F.max(F.col("program_type").isNull().cast("int")).over(w)))
    single_type = (F.col("program_count") + F.col("_null_types")) == 1
    return (rows.where(F.coalesce(contains_ci("program_type", "rjcc"), F.lit(False)) | single_type)
            .withColumn("program_count", F.col("program_count").cast("bigint"))
            .drop("_null_types"))


def grant_type_for(alias: str) -> str:
    try:
        return GRANT_ALIASES[alias]
    except KeyError:
        raise ValueError(f"unknown grant alias {alias!r}; known: {sorted(GRANT_ALIASES)}") from None


def grant_cohort(cohort: DataFrame, alias: str) -> DataFrame:
    """Period cohort rows funded by one grant, labelled new/continuing and by discharge.

    ``new_client`` is per row: a row is new when its grant starts in the period.
    A row is discharged by program when the program ends in the period, by
    service when the service or grant does; when all of a person's rows are
    discharged, service discharges count as program discharges.
    """
    rows = cohort.where(F.coalesce(equals_ci("grant_type", grant_type_for(alias)), F.lit(False)))
    rows = rows.withColumn("new_client", F.when(within("grant_start"), F.lit("new"))
                           .otherwise(F.lit("continuing")))
    discharged = (F.when(within("program_end"), F.lit("program"))
                  .when(within("service_end") | within("grant_end"), F.lit("service")))
    rows = rows.withColumn("discharged_client", discharged)
    w = Window.partitionBy("period", "participant_id")
    all_done = F.min(F.col("discharged_client").isNotNull().cast("int")).over(w) == 1
    return rows.withColumn("discharged_client", F.when(
        all_done & (F.col("discharged_client") == "service"), F.lit("program"))
        .otherwise(F.col("discharged_client")))


def participant_teams(src: Sources, cohort: DataFrame) -> DataFrame:
    """Team of each open participant's case manager, outreach worker and attorney.

    For cohort rows whose program and service are open, active open staff
    assignments are matched to the person's open services by role (outreach,
    case management, legal) and their staff team looked up.  The person's team
    is any team matched on at least as many services as the person has
    distinct teamed service types, so there may be none or several.
    """
    open_rows = cohort.where(F.col("program_end").isNull() & F.col("service_end").isNull())
    services = open_rows.select("period", "participant_id", "service_id",
                                norm("service_type").alias("type_key")).distinct()
    role = norm("staff_type")
    staff = (src.staff_assignments
             .where(is_yes("staff_active") & F.col("staff_end_date").isNull()
                    & F.col("staff_team").isNotNull())
             .select("participant_id", "staff_team",
                     F.when(role.startswith("outreach"), F.lit("outreach"))
                     .when(role.startswith("case"), F.lit("case management"))
                     .when(role.contains("attorney"), F.lit("legal")).alias("type_key"))
             .where(F.col("type_key").isNotNull()))
    matched = services.join(staff, ["participant_id", "type_key"])
    # Both counts are windows over the person (the team window refines the same
    # partitioning), so the whole lookup needs one shuffle by person.
    person = Window.partitionBy("period", "participant_id")
    team = Window.partitionBy("period", "participant_id", "staff_team")
    matched = (matched
               .withColumn("_types", F.size(F.collect_set("type_key").over(person)))
               .withColumn("_hits", F.size(F.collect_set("service_id").over(team))))

    def teams(cond: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(cond, F.col("staff_team")))), ", ")

    found = matched.groupBy("period", "participant_id").agg(
        *[teams(F.col("type_key") == k).alias(name)
          for k, name in (("case management", "cm_team"), ("outreach", "ow_team"),
                          ("legal", "leg_team"))],
        teams(F.col("_hits") >= F.col("_types")).alias("participant_team"))
    people = open_rows.select("period", "participant_id", "first_name", "last_name",
                              "case_managers", "outreach_workers", "attorneys").distinct()
    out = people.join(found, ["period", "participant_id"], "left")
    return out.select("period", "participant_id", "first_name", "last_name", "case_managers",
                      "outreach_workers", "attorneys",
                      *[F.when(F.col(c) != "", F.col(c)).alias(c)
                        for c in ("cm_team", "ow_team", "leg_team", "participant_team")])
