"""Assessment and service-plan metrics of cohort members.

Assessment forms share one table; ASSM rows carry fourteen domain scores,
outreach eligibility rows ten yes/no answers.  Forms are compared trimmed and
case-blind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.aggregates import labels_frame, tally
from caseflow.functions.dates import within
from caseflow.functions.text import contains_ci, equals_ci, is_yes, norm
from caseflow.plans.periods import Periods
from caseflow.sources.schemas import ASSM_DOMAINS, ELIGIBILITY_QUESTIONS
from caseflow.sources.tables import Sources

OUTREACH_FORMS = {"elig": "outreach eligibility", "assessment": "safety assessment",
                  "intervention": "safety intervention"}


def _form_is(name: str) -> Column:
    return F.coalesce(equals_ci("assessment_form", name), F.lit(False))


def outreach_summary(src: Sources, cohort: DataFrame) -> DataFrame:
    """Per outreach service in the period: counts and latest dates of the person's
    eligibility screenings, safety assessments and safety interventions (any date)."""
    services = (cohort.where(F.coalesce(equals_ci("service_type", "outreach"), F.lit(False)))
                .select("period", "t1", "t2", "participant_id", "service_id",
                        "program_end", "service_end",
                        F.col("service_start").alias("outreach_start"))
                .dropDuplicates(["period", "participant_id", "service_id"]))
    forms = src.assessments.where(F.col("assessment_date").isNotNull()) \
        .select("participant_id", "assessment_form", "assessment_date", "time_of_assessment")
    per_day = forms.groupBy("participant_id", "assessment_date").agg(
        *[F.max(_form_is(form)).alias(f"_{key}") for key, form in OUTREACH_FORMS.items()],
        F.min(F.when(_form_is(OUTREACH_FORMS["intervention"]), F.col("time_of_assessment")))
        .alias("_time"))
    stats = per_day.groupBy("participant_id").agg(
        *[agg for key in OUTREACH_FORMS for agg in (
            F.count_if(F.col(f"_{key}")).alias(f"{key}_count"),
            F.max(F.when(F.col(f"_{key}"), F.col("assessment_date"))).alias(f"latest_{key}"))],
        F.max_by(F.col("_time"), F.when(F.col("_intervention"), F.col("assessment_date")))
        .alias("time_of_intervention"))
    out = services.join(stats, "participant_id", "left")
    return out.withColumns({f"{key}_count": F.coalesce(F.col(f"{key}_count"),
                                                       F.lit(0).cast("bigint"))
                            for key in OUTREACH_FORMS})


OUTREACH_SUMMARY_COLUMNS = ("participant_id", "service_id", "outreach_start", "elig_count",
                            "latest_elig", "assessment_count", "latest_assessment",
                            "intervention_count", "latest_intervention", "time_of_intervention")


def unassessed_outreach(summary: DataFrame, cohort: DataFrame) -> DataFrame:
    """Open outreach services whose person never completed any outreach form."""
    names = cohort.select("period", "participant_id", "first_name", "last_name") \
        .dropDuplicates(["period", "participant_id"])
    return (summary.where(F.col("program_end").isNull() & F.col("service_end").isNull()
                          & (F.col("elig_count") == 0) & (F.col("assessment_count") == 0)
                          & (F.col("intervention_count") == 0))
            .join(names, ["period", "participant_id"], "left"))


def assm_forms(src: Sources) -> DataFrame:
    return src.assessments.where(_form_is("assm")).select(
        "participant_id", "assessment_date", "score", "domain_scores")


CRISIS_DOMAINS = ("education", *[d for d in ASSM_DOMAINS if d not in ("edu_adult", "edu_juv")])


def crisis_rates(src: Sources, cohort: DataFrame, periods: Periods, cutoff: int = 2,
                 pick: str = "min") -> DataFrame:
    """Share of people in crisis (score 1..cutoff) on each life domain of their first
    (or last) ASSM on or after their earliest CHD / navigation program start."""
    if pick not in ("min", "max"):
        raise ValueError("pick must be 'min' or 'max'")
    starts = (cohort.where(F.coalesce(contains_ci("program_type", "chd", "community navigation"),
                                      F.lit(False)))
              .groupBy("period", "t1", "t2", "participant_id").agg(F.min("program_start").alias("_start")))
    d = F.col("domain_scores")

    def crisis(c: Column) -> Column:
        return F.coalesce(c.between(1, cutoff), F.lit(False))

    flags = {"education": (crisis(d["edu_adult"]) | crisis(d["edu_juv"]),
                           d["edu_adult"].isNotNull() | d["edu_juv"].isNotNull())}
    flags.update({name: (crisis(d[name]), d[name].isNotNull()) for name in CRISIS_DOMAINS[1:]})
    # All forms of one day count together, so each person's forms are first
    # reduced to one row per day (any crisis, any score per domain).
    days = (assm_forms(src).where(F.col("assessment_date").isNotNull())
            .groupBy("participant_id", "assessment_date")
            .agg(*[F.max(c).alias(f"_c_{name}") for name, (c, _) in flags.items()],
                 *[F.max(k).alias(f"_k_{name}") for name, (_, k) in flags.items()]))
    day = F.struct(*[F.col(f"_{x}_{name}") for name in flags for x in ("c", "k")])
    chosen = (starts.join(days, "participant_id")
              .where(F.col("assessment_date") >= F.col("_start"))
              .groupBy("period", "participant_id")
              .agg((F.min_by if pick == "min" else F.max_by)(day, "assessment_date").alias("_d")))
    measures = [F.struct(F.lit(name).alias("domain"), F.col(f"_d._c_{name}").alias("crisis"),
                         F.col(f"_d._k_{name}").alias("scored")) for name in flags]
    stacked = chosen.select("period", "participant_id", F.explode(F.array(*measures)).alias("m")) \
        .select("period", "participant_id", "m.*")
    counts = tally(stacked, ["period", "domain"], crisis_scores=F.col("crisis"),
                   total_participants=F.col("scored"))
    domains = labels_frame(src.spark, "domain", CRISIS_DOMAINS)
    out = periods.fill(counts, ["crisis_scores", "total_participants"], keys=domains)
    return out.withColumn("crisis_percentage", F.try_divide(
        F.col("crisis_scores").cast("double"), F.col("total_participants").cast("double")))


def _assm_since_start(src: Sources, cohort: DataFrame) -> DataFrame:
    """Each member's ASSM days (score > 0) on or after their earliest non-diversion
    program start, one row per person and day holding that day's greatest total
    and greatest score per domain."""
    starts = (cohort.where(F.coalesce(norm("program_type") != "rjcc", F.lit(False)))
              .groupBy("period", "t1", "t2", "participant_id").agg(F.min("program_start").alias("_start")))
    d = F.col("domain_scores")
    days = (assm_forms(src).where(F.col("assessment_date").isNotNull() & (F.col("score") > 0))
            .groupBy("participant_id", "assessment_date")
            .agg(F.max("score").alias("score"),
                 F.struct(*[F.max(d[name]).alias(name) for name in ASSM_DOMAINS])
                 .alias("domain_scores")))
    return (starts.join(days, "participant_id")
            .where(F.col("assessment_date") >= F.col("_start")))


def _measures(with_sum: bool = True) -> Column:
    d = F.col("domain_scores")
    items = [F.struct(F.lit("sum").alias("assm_domain"), F.col("score").alias("value"))] \
        if with_sum else []
    items += [F.struct(F.lit(name).alias("assm_domain"), d[name].alias("value"))
              for name in ASSM_DOMAINS]
    return F.explode(F.array(*items))


def _improvement(forms: DataFrame, with_sum: bool = True) -> DataFrame:
    """Per (period, person, domain): did any later form beat the first form's score?"""
    w = Window.partitionBy("period", "participant_id")
    dated = forms.withColumn("_first", F.min("assessment_date").over(w))
    stacked = dated.select("period", "participant_id", "assessment_date", "_first",
                           _measures(with_sum).alias("m")).select(
        "period", "participant_id", "assessment_date", "_first", "m.*")
    per = stacked.groupBy("period", "participant_id", "assm_domain").agg(
        F.max(F.when(F.col("assessment_date") == F.col("_first"), F.col("value"))).alias("_base"),
        F.max(F.when(F.col("assessment_date") > F.col("_first"), F.col("value"))).alias("_later"))
    return per.withColumn("improved", F.coalesce(F.col("_later") > F.col("_base"), F.lit(False)))


def domain_improvement(src: Sources, cohort: DataFrame, periods: Periods,
                       timeframe: bool = False) -> DataFrame:
    """People whose ASSM score improved on each domain and in total, after their
    first ASSM since their earliest non-diversion program start.

    With ``timeframe`` only forms of the period are compared with the first one.
    The people with one and with several ASSMs are counted, as 0 if need be, in
    every period.
    """
    forms = _assm_since_start(src, cohort)
    if timeframe:
        first = F.min("assessment_date").over(Window.partitionBy("period", "participant_id"))
        forms = forms.withColumn("_first", first).where(
            (F.col("assessment_date") == F.col("_first")) | within("assessment_date")).drop("_first")
    per_person = forms.groupBy("period", "participant_id").agg(
        F.countDistinct("assessment_date").alias("_dates"))
    tested = periods.fill(per_person.groupBy("period").agg(
        F.count(F.lit(1)).alias("_have"), F.count_if(F.col("_dates") >= 2).alias("_multiple")), ["_have", "_multiple"])
    have, multiple = (tested.select("period", F.col(c).alias("total_clients"), F.lit(label).alias("assm_domain"),
                                    F.lit(order).alias("_order"))
                      for order, (c, label) in enumerate((("_have", "Have an ASSM"), ("_multiple", "Multiple ASSMs"))))
    improved = (_improvement(forms).where(F.col("improved"))
                .groupBy("period", "assm_domain").agg(F.count(F.lit(1)).alias("total_clients")))
    order = F.array_position(F.array(*[F.lit(x) for x in ("sum", *ASSM_DOMAINS)]),
                             F.col("assm_domain")).cast("int") + 1
    improved = improved.withColumn("_order", order)
    return have.unionByName(multiple).unionByName(improved)


GOAL_DOMAIN_FIELDS = {"education (adult)": "edu_adult", "education (juvenile)": "edu_juv"}


def goal_domain_field(goal_domain: Column) -> Column:
    """ASSM field named by a plan goal's domain ('Family Relations' -> family_relations)."""
    key = norm(goal_domain)
    expr = None
    for label, field in GOAL_DOMAIN_FIELDS.items():
        expr = F.when(key == label, F.lit(field)) if expr is None else \
            expr.when(key == label, F.lit(field))
    return expr.otherwise(F.regexp_replace(key, r"[^a-z]+", "_"))


def improvement_by_goal(src: Sources, cohort: DataFrame) -> DataFrame:
    """For people with ASSMs on two or more dates and a plan begun since their
    program start: per goal domain of their plans, people and people improved on
    the matching ASSM domain, plus an 'ANY DOMAIN' row."""
    forms = _assm_since_start(src, cohort)
    repeated = (forms.groupBy("period", "participant_id", "_start")
                .agg(F.countDistinct("assessment_date").alias("_dates"))
                .where(F.col("_dates") >= 2))
    goals = (src.service_plans.select("participant_id", "isp_start",
                                      F.explode("goals").alias("g"))
             .select("participant_id", "isp_start",
                     goal_domain_field(F.col("g.goal_domain")).alias("assm_domain"))
             .where(F.col("assm_domain").isNotNull()))
    planned = (repeated.join(goals, "participant_id")
               .where(F.col("isp_start") >= F.col("_start"))
               .select("period", "participant_id", "assm_domain").distinct())
    improved = _improvement(forms, with_sum=False).select(
        "period", "participant_id", "assm_domain", "improved")
    joined = planned.join(improved, ["period", "participant_id", "assm_domain"], "left") \
        .withColumn("improved", F.coalesce("improved", F.lit(False)))
    per_domain = tally(joined, ["period", "assm_domain"], total="total_participants",
                       improved_score=F.col("improved")).withColumnRenamed("assm_domain", "domain")
    anyone = tally(joined, ["period"], total="total_participants",
                   improved_score=F.col("improved")).withColumn("domain", F.lit("ANY DOMAIN"))
    return per_domain.unionByName(anyone)


def _form_key() -> Column:
    return F.when(F.coalesce(equals_ci("assessment_form", "assm"), F.lit(False)), F.lit("ASSM")) \
        .otherwise(F.trim("assessment_form"))


def score_changes(src: Sources, cohort: DataFrame, timeframe: bool = True,
                  min_score: int | None = None) -> DataFrame:
    """Per form type, reassessed people whose last score fell, held or rose from the first.

    The first form is the earliest date and the last the latest; several forms on
    one day count as their greatest score.  A NULL score at either end counts only
    in the total.
    """
    people = cohort.select("period", "t1", "t2", "participant_id").distinct()
    days = (src.assessments.where(F.col("assessment_date").isNotNull())
            .groupBy("participant_id", _form_key().alias("assessment_type"), "assessment_date")
            .agg(F.max("score").alias("_score")))
    per = (people.join(days, "participant_id")
           .groupBy("period", "t1", "t2", "participant_id", "assessment_type")
           .agg(F.min("assessment_date").alias("_first_date"),
                F.max("assessment_date").alias("_last_date"),
                F.count(F.lit(1)).alias("_dates"),
                F.min_by("_score", "assessment_date").alias("_first"),
                F.max_by("_score", "assessment_date").alias("_last"))
           .where(F.col("_dates") >= 2))
    if timeframe:
        per = per.where((F.col("_first_date") <= F.col("t2")) & (F.col("_last_date") >= F.col("t1")))
    if min_score is not None:
        per = per.where(F.col("_first") >= min_score)
    return per.groupBy("period", "assessment_type").agg(
        F.count(F.lit(1)).alias("total_reassessed"),
        F.count_if(F.col("_last") < F.col("_first")).alias("lowered"),
        F.count_if(F.col("_last") == F.col("_first")).alias("remained"),
        F.count_if(F.col("_last") > F.col("_first")).alias("increased"))


def assessment_category() -> Column:
    key = norm("assessment_form")
    return (F.when(key == "assm", F.lit("Asset"))
            .when(key.contains("bp") | key.contains("pcl"), F.lit("Risk"))
            .when(key == "outreach eligibility", F.lit("Eligibility"))
            .when(key.isin("safety assessment", "safety intervention"), F.lit("Safety"))
            .otherwise(F.lit("Protective")))


def assessment_mix(src: Sources, cohort: DataFrame, timeframe: bool = True,
                   distinct_clients: bool = False) -> DataFrame:
    """Assessments of members by category (asset, risk, protective, eligibility,
    safety): rows, exact repeats once, or distinct people."""
    people = cohort.select("period", "t1", "t2", "participant_id").distinct()
    forms = src.during("assessments", "assessment_date") if timeframe else src.assessments
    if not distinct_clients:
        forms = forms.dropDuplicates()
    # One row per person, category and day (with its row count) meets the cohort.
    per_day = (forms.withColumn("assessment_category", assessment_category())
               .groupBy("participant_id", "assessment_category", "assessment_date")
               .agg(F.count(F.lit(1)).alias("_rows")))
    rows = people.join(per_day, "participant_id")
    if timeframe:
        rows = rows.where(within("assessment_date"))
    count = F.countDistinct("participant_id") if distinct_clients else F.sum("_rows")
    return rows.groupBy("period", "assessment_category").agg(count.cast("bigint").alias("count"))


def screening_answers(src: Sources, cohort: DataFrame, periods: Periods,
                      new_clients: bool = False, outreach_only: bool = True) -> DataFrame:
    """On each outreach member's latest eligibility screening day, people answering
    yes to each of the ten questions.

    Without ``outreach_only`` all members count.  ``new_clients`` keeps those with
    such a service begun in the period.
    """
    outreach = cohort.where(equals_ci("service_type", "outreach")) if outreach_only else cohort
    if new_clients:
        outreach = outreach.where(within("service_start"))
    people = outreach.select("period", "participant_id").distinct()
    answers = F.col("eligibility_answers")
    # Rows of one day count together: reduce to one row per person and day first.
    days = (src.assessments.where(_form_is("outreach eligibility")
                                  & F.col("assessment_date").isNotNull())
            .groupBy("participant_id", "assessment_date")
            .agg(F.struct(*[F.max(is_yes(answers[q])).alias(q) for q in ELIGIBILITY_QUESTIONS])
                 .alias("_yes")))
    latest = (people.join(days, "participant_id")
              .groupBy("period", "participant_id")
              .agg(F.max_by("_yes", "assessment_date").alias("_yes")))
    counts = tally(latest, ["period"], total="total",
                   **{q: F.col(f"_yes.{q}") for q in ELIGIBILITY_QUESTIONS})
    return periods.fill(counts, ["total", *ELIGIBILITY_QUESTIONS]).drop("period_index")


GOAL_STATUSES = {"in_progress": "in progress", "completed": "completed",
                 "discontinued": "discontinued", "not_yet_started": "not yet started"}


def case_managed(cohort: DataFrame) -> DataFrame:
    return (cohort.where(F.coalesce(equals_ci("service_type", "case management"), F.lit(False)))
            .select("period", "t1", "t2", "participant_id").distinct())


def goal_progress(src: Sources, cohort: DataFrame) -> DataFrame:
    """Plan goals of case-managed members by latest status, per goal domain."""
    status = norm(F.col("g.latest_status"))
    # Goals are counted per person and domain before meeting the cohort.
    goals = (src.service_plans.select("participant_id", F.explode("goals").alias("g"))
             .groupBy("participant_id", F.col("g.goal_domain").alias("goal_domain"))
             .agg(*[F.count_if(F.coalesce(status == value, F.lit(False))).alias(name)
                    for name, value in GOAL_STATUSES.items()]))
    rows = case_managed(cohort).join(goals, "participant_id")
    return rows.groupBy("period", "goal_domain").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in GOAL_STATUSES])


def plan_completion_at_exit(src: Sources, cohort: DataFrame) -> DataFrame:
    """Discharged case-managed people by the share of their plan goals completed."""
    people = (cohort.where(F.coalesce(equals_ci("service_type", "case management"), F.lit(False))
                           & (F.col("service_end").isNotNull() | F.col("program_end").isNotNull()))
              .select("period", "participant_id").distinct())
    goals = (src.service_plans.select("participant_id",
                                      F.explode_outer("goals").alias("g"))
             .groupBy("participant_id")
             .agg(F.count("g").alias("_total"),
                  F.count_if(F.coalesce(equals_ci(F.col("g.latest_status"), "completed"),
                                        F.lit(False))).alias("_done")))
    rows = people.join(goals, "participant_id", "left")
    total, done = F.coalesce("_total", F.lit(0)), F.coalesce("_done", F.lit(0))
    band = (F.when(total == 0, F.lit("Missing"))
            .when(done == total, F.lit("100%"))
            .when(done / total >= 0.5, F.lit("50%-100%"))
            .when(done > 0, F.lit("0%-50%"))
            .otherwise(F.lit("0%")))
    return rows.withColumn("percent_complete", band).groupBy("period", "percent_complete") \
        .agg(F.count(F.lit(1)).alias("count"))


def discharged_without_plan(src: Sources, cohort: DataFrame) -> DataFrame:
    """Discharged case-managed people with no plan at all, with their names."""
    people = (cohort.where(F.coalesce(equals_ci("service_type", "case management"), F.lit(False))
                           & (F.col("service_end").isNotNull() | F.col("program_end").isNotNull()))
              .select("period", "participant_id", "first_name", "last_name")
              .dropDuplicates(["period", "participant_id"]))
    return people.join(src.service_plans.select("participant_id"), "participant_id", "left_anti")


def plan_compliance(src: Sources, cohort: DataFrame, service_days_cutoff: int = 45,
                    cm_only: bool = True) -> DataFrame:
    """Whether case-managed members who need a plan and an assessment have both.

    Without ``cm_only`` all members count, by the days of their latest program
    instead of those of their latest case-management service.

    A person's plan is optional when their latest custody record (highest id) says
    in custody or their latest case-management service has run no more than
    ``service_days_cutoff`` days (to its end, or t2 if open); otherwise required.
    """
    level = "service" if cm_only else "program"
    members = cohort.where(equals_ci("service_type", "case management")) if cm_only else cohort
    # The latest one by start, then by end, so ties pick the same row every run.
    svc = F.struct(F.col(f"{level}_start").alias("service_start"), F.col(f"{level}_end").alias("service_end"))
    latest = members.groupBy("period", "t2", "participant_id").agg(F.max_by(svc, svc).alias("_svc"))
    days = F.datediff(F.least(F.coalesce(F.col("_svc.service_end"), F.col("t2")), F.col("t2")),
                      F.col("_svc.service_start"))
    custody = src.custody_statuses.groupBy("participant_id").agg(
        F.max_by("custody_status", "custody_status_id").alias("_custody"))
    has_assm = assm_forms(src).select("participant_id").distinct().withColumn("_assm", F.lit(True))
    has_plan = src.service_plans.select("participant_id").distinct().withColumn("_isp", F.lit(True))
    rows = (latest.join(custody, "participant_id", "left")
            .join(has_assm, "participant_id", "left").join(has_plan, "participant_id", "left"))
    optional = F.coalesce(equals_ci("_custody", "in custody"), F.lit(False)) | \
        F.coalesce(days <= service_days_cutoff, F.lit(False))
    rows = rows.withColumn("eligibility", F.when(optional, F.lit("plan optional"))
                           .otherwise(F.lit("plan required")))
    assm, isp = F.coalesce("_assm", F.lit(False)), F.coalesce("_isp", F.lit(False))
    return rows.groupBy("period", "eligibility").agg(
        F.count(F.lit(1)).alias("total_participants"),
        F.count_if(assm & isp).alias("completed_needs"),
        F.count_if(assm & ~isp).alias("just_assm"),
        F.count_if(~assm & isp).alias("just_isp"),
        F.count_if(~assm & ~isp).alias("missing_both"))


def plan_status_list(src: Sources, cohort: DataFrame) -> DataFrame:
    """Each member's latest program of every type, with custody, assessment and plan.

    Programs of one type that began on the same latest day are all listed; types
    are compared trimmed and case-blind.  ``program_days`` run to the program's end,
    or to t2 if it is open.  Custody comes from the record with the highest id, the
    score is the highest of the latest ASSM day, and plans give the latest of each
    date.  None of these is limited to the period.
    """
    person = ["period", "participant_id"]
    managed = F.max(F.coalesce(equals_ci("service_type", "case management"), F.lit(False)))
    programs = (cohort.groupBy(*person, "t2", "program_id", "first_name", "last_name", "program_type",
                               "program_start", "program_end").agg(managed.alias("_managed"))
                .withColumn("case_managed", F.max("_managed").over(Window.partitionBy(*person)))
                .where(F.col("program_start").isNotNull()))
    latest = F.max("program_start").over(Window.partitionBy(*person, norm("program_type")))
    programs = programs.withColumn("_latest", latest).where(F.col("program_start") == F.col("_latest"))
    custody = src.custody_statuses.groupBy("participant_id").agg(
        *(F.max_by(c, "custody_status_id").alias(c) for c in ("custody_status", "custody_status_date")))
    forms = (assm_forms(src).where(F.col("assessment_date").isNotNull()).groupBy("participant_id")
             .agg(F.max(F.struct("assessment_date", "score")).alias("_form")))
    plans = src.service_plans.groupBy("participant_id").agg(
        F.max("isp_start").alias("isp_start"), F.max("latest_update").alias("latest_update"))
    for facts in (custody, forms, plans):
        programs = programs.join(facts, "participant_id", "left")
    return programs.select(
        *person, "program_id", "first_name", "last_name", "program_type",
        F.datediff(F.coalesce("program_end", "t2"), "program_start").alias("program_days"), "case_managed",
        "custody_status", "custody_status_date", F.col("_form.assessment_date").alias("latest_assm_date"),
        F.col("_form.score").alias("latest_assm_score"), "isp_start", "latest_update")
