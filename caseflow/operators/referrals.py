"""Referral (linkage) metrics of cohort members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.aggregates import tally
from caseflow.functions.dates import whole_months, whole_years, within
from caseflow.functions.text import contains_ci, equals_ci, is_yes, norm, not_yes
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources, growing


def members(cohort: DataFrame) -> DataFrame:
    """Distinct (period, t1, t2, participant) of a cohort."""
    return cohort.select("period", "t1", "t2", "participant_id").distinct()


def case_managed(cohort: DataFrame) -> DataFrame:
    """The cohort rows of case-management services."""
    return cohort.where(equals_ci("service_type", "case management"))


def member_linkages(src: Sources, cohort: DataFrame, *columns: str,
                    dated: str | None = None) -> DataFrame:
    """Linkages of cohort members, one copy per linkage id, tagged with the period.

    ``dated`` names a date that the caller wants inside the period; copies of a
    linkage are alike, so others are left out before copies are removed.
    """
    links = src.during("linkages", dated) if dated else src.linkages
    links = links.select("linkage_id", "participant_id", *columns).dropDuplicates(
        ["linkage_id"])
    return members(cohort).join(links, "participant_id")


def completed_education(src: Sources, cohort: DataFrame) -> DataFrame:
    """Members' education referrals that ended successfully in the period."""
    links = member_linkages(src, cohort, "linkage_type", "end_date", "end_status",
                            "linkage_org", "comments", dated="end_date")
    return links.where(F.coalesce(contains_ci("linkage_type", "education"), F.lit(False))
                       & within("end_date")
                       & F.coalesce(equals_ci("end_status", "successfully completed"),
                                    F.lit(False)))


def referral_outcomes(src: Sources, cohort: DataFrame) -> DataFrame:
    """Members' referrals that ended in the period, by end status.

    Statuses are grouped trimmed and case-blind and shown by their smallest
    spelling; a referral without a status forms the NULL group.  Counts distinct
    referrals and distinct people.
    """
    links = member_linkages(src, cohort, "end_date", "end_status", dated="end_date")
    ended = links.where(within("end_date"))
    return (ended.groupBy("period", norm("end_status").alias("_key"))
            .agg(F.min(F.trim("end_status")).alias("end_status"),
                 F.countDistinct("linkage_id").alias("linkages"),
                 F.countDistinct("participant_id").alias("participants"))
            .drop("_key"))


def school_work_starts(src: Sources, cohort: DataFrame, cm_only: bool = False) -> DataFrame:
    """Members who started an education, employment or workforce referral, by type.

    ``cm_only`` counts members in case management alone.
    """
    if cm_only:
        cohort = case_managed(cohort)
    links = member_linkages(src, cohort, "linkage_type", "start_date", dated="start_date")
    started = links.where(within("start_date")
                          & F.coalesce(contains_ci("linkage_type", "education", "employ", "work"),
                                       F.lit(False)))
    return (started.groupBy("period", norm("linkage_type").alias("_key"))
            .agg(F.min(F.trim("linkage_type")).alias("linkage_type"),
                 F.countDistinct("participant_id").alias("participants"))
            .drop("_key"))


def time_to_referral(src: Sources, cohort: DataFrame, periods: Periods,
                     staff_only: bool = True, windows: Sequence[int] = (3, 6, 9),
                     cm_only: bool = False) -> DataFrame:
    """Members with a referral within 3, 6 and 9 whole months of a program start,
    and in the month before t2.

    ``cm_only`` counts members in case management alone.
    """
    if cm_only:
        cohort = case_managed(cohort)
    starts = cohort.select("period", "t1", "t2", "participant_id", "program_start").distinct()
    links = src.linkages
    if staff_only:
        links = links.where(not_yes("client_initiated"))
    # Copies and same-day referrals of one person meet the cohort once.
    links = links.select("participant_id", "linked_date", "start_date").distinct()
    hits = (starts.join(links, "participant_id")
            .where(((F.col("linked_date") > F.col("program_start"))
                    | (F.col("start_date") > F.col("program_start")))
                   & (F.col("linked_date") <= F.col("t2")))
            .withColumn("_m", whole_months("program_start", "linked_date"))
            .withColumn("_recent", whole_months("linked_date", "t2") < 1))
    flags = {f"first_{n}": F.col("_m") <= n for n in windows}
    linked = tally(hits, ["period"], has_links=F.lit(True), **flags, this_month=F.col("_recent"))
    total = starts.groupBy("period").agg(F.countDistinct("participant_id").alias("total_clients"))
    out = total.join(linked, "period", "left")
    cols = ["total_clients", "has_links", *flags, "this_month"]
    return periods.fill(out, cols).drop("period_index")


def latest_stint_start(stints: DataFrame) -> DataFrame:
    return stints.groupBy("participant_id").agg(
        F.max_by("stint_start", "stint_num").alias("stint_start"))


def referral_breakdown(src: Sources, cohort: DataFrame, stints: DataFrame,
                       group: str | None = "linkage_type", distinct_clients: bool = False,
                       timeframe: bool = True, cm_only: bool = False,
                       periods: Periods | None = None, staff_only: bool = True,
                       started: bool = False, still_open: bool = False) -> DataFrame:
    """Members' staff-initiated referrals since their latest stint began, by a column.

    ``cm_only`` counts members in case management alone.  Without ``staff_only``
    referrals that clients made themselves count too.  ``started`` keeps
    referrals with a start date, ``still_open`` those without an end date.  Without
    a ``group`` every one of the ``periods`` has one total row, 0 if nothing matches.

    A NULL ``linkage_type`` reads 'Internal: ' and the internal program.  Counts
    distinct referrals, or people with ``distinct_clients``.
    """
    if cm_only:
        cohort = case_managed(cohort)
    extra = [] if group in (None, "linkage_type", "internal_program") else [group]
    links = member_linkages(src, cohort, "linkage_type", "internal_program", "linked_date",
                            "start_date", "end_date", "client_initiated", *extra,
                            dated="linked_date" if timeframe else None)
    for wanted, kept in ((staff_only, not_yes("client_initiated")),
                         (started, F.col("start_date").isNotNull()),
                         (still_open, F.col("end_date").isNull())):
        if wanted:
            links = links.where(kept)
    since = latest_stint_start(stints)
    links = (links.join(since, "participant_id")
             .where((F.col("linked_date") <= F.col("t2"))
                    & ((F.col("linked_date") >= F.col("stint_start"))
                       | (F.col("start_date") >= F.col("stint_start")))))
    if timeframe:
        links = links.where(within("linked_date"))
    if group is None:
        value = F.lit(None).cast("string")
    elif group == "linkage_type":
        value = F.coalesce(F.col("linkage_type"),
                           F.concat(F.lit("Internal: "), F.col("internal_program")))
    else:
        value = F.col(group).cast("string")
    counted = "participant_id" if distinct_clients else "linkage_id"
    counts = (links.withColumn("group", F.trim(value)).groupBy("period", "group")
              .agg(F.countDistinct(counted).alias("count")))
    if group is None and periods:
        return periods.fill(counts, ["count"]).drop("period_index")
    return counts


def custody_near_start(src: Sources, starts: DataFrame, days_before: int = 60) -> DataFrame:
    """Custody status of each (period, participant, program_start) row: the person's
    latest status by date, counted as in custody only when it says so and is dated
    no more than ``days_before`` days before the program start (or later)."""
    latest = (src.custody_statuses.where(F.col("custody_status_date").isNotNull())
              .groupBy("participant_id")
              .agg(F.max_by(F.struct("custody_status", "custody_status_date"),
                            F.struct("custody_status_date", "custody_status_id")).alias("_c")))
    tagged = starts.join(latest, "participant_id", "left")
    in_custody = (F.coalesce(equals_ci(F.col("_c.custody_status"), "in custody"), F.lit(False))
                  & (F.col("_c.custody_status_date")
                     >= F.date_sub(F.col("program_start"), days_before)))
    return tagged.withColumn("custody_status", F.when(in_custody, F.lit("in custody"))
                             .otherwise(F.lit("not in custody"))).drop("_c")


def referral_coverage(src: Sources, cohort: DataFrame, timeframe: bool = True,
                      new_client_threshold: int = 45, cm_only: bool = True) -> DataFrame:
    """Share of members with a staff referral since their program start, by newness
    (days enrolled at t2) and custody at enrollment."""
    rows = cohort
    if cm_only:
        rows = rows.where(F.coalesce(equals_ci("service_type", "case management"), F.lit(False)))
    per = (rows.groupBy("period", "t1", "t2", "participant_id")
           .agg(F.min("program_start").alias("program_start")))
    per = per.withColumn("newness", F.when(
        F.datediff("t2", "program_start") > new_client_threshold, F.lit("continuing"))
        .otherwise(F.lit("new")))
    per = custody_near_start(src, per)
    links = src.linkages.where(not_yes("client_initiated")).select(
        "participant_id", "linked_date", "start_date").distinct()
    hits = (per.join(links, "participant_id")
            .where((F.col("linked_date") >= F.col("program_start"))
                   | (F.col("start_date") >= F.col("program_start"))))
    if timeframe:
        hits = hits.where(within("linked_date"))
    linked = hits.select("period", "participant_id").distinct().withColumn("_linked", F.lit(True))
    out = (per.join(growing(linked), ["period", "participant_id"], "left")
           .groupBy("period", "newness", "custody_status")
           .agg(F.count(F.lit(1)).alias("total_clients"),
                F.count_if(F.coalesce("_linked", F.lit(False))).alias("linked_clients")))
    return out.withColumn("linked_percentage",
                          F.try_divide(F.col("linked_clients"), F.col("total_clients")))


def school_work_outcomes(src: Sources, cohort: DataFrame, just_cm: bool = True,
                         age_threshold: int = 18, new_client_threshold: int = 45,
                         include_workforce: bool = True, ongoing: bool = False,
                         first_n_months: int | None = None) -> DataFrame:
    """School and job status at intake against new school and job referrals.

    People are grouped by age at service start (juvenile up to the threshold),
    newness (days in service at t2) and custody at enrollment.  The latest
    intake counts only if taken since the program start.  'Newly' enrolled or
    employed means referred, with the intake answer No or missing.
    """
    rows = cohort
    if just_cm:
        rows = rows.where(F.coalesce(equals_ci("service_type", "case management"), F.lit(False)))
    per = (rows.groupBy("period", "t1", "t2", "participant_id")
           .agg(F.min("program_start").alias("program_start"),
                F.min("service_start").alias("service_start"),
                F.max("birth_date").alias("birth_date")))
    age = whole_years("birth_date", "service_start")
    per = per.withColumns({
        "age_group": F.when(age.isNull(), F.lit("missing"))
        .when(age <= age_threshold, F.lit("juvenile")).otherwise(F.lit("adult")),
        "newness": F.when(F.datediff("t2", "service_start") > new_client_threshold,
                          F.lit("cont")).otherwise(F.lit("new"))})
    per = custody_near_start(src, per)
    intake = src.participants.select("participant_id", "intake_date", "currently_enrolled",
                                     "currently_employed")
    per = per.join(intake, "participant_id", "left")
    fresh = F.col("intake_date") >= F.col("program_start")
    began_enrolled = fresh & F.coalesce(is_yes("currently_enrolled"), F.lit(False))
    began_employed = fresh & F.coalesce(is_yes("currently_employed"), F.lit(False))
    links = src.linkages.where(F.col("start_date").isNotNull())
    if ongoing:
        links = links.where(F.col("end_date").isNull())
    links = links.select(
        "participant_id", "linked_date",
        F.coalesce(contains_ci("linkage_type", "education"), F.lit(False)).alias("_is_school"),
        F.coalesce(contains_ci("linkage_type", *(("employ", "work") if include_workforce
                                                 else ("employ",))), F.lit(False))
        .alias("_is_job")).distinct()
    hits = per.join(links, "participant_id").where(
        F.col("linked_date") >= F.col("program_start"))
    if first_n_months is not None:
        hits = hits.where(F.datediff("linked_date", "program_start") <= first_n_months * 30.5)
    hits = hits.groupBy("period", "participant_id").agg(
        F.max("_is_school").alias("_school"), F.max("_is_job").alias("_job"))
    per = per.join(growing(hits), ["period", "participant_id"], "left")
    school, job = F.coalesce("_school", F.lit(False)), F.coalesce("_job", F.lit(False))
    not_enrolled = ~F.coalesce(is_yes("currently_enrolled") & fresh, F.lit(False))
    not_employed = ~F.coalesce(is_yes("currently_employed") & fresh, F.lit(False))
    return tally(per, ["period", "age_group", "newness", "custody_status"], total="total_clients",
                 began_enrolled=began_enrolled, school_links=school,
                 newly_enrolled=school & not_enrolled,
                 began_employed=began_employed, job_links=job,
                 newly_employed=job & not_employed)

