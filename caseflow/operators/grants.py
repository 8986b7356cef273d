"""Funder reports over the grant cohort.

The grant cohort holds a person's period-cohort rows funded by one grant, each
labelled new or continuing and by discharge kind.  People are counted once per
group and label: rows are first reduced to one row per (group, person) with
each label's OR (``tally``), so a person with a new and a continuing row counts
in both columns without inflating either.  Fixed age bands appear even when
empty, by a left join from the (parameter-sized) band table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.aggregates import band_label, labels_frame, tally
from caseflow.functions.dates import whole_years, within
from caseflow.functions.rules import (CVI_AGE_BANDS, GENDER_AGE_BANDS, GRANT_AGE_BANDS,
                                      NEW_CLIENT_AGE_BANDS, PROFILE_AGE_BANDS, YOUTH_AGE_BANDS)
from caseflow.functions.text import contains_ci, equals_ci, is_yes, norm, not_yes
from caseflow.operators.cohorts import grant_type_for
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources

BandTable = Sequence[tuple[str, int | None, int | None]]

# Band of people whose age is unknown (no birth date).
MISSING_AGE = "MISSING"


def grant_age() -> Column:
    """Whole years from birth to the grant's start, per row."""
    return whole_years("birth_date", "grant_start")


def is_new() -> Column:
    return F.col("new_client") == "new"


def is_continuing() -> Column:
    return F.col("new_client") == "continuing"


def person_flags(grant_rows: DataFrame) -> DataFrame:
    """Per (period, person): has a new row, has a continuing row."""
    return grant_rows.groupBy("period", "participant_id").agg(
        F.max(is_new()).alias("_new"), F.max(is_continuing()).alias("_cont"))


def _band_counts(rows: DataFrame, periods: Periods, bands: BandTable, label: str,
                 **flags: Column) -> DataFrame:
    # Only an unknown birth date is missing; without a grant start there is no age band.
    band = F.when(F.col("birth_date").isNull(), F.lit(MISSING_AGE)) \
        .otherwise(band_label(grant_age(), bands, None))
    banded = rows.withColumn(label, band) \
        .where(F.col(label).isNotNull())
    counts = tally(banded, ["period", label], **flags)
    keys = labels_frame(rows.sparkSession, label, [b[0] for b in bands] + [MISSING_AGE])
    return periods.fill(counts, list(flags), keys=keys)


def demographic_profile(grant_rows: DataFrame, periods: Periods) -> DataFrame:
    """People by race, gender and age band: continuing, new and discharged."""
    flags = dict(continuing=is_continuing(), new=is_new(),
                 discharged=F.col("discharged_client").isNotNull())
    by_value = []
    for category in ("race", "gender"):
        rows = grant_rows.withColumns({"category": F.lit(category), "value": F.col(category)})
        by_value.append(tally(rows, ["period", "category", "value"], **flags))
    ages = _band_counts(grant_rows, periods, PROFILE_AGE_BANDS, "value", **flags) \
        .withColumn("category", F.lit("age"))
    out = by_value[0].unionByName(by_value[1]).withColumn("key_order", F.lit(None).cast("int"))
    return out.unionByName(ages.drop("period_index"))


def mental_health(src: Sources, grant_rows: DataFrame, periods: Periods) -> DataFrame:
    """People with a mental-health or therapy referral made (staff-initiated, linked
    in the period) or started in the period."""
    people = grant_rows.select("period", "t1", "t2", "participant_id").distinct()
    links = (src.during("linkages", "linked_date", "start_date")
             .where(F.coalesce(contains_ci("linkage_type", "mental health"), F.lit(False))
                    | (F.col("linkage_type").isNull()
                       & F.coalesce(equals_ci("internal_program", "therapy"), F.lit(False))))
             .select("participant_id", not_yes("client_initiated").alias("_staff"),
                     "linked_date", "start_date")
             .distinct())
    rows = people.join(links, "participant_id")
    counts = tally(rows, ["period"],
                   linkages_made=F.col("_staff") & within("linked_date"),
                   linkages_started=within("start_date"))
    return periods.fill(counts, ["linkages_made", "linkages_started"]).drop("period_index")


def enrollment(grant_rows: DataFrame, periods: Periods) -> DataFrame:
    """People in total and per service type: new, continuing and discharged.

    The total counts only program discharges; service rows count either kind.
    """
    flags = dict(new=is_new(), continuing=is_continuing())
    total = tally(grant_rows, ["period"], total="clients", **flags,
                  discharged=F.col("discharged_client") == "program")
    total = periods.fill(total, ["clients", "new", "continuing", "discharged"]) \
        .drop("period_index").withColumn("service_type", F.lit("TOTAL"))
    per_service = tally(grant_rows, ["period", "service_type"], total="clients", **flags,
                        discharged=F.col("discharged_client").isNotNull())
    return total.unionByName(per_service)


def demographic_counts(grant_rows: DataFrame, column: str = "race") -> DataFrame:
    """People per race or gender value (as stored), new and continuing."""
    if column not in ("race", "gender"):
        raise ValueError("column must be 'race' or 'gender'")
    rows = grant_rows.withColumn("value", F.col(column))
    return tally(rows, ["period", "value"], new=is_new(), continuing=is_continuing())


def languages(grant_rows: DataFrame) -> DataFrame:
    """People per newness and primary language."""
    return grant_rows.groupBy("period", "new_client", "language_primary").agg(
        F.countDistinct("participant_id").alias("count"))


def age_bands(grant_rows: DataFrame, periods: Periods, cvi: bool = False) -> DataFrame:
    """People per age band at grant start, new and continuing (age per row)."""
    bands = CVI_AGE_BANDS if cvi else GRANT_AGE_BANDS
    return _band_counts(grant_rows, periods, bands, "age_range", new=is_new(),
                        continuing=is_continuing())


def youth_age_bands(grant_rows: DataFrame, periods: Periods) -> DataFrame:
    """People per youth age band at grant start, new and continuing."""
    return _band_counts(grant_rows, periods, YOUTH_AGE_BANDS, "age_range", new=is_new(),
                        continuing=is_continuing())


def new_client_ages(grant_rows: DataFrame, periods: Periods) -> DataFrame:
    """New people per age band at grant start."""
    new_rows = grant_rows.where(is_new())
    return _band_counts(new_rows, periods, NEW_CLIENT_AGE_BANDS, "age_group",
                        count=F.lit(True))


def age_by_gender(grant_rows: DataFrame, periods: Periods) -> DataFrame:
    """New people per age band and gender (male, female, other, missing)."""
    gender = F.lower(F.trim("gender"))
    new_rows = grant_rows.where(is_new())
    return _band_counts(new_rows, periods, GENDER_AGE_BANDS, "age_range",
                        male=F.coalesce(gender == "male", F.lit(False)),
                        female=F.coalesce(gender == "female", F.lit(False)),
                        other=F.coalesce(~gender.isin("male", "female"), F.lit(False)),
                        missing=F.col("gender").isNull())


def referrals(src: Sources, grant_rows: DataFrame, by_internal_external: bool = False,
              cm_only: bool = False) -> DataFrame:
    """Staff-initiated referrals linked in the period, by type (or internal/external):
    those of people with a new row, and of people with a continuing row.

    ``cm_only`` looks at the grant's case-management rows alone.
    """
    if cm_only:
        grant_rows = grant_rows.where(equals_ci("service_type", "case management"))
    flags = person_flags(grant_rows)
    people = grant_rows.select("period", "t1", "t2", "participant_id").distinct() \
        .join(flags, ["period", "participant_id"])
    links = (src.during("linkages", "linked_date").where(not_yes("client_initiated"))
             .select("linkage_id", "participant_id", "linkage_type", "internal_program",
                     "internal_external", "linked_date")
             .dropDuplicates(["linkage_id"]))
    rows = people.join(links, "participant_id").where(within("linked_date"))
    group = (F.col("internal_external") if by_internal_external
             else F.coalesce("linkage_type", "internal_program"))
    return rows.withColumn("group", group).groupBy("period", "group").agg(
        F.count_distinct(F.when(F.col("_new"), F.col("linkage_id"))).alias("new_links"),
        F.count_distinct(F.when(F.col("_cont"), F.col("linkage_id"))).alias("cont_links"))


def _flagged(grant_rows: DataFrame, rows: DataFrame, label: Column) -> DataFrame:
    """People's rows labelled ``detail_service_type``, counted new and continuing by
    the person's labels in the grant cohort."""
    labelled = rows.withColumn("detail_service_type", label) \
        .join(person_flags(grant_rows), ["period", "participant_id"])
    return tally(labelled, ["period", "detail_service_type"], new=F.col("_new"),
                 continuing=F.col("_cont"))


def in_kind(grant_rows: DataFrame, cohort: DataFrame, alias: str) -> DataFrame:
    """Services the grant's people received under other (non-NULL) grants."""
    grant_type = grant_type_for(alias)
    other = cohort.where(F.col("grant_type").isNotNull()
                         & ~F.coalesce(equals_ci("grant_type", grant_type), F.lit(False)))
    people = grant_rows.select("period", "participant_id").distinct()
    rows = other.join(people, ["period", "participant_id"], "left_semi")
    return _flagged(grant_rows, rows, F.concat(F.lit("Received "), F.col("service_type")))


TOUCHPOINTS = ("Plan update", "ASSM assessment", "Eligibility screening",
               "Safety assessment or intervention")


def successful_sessions(src: Sources) -> DataFrame:
    """Successful sessions of the reported days: participant, date, contact type and topics."""
    return (src.during("case_sessions", "session_date")
            .where(F.col("session_date").isNotNull() & is_yes("successful_contact"))
            .select("participant_id", "session_date", "contact_type", "focus_contact"))


def touchpoints(src: Sources, grant_rows: DataFrame, periods: Periods) -> DataFrame:
    """People with a plan update, an ASSM, an eligibility screening or
    a safety assessment or intervention in the period (four rows, always
    present), then people per contact type of their successful sessions."""
    people = grant_rows.select("period", "t1", "t2", "participant_id").distinct()
    form = F.lower(F.trim("assessment_form"))
    forms = src.during("assessments", "assessment_date").where(F.col("assessment_date").isNotNull()) \
        .select("participant_id", "assessment_date", form.alias("_form"))
    safety = (forms.where(F.col("_form").isin("safety assessment", "safety intervention"))
              .select("participant_id", F.col("assessment_date").alias("_date"))
              .withColumn("_label", F.lit(TOUCHPOINTS[3])))
    events = (src.during("service_plans", "latest_update")
              .select("participant_id", F.col("latest_update").alias("_date"))
              .withColumn("_label", F.lit(TOUCHPOINTS[0]))
              .unionByName(forms.where(F.col("_form") == "assm")
                           .select("participant_id", F.col("assessment_date").alias("_date"))
                           .withColumn("_label", F.lit(TOUCHPOINTS[1])))
              .unionByName(forms.where(F.col("_form") == "outreach eligibility")
                           .select("participant_id", F.col("assessment_date").alias("_date"))
                           .withColumn("_label", F.lit(TOUCHPOINTS[2])))
              .unionByName(safety.select("participant_id", "_date", "_label")))
    fixed = people.join(events, "participant_id").where(within("_date"))
    fixed = _flagged(grant_rows, fixed, F.col("_label"))
    keys = labels_frame(src.spark, "detail_service_type", TOUCHPOINTS)
    fixed = periods.fill(fixed, ["new", "continuing"], keys=keys) \
        .drop("period_index", "key_order")
    # One row per person, day and contact type before meeting the cohort, so a
    # participant who owns much of the contact log adds days, not rows.
    contact_days = (successful_sessions(src)
                    .select("participant_id", "session_date",
                            norm("contact_type").alias("_contact"))
                    .distinct())
    sessions = people.join(contact_days, "participant_id").where(within("session_date"))
    contacts = _flagged(grant_rows, sessions, F.col("_contact"))
    return fixed.unionByName(contacts)


def session_topics(src: Sources, grant_rows: DataFrame) -> DataFrame:
    """People per topic of their successful sessions in the period.

    Only people with a Case Management row; every comma-separated topic counts,
    trimmed, empty ones dropped.
    """
    cm_people = (grant_rows.where(F.coalesce(equals_ci("service_type", "case management"),
                                             F.lit(False)))
                 .select("period", "t1", "t2", "participant_id").distinct())
    # Topics are split and reduced to one row per person, day and topic before
    # meeting the cohort, so a participant who owns much of the log adds days.
    topic_days = (successful_sessions(src).where(F.col("focus_contact").isNotNull())
                  .select("participant_id", "session_date",
                          F.explode(F.split("focus_contact", ",")).alias("_topic"))
                  .withColumn("_topic", F.trim("_topic")).where(F.col("_topic") != "")
                  .distinct())
    topics = (cm_people.join(topic_days, "participant_id").where(within("session_date"))
              .select("period", "participant_id", "_topic").distinct())
    return _flagged(grant_rows, topics, F.col("_topic"))


def service_detail(src: Sources, grant_rows: DataFrame, cohort: DataFrame, periods: Periods,
                   alias: str) -> DataFrame:
    """In-kind services, touchpoints and session topics in one table, labelled by source."""
    parts = (("in_kind", in_kind(grant_rows, cohort, alias)),
             ("touchpoints", touchpoints(src, grant_rows, periods)),
             ("session_topics", session_topics(src, grant_rows)))
    out = None
    for label, part in parts:
        part = part.select("period", F.lit(label).alias("data_source"), "detail_service_type",
                           "new", "continuing")
        out = part if out is None else out.unionByName(part)
    return out


def schooling_by_gender(src: Sources, grant_rows: DataFrame) -> DataFrame:
    """New people by gender: currently in school (a started education referral
    with a named organisation, no end status, open or ending after t2) and the
    others.  ``in_school + other`` is the people of the group."""
    new_people = (grant_rows.where(is_new())
                  .select("period", "t1", "t2", "participant_id", "gender").distinct())
    school = (src.linkages
              .where(F.coalesce(contains_ci("linkage_type", "education"), F.lit(False))
                     & F.col("start_date").isNotNull() & F.col("linkage_org").isNotNull()
                     & F.col("end_status").isNull())
              .select("participant_id", "end_date", F.lit(True).alias("_linked")).distinct())
    rows = new_people.join(school, "participant_id", "left")
    in_school = F.coalesce(F.col("_linked") & (F.col("end_date").isNull()
                                                | (F.col("end_date") > F.col("t2"))),
                           F.lit(False))
    counts = tally(rows, ["period", "gender"], total="_people", in_school=in_school)
    return counts.withColumn("other", F.col("_people") - F.col("in_school")).drop("_people")
