"""Contact-log metrics: casework activity, contact counts and cadence, closures,
late entries and monthly reach.

The contact log is the largest table and one participant can own a large share
of it.  Every operator first reduces sessions to at most one row per person and
day (map-side partial aggregation absorbs a hot participant), and only then
joins them to the much smaller cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.aggregates import tally
from caseflow.functions.dates import within
from caseflow.functions.rules import CADENCE_BANDS
from caseflow.functions.text import contains_ci, equals_ci, is_yes, not_yes
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources


SESSION_KEY_COLUMNS = ("participant_id", "session_date", "contact_type", "successful_contact",
                       "focus_contact", "entered_at")


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Contact rows with exact repeats removed.

    Rows are compared on every column, the long free-text description through
    its length and SHA-256 digest, so the shuffle that finds repeats carries 32
    bytes instead of text of up to tens of thousands of characters.
    """
    keyed = sessions.withColumns({
        "_len": F.length("description"),
        "_digest": F.unhex(F.sha2(F.col("description"), 256))})
    return keyed.dropDuplicates([*SESSION_KEY_COLUMNS, "_len", "_digest"]).drop("_len", "_digest")


def session_days(src: Sources, contact_type: str | None) -> DataFrame:
    """One row per (participant, session date) of a contact type, with ``ok`` true
    when any session that day was successful."""
    sessions = src.case_sessions.where(F.col("session_date").isNotNull())
    if contact_type is not None:
        sessions = sessions.where(F.coalesce(equals_ci("contact_type", contact_type), F.lit(False)))
    return sessions.groupBy("participant_id", "session_date").agg(
        F.max(is_yes("successful_contact")).alias("ok"))


def casework_summary(src: Sources, cohort: DataFrame) -> DataFrame:
    """Referral, plan and contact activity of each open case-management enrollment.

    One row per (participant, case-management start) among cohort rows whose
    program and service are open.  Counts have no upper date bound.
    """
    cm = (cohort.where(F.coalesce(equals_ci("service_type", "case management"), F.lit(False))
                       & F.col("program_end").isNull() & F.col("service_end").isNull())
          .select("period", "t1", "t2", "participant_id", F.col("service_start").alias("cm_start"))
          .distinct())
    keys = ["period", "participant_id", "cm_start"]
    links = (src.linkages.where(not_yes("client_initiated"))
             .select("participant_id", "linkage_id", "linked_date", "start_date")
             .dropDuplicates(["linkage_id"]))
    link_stats = (cm.join(links, "participant_id")
                  .where((F.col("linked_date") >= F.col("cm_start"))
                         | (F.col("start_date") >= F.col("cm_start")))
                  .groupBy(*keys)
                  .agg(F.max("linked_date").alias("latest_linkage"),
                       F.countDistinct("linkage_id").alias("linkage_count")))
    plans = src.service_plans.groupBy("participant_id").agg(
        F.max("isp_start").alias("isp_start"), F.max("latest_update").alias("isp_update"))
    days = session_days(src, "case management")
    session_stats = (cm.join(days, "participant_id")
                     .where(F.col("session_date") >= F.col("cm_start"))
                     .groupBy(*keys)
                     .agg(F.max(F.when(F.col("ok"), F.col("session_date"))).alias("latest_session"),
                          F.count_if(F.col("ok")).alias("total_sessions"),
                          F.max("session_date").alias("latest_attempt"),
                          F.count(F.lit(1)).alias("total_attempts")))
    out = (cm.join(link_stats, keys, "left").join(plans, "participant_id", "left")
           .join(session_stats, keys, "left"))
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
                            for c in ("linkage_count", "total_sessions", "total_attempts")})


CASEWORK_COLUMNS = ("participant_id", "cm_start", "latest_linkage", "linkage_count", "isp_start",
                    "isp_update", "latest_session", "total_sessions", "latest_attempt",
                    "total_attempts")


def missing_plans(summary: DataFrame) -> DataFrame:
    """Open case-managed enrollments whose plan was never updated."""
    return summary.where(F.col("isp_update").isNull())


def lapsed_contacts(summary: DataFrame, successful_sessions: bool = True) -> DataFrame:
    """Enrollments with no referral, plan update or contact in the 31 days before t1."""
    contact = "latest_session" if successful_sessions else "latest_attempt"

    def stale(c: str) -> Column:
        return F.col(c).isNull() | (F.datediff("t1", c) > 31)

    return (summary.where(stale("latest_linkage") & stale("isp_update") & stale(contact))
            .withColumn("latest_contact", F.col(contact)))


def contact_counts(src: Sources, cohort: DataFrame, periods: Periods,
                   session_type: str = "Case Management",
                   distinct_participants: bool = True) -> DataFrame:
    """Members in a service type and their attempted and successful contacts of it."""
    people = (cohort.where(F.coalesce(equals_ci("service_type", session_type), F.lit(False)))
              .select("period", "t1", "t2", "participant_id").distinct())
    total = people.groupBy("period").agg(F.count(F.lit(1)).alias("total_parts"))
    sessions = (src.during("case_sessions", "session_date")
                .where(F.coalesce(equals_ci("contact_type", session_type), F.lit(False))))
    if distinct_participants:
        days = (sessions.where(F.col("session_date").isNotNull())
                .groupBy("participant_id", "session_date")
                .agg(F.max(is_yes("successful_contact")).alias("ok")))
        seen = people.join(days, "participant_id").where(within("session_date"))
        counts = tally(seen, ["period"], session_attempts=F.lit(True),
                       successful_sessions=F.col("ok"))
    else:
        # Exact repeat rows count once; the rows are then reduced to one row per
        # person and day before meeting the cohort.
        per_day = (distinct_sessions(sessions.where(F.col("session_date").isNotNull()))
                   .groupBy("participant_id", "session_date")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.count_if(is_yes("successful_contact")).alias("_ok")))
        rows = people.join(per_day, "participant_id").where(within("session_date"))
        counts = rows.groupBy("period").agg(
            F.sum("_rows").cast("bigint").alias("session_attempts"),
            F.sum("_ok").cast("bigint").alias("successful_sessions"))
    out = total.join(counts, "period", "left")
    return periods.fill(out, ["total_parts", "session_attempts", "successful_sessions"]) \
        .drop("period_index")


def contact_cadence(src: Sources, cohort: DataFrame,
                    session_type: str = "Case Management") -> DataFrame:
    """Services banded by days per successful contact of their type.

    Days run from service start to the earlier of its end and t2; contacts are
    the distinct days with a successful session inside that span.
    """
    services = (cohort.where(F.coalesce(equals_ci("service_type", session_type), F.lit(False)))
                .select("period", "t2", "participant_id", "service_id", "service_start",
                        "service_end").distinct()
                .withColumn("_until", F.least(F.coalesce("service_end", "t2"), F.col("t2"))))
    ok_days = session_days(src, session_type).where(F.col("ok")).select("participant_id",
                                                                        "session_date")
    hits = (services.join(ok_days, "participant_id")
            .where(F.col("session_date").between(F.col("service_start"), F.col("_until")))
            .groupBy("period", "service_id").agg(F.count(F.lit(1)).alias("_sessions")))
    rated = (services.join(hits, ["period", "service_id"], "left")
             .withColumn("_sessions", F.coalesce("_sessions", F.lit(0)))
             .withColumn("_rate", F.try_divide(F.datediff("_until", "service_start"),
                                               F.col("_sessions"))))
    band = F.when(F.col("_sessions") == 0, F.lit("no sessions"))
    for label, most in CADENCE_BANDS:
        band = band.when(F.col("_rate") <= most, F.lit(label))
    band = band.otherwise(F.lit("less often"))
    return rated.withColumn("session_rate", band).groupBy("period", "session_rate") \
        .agg(F.count(F.lit(1)).alias("count"))


def closures_by_staff(src: Sources, periods: Periods, spine: DataFrame) -> DataFrame:
    """People whose case-management service closed in the period, credited to each
    of their case managers (any date); people with none go to a NULL name."""
    closed = periods.tag(
        spine.where(F.coalesce(equals_ci("service_type", "case management"), F.lit(False)))
        .select("participant_id", "service_end"), at="service_end") \
        .select("period", "participant_id").distinct()
    managers = (src.staff_assignments
                .where(F.coalesce(contains_ci("staff_type", "case manager"), F.lit(False)))
                .select("participant_id", F.col("full_name").alias("staff_name")).distinct())
    return (closed.join(managers, "participant_id", "left")
            .groupBy("period", "staff_name")
            .agg(F.countDistinct("participant_id").alias("closed_clients")))


def late_entry_audit(src: Sources, lag_days: int = 30) -> DataFrame:
    """Contacts and referrals keyed more than ``lag_days`` after they happened.

    Such rows change reports already published for their month.  Exact repeat
    sessions count once; referral copies share a linkage id.
    """
    late = (src.case_sessions.where(F.col("session_date").isNotNull())
            .withColumn("_lag", F.datediff(F.to_date("entered_at"), F.col("session_date")))
            .where(F.col("_lag") > lag_days))
    sessions = (distinct_sessions(late)
                .groupBy("participant_id", F.trunc("session_date", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("late_rows"), F.max("_lag").alias("max_lag_days"))
                .withColumn("source", F.lit("session")))
    links = (src.linkages.where(F.col("linked_date").isNotNull())
             .withColumn("_lag", F.datediff(F.to_date("entered_at"), F.col("linked_date")))
             .where(F.col("_lag") > lag_days)
             .groupBy("participant_id", F.trunc("linked_date", "month").alias("month"))
             .agg(F.countDistinct("linkage_id").alias("late_rows"),
                  F.max("_lag").alias("max_lag_days"))
             .withColumn("source", F.lit("linkage")))
    return sessions.unionByName(links).select("source", "participant_id", "month", "late_rows",
                                              F.col("max_lag_days").cast("int"))


def enrollment_distinct_estimate(src: Sources, relative_error: float = 0.01,
                                 exact_below: int = 1000) -> DataFrame:
    """Estimated distinct participants with contacts per month.

    A HyperLogLog++ sketch per month gives the estimate in one small shuffle.
    Months whose estimate is under ``exact_below`` are recounted exactly, so
    small months (where a relative error matters most) are exact; the set of
    such months is bounded by the number of months, so it is broadcast.
    """
    sessions = src.case_sessions.where(F.col("session_date").isNotNull()) \
        .select("participant_id", F.trunc("session_date", "month").alias("month"))
    approx = sessions.groupBy("month").agg(
        F.approx_count_distinct("participant_id", relative_error).alias("_approx"))
    small = approx.where(F.col("_approx") < exact_below).select("month")
    exact = (sessions.join(F.broadcast(small), "month", "left_semi")
             .groupBy("month").agg(F.countDistinct("participant_id").alias("_exact")))
    return (approx.join(exact, "month", "left")
            .select("month", F.coalesce("_exact", "_approx").cast("double").alias("people")))
