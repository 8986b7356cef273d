"""What happened over time: paid days of services, people's timelines, lengths of stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.text import norm
from caseflow.operators.contacts import distinct_sessions
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources


def funding_coverage(src: Sources, periods: Periods) -> DataFrame:
    """Days of each service in the period: all, paid by a grant, by several, by none.

    Overlapping or adjoining spans of one grant are one span.  Then every change in the
    number of paying grants parts a service's days, so the work grows with the
    funding rows, not with the days.
    """
    services = periods.tag(src.services.where(
        F.col("service_start").isNotNull() & (F.col("service_end").isNull() | (F.col("service_end") >= F.col("service_start"))))
        .select("service_id", "participant_id", "service_type", "service_start", "service_end"), "service_start", "service_end")
    services = services.withColumns({"_from": F.greatest("service_start", "t1"),
                                     "_to": F.least(F.coalesce("service_end", "t2"), "t2")})
    spans = (src.service_grants.where(F.col("grant_id").isNotNull())
             .select("service_id", "grant_id", "grant_start", "grant_end")
             .join(services.select("period", "service_id", "service_start", "_from", "_to"), "service_id")
             .withColumn("grant_start", F.coalesce("grant_start", "service_start"))
             .where(F.col("grant_end").isNull() | (F.col("grant_end") >= F.col("grant_start")))
             .select("period", "service_id", "grant_id", F.greatest("grant_start", "_from").alias("first"),
                     F.least(F.coalesce("grant_end", "_to"), "_to").alias("last"))
             .where(F.col("first") <= F.col("last")))
    grant = Window.partitionBy("period", "service_id", "grant_id").orderBy("first", "last")
    reached = F.max("last").over(grant.rowsBetween(Window.unboundedPreceding, -1))
    spans = (spans.withColumn("_apart", F.coalesce(F.col("first") > F.date_add(reached, 1), F.lit(True)).cast("int"))
             .withColumn("_span", F.sum("_apart").over(grant.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("period", "service_id", "grant_id", "_span")
             .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    changes = spans.select("period", "service_id", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")))).alias("c")).groupBy(
        "period", "service_id", F.col("c.day").alias("day")).agg(F.sum("c.step").alias("step"))
    service = Window.partitionBy("period", "service_id").orderBy("day")
    stretches = changes.select("period", "service_id", F.sum("step").over(service).alias("paying"),
                               F.datediff(F.lead("day").over(service), "day").alias("days"))
    paid = stretches.groupBy("period", "service_id").agg(
        F.sum(F.when(F.col("paying") >= 1, F.col("days"))).alias("_funded"),
        F.sum(F.when(F.col("paying") >= 2, F.col("days"))).alias("_shared"))
    days = (F.datediff("_to", "_from") + 1).cast("bigint")
    funded, shared = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_funded", "_shared"))
    return services.join(paid, ["period", "service_id"], "left").select(
        "period", "service_id", "participant_id", "service_type", days.alias("service_days"), funded.alias("funded_days"),
        shared.alias("shared_days"), (days - funded).alias("unfunded_days"))


def _events() -> dict[str, tuple[str, Column, Column]]:
    """Kinds of events in the order in which those of one day are listed: table, date and detail."""
    c = F.col
    return {
        "program start": ("programs", c("program_start"), c("program_type")),
        "program end": ("programs", c("program_end"), c("program_type")),
        "service start": ("services", c("service_start"), c("service_type")),
        "service end": ("services", c("service_end"), c("service_type")),
        "contact": ("case_sessions", c("session_date"), c("contact_type")),
        "referral": ("linkages", c("linked_date"), F.coalesce("linkage_type", "internal_program")),
        "assessment": ("assessments", c("assessment_date"), c("assessment_form")),
        "plan": ("service_plans", c("isp_start"), F.lit(None).cast("string")),
        "custody": ("custody_statuses", c("custody_status_date"), c("custody_status")),
        "case start": ("court_cases", F.coalesce("case_start", "arrest_date"), c("case_type")),
        "case outcome": ("court_cases", c("case_outcome_date"), c("case_outcome")),
    }


def _distinct_rows(src: Sources, name: str) -> DataFrame:
    """A table's rows with exact repeats removed; tables with a unique id have none."""
    if name == "case_sessions":
        return distinct_sessions(src.case_sessions)
    if name == "linkages":
        # dropDuplicates would name its aggregates anew at each use, and Spark then shuffles again for each.
        return src.linkages.groupBy("linkage_id").agg(
            *[F.first(c).alias(c) for c in src.linkages.columns if c != "linkage_id"])
    return src.table(name).dropDuplicates() if name == "assessments" else src.table(name)


def participant_timeline(src: Sources) -> DataFrame:
    """Every dated event of every participant, numbered in order, with the days since the last.

    Events are numbered within each month of a person and the months' counts added up,
    so a person who owns much of the contact log is spread over many tasks.  The counts
    come from the numbered events, so both sides of the join read one shuffle of them.
    """
    kinds, events = _events(), None
    for order, (table, day, detail) in enumerate(kinds.values()):
        rows = _distinct_rows(src, table).select(
            "participant_id", F.trunc(day, "month").alias("_month"), day.alias("event_date"), F.lit(order).alias("_order"),
            detail.alias("detail"))
        events = rows if events is None else events.unionByName(rows)
    # The join below needs both keys; asked for here, they don't set its two sides apart.
    events = events.where(F.col("participant_id").isNotNull() & F.col("_month").isNotNull())
    month = Window.partitionBy("participant_id", "_month").orderBy(
        "event_date", "_order", F.col("detail").asc_nulls_first())
    events = events.withColumns({"_number": F.row_number().over(month), "_previous": F.lag("event_date").over(month)})
    earlier = Window.partitionBy("participant_id").orderBy("_month")
    months = events.groupBy("participant_id", "_month").agg(
        F.max("_number").alias("_events"), F.max("event_date").alias("_last")).select(
        "participant_id", "_month", (F.sum("_events").over(earlier) - F.col("_events")).alias("_before"),
        F.lag("_last").over(earlier).alias("_last_before"))
    kind = F.element_at(F.array(*map(F.lit, kinds)), F.col("_order") + 1)
    return events.join(months, ["participant_id", "_month"]).select(
        "participant_id", (F.col("_before") + F.col("_number")).alias("event_no"), "event_date", kind.alias("kind"), "detail",
        F.datediff("event_date", F.coalesce("_previous", "_last_before")).alias("days_since"))


def time_in_program(src: Sources, periods: Periods) -> DataFrame:
    """Share of programs of each type still going after each number of days (Kaplan-Meier).

    Takes programs begun by the end of the period; those not ended by then count as
    unfinished.  A program that ends before it starts is left out.  Types are grouped
    trimmed and case-blind.
    """
    programs = periods.tag(src.programs.select("program_type", "program_start", "program_end").where(
        F.col("program_start").isNotNull() & (F.col("program_end").isNull() | (F.col("program_end") >= F.col("program_start")))),
        "program_start", F.lit(None).cast("date"))
    ended = F.coalesce(F.col("program_end") <= F.col("t2"), F.lit(False))
    by_days = programs.groupBy(
        "period", norm("program_type").alias("_type"),
        F.datediff(F.when(ended, F.col("program_end")).otherwise(F.col("t2")), "program_start").alias("days")).agg(
        F.min(F.trim("program_type")).alias("_spelling"), F.count(F.lit(1)).alias("_programs"), F.count_if(ended).alias("ended"))
    kind = Window.partitionBy("period", "_type")
    longest, shortest = kind.orderBy(F.desc("days")), kind.orderBy("days")
    stayed = 1 - F.col("ended") / F.col("at_risk")
    return (by_days.withColumns({"program_type": F.min("_spelling").over(kind), "at_risk": F.sum("_programs").over(longest)})
            .withColumn("still_enrolled", F.product(stayed).over(shortest))
            .where(F.col("ended") > 0).select("period", "program_type", "days", "at_risk", "ended", "still_enrolled"))
