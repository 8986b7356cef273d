"""Court-case metrics of cohort members: custody at enrollment, repeat cases,
diversion outcomes, case breakdowns and severity by team.

Cases come from the case ledger (court cases tied to an enrollment).  Every
table here is small per person, so each operator joins on ``participant_id``
and aggregates per person before counting people or cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.aggregates import tally, top_rows
from caseflow.functions.dates import overlaps, within
from caseflow.functions.rules import (CUSTODY_LOOKBACK_DAYS, OUTCOME_RANK, SENTENCE_RANK,
                                      SEVERITY_COLUMNS)
from caseflow.functions.text import contains_ci, norm
from caseflow.operators.cohorts import charge_rank, stint_counts
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources


def members(cohort: DataFrame) -> DataFrame:
    return cohort.select("period", "t1", "t2", "participant_id").distinct()


def member_cases(ledger: DataFrame, cohort: DataFrame) -> DataFrame:
    """Ledger cases of cohort members, tagged with the period."""
    return members(cohort).join(ledger, "participant_id")


def current_custody(src: Sources, cohort: DataFrame) -> DataFrame:
    """Custody status of each member at each program start.

    Among the person's custody rows dated no more than 90 days before the
    program start (any dated row when the person has a single stint), the row
    with the highest id; 'MISSING' when there is none.
    """
    starts = (cohort.select("period", "participant_id", "program_start").distinct()
              .join(stint_counts(src), "participant_id", "left"))
    # The window test is on the date alone, so of one person's rows on one day
    # only the highest id can win: reduce to one row per person and day first.
    custody = (src.custody_statuses.where(F.col("custody_status_date").isNotNull())
               .groupBy(F.col("participant_id").alias("_pid"), "custody_status_date")
               .agg(F.max("custody_status_id").alias("custody_status_id"),
                    F.max_by("custody_status", "custody_status_id").alias("custody_status")))
    near = starts.join(
        custody,
        (starts["participant_id"] == custody["_pid"])
        & ((starts["stint_count"] == 1)
           | (custody["custody_status_date"]
              >= F.date_sub(starts["program_start"], CUSTODY_LOOKBACK_DAYS))),
        "left")
    # Grouping (unlike an equi-join) keeps a NULL program start as its own key.
    latest = near.groupBy("period", "participant_id", "program_start").agg(
        F.max_by(F.struct("custody_status", "custody_status_date"), "custody_status_id")
        .alias("_c"),
        F.count("custody_status_id").alias("_found"))
    found = F.col("_found") > 0
    return latest.select("period", "participant_id", "program_start",
                         F.when(found, F.col("_c.custody_status")).otherwise(F.lit("MISSING"))
                         .alias("custody_status"),
                         F.when(found, F.col("_c.custody_status_date"))
                         .alias("custody_status_date"))


def custody_summary(custody: DataFrame) -> DataFrame:
    """People per custody status at enrollment (from ``current_custody``)."""
    return custody.groupBy("period", "custody_status").agg(
        F.countDistinct("participant_id").alias("count"))


def repeat_cases(ledger: DataFrame, cohort: DataFrame, periods: Periods,
                 by_case: bool = False) -> DataFrame:
    """Members with a case, with a case starting after their first, and with such
    a case starting in the period.  ``by_case`` counts those cases instead of people."""
    cases = member_cases(ledger, cohort).where(F.col("case_start").isNotNull())
    w = Window.partitionBy("period", "participant_id")
    cases = cases.withColumn("_first", F.min("case_start").over(w))
    again = F.col("case_start") > F.col("_first")
    counts = tally(cases, ["period"], "mycase_id" if by_case else "participant_id", total_clients=F.lit(True), total_rearrested=again,
                   timeframe_rearrested=again & within("case_start"))
    return periods.fill(counts, ["total_clients", "total_rearrested", "timeframe_rearrested"]) \
        .drop("period_index")


def diversion_stages(ledger: DataFrame) -> DataFrame:
    """One row per diversion (rjcc) stage of each ledger case."""
    return (ledger.select("mycase_id", "participant_id", "case_outcome", "case_outcome_date",
                          F.explode("stages").alias("s"))
            .where(F.coalesce(contains_ci(F.col("s.stage"), "rjcc"), F.lit(False)))
            .select("mycase_id", "participant_id", "case_outcome", "case_outcome_date",
                    F.col("s.stage_start").alias("stage_start"),
                    F.col("s.stage_end").alias("stage_end")))


def diversion_outcomes(ledger: DataFrame, cohort: DataFrame, periods: Periods,
                       timeframe: bool = True, by_case: bool = False) -> DataFrame:
    """Members in court diversion: enrolled, completed (outcome dated by t2), and
    completed with a dismissal or otherwise.  ``by_case`` counts their cases."""
    stages = members(cohort).join(diversion_stages(ledger), "participant_id")
    if timeframe:
        stages = stages.where(overlaps("stage_start", "stage_end")
                              & (F.col("case_outcome_date").isNull()
                                 | (F.col("case_outcome_date") >= F.col("t1"))))
    done = F.coalesce(F.col("case_outcome_date") <= F.col("t2"), F.lit(False))
    dismissed = F.coalesce(contains_ci("case_outcome", "dismissed"), F.lit(False))
    counts = tally(stages, ["period"], "mycase_id" if by_case else "participant_id", total_enrolled=F.lit(True), total_completed=done,
                   successfully_completed=done & dismissed,
                   unsuccessfully_completed=done & ~dismissed)
    cols = ["total_enrolled", "total_completed", "successfully_completed",
            "unsuccessfully_completed"]
    return periods.fill(counts, cols).drop("period_index")


def live_case() -> Column:
    """Case still open in the window: decided in it, or undecided and not closed before t1."""
    undated = F.col("case_outcome_date").isNull() & (
        F.col("case_end").isNull() | (F.col("case_end") >= F.col("t1")))
    return within("case_outcome_date") | undated


def _rank_of(c: str, table: dict[str, int]) -> Column:
    key = norm(c)
    expr = None
    for name, rank in table.items():
        expr = F.when(key == name, F.lit(rank)) if expr is None else expr.when(key == name,
                                                                               F.lit(rank))
    return expr.otherwise(F.lit(0))


# Whole values that the two split columns of a case breakdown count.
FIRST_BUCKET = ("yes", "felony", "reduced")
SECOND_BUCKET = ("no", "misdemeanor", "remained", "increased")
CASE_BREAKDOWN_TIMEFRAMES = (None, "live", "started", "ended")


def case_breakdown(ledger: DataFrame, cohort: DataFrame, timeframe: str | None = None,
                   case_stage: str | None = None, ranking_method: str | None = None,
                   grouping_cols: Sequence[str] = (), wide_col: str | None = None) -> DataFrame:
    """Members' ledger cases, listed or counted by chosen columns.

    ``timeframe``: ``live`` (live in the window and not started after t2),
    ``started`` (case start in the window) or ``ended`` (outcome in the window).
    ``case_stage`` keeps cases with a stage whose name contains it.
    ``ranking_method``: ``highest_felony`` keeps all of a person's cases at their
    most severe pre-trial class; ``highest_outcome`` keeps one decided case per
    person, the most serious outcome then sentence.  With ``grouping_cols`` the
    result counts distinct cases per group (``case_outcomes`` stands for outcome,
    sentence and probation type); ``wide_col`` splits that count into a first
    bucket (Yes / Felony / reduced), a second (No / Misdemeanor / not reduced) and
    'missing'.
    """
    if timeframe not in CASE_BREAKDOWN_TIMEFRAMES:
        raise ValueError(f"timeframe must be one of {CASE_BREAKDOWN_TIMEFRAMES}")
    cases = member_cases(ledger, cohort)
    if timeframe == "live":
        cases = cases.where(live_case() & (F.col("case_start").isNull()
                                           | (F.col("case_start") <= F.col("t2"))))
    elif timeframe == "started":
        cases = cases.where(within("case_start"))
    elif timeframe == "ended":
        cases = cases.where(within("case_outcome_date"))
    if case_stage:
        cases = cases.where(F.exists("stages", lambda s: F.coalesce(
            F.lower(s["stage"]).contains(case_stage.lower()), F.lit(False))))
    person = ["period", "participant_id"]
    if ranking_method == "highest_felony":
        cases = top_rows(cases.withColumn("_rank", charge_rank("class_prior_to_trial_plea")),
                         person, [F.col("_rank").asc()], ties=True).drop("_rank")
    elif ranking_method == "highest_outcome":
        decided = cases.where(F.col("case_outcome").isNotNull())
        cases = top_rows(decided, person,
                         [_rank_of("case_outcome", OUTCOME_RANK).desc(),
                          _rank_of("sentence", SENTENCE_RANK).desc(), F.col("mycase_id").asc()],
                         ties=False)
    elif ranking_method is not None:
        raise ValueError("ranking_method must be None, 'highest_felony' or 'highest_outcome'")
    groups = []
    for g in grouping_cols:
        groups += ["case_outcome", "sentence", "probation_type"] if g == "case_outcomes" else [g]
    if not groups and not wide_col:
        return cases
    if not wide_col:
        return cases.groupBy("period", *groups).agg(
            F.countDistinct("mycase_id").alias("count"))
    value = norm(F.col(wide_col).cast("string"))
    first, second = value.isin(*FIRST_BUCKET), value.isin(*SECOND_BUCKET)
    return cases.groupBy("period", *groups).agg(
        F.count_distinct(F.when(F.coalesce(first, F.lit(False)), F.col("mycase_id")))
        .alias("first_bucket"),
        F.count_distinct(F.when(~F.coalesce(first, F.lit(False))
                                & F.coalesce(second, F.lit(False)), F.col("mycase_id")))
        .alias("second_bucket"),
        F.count_distinct(F.when(~F.coalesce(first | second, F.lit(False)), F.col("mycase_id")))
        .alias("missing"))


def severity_by_team(ledger: DataFrame, cohort: DataFrame, teams: DataFrame,
                     attorneys: bool = False) -> DataFrame:
    """Distinct live cases at each member's most severe charge class, per team.

    Cases not started after t2 and not decided before t1 are ranked by pre-trial
    class; each person's most severe cases (ties kept) are counted per staff
    team (or per case attorney), with a 'Total' row from a rollup.
    """
    cases = member_cases(ledger, cohort).where(
        (F.col("case_start").isNull() | (F.col("case_start") <= F.col("t2")))
        & (F.col("case_outcome_date").isNull() | (F.col("case_outcome_date") >= F.col("t1"))))
    worst = top_rows(cases.withColumn("_rank", charge_rank("class_prior_to_trial_plea")),
                     ["period", "participant_id"], [F.col("_rank").asc()], ties=True)
    if attorneys:
        rows = worst.withColumn("group", F.trim("attorney"))
    else:
        # A person of several teams counts in each of them.
        team = teams.select("period", "participant_id", F.explode_outer(
            F.split("participant_team", ", ")).alias("group"))
        rows = worst.join(team, ["period", "participant_id"], "left")
    klass = norm("class_prior_to_trial_plea")
    counts = rows.rollup("period", "group").agg(
        F.grouping("group").alias("_is_total"),
        *[F.count_distinct(F.when(klass.isin(*names), F.col("mycase_id"))).alias(col)
          for col, names in SEVERITY_COLUMNS],
        F.countDistinct("mycase_id").alias("total"))
    counts = counts.where(F.col("period").isNotNull())
    return counts.withColumn("group", F.when(F.col("_is_total") == 1, F.lit("Total"))
                             .otherwise(F.col("group"))).drop("_is_total")
