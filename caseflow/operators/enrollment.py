"""Enrollment and demographic metrics over the period cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.aggregates import labels_frame
from caseflow.functions.dates import within
from caseflow.functions.rules import FOCUS_COMMUNITIES
from caseflow.functions.text import norm
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources

TYPE_COLUMNS = ("program_type", "service_type", "grant_type")


def enrollment_counts(cohort: DataFrame, periods: Periods, by: Sequence[str] = ()) -> DataFrame:
    """Distinct people enrolled, overall or by any of program, service and grant type.

    Masked grants form a NULL ``grant_type`` group; a second grant on a service
    changes no count because people are counted once per group.
    """
    unknown = set(by) - set(TYPE_COLUMNS)
    if unknown:
        raise ValueError(f"cannot group enrollment by {sorted(unknown)}")
    counts = cohort.groupBy("period", *by).agg(F.countDistinct("participant_id").alias("count"))
    if not by:
        counts = periods.fill(counts, ["count"]).drop("period_index")
    return counts


def _people(cohort: DataFrame, new_clients: bool) -> DataFrame:
    return cohort.where(within("program_start")) if new_clients else cohort


def demographic_counts(cohort: DataFrame, column: str = "race",
                       new_clients: bool = False) -> DataFrame:
    """People per race or gender; case-blind spellings form one group."""
    if column not in ("race", "gender"):
        raise ValueError("column must be 'race' or 'gender'")
    rows = _people(cohort, new_clients)
    return (rows.groupBy("period", norm(column).alias("_key"))
            .agg(F.min(F.trim(column)).alias("value"),
                 F.countDistinct("participant_id").alias("count"))
            .drop("_key"))


def program_combinations(cohort: DataFrame) -> DataFrame:
    """People per distinct set of program types held in the period.

    Types are trimmed and grouped case-blind (shown by their smallest spelling in
    the period), sorted case-blind and joined by ', '.
    """
    typed = cohort.select("period", "participant_id", norm("program_type").alias("_key"),
                          F.trim("program_type").alias("_spelling"))
    combos = (typed.groupBy("period", "participant_id")
              .agg(F.array_sort(F.collect_set("_key")).alias("_keys"))
              .groupBy("period", "_keys").agg(F.count(F.lit(1)).alias("count")))
    # People are counted by now: the few combinations of a period meet its one map of spellings.
    shown = (typed.where(F.col("_key").isNotNull()).groupBy("period", "_key")
             .agg(F.min("_spelling").alias("_shown"))
             .groupBy("period").agg(F.map_from_entries(F.collect_list(F.struct("_key", "_shown"))).alias("_shown")))
    names = F.transform("_keys", lambda key: F.element_at("_shown", key))
    return combos.join(shown, "period", "left").select(
        "period", F.when(F.size("_keys") > 0, F.array_join(names, ", ")).alias("prog"), "count")


FLOW_ORDER = ("TOTAL", "continuing", "started", "started_ended", "ended")


def caseload_flow(cohort: DataFrame, periods: Periods) -> DataFrame:
    """People continuing, started, ended or started-and-ended in the period.

    n counts a person's distinct program types; s and e count their distinct
    (type, start, end) episodes starting, respectively ending, in the period.
    Close reasons are listed for people who ended (including started_ended).  The
    total is there, as 0, for a period without members too.
    """
    episode = F.struct("program_type", "program_start", "program_end")
    per_person = cohort.groupBy("period", "participant_id").agg(
        F.countDistinct("program_type").alias("n"),
        F.count_distinct(F.when(within("program_start"), episode)).alias("s"),
        F.count_distinct(F.when(within("program_end"), episode)).alias("e"))
    n, s, e = F.col("n"), F.col("s"), F.col("e")
    status = (F.when((n == s) & (n == e), F.lit("started_ended"))
              .when(n == s, F.lit("started"))
              .when(n == e, F.lit("ended"))
              .otherwise(F.lit("continuing")))
    classed = per_person.withColumn("status", status)
    total = periods.fill(classed.groupBy("period").agg(F.count(F.lit(1)).alias("count")), ["count"]) \
        .drop("period_index").withColumn("status", F.lit("TOTAL"))
    by_status = classed.groupBy("period", "status").agg(F.count(F.lit(1)).alias("count"))
    ended = classed.where(F.col("status").isin("ended", "started_ended")) \
        .select("period", "participant_id")
    reasons = (cohort.where(F.col("close_reason").isNotNull())
               .select("period", "participant_id", "close_reason")
               .join(ended, ["period", "participant_id"], "left_semi")
               .groupBy("period", "close_reason")
               .agg(F.countDistinct("participant_id").alias("count"))
               .select("period", F.concat(F.lit("Close Reason: "), "close_reason").alias("status"),
                       "count"))
    out = total.unionByName(by_status).unionByName(reasons)
    order = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in FLOW_ORDER]),
                                        F.col("status")).cast("int"), F.lit(len(FLOW_ORDER) + 1))
    return out.withColumn("status_order", order)


def home_addresses(src: Sources) -> DataFrame:
    """Each participant's home address: the entry with the greatest
    ``primary_address`` (NULL lowest), then the greatest ``address_id``."""
    lowest = F.lit(-(2 ** 31)), F.lit(-(2 ** 63)).cast("bigint")
    best = F.array_max(F.transform("addresses", lambda a: F.struct(
        F.coalesce(a["primary_address"], lowest[0]).alias("_p"),
        F.coalesce(a["address_id"], lowest[1]).alias("_i"),
        a["address1"].alias("address1"), a["city"].alias("city"), a["state"].alias("state"),
        a["zip"].alias("zip"), a["community"].alias("community"))))
    return src.participants.select("participant_id", best.alias("_home")).select(
        "participant_id", *[F.col(f"_home.{c}").alias(c)
                            for c in ("address1", "city", "state", "zip", "community")])


def focus_community(c: str | Column) -> Column:
    """The community's reporting name: focus communities keep their spelling,
    every other value (and NULL) reads 'Other'."""
    key = norm(c)
    named = None
    for name in FOCUS_COMMUNITIES:
        named = (F.when(key == name.lower(), F.lit(name)) if named is None
                 else named.when(key == name.lower(), F.lit(name)))
    return named.otherwise(F.lit("Other"))


def residence(src: Sources, cohort: DataFrame, new_clients: bool = False,
              group_by: str | None = "community") -> DataFrame:
    """People per home community (or another address column), from each person's
    primary address; with ``group_by=None`` the address of each person.

    For ``community``, focus communities keep their name; every other
    community, a NULL one and no address read 'Other'.
    """
    people = _people(cohort, new_clients).select("period", "participant_id").distinct()
    homes = people.join(home_addresses(src), "participant_id", "left")
    if group_by is None:
        return homes
    if group_by == "community":
        homes = homes.withColumn("community", focus_community("community"))
    elif group_by not in ("address1", "city", "state", "zip"):
        raise ValueError(f"cannot group residence by {group_by!r}")
    return (homes.groupBy("period", group_by)
            .agg(F.countDistinct("participant_id").alias("count")))


AGE_GROUPS = ("juvenile", "emerging adult", "adult", "missing")


def age_profile(cohort: DataFrame, periods: Periods, age: int = 18,
                new_clients: bool = False) -> DataFrame:
    """People per age band on three clocks: stored age, age at latest program
    start and age at the period start (whole days / 365, floored).

    ``new_clients`` counts people with a program begun in the period alone.
    """
    per_person = _people(cohort, new_clients).groupBy("period", "t1", "participant_id").agg(
        F.max("age").alias("_stored"), F.max("birth_date").alias("_birth"),
        F.max("program_start").alias("_latest_start"))

    def band(years):
        return (F.when(years.isNull(), F.lit("missing"))
                .when(years < age, F.lit("juvenile"))
                .when(years <= 25, F.lit("emerging adult"))
                .otherwise(F.lit("adult")))

    clocks = {
        "current_age": F.col("_stored"),
        "enrollment_age": F.floor(F.datediff("_latest_start", "_birth") / 365),
        "stint_start_age": F.floor(F.datediff("t1", "_birth") / 365),
    }
    stacked = per_person.select("period", "participant_id", F.explode(F.array(
        *[F.struct(F.lit(name).alias("clock"), band(expr).alias("age_group"))
          for name, expr in clocks.items()])).alias("c")).select("period", "participant_id", "c.*")
    counts = (stacked.groupBy("period", "age_group").pivot("clock", list(clocks))
              .agg(F.countDistinct("participant_id")))
    bands = labels_frame(cohort.sparkSession, "age_group", AGE_GROUPS)
    return periods.fill(counts, list(clocks), keys=bands)


def monthly_enrollment_series(cohort: DataFrame, periods: Periods) -> DataFrame:
    """People per period and program type (as stored), plus a TOTAL row per period.

    Periods without members still give a TOTAL row of 0.
    """
    by_type = (cohort.groupBy("period", "program_type")
               .agg(F.countDistinct("participant_id").alias("count")))
    total = cohort.groupBy("period").agg(F.countDistinct("participant_id").alias("count"))
    total = periods.fill(total, ["count"]).drop("period_index") \
        .withColumn("program_type", F.lit("TOTAL"))
    return by_type.unionByName(total)
