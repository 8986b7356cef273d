"""A de-identified copy of the records for outside evaluators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.aggregates import band_label
from caseflow.functions.dates import whole_years
from caseflow.functions.rules import PROFILE_AGE_BANDS
from caseflow.functions.text import norm
from caseflow.operators.enrollment import home_addresses
from caseflow.session import materialize
from caseflow.sources.tables import Sources

# Personal details, the one that is given up first being last.
DETAILS = ("age_band", "gender", "race", "community")

# What evaluators get of each record table: its name there, dates (given as days since the
# person's first program start) and other columns.  Names, addresses, free text and ids stay out.
EXTRACTS = {
    "programs": ("programs", ("program_start", "program_end"), ("program_type", "program_status")),
    "services": ("services", ("service_start", "service_end"), ("service_type", "service_status")),
    "case_sessions": ("contacts", ("session_date",), ("contact_type", "successful_contact")),
    "linkages": ("referrals", ("linked_date", "start_date", "end_date"),
                 ("linkage_type", "internal_program", "internal_external", "client_initiated", "end_status")),
    "assessments": ("assessments", ("assessment_date",), ("assessment_form", "score", "domain_scores")),
}


def study_id(secret: str, participant: Column) -> Column:
    """Keyed hash of an id: the same for the same secret, and not to be traced without it."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), participant.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def person_details(src: Sources) -> DataFrame:
    """First program start and personal details of everyone with a program.

    A text's spellings are one value if they are equal when trimmed and lower-cased.
    ``_<detail>`` holds that value, never null.
    """
    first = src.programs.groupBy("participant_id").agg(F.min("program_start").alias("first_start"))
    people = (src.participants.select("participant_id", "birth_date", "gender", "race").join(first, "participant_id")
              .join(home_addresses(src).select("participant_id", "community"), "participant_id", "left"))
    age = band_label(whole_years("birth_date", "first_start"), PROFILE_AGE_BANDS)
    people = people.withColumn("age_band", F.coalesce(age, F.lit("MISSING")))
    return people.withColumns({f"_{c}": F.coalesce(F.concat(F.lit("="), norm(c)), F.lit("")) for c in DETAILS})


def shared_details(people: DataFrame, k: int) -> DataFrame:
    """Each combination of details with ``_kept``, how many of them its people keep.

    A combination of at least ``k`` people keeps all four.  The others give up
    community, then race, gender and age band, until they share what is left with at
    least ``k`` of those who gave up as much; ``_kept`` is null if they never do.  Only the
    combinations are compared, however many people there are.
    """
    keys = [f"_{c}" for c in DETAILS]
    combinations = people.groupBy(*keys).agg(F.count(F.lit(1)).alias("_people")).withColumn("_kept", F.lit(None).cast("int"))
    for kept in range(len(keys), -1, -1):
        left = F.sum(F.when(F.col("_kept").isNull(), F.col("_people"))).over(
            Window.partitionBy(*(keys[:kept] or [F.lit(0)])))
        combinations = combinations.withColumn("_left", left).withColumn(
            "_kept", F.coalesce("_kept", F.when(F.col("_left") >= k, F.lit(kept))))
    return combinations.drop("_left", "_people")


def evaluation_extract(src: Sources, base_path: str, secret: str, k: int = 10) -> DataFrame:
    """Write the de-identified record tables under ``base_path`` and return the people.

    One row per person with a program: study_id and the details that at least ``k``
    people in the result share.  People who would stand out by any detail are
    left out of all tables.
    """
    if not secret:
        raise ValueError("study ids need a secret")
    people = materialize(person_details(src), "evaluated-people")
    shown = people.withColumn("study_id", study_id(secret, F.col("participant_id")))
    for i, c in enumerate(DETAILS):
        spelling = people.groupBy(f"_{c}").agg(F.min(F.trim(c)).alias(f"shown_{c}"))
        shown = shown.join(spelling, f"_{c}")
    shown = shown.join(shared_details(people, k), [f"_{c}" for c in DETAILS]).where(F.col("_kept").isNotNull())
    shown = materialize(shown.select("participant_id", "first_start", "study_id", *(
        F.when(F.col("_kept") > i, F.col(f"shown_{c}")).alias(c) for i, c in enumerate(DETAILS))), "evaluated-people")
    ids = shown.select("participant_id", "first_start", "study_id")
    for table, (name, dates, others) in EXTRACTS.items():
        rows = src.table(table).select("participant_id", *dates, *others).join(ids, "participant_id")
        rows.select("study_id", *(F.datediff(c, "first_start").alias(f"{c.removesuffix('_date')}_day") for c in dates),
                    *others).write.mode("overwrite").parquet(f"{base_path.rstrip('/')}/{name}")
    return shown.select("study_id", *DETAILS)
