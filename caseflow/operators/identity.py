"""People who were registered more than once: likely pairs, and one id per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.graph import connected_components
from caseflow.functions.text import norm
from caseflow.session import materialize
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import Sources

# The tables that hold records of participants, besides their own.
RECORD_TABLES = tuple(name for name, schema in SCHEMAS.items()
                      if name != "participants" and "participant_id" in schema.fieldNames())


def named_people(src: Sources) -> DataFrame:
    """Participants with both names (trimmed, lower-cased) and a birth date."""
    return (src.participants.select("participant_id", norm("first_name").alias("first"),
                                    norm("last_name").alias("last"), "birth_date")
            .where((F.col("first") != "") & (F.col("last") != "") & F.col("birth_date").isNotNull()))


def _shortened(name: str) -> Column:
    """The name, and the name without each one of its characters.

    Names one edit apart have one of these in common.
    """
    return F.array_distinct(F.concat(F.array(name), F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda i: F.overlay(F.col(name), F.lit(""), i, F.lit(1)))))


def likely_pairs(people: DataFrame) -> DataFrame:
    """(a, b, birth_date, match) for two records, a < b, that are probably one person.

    Their birth dates are equal, and so is one name, while the other is equal or one
    edit apart, also with one record's names swapped.  Candidates share the birth
    date, one name and a shortened form of the other, so a common family name or
    birth date alone brings no records together.
    """
    forms = people.select("participant_id", "first", "last", "birth_date", F.explode(F.array(
        F.struct(F.col("first").alias("equal"), _shortened("last").alias("near")),
        F.struct(F.col("last").alias("equal"), _shortened("first").alias("near")))).alias("k")).select(
        "birth_date", "k.equal", F.explode("k.near").alias("near"), F.struct("participant_id", "first", "last").alias("p"))
    met = (forms.withColumnRenamed("p", "x").join(forms.withColumnRenamed("p", "y"), ["birth_date", "equal", "near"])
           .where(F.col("x.participant_id") < F.col("y.participant_id"))
           .select("birth_date", "x", "y").distinct())
    x1, x2, y1, y2 = (F.col(c) for c in ("x.first", "x.last", "y.first", "y.last"))

    def close(a: Column, b: Column, c: Column, d: Column) -> Column:
        return ((a == c) & (F.levenshtein(b, d) <= 1)) | ((b == d) & (F.levenshtein(a, c) <= 1))

    match = (F.when((x1 == y1) & (x2 == y2), "same").when((x1 == y2) & (x2 == y1), "swapped")
             .when(close(x1, x2, y1, y2) | close(x1, x2, y2, y1), "similar"))
    return met.withColumn("match", match).where(F.col("match").isNotNull()).select(
        F.col("x.participant_id").alias("a"), F.col("y.participant_id").alias("b"), "birth_date", "match")


def duplicate_participants(src: Sources) -> DataFrame:
    """Pairs of participant records that are probably one person."""
    return likely_pairs(named_people(src)).select(
        F.col("a").alias("participant_id"), F.col("b").alias("other_id"), "birth_date", "match")


def person_ids(src: Sources) -> DataFrame:
    """(participant_id, person_id, registrations) for every participant.

    Records that a chain of likely pairs connects are one person, named by the
    smallest id.  Records with the same names and birth date are one node, so many
    copies of a registration don't form all their pairs.
    """
    people = named_people(src)
    same = people.groupBy("first", "last", "birth_date").agg(F.min("participant_id").alias("node"))
    pairs = likely_pairs(same.withColumnRenamed("node", "participant_id")).select("a", "b")
    chained = connected_components(pairs).withColumnRenamed("component", "person")
    persons = same.join(chained, "node", "left").withColumn("person", F.coalesce("person", "node"))
    known = people.join(persons, ["first", "last", "birth_date"]).select("participant_id", "person")
    ids = (src.participants.select("participant_id").join(known, "participant_id", "left")
           .withColumn("person_id", F.coalesce("person", "participant_id")))
    counts = ids.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations"))
    return ids.join(counts, "person_id").select("participant_id", "person_id", "registrations")


def merge_participants(src: Sources, base_path: str) -> DataFrame:
    """Give each person one id: write every record table anew under ``<base>/<table>``
    with person_id as participant_id.

    Returns person_ids with ``moved_rows``, the records that got another id.  Rows of
    unknown participants stay as they are, and no source table changes.
    """
    ids = materialize(person_ids(src), "person-ids")
    moved = ids.where(F.col("person_id") != F.col("participant_id")).select("participant_id", "person_id")
    base, counts = base_path.rstrip("/"), None
    for name in RECORD_TABLES:
        table = src.table(name)
        table.join(moved, "participant_id", "left").withColumn(
            "participant_id", F.coalesce("person_id", "participant_id")).select(*table.columns) \
            .write.mode("overwrite").parquet(f"{base}/{name}")
        rows = table.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n"))
        counts = rows if counts is None else counts.unionByName(rows)
    held = counts.join(moved, "participant_id", "left_semi").groupBy("participant_id").agg(F.sum("n").alias("moved_rows"))
    return ids.join(held, "participant_id", "left").select(
        "participant_id", "person_id", "registrations",
        F.coalesce("moved_rows", F.lit(0)).cast(T.LongType()).alias("moved_rows"))
