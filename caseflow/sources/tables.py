"""Binding of the source tables to DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources.schemas import OTHER_SCHEMAS, SCHEMAS

DECLARED = SCHEMAS | OTHER_SCHEMAS


def growing(table: DataFrame) -> DataFrame:
    """The same rows, joined to others by shuffle and sort.

    Stored tables take several times less space than their rows in memory, so by
    file size Spark would send whole tables through its driver to every executor.
    """
    return table.hint("merge")


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # A file promises column names and types, not nullability.
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Sources:
    """The source tables of one export, each read with its declared schema.

    Tables are read lazily on first use and cached on the object, so one
    ``Sources`` can feed many operators and every scan still prunes columns and
    pushes filters down to Parquet.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, check_schema: bool = False,
                 database: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/") if source_dir else None
        self.check_schema = check_schema
        self.database = database
        self.days: tuple[date, date] | None = None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.source_dir is None:
            raise KeyError(f"table {name} was not supplied")
        return f"{self.source_dir}/{name}.parquet"

    def verify(self, name: str) -> None:
        """Fail when the stored file's columns or types differ from the declaration."""
        found = self.spark.read.parquet(self.path(name)).schema
        if _shape(found) != _shape(DECLARED[name]):
            raise SchemaMismatch(
                f"{name}: expected {DECLARED[name].simpleString()}, found {found.simpleString()}")

    def table(self, name: str) -> DataFrame:
        if name not in DECLARED:
            raise KeyError(f"unknown source table {name}")
        if name not in self._frames:
            if self.database is not None:
                self._frames[name] = growing(self._from_catalog(name))
                return self._frames[name]
            if self.check_schema:
                self.verify(name)
            self._frames[name] = growing(self.spark.read.schema(DECLARED[name]).parquet(self.path(name)))
        return self._frames[name]

    def _from_catalog(self, name: str) -> DataFrame:
        """A catalog table cast to the declared schema (missing columns fail)."""
        table = self.spark.table(f"{self.database}.{name}")
        missing = [f.name for f in DECLARED[name].fields if f.name not in table.columns]
        if missing:
            raise SchemaMismatch(f"{self.database}.{name} lacks columns {missing}")
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name)
                              for f in DECLARED[name].fields])

    def reporting(self, first: date, last: date) -> "Sources":
        """The same tables for a report about the days from ``first`` to ``last``."""
        other = copy(self)
        other.days = (first, last)
        return other

    def during(self, name: str, *dates: str) -> DataFrame:
        """Rows of a table with one of ``dates`` inside the reported days; all rows if
        no days are set.

        For facts that are matched with each period later on.  The days are literals
        here, so they reach the scan before copies are removed or rows joined.
        """
        table = self.table(name)
        if self.days is None:
            return table
        inside = F.lit(False)
        for column in dates:
            inside = inside | F.col(column).between(*map(F.lit, self.days))
        return table.where(inside)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables replaced, e.g. by validated or snapshot rows."""
        other = copy(self)
        other._frames = {**self._frames, **frames}
        return other


def load_tables(spark: SparkSession, source_dir: str | None = None, check_schema: bool = False,
                database: str | None = None) -> Sources:
    """Bind the source tables stored as ``<source_dir>/<table>.parquet``, or the
    tables of a catalog ``database`` (cast to the declared schemas)."""
    if (source_dir is None) == (database is None):
        raise ValueError("give exactly one of source_dir and database")
    return Sources(spark, source_dir, check_schema=check_schema, database=database)
