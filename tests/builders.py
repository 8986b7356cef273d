"""Small hand-built source tables for tests.

All names, dates and ids below are made up for the tests.
"""

from __future__ import annotations

from datetime import date

from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import Sources


def frame(spark, name, rows):
    """A source table of ``rows`` (dicts); columns not given are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark, **tables):
    """Sources holding the given tables and empty ones for the rest."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Sources(spark, None, frames)


def d(text: str) -> date:
    return date.fromisoformat(text)
