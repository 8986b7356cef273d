"""Case-blind text comparisons.

Categories arrive in mixed case with stray spaces, so every test on them
compares the trimmed, lower-cased value.  The helpers return plain Column
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased value (NULL stays NULL)."""
    return F.lower(F.trim(col(c)))


def equals_ci(c: str | Column, value: str) -> Column:
    """Trimmed value equals ``value`` ignoring case (NULL when the value is NULL)."""
    return norm(c) == value.strip().lower()


def contains_ci(c: str | Column, *parts: str) -> Column:
    """Value contains any of ``parts`` ignoring case (unanchored)."""
    lowered = F.lower(col(c))
    cond = None
    for part in parts:
        term = lowered.contains(part.lower())
        cond = term if cond is None else (cond | term)
    return cond


def is_yes(c: str | Column) -> Column:
    """True only for a stored 'yes' in any case; NULL and other answers are false."""
    return F.coalesce(equals_ci(c, "yes"), F.lit(False))


def not_yes(c: str | Column) -> Column:
    """True unless the value is 'yes': NULL, 'No', 'Unknown' all count."""
    return ~is_yes(c)


def smallest_spelling(c: str | Column) -> Column:
    """Aggregate: the smallest stored spelling of a case-blind group."""
    return F.min(col(c))
