"""Conflict mediations by how they ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import norm
from caseflow.plans.periods import Periods


def mediation_outcomes(mediations: DataFrame, periods: Periods,
                       timeframe: bool = True) -> DataFrame:
    """Mediations per outcome; with ``timeframe`` only those started in the period.

    Outcomes are grouped trimmed and case-blind and shown by their smallest
    spelling; mediations without one form the NULL group.
    """
    rows = (periods.tag(mediations, at="mediation_start") if timeframe
            else periods.tag(mediations))
    return (rows.groupBy("period", norm("mediation_outcome").alias("_key"))
            .agg(F.min(F.trim("mediation_outcome")).alias("mediation_outcome"), F.count(F.lit(1)).alias("count"))
            .drop("_key"))
