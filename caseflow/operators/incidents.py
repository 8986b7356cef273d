"""Community violence incident metrics (incidents are not linked to people)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import contains_ci, is_yes
from caseflow.plans.periods import Periods
from caseflow.sources.tables import Sources

INCIDENT_LOG_COLUMNS = ("incident_id", "incident_date", "notification_date", "time_notification",
                        "type_incident", "how_hear", "how_notified", "did_staff_respond",
                        "num_individuals", "num_deceased")


def _in_period(src: Sources, periods: Periods, date_col: str = "incident_date") -> DataFrame:
    return periods.tag(src.critical_incidents, at=date_col)


def _cpic():
    return contains_ci("how_hear", "cpic")


def incident_sources(src: Sources, periods: Periods) -> DataFrame:
    """Incidents notified through CPIC versus other channels; NULL channel in neither."""
    counts = _in_period(src, periods).groupBy("period").agg(
        F.count_if(F.coalesce(_cpic(), F.lit(False))).alias("cpic"),
        F.count_if(F.coalesce(~_cpic(), F.lit(False))).alias("non_cpic"))
    return periods.fill(counts, ["cpic", "non_cpic"]).drop("period_index")


def incident_responses(src: Sources, periods: Periods) -> DataFrame:
    """Incidents in the period and how many staff responded to."""
    counts = _in_period(src, periods).groupBy("period").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(is_yes("did_staff_respond")).alias("responded_incidents"))
    return periods.fill(counts, ["total_incidents", "responded_incidents"]).drop("period_index")


def incident_log(src: Sources, periods: Periods) -> DataFrame:
    """Incidents whose notification date is in the period (no channel filter)."""
    return _in_period(src, periods, "notification_date").select("period", *INCIDENT_LOG_COLUMNS)


def fatal_incident_reach(src: Sources, periods: Periods) -> DataFrame:
    """People involved in fatal incidents in the period, per incident type."""
    return (_in_period(src, periods).where(F.col("num_deceased") > 0)
            .groupBy("period", "type_incident")
            .agg(F.coalesce(F.sum("num_individuals"), F.lit(0)).cast("bigint").alias("total_ppl")))


def incident_breakdown(src: Sources, periods: Periods, cpic: bool = True) -> DataFrame:
    """CPIC incidents by type, fatal versus non-fatal; or other incidents by channel."""
    rows = _in_period(src, periods)
    if cpic:
        out = (rows.where(F.coalesce(_cpic(), F.lit(False)))
               .groupBy("period", "type_incident")
               .agg(F.count_if(F.col("num_deceased") > 0).alias("fatal"),
                    F.count_if(F.col("num_deceased") == 0).alias("non_fatal")))
        return out.withColumns({"how_hear": F.lit(None).cast("string"),
                                "count": F.lit(None).cast("bigint")})
    out = (rows.where(~F.coalesce(_cpic(), F.lit(False)))
           .groupBy("period", "how_hear").agg(F.count(F.lit(1)).alias("count")))
    return out.withColumns({"type_incident": F.lit(None).cast("string"),
                            "fatal": F.lit(None).cast("bigint"),
                            "non_fatal": F.lit(None).cast("bigint")})
