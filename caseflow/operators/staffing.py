"""Staff caseloads: how many people of the period's cohort each staff member
was assigned to during the period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import overlaps
from caseflow.functions.text import norm
from caseflow.sources.tables import Sources


def staff_caseloads(src: Sources, cohort: DataFrame) -> DataFrame:
    """Distinct cohort people per staff member (name and role, in lower case) whose
    assignment overlaps the period (NULL bounds open).  Assignments without a
    name are left out."""
    people = cohort.select("period", "t1", "t2", "participant_id").distinct()
    staff = (src.staff_assignments.where(F.col("full_name").isNotNull())
             .select("participant_id", F.col("full_name").alias("staff_name"),
                     norm("staff_type").alias("staff_type"), "staff_start_date",
                     "staff_end_date"))
    rows = people.join(staff, "participant_id").where(
        overlaps("staff_start_date", "staff_end_date"))
    return rows.groupBy("period", "staff_name", "staff_type").agg(
        F.countDistinct("participant_id").alias("caseload"))
