"""Loading the source tables with validation and quarantine.

Each table is read with its declared schema (a file whose columns or types
differ fails the job).  A row is set aside when an end date precedes its start
in the same row, or when its parent row (participant of a program, program of
a service, service of a funding row) does not exist.  Exact repeat rows are
valid.  Rows are written once, partitioned by ``status`` (valid or
quarantined) with the ``reason``, and the counts are read back from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import Sources

# Start and end columns that must be in order within one row.
DATE_ORDER = {
    "programs": ("program_start", "program_end"),
    "services": ("service_start", "service_end"),
    "service_grants": ("grant_start", "grant_end"),
    "staff_assignments": ("staff_start_date", "staff_end_date"),
    "linkages": ("start_date", "end_date"),
    "court_cases": ("case_start", "case_end"),
}

# Child table -> (key column, parent table, parent key column).
PARENTS = {
    "programs": ("participant_id", "participants", "participant_id"),
    "services": ("program_id", "programs", "program_id"),
    "service_grants": ("service_id", "services", "service_id"),
}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_valid", T.LongType(), False),
    T.StructField("rows_quarantined", T.LongType(), False),
])


def flag_rows(src: Sources, name: str) -> DataFrame:
    """The table's rows with ``reason`` (NULL when valid) and ``status``."""
    df = src.table(name)
    reasons: list[Column] = []
    if name in DATE_ORDER:
        start, end = DATE_ORDER[name]
        reasons.append(F.when(F.col(end) < F.col(start), F.lit(f"{end} before {start}")))
    if name in PARENTS:
        key, parent, parent_key = PARENTS[name]
        keys = (src.table(parent).select(F.col(parent_key).alias(key)).distinct()
                .withColumn("_has_parent", F.lit(True)))
        df = df.join(keys, key, "left")
        reasons.append(F.when(F.col("_has_parent").isNull(), F.lit(f"no {parent} row")))
    reason = F.concat_ws("; ", *reasons) if reasons else F.lit("")
    flagged = df.withColumn("reason", F.when(reason != "", reason))
    flagged = flagged.select(*SCHEMAS[name].fieldNames(), "reason")
    return flagged.withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid"))
                              .otherwise(F.lit("quarantined")))


def load_sources(src: Sources, out_path: str) -> DataFrame:
    """Validate every source table and write it to ``<out>/<table>`` partitioned
    by status; return the per-table counts read back from storage."""
    spark = src.spark
    base = out_path.rstrip("/")
    rows = []
    for name in SCHEMAS:
        src.verify(name)
        flagged = flag_rows(src, name)
        flagged.write.mode("overwrite").partitionBy("status").parquet(f"{base}/{name}")
        counts = {r["status"]: r["count"] for r in
                  # An empty table leaves no file that could tell the schema.
                  spark.read.schema(flagged.schema).parquet(f"{base}/{name}")
                  .groupBy("status").count().collect()}
        valid, bad = int(counts.get("valid", 0)), int(counts.get("quarantined", 0))
        rows.append((name, valid + bad, valid, bad))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
