"""Merging arriving referral rows into a deduplicated referral table.

The target is Parquet partitioned by a hash bucket of ``linkage_id``.  A batch
only rewrites the buckets its ids fall in: those buckets are read, united with
the batch, reduced to one row per id (the arriving row wins when its
``entered_at`` is later or equal), stored apart in the shared checkpoint
folder, and written back with dynamic partition overwrite.  Merging a batch
twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from caseflow.session import materialize
from caseflow.sources.schemas import SCHEMAS

LINKAGE_COLUMNS = ("linkage_id", "participant_id", "linkage_type", "linked_date", "start_date",
                   "end_date", "end_status", "entered_at")


def bucket_of(column: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def _existing(spark: SparkSession, target_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_linkages(spark: SparkSession, target_path: str, batch: DataFrame,
                   buckets: int = 64) -> None:
    """Merge ``batch`` into the referral table at ``target_path`` (keyed by
    ``linkage_id``)."""
    arriving = (batch.select(*LINKAGE_COLUMNS)
                .withColumns({"bucket": bucket_of("linkage_id", buckets), "_arriving": F.lit(1)}))
    current = _existing(spark, target_path)
    if current is not None:
        touched = [r["bucket"] for r in arriving.select("bucket").distinct().collect()]
        kept = (current.where(F.col("bucket").isin(*touched))
                .select(*LINKAGE_COLUMNS, "bucket").withColumn("_arriving", F.lit(0)))
        arriving = arriving.unionByName(kept)
    merged = arriving.groupBy("bucket", "linkage_id").agg(
        F.max_by(F.struct(*[c for c in LINKAGE_COLUMNS if c != "linkage_id"]),
                 F.struct("entered_at", "_arriving")).alias("_row"))
    merged = merged.select(F.col("linkage_id"), "_row.*", "bucket").select(*LINKAGE_COLUMNS,
                                                                          "bucket")
    # The result replaces files it was read from, so it is stored apart first.
    merged = materialize(merged, "linkage-merge")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target_path))


def read_linkages(spark: SparkSession, target_path: str) -> DataFrame:
    """The merged table; empty before the first batch."""
    merged = _existing(spark, target_path)
    if merged is None:
        merged = spark.createDataFrame([], SCHEMAS["linkages"])
    return merged.select(*LINKAGE_COLUMNS)
