"""Aggregation building blocks: per-person tallies, bands and top rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import col


def tally(df: DataFrame, keys: Sequence[str], person: str = "participant_id",
          total: str | None = None, **flags: Column) -> DataFrame:
    """Count distinct people per key, overall and for each boolean flag.

    Instead of several ``count(DISTINCT CASE ...)`` (which Spark evaluates by
    expanding every row once per distinct aggregate), rows are first reduced to
    one row per (key, person) holding each flag's OR, with map-side partial
    aggregation; the second aggregate then sums 0/1 flags.
    """
    per_person = df.groupBy(*keys, person).agg(
        *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(name)
          for name, cond in flags.items()])
    aggs = [F.sum(name).cast("bigint").alias(name) for name in flags]
    if total:
        aggs.insert(0, F.count(F.lit(1)).alias(total))
    if not aggs:
        raise ValueError("tally needs a total or at least one flag")
    return per_person.groupBy(*keys).agg(*aggs)


def top_rows(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
             ties: bool = True) -> DataFrame:
    """Rows ranked first within each partition (all tied rows, or exactly one)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    rank = F.rank() if ties else F.row_number()
    return df.withColumn("_rank", rank.over(w)).where(F.col("_rank") == 1).drop("_rank")


def band_label(value: str | Column, bands: Sequence[tuple[str, int | None, int | None]],
               missing: str | None = "MISSING") -> Column:
    """Label of the band ``lo <= value <= hi`` holding ``value`` (open ends as None).

    NULL values get ``missing``; values outside every band get NULL and are
    dropped by the caller.
    """
    v = col(value)
    expr = F.when(v.isNull(), F.lit(missing)) if missing is not None else None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def labels_frame(spark, name: str, labels: Sequence[str]) -> DataFrame:
    """A small fixed table of labels in display order (``name``, ``key_order``)."""
    schema = T.StructType([T.StructField(name, T.StringType(), True),
                           T.StructField("key_order", T.IntegerType(), False)])
    return spark.createDataFrame([(label, i) for i, label in enumerate(labels)], schema)


def joined_names(values: Column, sep: str = ", ") -> Column:
    """Sorted distinct non-NULL values joined by ``sep``; NULL when there are none."""
    arr = F.array_sort(F.array_distinct(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))
