"""Mixing of sources to target weights with a limit on repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

BUCKETS = 4096
ROUNDS = 4


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Add to (source, source_size, weight) each source's ``target`` share of ``budget``.

    Targets are proportional to the weights.  A source that would exceed
    ``max_epochs`` times its size is set to that limit and the excess goes to the
    others by weight, until none is above.  Each pass is one aggregate that
    returns a single number.
    """
    cap = max_epochs * F.col("source_size")
    total = sources.agg(budget.cast("double")).first()[0] or 0.0
    level, before = 0.0, None
    while level != before:
        before = level
        full = cap <= level * F.col("weight")
        spent, weight = sources.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            level = float("inf")
            break
        level = max(level, (total - (spent or 0.0)) / weight)
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight"))
                              if level != float("inf") else cap.cast("double"))


def _bucket(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS))


def _taken(cuts: int, seed: int) -> Column:
    """True for documents that one of the first ``cuts`` cuts of their source takes."""
    taken = F.lit(False)
    for i in range(cuts):
        taken = taken | ((F.col(f"gap_{i}") > 0) & (F.col("size") <= F.col(f"gap_{i}"))
                         & (_bucket(seed + i) < F.col(f"cut_{i}")))
    return taken


def plan_mix(sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float,
             seed: int) -> DataFrame:
    """Targets and sampling cuts per source, for (doc_id, source, size) rows.

    A source's documents are all taken the whole number of times that its target
    holds its size.  The fraction that remains is sampled: hash buckets of
    documents are taken in order while they fit, then further rounds fill the gap
    that is left with documents that fit into it.  Only sums per source and
    bucket are ever brought together.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = materialize(totals.join(weights.withColumnRenamed("source", "weighted"),
                                    F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted"),
                        "mix-sources")
    plan = water_fill(named, budget * F.sum("source_size"), max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(ratio)).withColumn(
        "gap_0", (F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    in_order = Window.partitionBy("source").orderBy("bucket")
    for i in range(ROUNDS):
        plan = materialize(plan, "mix-plan")
        rows = sizes.join(plan.withColumnRenamed("source", "planned"),
                          F.col("source").eqNullSafe(F.col("planned")))
        fits = rows.filter(~_taken(i, seed) & (F.col("size") <= F.col(f"gap_{i}")))
        cut = (fits.groupBy("source", _bucket(seed + i).alias("bucket"))
               .agg(F.sum("size").alias("size"), F.first(f"gap_{i}").alias("gap"))
               .withColumn("reached", F.sum("size").over(in_order))
               .groupBy(F.col("source").alias("cut_source"))
               .agg(F.min(F.when(F.col("reached") > F.col("gap"), F.col("bucket"))).alias("over"),
                    F.coalesce(F.max(F.when(F.col("reached") <= F.col("gap"), F.col("reached"))),
                               F.lit(0)).alias("filled")))
        plan = (plan.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                .withColumn(f"cut_{i}", F.coalesce("over", F.lit(BUCKETS)))
                .withColumn(f"gap_{i + 1}", F.col(f"gap_{i}") - F.coalesce("filled", F.lit(0)))
                .drop("cut_source", "over", "filled"))
    return materialize(plan, "mix-plan")


def mix_counts(docs: DataFrame, weights: DataFrame, budget: float = 1.5, max_epochs: float = 2.0,
               seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size,
    target, copies and taken (= size * copies).

    ``docs`` needs doc_id, source and text; ``weights`` has (source, weight) and a
    null source is a source of its own.  The mix holds ``budget`` times the words
    of all sources.  The choice depends on doc_id and seed alone, so reruns agree;
    rows that share a doc_id are taken together.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")),
                        "mix-sizes")
    plan = plan_mix(sizes, weights, budget, max_epochs, seed)
    rows = sizes.join(plan.withColumnRenamed("source", "planned"),
                      F.col("source").eqNullSafe(F.col("planned")))
    copies = F.col("whole") + _taken(ROUNDS, seed).cast("long")
    return rows.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def alternating_weights(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights dealt in turn to the sources in code point order, null last."""
    # The one window over all rows sees a row per source, not per document.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(order) - 1) % len(weights)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), position + 1).alias("weight"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of 150% of all words takes from each of the ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_counts(docs, alternating_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken")
