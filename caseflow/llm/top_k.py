"""Exact top-k vector search that reads sorted lists without random access."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
BROADCAST_BYTES = 32 << 20
# Parts of the lists read before the bounds are compared again.
DEPTHS = (0.25, 0.5, 0.75)


def top_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's k best rows by inner product.

    Every component has a list of the rows sorted by it.  A query reads the lists
    from the top where its own component is positive, else from the bottom.  A
    row not yet met in a list has at most the value read last there, and at least
    the list's worst value; this bounds its score from both sides.  Rows whose
    upper bound is below the k-th best lower bound are out.  Reading stops when
    at most 4 k rows are left to a query or no depth remains, and those rows'
    final scores are computed.  Ties go to the smaller vec_id.
    """
    found = []
    lists = np.sort(rows, axis=0)
    last = len(rows) - 1
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    alive = np.ones((len(rows), len(queries)), bool)
    open_queries = np.arange(len(queries))
    own = ids[:, None] == query_ids[None, :]
    rank = min(k, len(rows))
    for depth in DEPTHS:
        if len(rows) <= 4 * k or not len(open_queries):
            break
        read = int(depth * last)
        high, low = lists[last - read], lists[read]
        positive, negative = up[:, open_queries], down[:, open_queries]
        upper = np.where(rows >= high, rows, high) @ positive + np.where(rows <= low, rows, low) @ negative
        lower = (np.where(rows >= high, rows, lists[0]) @ positive
                 + np.where(rows <= low, rows, lists[-1]) @ negative)
        # Rows with the query's own id are no candidates and must not raise the bar.
        lower[own[:, open_queries]] = -np.inf
        bar = np.partition(lower, len(rows) - rank, axis=0)[len(rows) - rank]
        alive[:, open_queries] &= upper >= bar
        open_queries = open_queries[alive[:, open_queries].sum(axis=0) > 4 * k]
    alive &= ~own
    for q, query_id in enumerate(query_ids):
        left = np.flatnonzero(alive[:, q])
        scores = rows[left] @ queries[q]
        best = np.lexsort((ids[left], -scores))[:k]
        found += [(query_id, ids[left[i]], int(scores[i])) for i in best]
    return found


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Pack (vec_id, vector) rows into blocks: (dimensions, {name}_ids, {name}_rows)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, rows in batch.groupby(batch["vector"].map(len)):
                for start in range(0, len(rows), size):
                    part = rows.iloc[start:start + size]
                    yield pd.DataFrame([(dimensions, part["vec_id"].to_numpy(np.int64).tobytes(),
                                         np.stack(part["vector"]).astype(np.float64).tobytes())])

    return vectors.mapInPandas(pack, f"dimensions int, {name}_ids binary, {name}_rows binary")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's k rows of highest inner product: query_id, rank, vec_id, score.

    ``vectors`` has (vec_id, vector) with whole numbers as doubles; ``is_query``
    is a condition on vec_id.  Blocks of queries meet blocks of rows of the same
    length, and each pair returns its k best, which are then ranked per query.  The
    queries are sent to the rows in passes of BROADCAST_BYTES, so the rows are
    never shuffled and memory doesn't depend on the number of queries.
    Scores are exact up to 2**53.  Rows with the query's vec_id are left out, however
    many there are; queries that share a vec_id are ranked together.
    """
    asked = vectors.filter(is_query)
    size = asked.agg(F.sum(8 * F.size("vector"))).first()[0] or 0
    passes = 1 + size // BROADCAST_BYTES
    number = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(passes))
    rows = _blocks(vectors, CANDIDATES_PER_BLOCK, "row")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                shape = (-1, pair.dimensions)
                yield pd.DataFrame(top_in_block(
                    np.frombuffer(pair.row_ids, np.int64),
                    np.frombuffer(pair.row_rows, np.float64).reshape(shape),
                    np.frombuffer(pair.query_ids, np.int64),
                    np.frombuffer(pair.query_rows, np.float64).reshape(shape), k),
                    columns=["query_id", "vec_id", "score"])

    best = reduce(DataFrame.union, (
        rows.join(F.broadcast(_blocks(asked.filter(number == i), QUERIES_PER_BLOCK, "query")), "dimensions")
        .mapInPandas(search, "query_id long, vec_id long, score long") for i in range(passes)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors that are null or
    empty, or hold null or non-finite components, are left out."""
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & (F.size(x) > 0) & whole).select(
        "vec_id", F.transform(x, lambda v: F.floor(scale * v).cast("double")).alias("vector"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth of the ``embeddings``."""
    return top_k(scaled_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")),
                 F.col("vec_id") % 50 == 0)
