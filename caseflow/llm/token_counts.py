"""Token counts of documents, encoded in batches of similar bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokenizing import FRAGMENT_CHARS, default_tokenizer, fragments, load_encoder, ship_vocabulary

BATCH_CHARS = 1 << 20


def balanced_batches(texts: pd.Series, cut: bool,
                     size: int = BATCH_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Group (row, fragment) pairs so that each group holds about ``size`` characters,
    however unequal the texts are."""
    batch, held = [], 0
    for row, text in enumerate(texts):
        for part in fragments(text, FRAGMENT_CHARS) if cut else (text,):
            batch.append((row, part))
            held += len(part)
            if held >= size:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch


def token_count(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of a text column under the vocabulary file ``tokenizer``.

    No begin, end or padding tokens are added and nothing is truncated.  Null and
    empty texts have 0 tokens.  Only the counts return from Python.
    """
    vocabulary = ship_vocabulary(spark, tokenizer)

    @F.pandas_udf("long")
    def count(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, cut = load_encoder(*vocabulary.value)
        for texts in columns:
            totals = np.zeros(len(texts), np.int64)
            for batch in balanced_batches(texts, cut):
                for row, part in batch:
                    totals[row] += len(encode(part))
            yield pd.Series(totals)

    return count(F.coalesce(text, F.lit("")))


def count_document_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Reads ``doc_id`` and ``text`` only; repeated rows are counted one by one.
    """
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                    token_count(docs.sparkSession, F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, sf_dir: str,
                          tokenizer: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, to plan context lengths and budgets."""
    return count_document_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                 tokenizer or default_tokenizer())
