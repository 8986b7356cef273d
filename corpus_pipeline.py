"""From raw documents to packed training sequences.

Documents of low quality and of no known language go, one document of each group
of near duplicates stays, sources are mixed to target weights, and the result is
packed into sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.language_id import UNKNOWN, fit_language_model, language_of
from caseflow.llm.mixing import alternating_weights, mix_counts
from caseflow.llm.near_duplicates import near_duplicate_components
from caseflow.llm.packing import pack_documents
from caseflow.llm.quality import fit_quality_model, judge_quality
from caseflow.llm.tokenizing import default_tokenizer
from caseflow.session import checkpoint_root


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the perplexity band of their language."""
    kept = judge_quality(docs, fit_quality_model(spark, sf_dir)).filter("kept").select(
        F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    model = fit_language_model(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return docs.filter(language_of(docs["text"], model)["lang_pred"] != UNKNOWN)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    first = near_duplicate_components(docs).filter("doc_id = component_id").select(
        F.col("doc_id").alias("first_id"))
    return docs.join(first, docs["doc_id"] == first["first_id"], "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    copies = mix_counts(docs, alternating_weights(docs)).filter("copies > 0").select(
        F.col("doc_id").alias("mixed_id"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return docs.join(copies, docs["doc_id"] == copies["mixed_id"]).select(*(docs[c] for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of all documents in sequences of 2,048, a row per piece."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_distinct),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-pipeline-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
