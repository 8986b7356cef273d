"""Language identification: the family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, FloatType

from ..session import materialize

# Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "Germanic": ("en", "de", "nl", "af", "da", "sv", "no", "nb", "nn", "is"),
    "Romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "Slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
BITS = 12
# Bytes other than letters part words; bytes beyond ASCII belong to letters.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
STRETCH = 1 << 20


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def trigram_profile(text: str) -> np.ndarray:
    """Hashed frequencies of the whole text's byte trigrams, square-rooted, with length 1."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" "
    counts = np.zeros(1 << BITS)
    for start in range(0, len(data) - 2, STRETCH):
        raw = np.frombuffer(data[start:start + STRETCH + 2], np.uint8).astype(np.uint32)
        grams = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:])
        grams = grams[grams != 0x202020] * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        counts += np.bincount(grams, minlength=1 << BITS)
    profile = np.sqrt(counts)
    return profile / max(np.linalg.norm(profile), 1e-9)


@F.pandas_udf(ArrayType(FloatType()))
def _profiles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: trigram_profile(text).astype(np.float32))


@F.pandas_udf(BooleanType())
def _has_letter(texts: pd.Series) -> pd.Series:
    return texts.map(has_letter).astype(bool)


@dataclass(frozen=True)
class PairwiseMachines:
    """One linear machine per pair of classes; a class scores by its margins."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, label: str) -> PairwiseMachines:
        """Train on (features, label) rows, every pair on its own two classes."""
        classes = tuple(r[0] for r in rows.select(label).distinct().orderBy(label).collect())
        pairs, weights, biases = tuple(combinations(range(len(classes)), 2)), [], []
        for a, b in pairs:
            two = rows.filter(F.col(label).isin(classes[a], classes[b])).select(
                "features", (F.col(label) == classes[a]).cast("double").alias("label"))
            machine = LinearSVC(maxIter=10, regParam=1e-4, standardization=False).fit(two)
            weights.append(machine.coefficients.toArray())
            biases.append(machine.intercept)
        return cls(classes, pairs, np.array(weights).reshape(len(pairs), -1), np.array(biases))

    def predict(self, profile: np.ndarray) -> tuple[str, float]:
        """The class that wins most of its duels, and the chance that it wins its closest."""
        if not self.pairs:
            return self.classes[0], 1.0
        chances = 1 / (1 + np.exp(-4 * np.clip(self.weights @ profile + self.biases, -20, 20)))
        duels = np.full((len(self.classes), len(self.classes)), np.nan)
        for (a, b), chance in zip(self.pairs, chances):
            duels[a, b], duels[b, a] = chance, 1 - chance
        wins = (duels > 0.5).sum(axis=1) + np.nanmean(duels, axis=1) / 2
        best = int(wins.argmax())
        return self.classes[best], float(np.nanmin(duels[best]))


@dataclass(frozen=True)
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        if text is None or not has_letter(text):
            return UNKNOWN, 0.0
        profile = trigram_profile(text)
        family, sure = self.families.predict(profile)
        language, chance = self.languages[family].predict(profile)
        return language, sure * chance


def fit_language_model(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Train on a sample of labelled documents (doc_id, text, lang).

    About ``per_language`` whole texts of every language are used, chosen by a hash
    of doc_id, so the cost of training grows with the languages, not with the rows.
    Returns None if no document is labelled.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    rate = F.element_at(F.create_map(*(F.lit(x) for r in counts for x in (
        r["lang"], min(1.0, per_language / r["count"])))), F.col("lang"))
    family = F.coalesce(F.element_at(F.create_map(*(
        F.lit(x) for pair in FAMILY_OF.items() for x in pair)), F.col("lang")), F.col("lang"))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < rate * (1 << 20)
    sample = materialize(labelled.filter(chosen).filter(_has_letter("text")).select(
        "lang", family.alias("family"), _profiles("text").alias("profile")), "language-sample")
    rows = sample.select("lang", "family", array_to_vector("profile").alias("features")).persist()
    families = PairwiseMachines.fit(rows, "family") if not rows.isEmpty() else None
    model = families and LanguageModel(families, {
        name: PairwiseMachines.fit(rows.filter(F.col("family") == name), "lang")
        for name in families.classes})
    rows.unpersist()
    return model


def language_of(text: Column | str, model: LanguageModel | None) -> Column:
    """struct<lang_pred string, score double> of a text column.

    ``und`` with score 0 where the text is null or has no letter, or without a model.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.predict(t) if model else (UNKNOWN, 0.0) for t in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents that is kept from training to measure accuracy."""
    share = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4
    return F.coalesce(share == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of all ``documents``; a quarter of them isn't trained on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_language_model(docs.filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of("text", model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
