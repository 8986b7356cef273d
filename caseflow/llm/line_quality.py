"""Document quality from its lines: a linear-chain conditional random field.

Every line is good or bad.  What a line and its two neighbours look like speaks for
one of them, and so do the labels next to it.  A document's quality is the chance
that its lines are good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import ngram_hashes, word_hashes

WINDOW = 5
SPACE, LETTER, CAPITAL, DIGIT, SYMBOL, SHOUT, POINT = range(7)
_KINDS = ((b" \t\n\r\x0b\x0c", SPACE), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", CAPITAL), (b"0123456789", DIGIT),
          (b"#*$%&|<>", SYMBOL), (b"!?", SHOUT), (b".,;:'\"()-", POINT))
# Bytes beyond ASCII belong to letters.
_KIND_OF = bytes(next((kind for chars, kind in _KINDS if b in chars), LETTER) for b in range(256))

# A line's measures, each with the limits that it is compared with.
LIMITS = {
    "capitals per letter": (0.2, 0.5, 0.8),
    "digits per word": (0.5, 2),
    "symbols per word": (0.05, 0.3, 0.7),
    "exclamation and question marks per word": (0.1, 0.3, 0.7),
    "words that repeat the one before": (0.1, 0.3, 0.6),
    "words in a window of 5 words that the text repeats": (0.2, 0.5, 0.9),
    "an earlier line is the same": (0.5,),
    "words": (0, 3, 10, 30),
    "bytes per word": (4, 9, 20),
}
OWN = sum(map(len, LIMITS.values()))
FEATURES = 3 * OWN + 3
LONGEST_TAUGHT = 1000


def _repeated_words(words: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of 5 words that stands at least twice."""
    windows = ngram_hashes(words, WINDOW)
    ordered = np.sort(windows)
    repeated = np.zeros(len(words), bool)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return repeated
    places = np.flatnonzero(np.isin(windows, twice))
    for i in range(WINDOW):
        repeated[places + i] = True
    return repeated


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths) of all lines of a text: 0 or 1 per line and feature, and bytes.

    A line's features are those of the line before, its own and those of the line
    after, then whether it is the first and the last one, and a constant.  A null or
    empty text is one empty line.
    """
    raw = (text or "").encode("utf-8", "replace") + b"\n"
    kinds = np.frombuffer(raw.translate(_KIND_OF), np.uint8)
    ends = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)
    starts = np.r_[0, ends[:-1] + 1]

    def count(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks, starts, dtype=np.int64)

    inside = kinds != SPACE
    firsts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
    line_of = np.searchsorted(starts, firsts, "right") - 1
    hashes = word_hashes(raw)
    twins = np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)]
    seen: set[bytes] = set()
    known = [line in seen or seen.add(line) or False for line in raw[:-1].split(b"\n")]

    words, letters, capitals = np.bincount(line_of, minlength=len(starts)), count(kinds == LETTER), count(kinds == CAPITAL)
    some = np.maximum(words, 1)
    measures = (
        capitals / np.maximum(letters + capitals, 1), count(kinds == DIGIT) / some, count(kinds == SYMBOL) / some,
        count(kinds == SHOUT) / some, np.bincount(line_of[twins], minlength=len(starts)) / some,
        np.bincount(line_of[_repeated_words(hashes)], minlength=len(starts)) / some,
        np.array(known, float) * (words > 0), words, count(inside) / some)
    features = np.zeros((len(starts), FEATURES), np.uint8)
    own = features[:, OWN:2 * OWN]
    own.T[:] = [m > limit for m, limits in zip(measures, LIMITS.values()) for limit in limits]
    features[1:, :OWN], features[:-1, 2 * OWN:3 * OWN] = own[:-1], own[1:]
    features[0, -3] = features[-1, -2] = 1
    features[:, -1] = 1
    return features, ends - starts


@dataclass(frozen=True)
class LineField:
    """Weights of a line's features for the label good, and of each pair of labels in a row."""

    weights: np.ndarray
    steps: np.ndarray

    def chances(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(own, before, after): chance that each line is good by itself, given the lines
        up to it, and given those after it.

        Forward and backward chances are scaled to a sum of 1 at every line, so long
        texts stay in range.
        """
        own = 1 / (1 + np.exp(-np.clip(features @ self.weights, -20, 20)))
        (bb, bg), (gb, gg) = np.exp(self.steps).tolist()
        before, after, x = [], [], None
        for p in own.tolist():
            good = p if x is None else p * ((1 - x) * bg + x * gg)
            bad = 1 - p if x is None else (1 - p) * ((1 - x) * bb + x * gb)
            x = good / (good + bad)
            before.append(x)
        x = 0.5
        for p in own[::-1].tolist():
            after.append(x)
            good, bad = p * x, (1 - p) * (1 - x)
            good, bad = gb * bad + gg * good, bb * bad + bg * good
            x = good / (good + bad)
        return own, np.array(before), np.array(after[::-1])

    @staticmethod
    def marginals(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Chance that each line is good, given all lines."""
        good = before * after
        return good / (good + (1 - before) * (1 - after))

    def label_pairs(self, own: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """How often each label is expected to follow each, a 2 x 2 table."""
        first = np.stack([1 - before[:-1], before[:-1]], 1)
        second = np.stack([(1 - own[1:]) * (1 - after[1:]), own[1:] * after[1:]], 1)
        pairs = first[:, :, None] * np.exp(self.steps) * second[:, None, :]
        return (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def quality(self, text: str | None) -> float:
        """Length-weighted chance that the text's lines are good; a line's end counts as a byte."""
        features, lengths = line_features(text)
        _, before, after = self.chances(features)
        return float(self.marginals(before, after) @ (lengths + 1) / (lengths + 1).sum())


def fit_field(texts: list[tuple[np.ndarray, int]], steps: int = 60, rate: float = 0.15, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of labelled documents (line features, label of all lines).

    Each document counts the same however many lines it has, and so does each label.
    Without both labels the field knows nothing and every text scores one half.
    """
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    share = sum(label for _, label in texts) / max(1, len(texts))
    if share in (0, 1):
        return field
    values = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        slope = -decay * values
        for features, label in texts:
            own, before, after = field.chances(features)
            weight = 0.5 / (share if label else 1 - share) / len(texts) / len(features)
            slope[:FEATURES] += weight * ((label - field.marginals(before, after)) @ features)
            pairs = -field.label_pairs(own, before, after)
            pairs[label, label] += len(features) - 1
            slope[FEATURES:] += weight * pairs.ravel()
        # Adam: steps of about equal size in every direction.
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        field = LineField(values[:FEATURES], values[FEATURES:].reshape(2, 2))
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame, per_label: int = 500) -> LineField:
    """Train on a sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) mark 0 or 1.

    About ``per_label`` documents of each label are used, chosen by a hash of doc_id,
    so training costs the same at every size.  Documents of over 1,000 lines
    don't teach, which bounds what reaches the Spark driver.  Null labels are left out.
    """
    labels = labels.filter("quality in (0, 1)").select(F.col("doc_id").alias("taught_id"), "quality")
    counts = dict(labels.groupBy("quality").count().collect())
    rates = {label: min(1.0, per_label / n) for label, n in counts.items()}
    chosen = F.pmod(F.xxhash64("taught_id", F.lit(12)), F.lit(1 << 20)) < (1 << 20) * F.when(
        F.col("quality") == 1, rates.get(1, 0.0)).otherwise(rates.get(0, 0.0))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, label, line_features(text)[0]) for key, text, label in batch.itertuples(index=False)]
            yield pd.DataFrame([(key, label, f.tobytes()) for key, label, f in rows if len(f) <= LONGEST_TAUGHT],
                               columns=["doc_id", "label", "features"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(labels.filter(chosen)), F.col("doc_id") == F.col("taught_id"))
              .select("doc_id", "text", "quality").mapInPandas(features, "doc_id long, label int, features binary"))
    rows = sorted(map(tuple, sample.collect()))
    return fit_field([(np.frombuffer(f, np.uint8).reshape(-1, FEATURES), label) for _, label, f in rows])


def line_quality(text: Column | str, field: LineField) -> Column:
    """Quality from 0 to 1 of a text column; null and empty texts are one empty line."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(field.quality, na_action=None).astype(float)

    return score(text)


def kept_for_testing(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of documents that is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_line_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels``: held_out, score and predicted.

    A document is predicted to be good from a score of ``threshold`` on.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~kept_for_testing())
    return (docs.select("doc_id", kept_for_testing().alias("held_out"), line_quality("text", fit_line_field(docs, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
