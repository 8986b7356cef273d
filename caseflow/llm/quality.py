"""Quality rules for documents: repetition, length and n-gram perplexity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .words import ngram_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
ASCII_SPACE = " \t\n\r\x0b\x0c"
WINDOW = 5
# The model reads bytes as 64 symbols: a start, small letters, any capital, any digit, line
# end, other space, eighteen kinds of punctuation and sixteen of bytes beyond ASCII.
ORDER, BITS = 4, 6
_SYMBOL_OF = bytes(
    b - 96 if 97 <= b <= 122 else 27 if 65 <= b <= 90 else 28 if 48 <= b <= 57 else 29 if b == 10
    else 30 if b == 32 or 9 <= b <= 13 else 48 + b % 16 if b >= 128 else 31 + b % 17 for b in range(256))
STRETCH = 1 << 20
# At most this many ids (16 MB) are sent to all executors.
BROADCAST_IDS = 1 << 20
MARGIN = 0.5


def surface_counts(text: str, words: np.ndarray, raw: bytes) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text.

    Words are parted by ASCII white space.  Repeated lines are lines with a word
    that equal an earlier one.  Repeated words lie in a window of 5 words that
    stands at least twice in the text.
    """
    spaces = sum(text.count(c) for c in ASCII_SPACE)
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    windows = ngram_hashes(words, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = np.zeros(len(words), bool)
    if len(twice):
        places = np.flatnonzero(np.isin(windows, twice))
        for i in range(WINDOW):
            repeated[places + i] = True
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()))


def symbol_ngrams(raw: bytes) -> Iterator[np.ndarray]:
    """The n-gram that ends at each byte of a text, packed into a number, a stretch at a time."""
    padded = bytes(ORDER - 1) + raw.translate(_SYMBOL_OF)
    for start in range(0, len(raw), STRETCH):
        symbols = np.frombuffer(padded[start:start + STRETCH + ORDER - 1], np.uint8).astype(np.int32)
        grams = np.zeros(len(symbols) - ORDER + 1, np.int32)
        for i in range(ORDER):
            grams = grams << BITS | symbols[i:i + len(grams)]
        yield grams


def ngram_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams in order, their counts) over all texts; at most 2**24 whatever their number."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(1 << ORDER * BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for grams in symbol_ngrams((text or "").encode("utf-8", "replace")):
                    np.add.at(totals, grams, 1)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"gram": used.astype(np.int32), "n": totals[used]})

    counts = docs.select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, totals = (counts[c].to_numpy() for c in ("gram", "n"))
    order = np.argsort(grams)
    return grams[order], totals[order]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discount of each count, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(1, int((counts == i).sum())) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    # In tiny samples some counts are missing and the formula leaves its range.
    steps = [min(max(d, 0.1), i - 0.1) for i, d in enumerate(
        (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]
    return np.array([0, *steps])[np.minimum(counts, 3)]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(found, values) of keys in a sorted array."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[places] == wanted, values[places]


@dataclass(frozen=True)
class PerplexityModel:
    """Interpolated modified Kneser-Ney model in sorted arrays, from single symbols up.

    ``ngrams`` holds, per length, the seen n-grams and their log probabilities;
    ``contexts`` the log weight that each context leaves to shorter n-grams.  ``bands``
    are the accepted log perplexities per language.
    """

    ngrams: tuple[tuple[np.ndarray, np.ndarray], ...]
    contexts: tuple[tuple[np.ndarray, np.ndarray], ...]
    bands: dict[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> PerplexityModel:
        """Shorter n-grams count the different symbols before them, not their occurrences."""
        levels = [(grams, counts)]
        for n in range(ORDER - 1, 0, -1):
            levels.insert(0, np.unique(levels[0][0] & (1 << n * BITS) - 1, return_counts=True))
        model = cls((), ())
        for n, (keys, c) in enumerate(levels, 1):
            context, of = np.unique(keys >> BITS, return_inverse=True)
            total, off = np.bincount(of, c), _discounts(c)
            rest = np.bincount(of, off) / total
            shorter = np.exp(model.log_chances(keys & (1 << (n - 1) * BITS) - 1)) if n > 1 else 1 / (1 << BITS)
            chance = (c - off) / total[of] + rest[of] * shorter
            model = cls((*model.ngrams, (keys, np.log(chance))), (*model.contexts, (context, np.log(rest))))
        return model

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of the last symbol of each n-gram, given those before it."""
        n = len(self.ngrams)
        if not n:
            return np.full(len(grams), -BITS * np.log(2))
        seen, chances = _look_up(*self.ngrams[-1], grams)
        if not seen.all():
            missing = grams[~seen]
            known, rest = _look_up(*self.contexts[-1], missing >> BITS)
            shorter = PerplexityModel(self.ngrams[:-1], self.contexts[:-1])
            chances[~seen] = np.where(known, rest, 0) + shorter.log_chances(missing & (1 << (n - 1) * BITS) - 1)
        return chances

    def log_perplexity(self, raw: bytes) -> float:
        """Mean negative log probability of a text's bytes, 0 without any."""
        return -sum(float(self.log_chances(grams).sum()) for grams in symbol_ngrams(raw)) / max(1, len(raw))

    def accepts(self, x: float, language: str | None) -> bool:
        """Whether x lies in the language's band; a language without one gets the widest."""
        if not self.bands:
            return True
        low, high = self.bands.get(language) or (
            min(b[0] for b in self.bands.values()), max(b[1] for b in self.bands.values()))
        return low <= x <= high


def fit_perplexity(good: DataFrame) -> PerplexityModel | None:
    """Count a modified Kneser-Ney model from all good documents (doc_id, text, lang).

    Four fifths of the documents are counted; the others show how new text of each
    language scores.  Its band of accepted log perplexity ends well above their
    95th percentile: by three times the distance to the 75th, and at least MARGIN.
    It starts at half the lowest value of all, as only text more monotonous than any
    of them is to go.  Returns None without documents.

    N-grams of four symbols are few enough to keep all of them, however large the
    corpus is, and the model fits in a task's memory.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(5))
    good = good.select("doc_id", "lang", "text", part.alias("part")).filter("text != ''")
    grams, counts = ngram_counts(good.filter("part > 0"))
    if not len(grams):
        return None
    model = PerplexityModel.from_counts(grams, counts)

    @F.pandas_udf("double")
    def log_perplexity(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: model.log_perplexity(text.encode("utf-8", "replace"))).astype(float)

    scores = materialize(good.filter("lang is not null").select("lang", "part", log_perplexity("text").alias("x")), "perplexities")
    spread = scores.groupBy("lang").agg(F.min("x").alias("low"), F.percentile_approx(
        F.when(F.col("part") == 0, F.col("x")), [0.75, 0.95], 10_000).alias("q")).filter("q is not null").collect()
    return PerplexityModel(model.ngrams, model.contexts, {
        r["lang"]: (r["low"] / 2, r["q"][1] + max(MARGIN, 3 * (r["q"][1] - r["q"][0]))) for r in spread})


SURFACE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, model: PerplexityModel | None) -> DataFrame:
    """Counts and verdict of each document (doc_id, text, lang).

    Returns doc_id, the columns in SURFACE, base_failed and kept.  Texts with under
    10 words, or with over 20% of their words in repeated windows, fail.  Others are
    kept if their perplexity lies in the band of their language, and all of them
    without a model.  Null texts have no words.  Rows are judged one by one, so
    repeated ids and rows do no harm.
    """
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, languages in batches:
            rows = []
            for text, language in zip(texts, languages):
                raw = (text or "").encode("utf-8", "replace")
                counts = surface_counts(text or "", word_hashes(raw), raw)
                failed = counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
                kept = not failed and (model is None or model.accepts(model.log_perplexity(raw), language))
                rows.append((*counts, failed, kept))
            yield pd.DataFrame(rows, columns=[*SURFACE, "base_failed", "kept"])

    schema = ", ".join(f"{name} long" for name in SURFACE) + ", base_failed boolean, kept boolean"
    return docs.select("doc_id", F.pandas_udf(judge, schema)("text", "lang").alias("s")).select("doc_id", "s.*")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled as good quality.

    The labels are sent to the documents if there are few enough, so that texts are
    shuffled only beyond that.
    """
    good = materialize(labels.filter("quality = 1").select(F.col("doc_id").alias("good_id")), "good-ids")
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    return docs.select("doc_id", "text", "lang").join(good, F.col("doc_id") == F.col("good_id"), "left_semi")


def fit_quality_model(spark: SparkSession, sf_dir: str) -> PerplexityModel | None:
    """The perplexity model of the ``documents`` that ``labels`` call good."""
    return fit_perplexity(good_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                         spark.read.parquet(f"{sf_dir}/labels.parquet")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of all ``documents`` and whether to keep each."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), fit_quality_model(spark, sf_dir))
