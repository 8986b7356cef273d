"""Language model scores of documents by stupid backoff."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .words import lower_ascii, ngram_hashes, word_hashes

# Stands before the first word of every text.
START = np.uint64(1)
BACKOFF = 0.4
# Documents are counted and scored in windows of about so many words, which bounds a task's memory.
WINDOW_WORDS = 1 << 21
# Counts of all windows meet a range of hashes at a time, several ranges for each shuffle partition.
RANGES_PER_PARTITION = 2
WINDOWS = "window long, n_words long, doc_ids array<long>, sizes array<int>, words binary, places binary"


def _words(text: str | None) -> np.ndarray:
    return word_hashes(lower_ascii((text or "").encode("utf-8", "replace")))


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, so that small ones compress."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T
    return zlib.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _pack_sorted(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def word_windows(docs: DataFrame) -> DataFrame:
    """All texts as sequences of words, many documents a row.

    ``words`` has the hashes of a window's distinct words and ``places`` where each word
    of its texts stands among them.  Every text begins with START; ``sizes`` counts it.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, ids, texts, held = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                texts.append(np.append(START, _words(text.as_py())))
                held += len(texts[-1])
                if held >= WINDOW_WORDS:
                    yield packed(window, ids, texts)
                    window, ids, texts, held = window + 1, [], [], 0
        if ids:
            yield packed(window, ids, texts)

    def packed(window: int, ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
        words, places = np.unique(np.concatenate(texts), return_inverse=True)
        sizes = [len(t) for t in texts]
        return pa.RecordBatch.from_arrays(
            [pa.array([window]), pa.array([len(places) - len(ids)]), pa.array([ids], pa.list_(pa.int64())),
             pa.array([sizes], pa.list_(pa.int32())), pa.array([_pack_sorted(words)]), pa.array([_pack(places)])],
            ["window", "n_words", "doc_ids", "sizes", "words", "places"])

    return docs.select("doc_id", "text").mapInArrow(gather, WINDOWS)


def _sequence(words: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A window's words in order, and a hash of each with the word before it."""
    sequence = _unpack_sorted(words)[_unpack(places).astype(np.int64)]
    # A text's first word has START before it.  START itself makes no pair.
    pairs = np.append(START, ngram_hashes(sequence, 2))
    pairs[sequence == START] = START
    return sequence, pairs


def counts_elsewhere(windows: DataFrame) -> DataFrame:
    """(window, range, counts): how often each distinct word and pair of words of a window
    stands in all windows, in the order of their hashes."""
    ranges = RANGES_PER_PARTITION * int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array([i * ((1 << 64) // ranges + 1) for i in range(ranges)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window, words, places in zip(batch["window"], batch["words"], batch["places"]):
                sequence, pairs = _sequence(words.as_py(), places.as_py())
                keys, n = np.unique(np.concatenate([sequence, pairs[pairs != START]]), return_counts=True)
                cuts = [*np.searchsorted(keys, edges).tolist(), len(keys)]
                rows = [(window.as_py(), i, _pack_sorted(keys[a:b]), _pack(n[a:b]))
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    ["window", "range", "keys", "n"])

    def add(group: pa.Table) -> pa.Table:
        keys = [_unpack_sorted(k.as_py()) for k in group["keys"]]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, np.concatenate([_unpack(n.as_py()) for n in group["n"]]))[place]
        parts = np.split(sums, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"window": group["window"], "range": group["range"], "counts": pa.array(map(_pack, parts), pa.binary())})

    return (windows.select("window", "words", "places").mapInArrow(count, "window long, range int, keys binary, n binary")
            .groupBy("range").applyInArrow(add, "window long, range int, counts binary"))


def _times(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often each item stands in its own document."""
    _, at, n = np.unique(doc << 32 | place, return_inverse=True, return_counts=True)
    return n[at]


def score_documents(docs: DataFrame) -> DataFrame:
    """How predictable each document's words are from the rest of the corpus.

    A word's score is the share of its predecessor's occurrences that it follows,
    counted in all other documents; if it never does there, 0.4 times its own
    share of all words, also counted in the others, or as if one of them had it
    once.  Documents with the same doc_id are one.  Returns doc_id, n_words and score, the mean natural
    logarithm over the document's words (null without words).

    Every word and every two words in a row are counted, however rare.  Windows of
    documents send each of theirs once, packed by range of hashes, and get back how
    often it stands in the corpus.
    """
    seen = Observation()
    windows = materialize(word_windows(docs).observe(seen, F.sum("n_words").alias("total")), "word-windows")
    total = max(1, seen.get["total"] or 0)

    def score(window: pa.Table, counts: pa.Table) -> pa.Table:
        sequence, pairs = _sequence(window["words"][0].as_py(), window["places"][0].as_py())
        is_word = sequence != START
        _, place = np.unique(np.concatenate([sequence, pairs[is_word]]), return_inverse=True)
        everywhere = np.concatenate([_unpack(c.as_py()) for c in counts.sort_by("range")["counts"]]).astype(np.int64)
        sizes = window["sizes"][0].values.to_numpy()
        doc = np.repeat(np.arange(len(sizes)), sizes)[is_word]
        single, pair = place[:len(sequence)], place[len(sequence):]
        before, word = single[:-1][is_word[1:]], single[is_word]
        elsewhere = everywhere[pair] - _times(doc, pair)
        alone = BACKOFF * np.maximum(everywhere[word] - _times(doc, word), 1) / total
        logarithm = np.log(np.where(elsewhere > 0, elsewhere / everywhere[before], alone))
        return pa.table({"scored_id": window["doc_ids"][0].values, "n_words": pa.array(sizes - 1, pa.int64()),
                         "sum": np.bincount(doc, logarithm, len(sizes)).astype(np.float64)})

    scored = (windows.groupBy("window").cogroup(counts_elsewhere(windows).groupBy("window"))
              .applyInArrow(score, "scored_id long, n_words long, sum double")
              .groupBy("scored_id").agg(F.sum("n_words").alias("n_words"), F.sum("sum").alias("sum")))
    return docs.select("doc_id").join(scored, F.col("doc_id") == F.col("scored_id"), "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backoff scores of all ``documents``, to find text unlike the rest or much like it."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
