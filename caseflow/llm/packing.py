"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .tokenizing import default_tokenizer, fragments, load_encoder, ship_vocabulary

SEPARATOR = 0
# A task packs this many tokens at a time, which bounds its memory.
WINDOW_TOKENS = 1 << 22
# Underfull bins that one task merges in a round.
BINS_PER_TASK = 200_000
# Rows that a task passes on at once.
ROWS_AT_ONCE = 1 << 10
PIECES = ("doc_id long, piece int, start long, length long, tokens binary, bin long, "
          "offset long, underfull long")
MOVES = "bin long, into long, shift long, size long, underfull boolean"


def best_fit(sizes: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Best-fit decreasing: the (bin, offset) of every item, in the given order.

    Each item, largest first, goes where it leaves the least room; ties go to the
    bin that was opened or filled last.
    """
    sizes = np.asarray(sizes, np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r free places
    used: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(used)
            used.append(0)
        placed[item] = (chosen, used[chosen])
        used[chosen] += size
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return placed


def cut_pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits, else full pieces
    after a first one that takes the remainder."""
    first = length % capacity or capacity
    edges = [0, *range(first, length + 1, capacity)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _piece_batches(pieces: list[tuple], bins: np.ndarray, offsets: np.ndarray, sizes: np.ndarray,
                   most: int) -> Iterator[pa.RecordBatch]:
    """Rows of PIECES, ROWS_AT_ONCE at a time; ``underfull`` is the size of a bin that holds at
    most ``most`` tokens, else null."""
    columns = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                         "tokens": pa.binary(), "bin": pa.int64(), "offset": pa.int64(), "underfull": pa.int64()})
    for start in range(0, len(pieces), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, zip(*pieces[rows]), columns.types), pa.array(bins[rows]), pa.array(offsets[rows]),
             pa.array(sizes[rows], mask=sizes[rows] > most)], schema=columns)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                   slack: float = 0.01) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by the separator 0; a null text is an
    empty document.  Only documents longer than a sequence are cut.  Each task
    packs its own documents by best fit.  Sequences with at most ``slack`` of
    their places free are final; the others are merged, as items, by further
    best-fit rounds over ever fewer tasks.

    Returns a row per piece: doc_id, piece, start, length, tokens (little-endian
    unsigned 32-bit ids), sequence_id and offset.  Repeated rows are packed each
    time.  Reads ``doc_id`` and ``text`` only.
    """
    spark = docs.sparkSession
    vocabulary = ship_vocabulary(spark, tokenizer)
    most_room = int(capacity * slack)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, cut = load_encoder(*vocabulary.value)
        next_bin = TaskContext.get().partitionId() << 33
        held, tokens = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_bin, held, tokens
            lengths = np.array([row[3] for row in held])
            places = np.array(best_fit(lengths, capacity)).reshape(-1, 2)
            filled = np.bincount(places[:, 0], lengths).astype(np.int64)
            # A bin with at most this much may still take more.
            yield from _piece_batches(held, places[:, 0] + next_bin, places[:, 1], filled[places[:, 0]],
                                      capacity - most_room - 1)
            next_bin += len(filled)
            held, tokens = [], 0

        for batch in batches:
            # One text at a time becomes a Python string.
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id, text = doc_id.as_py(), text.as_py()
                parts = fragments(text) if cut else (text,)
                ids = np.concatenate([*map(encode, parts), [SEPARATOR]]).astype("<u4")
                for piece, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                    held.append((doc_id, piece, start, length,
                                 ids[start:start + length].tobytes()))
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    yield from packed()
        if held:
            yield from packed()

    pieces = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                         .mapInArrow(pack, PIECES), "packed-pieces")
    moves = merge_underfull(
        pieces.filter("underfull is not null").groupBy("bin")
        .agg(F.max("underfull").alias("size")), capacity, most_room)
    columns = ["doc_id", "piece", "start", "length", "tokens"]
    final = pieces.filter("underfull is null").select(
        *columns, F.col("bin").alias("sequence_id"), "offset")
    moved = pieces.filter("underfull is not null").join(moves, "bin").select(
        *columns, F.col("into").alias("sequence_id"), (F.col("offset") + F.col("shift")).alias("offset"))
    return final.unionByName(moved)


def merge_underfull(bins: DataFrame, capacity: int, most_room: int) -> DataFrame:
    """Merge underfull bins (bin, size) by best fit, round after round.

    Every round deals the bins that still have room to tasks anew, to fewer of
    them as the bins dwindle, until one task has seen all or hardly any bin finds
    a partner.  Returns where each bin goes: (bin, into, shift).
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held).sort_values(["size", "bin"], ignore_index=True)
        places = np.array(best_fit(rows["size"], capacity))
        filled = np.bincount(places[:, 0], rows["size"]).astype(np.int64)
        first = np.zeros(len(filled), np.int64)
        first[places[places[:, 1] == 0, 0]] = rows["bin"][places[:, 1] == 0]
        size = filled[places[:, 0]]
        yield pd.DataFrame({"bin": rows["bin"], "into": first[places[:, 0]], "shift": places[:, 1],
                            "size": size, "underfull": size < capacity - most_room})

    moves, open_bins, count, merge_round = None, bins, bins.count(), 0
    while True:
        tasks = max(1, -(-count // BINS_PER_TASK))
        merged = materialize(open_bins.repartition(tasks, F.xxhash64("bin", F.lit(merge_round)))
                             .mapInPandas(merge, MOVES), "merged-bins")
        if moves is None:
            moves = merged.select("bin", "into", "shift")
        else:
            step = merged.select(F.col("bin").alias("into"), F.col("into").alias("next"),
                                 F.col("shift").alias("further"))
            moves = moves.join(step, "into", "left").select(
                "bin", F.coalesce("next", "into").alias("into"),
                (F.col("shift") + F.coalesce("further", F.lit(0))).alias("shift"))
        open_bins = merged.filter("underfull and bin = into").select("bin", "size")
        left = open_bins.count()
        if tasks == 1 or left > 0.99 * count:
            return moves
        count, merge_round = left, merge_round + 1


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens, each piece with a
    checksum of its token ids in place of the ids."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            tokenizer or default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length",
                         F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
