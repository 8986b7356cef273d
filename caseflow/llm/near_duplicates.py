"""Near-duplicate documents: an exact Jaccard join on word n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..functions.graph import connected_components
from ..session import materialize
from .words import lower_ascii, ngram_hashes, word_hashes

SHINGLE = 5
# N-grams are ordered by how often their hash bucket occurs.  The table of buckets takes
# 16 MB at any corpus size and is counted in blocks.
FREQUENCY_BITS = 24
BLOCK = 1 << 12
# Counts are held in two bytes, and passed on after so many texts.
TEXTS_AT_ONCE = 1 << 15
SUFFIX_PARTS = 256
# Shingles of more documents than this are common; they pair no documents one by one.
COMMON = 16
# Documents with common shingles are compared a block with a block.  A document takes as much
# of a block as it has shingles, and as this many more.
ROW_COST, BLOCK_COST = 1 << 8, 1 << 20
# At most this many ids (up to 32 MB) are sent to all executors; more are joined by shuffle.
BROADCAST_IDS = 1 << 20
# Prefixes are packed about so many shingles and at most so many documents at a time, into
# several ranges of hashes for each shuffle partition.
TOKENS_AT_ONCE, NODES_AT_ONCE, RANGES_PER_PARTITION = 1 << 19, 1 << 8, 4
# Python tasks turn so many rows into results at a time, however many Spark hands them at once.
ROWS_AT_ONCE = 1 << 8
MEMBER = ("doc_id", "n", "place")
SETS = "doc_id long, n long, set_key long, prefix array<long>, parts binary"


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct 5-word sequences of a text, A-Z in lower case, sorted.

    A shorter text is one sequence; without words there is none.
    """
    words = word_hashes(lower_ascii((text or "").encode("utf-8", "replace")))
    hashes = np.sort(ngram_hashes(words, min(SHINGLE, max(1, len(words)))))
    return hashes[_starts(hashes)]


def _in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ROWS_AT_ONCE at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where a sorted array holds another value than before."""
    return np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each hash bucket in a partition of texts, in compressed blocks."""
    totals, texts = np.zeros(1 << FREQUENCY_BITS, np.uint16), 0
    for batch in batches:
        # One text at a time becomes a Python string.
        for text in batch["text"]:
            np.add.at(totals, _buckets(shingles(text.as_py())), np.uint16(1))
            texts += 1
            if texts == TEXTS_AT_ONCE:
                yield _compressed(totals)
                totals[:], texts = 0, 0
    yield _compressed(totals)


def _compressed(totals: np.ndarray) -> pa.RecordBatch:
    blocks = totals.reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    counts = [zlib.compress(blocks[i].astype(np.min_scalar_type(blocks[i].max())).tobytes(), 1) for i in used]
    return pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int32()), "counts": pa.array(counts, pa.binary())})


def _add_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the counts of each block and return them as ranks, eight to a doubling."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"], batch["counts"]):
            raw = zlib.decompress(counts)
            total = totals.setdefault(block, np.zeros(BLOCK, np.uint32))
            total += np.frombuffer(raw, f"u{len(raw) // BLOCK}")
    yield pd.DataFrame({"block": list(totals), "ranks": [
        np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8).tobytes() for total in totals.values()]})


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """How common each hash bucket is over all documents: 2**FREQUENCY_BITS bytes, higher for
    more occurrences."""
    blocks = (docs.select("text").mapInArrow(_count_blocks, "block int, counts binary")
              .repartition("block").mapInPandas(_add_blocks, "block int, ranks binary"))
    ranks = np.zeros(((1 << FREQUENCY_BITS) // BLOCK, BLOCK), np.uint8)
    for row in blocks.collect():
        ranks[row["block"]] = np.frombuffer(row["ranks"], np.uint8)
    return ranks.ravel()


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, a hash of the set, its prefix and the
    sizes of 256 parts of the set.

    The prefix holds the rarest n - ceil(0.75 n) + 1 shingles.  Two sets with a
    Jaccard similarity of 0.75 or more always share one of them.  The sizes are
    bytes, and null for a set with a part of over 255 shingles.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(shingle_ranks(docs))

    columns = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "set_key": pa.int64(), "prefix": pa.list_(pa.int64()),
                         "parts": pa.binary()})

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_steps(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held = shingles(text.as_py())
                key = int.from_bytes(blake2b(held.tobytes(), digest_size=8).digest(), "big", signed=True)
                length = len(held) - -(-3 * len(held) // 4) + 1 if len(held) else 0
                order = np.lexsort((held, ranks.value[_buckets(held)]))[:length]
                parts = np.bincount((held % np.uint64(SUFFIX_PARTS)).astype(np.int64), minlength=SUFFIX_PARTS)
                rows.append((doc_id, len(held), key, held[order].view(np.int64),
                             parts.astype(np.uint8).tobytes() if parts.max() < 256 else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), columns)], schema=columns)

    return docs.select("doc_id", "text").mapInArrow(sets, SETS)


def _pack(token: np.ndarray, rows: np.ndarray) -> bytes:
    """Sorted tokens as differences, and columns of whole numbers, byte by byte so that they compress."""
    columns = np.ascontiguousarray(np.vstack([np.diff(token, prepend=np.uint64(0)), rows.astype(np.uint64)]))
    planes = columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zlib.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    """The tokens and columns given to ``_pack``, a row each."""
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(1 + len(MEMBER), 8, -1)
    columns = planes.transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
    columns[0] = np.cumsum(columns[0], dtype=np.uint64)
    return columns


def _packed_members(prefixes: pd.DataFrame, ranges: int) -> Iterator[tuple[int, bool, bytes]]:
    """Prefix shingles with their documents, packed by range of hashes: (range, shared, rows).

    Shingles that several of these documents have are known to be shared.  Their rows
    go to any range, and only a mark (a row of zeros) to their own, so that a very
    common shingle burdens no range.
    """
    sizes = prefixes["prefix"].map(len).to_numpy()
    token = np.concatenate([*prefixes["prefix"]]).view(np.uint64)
    place = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(token)
    token, rows = token[order], np.vstack([
        np.repeat(prefixes["doc_id"].to_numpy(), sizes), np.repeat(prefixes["n"].to_numpy(), sizes), place])[:, order]
    first = _starts(token)
    shared = ~(first & np.append(first[1:], True))
    if shared.any():
        yield int(rows[0].sum() % ranges), True, _pack(token[shared], rows[:, shared])
    token, rows = token[first], np.where(shared[first], 0, rows[:, first])
    width = (1 << 64) // ranges + 1
    edges = np.searchsorted(token, np.array([i * width for i in range(ranges)], np.uint64)).tolist() + [len(token)]
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        if start < end:
            yield i, False, _pack(token[start:end], rows[:, start:end])


def shared_shingles(nodes: DataFrame) -> DataFrame:
    """(token, doc_id, n, place) of the prefix shingles that more than one of ``nodes`` has.

    Most shingles stand in one document only.  They meet in packed form, a range of
    hashes at a time, and just the shared ones become rows.
    """
    ranges = RANGES_PER_PARTITION * int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), NODES_AT_ONCE):
                held.append(batch[start:start + NODES_AT_ONCE])
                size += int(held[-1]["prefix"].map(len).sum())
                if size >= TOKENS_AT_ONCE:
                    yield frame(held)
                    held, size = [], 0
        if held:
            yield frame(held)

    def frame(held: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.DataFrame(_packed_members(pd.concat(held), ranges), columns=["range", "shared", "rows"])

    def unpack(group: pd.DataFrame) -> pd.DataFrame:
        found = [_unpack(rows) for rows in group["rows"][group["shared"]]]
        if not group["shared"].all():
            others = np.hstack([_unpack(rows) for rows in group["rows"][~group["shared"]]])
            others = others[:, np.argsort(others[0])]
            first = _starts(others[0])
            found.append(others[:, ~(first & np.append(first[1:], True)) & (others[2] > 0)])
        return pd.DataFrame(np.hstack(found).view(np.int64).T, columns=["token", *MEMBER])

    return (nodes.select("doc_id", "n", "prefix").mapInPandas(pack, "range int, shared boolean, rows binary")
            .groupBy("range").applyInPandas(unpack, "token long, doc_id long, n long, place long"))


def _may_link(a: str, b: str) -> Column:
    """Length and positional filter for two sets that share a prefix shingle: at most
    the shorter part before it and the shorter part from it on can be common.

    A similarity of 0.75 needs 3/7 of both sizes in common.
    """
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.place"), F.col(f"{b}.place")
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (
        7 * (F.least(i, j) + F.least(n - i, m - j)) >= 3 * (n + m))


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct (a, b) with a < b from rows that hold two members x and y."""
    return met.filter(_may_link("x", "y")).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each shingle's members with the one of the smallest component, unless they share it."""
    hubs = members.groupBy("token").agg(F.min("member").alias("y"))
    return _pairs(members.withColumnRenamed("member", "x").join(hubs, "token")
                  .filter("x.component != y.component"))


def _held_shingles(texts: DataFrame, short: bool = False) -> DataFrame:
    """(doc_id, held): each text's sorted shingles as bytes, eight for each or the first four."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_steps(batches):
            sets = (shingles(text.as_py()) for text in batch["text"])
            held = [((s >> np.uint64(32)).astype(np.uint32) if short else s).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(held, pa.binary())], ["doc_id", "held"])

    return texts.select("doc_id", "text").mapInArrow(hashes, "doc_id long, held binary")


def _blocks(members: DataFrame) -> DataFrame:
    """(doc_id, component, block) of documents, those with the same common shingles together.

    ``members`` has a row (token, holders, doc_id, component, n) per document and common
    shingle.  Documents gather around the most common shingle within two steps.  A
    component that fills a block there has blocks of its own, which need no comparing
    with each other.
    """
    top = F.max(F.struct("holders", "token")).alias("top")
    near = members.groupBy("doc_id").agg(top)
    reach = members.join(near, "doc_id").groupBy("token").agg(F.max("top").alias("top"))
    homes = materialize(members.join(reach, "token").groupBy("doc_id", "component", "n").agg(
        F.max("top")["token"].alias("home")), "common-homes")
    parts = homes.groupBy("home", "component").agg((F.sum(F.col("n") + ROW_COST) / BLOCK_COST).alias("fill"))
    mixed = parts.filter("fill <= 1").groupBy("home").agg(F.ceil(F.sum("fill")).alias("shares"))
    alone = F.col("fill") > 1
    return homes.join(parts, ["home", "component"]).join(mixed, "home", "left").select(
        "doc_id", "component", "n", F.xxhash64(
            "home", F.when(alone, F.col("component")),
            F.when(alone, F.pmod(F.xxhash64("doc_id"), F.ceil("fill")))
            .otherwise(F.pmod(F.xxhash64("component"), "shares"))).alias("block"))


def _close_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Candidates (a, b) between two blocks of documents, or within one, by the number of short
    hashes that they have in common.  It is never below that of their shingles."""
    left, right = group["left"].iat[0], group["right"].iat[0]
    ones, others = group[group["block"] == left], group[group["block"] == right]
    ids, components, sizes = (others[c].to_numpy() for c in ("doc_id", "component", "n"))
    held = np.frombuffer(b"".join(others["held"]), np.uint32)
    order = np.argsort(held)
    held, owner = held[order], np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
    found = [np.empty((2, 0), np.int64)]
    for doc_id, component, n, own in zip(ones["doc_id"], ones["component"], ones["n"], ones["held"]):
        own = np.frombuffer(own, np.uint32)
        start, end = np.searchsorted(held, own), np.searchsorted(held, own, "right")
        met = [owner[i:j] for i, j in zip(start.tolist(), end.tolist()) if i < j]
        common = np.bincount(np.concatenate(met), minlength=len(ids)) if met else np.zeros(len(ids), np.int64)
        near = ids[(7 * common >= 3 * (n + sizes)) & (components != component) & ((left != right) | (ids > doc_id))]
        found.append(np.vstack([np.minimum(near, doc_id), np.maximum(near, doc_id)]))
    return pd.DataFrame(np.hstack(found).T, columns=["a", "b"])


def _common_pairs(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Candidates in different components among documents that share common shingles.

    ``members`` has the columns that ``_blocks`` takes.  Blocks of documents meet, not
    single ones: two with a common shingle, unless both lie in the same component.
    """
    blocks = _blocks(members)
    texts = docs.select("doc_id", "text").join(_ids(members.select("doc_id").distinct()), F.col("doc_id") == F.col("id"))
    sets = materialize(_held_shingles(texts, short=True).join(blocks, "doc_id"), "common-sets")
    starts = materialize(members.select("doc_id", "token").join(sets.select("doc_id", "component", "block"), "doc_id")
                         .groupBy("token", "block").agg(F.min("component").alias("low"), F.max("component").alias("high")),
                         "common-blocks")
    met = (starts.join(starts.toDF("token", "other", "least", "most"), "token")
           .filter((F.col("block") <= F.col("other")) & (F.least("low", "least") < F.greatest("high", "most")))
           .select(F.col("block").alias("left"), F.col("other").alias("right")).distinct())
    return (met.withColumn("block", F.explode(F.array_distinct(F.array("left", "right")))).join(sets, "block")
            .groupBy("left", "right").applyInPandas(_close_pairs, "a long, b long"))


def _last_pairs(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Candidates in different components: every two members of a shingle that few have, and
    those that share common shingles, compared in blocks."""
    spread = members.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("member.component").alias("low"), F.max("member.component").alias("high")).filter(
        "low < high").select("token", "holders")
    members = materialize(members.join(spread, "token"), "last-shingles")
    common = members.filter(F.col("holders") > COMMON).select(
        "token", "holders", "member.doc_id", "member.component", "member.n")
    return _all_pairs(members.filter(F.col("holders") <= COMMON).drop("holders")).union(_common_pairs(common, docs)).distinct()


def _all_pairs(members: DataFrame) -> DataFrame:
    """Every two members of a shingle that lie in different components."""
    return _pairs(members.withColumnRenamed("member", "x").join(
        members.withColumnRenamed("member", "y"), "token").filter("x.component < y.component"))


def _similar(x: bytes, y: bytes) -> bool:
    """Whether two sorted sets of hashes have a Jaccard similarity of 0.75 or more."""
    both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= 75 * (len(both) - common)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) with the sets of both, as (a, b, linked)."""
    for batch in _in_steps(batches):
        linked = [_similar(x.as_py(), y.as_py()) for x, y in zip(batch["held_a"], batch["held_b"])]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(linked, pa.bool_())], ["a", "b", "linked"])


@F.pandas_udf(BooleanType())
def _enough_common(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
    """Suffix filter: the common shingles of each part can't exceed the smaller part.

    ``sizes`` are the sums of both sets' sizes.  Sets without part sizes pass.
    """
    def test(x: bytes | None, y: bytes | None, size: int) -> bool:
        return x is None or y is None or 7 * int(np.minimum(
            np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)).sum()) >= 3 * size

    return pd.Series(map(test, left, right, sizes), dtype=bool)


def _ids(ids: DataFrame) -> DataFrame:
    """Document ids, with a component each if given, broadcast if there are few enough."""
    ids = materialize(ids.toDF(*("id", "component")[:len(ids.columns)]), "document-ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) with the columns of ``rows`` (by doc_id) for a and for b."""
    names = [c for c in rows.columns if c != "doc_id"]
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), *(
            F.col(c).alias(f"{c}_{side}") for c in names)), side)
    return pairs


def _of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose doc_id is in a pair."""
    members = _ids(pairs.select(F.explode(F.array("a", "b"))).distinct())
    return rows.join(members, F.col("doc_id") == F.col("id"), "left_semi")


def similar_links(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Which pairs (a, b) have similar sets: ``linked`` is true or false.

    Pairs that the suffix filter rejects are left out.  Only the documents of the
    others are read again, and their whole sets compared.
    """
    pairs = materialize(pairs, "candidate-pairs")
    near = materialize(
        _with_both(pairs, _of_pairs(nodes.select("doc_id", "n", "parts"), pairs))
        .filter(_enough_common("parts_a", "parts_b", F.col("n_a") + F.col("n_b"))).select("a", "b"), "near-pairs")
    sets = materialize(_held_shingles(_of_pairs(docs.select("doc_id", "text"), near)), "compared-sets")
    return _with_both(near, sets).mapInArrow(_compared, "a long, b long, linked boolean")


def similar_components(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component) of the distinct sets ``nodes`` that have a similar partner.

    Sets that share a prefix shingle are candidates.  In a first pass each is
    compared with one hub per shingle, which joins groups of near copies without
    forming all their pairs; a second pass does so between the groups that are
    left.  The last pass compares what may still link different components, so no
    link between them is lost.  Its work grows with a shingle's documents, not with
    their pairs.
    """
    index = materialize(shared_shingles(nodes), "shared-shingles")
    found = components = None
    for candidates in (_hub_pairs, _hub_pairs, lambda members: _last_pairs(members, docs)):
        members = index.withColumn("component", F.col("doc_id")) if components is None else (
            index.join(components, F.col("doc_id") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
        members = members.select("token", F.struct("component", "doc_id", "n", "place").alias("member"))
        pairs = candidates(members)
        if found is not None:
            pairs = pairs.join(found.select("a", "b"), ["a", "b"], "left_anti")
        new = materialize(similar_links(pairs, docs, nodes), "compared-pairs")
        found = new if found is None else found.union(new)
        components = connected_components(found.filter("linked").select("a", "b"))
    return components


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Groups of documents that near-duplicate links connect: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of 0.75 or more.  ``component_id`` is the smallest doc_id that can
    be reached by links, the document's own without any.  Null and empty texts
    have no shingles and no links.  ``docs`` needs a unique doc_id and text.
    Equal sets are one node (by a 64-bit hash), so exact copies cost nothing more.
    """
    sets = materialize(shingle_sets(docs), "shingle-sets")
    first = materialize(sets.filter("n > 0").groupBy(F.col("set_key").alias("key")).agg(
        F.min("doc_id").alias("first_id")), "distinct-sets")
    copies = sets.select("doc_id", "set_key").join(
        first, F.col("set_key") == F.col("key")).filter("doc_id > first_id").select("doc_id")
    nodes = sets.filter("n > 0").join(_ids(copies), F.col("doc_id") == F.col("id"), "left_anti")
    components = similar_components(docs, nodes)
    named = first.join(
        components, F.col("first_id") == F.col("node"), "left").select(
        "key", F.coalesce("component", "first_id").alias("component"))
    return (sets.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set_key")).alias("set_key"))
            .join(named, F.col("set_key") == F.col("key"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
