"""The trie of conversation prefixes: what conversations share and what sharing saves.

Sorted conversations are cut into shards.  Each shard writes its trie as balanced
parentheses, where a subtree is one stretch, so sums over subtrees are differences
of cumulative arrays.  Only the first and the last path of a shard can go on in its
neighbours; these spines are merged and summed the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

SHARD_NODES = 1 << 20
BLOCK = 256
# At most this many spine nodes are sent to all executors; more are joined by shuffle.
BROADCAST_NODES = 1 << 18
ROOT_KEY = b""

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, end_key binary, key binary, parent_key binary, size long, place long")


class Parentheses:
    """Balanced parentheses of a tree given by its nodes' depths in preorder, the root's being 0.

    The excess is the number of open parentheses.  Its lowest value in each block
    lets a search skip blocks in which no subtree ends.
    """

    def __init__(self, depths: np.ndarray):
        self.depths = depths
        self.opens = 2 * np.arange(len(depths)) - depths
        steps = np.full(-(-2 * len(depths) // BLOCK) * BLOCK, -1)
        steps[self.opens] = 1
        self.excess = np.cumsum(steps)
        self.lowest = self.excess.reshape(-1, BLOCK).min(axis=1)

    def find_close(self, node: int) -> int:
        """Position of the parenthesis that closes the node."""
        start, level = self.opens[node] + 1, self.depths[node]
        block = start // BLOCK
        here = self.excess[start:(block + 1) * BLOCK] == level
        if here.any():
            return int(start + here.argmax())
        block += 1 + int((self.lowest[block + 1:] <= level).argmax())
        return int(block * BLOCK + (self.excess[block * BLOCK:(block + 1) * BLOCK] == level).argmax())

    def subtree_ends(self) -> np.ndarray:
        """For every node the number of nodes up to the end of its subtree."""
        closes = np.fromiter(map(self.find_close, range(len(self.depths))), np.int64, len(self.depths))
        return (closes + 1 + self.depths) // 2


def parents_of(depths: np.ndarray) -> np.ndarray:
    """Each node's parent; the root is its own."""
    path, parents = [0], np.zeros(len(depths), np.int64)
    for node, depth in enumerate(depths.tolist()):
        del path[depth:]
        parents[node] = path[-1] if path else 0
        path.append(node)
    return parents


def subtree_sums(nodes: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """(sums, parents) of a trie's nodes in preorder.

    Takes each node's depth and size (code points of its last text), and of
    conversations ending there and subtrees already summed and cut off below it:
    least (smallest conv_id), convs, children, leaves and saved.  Returns the last
    five for whole subtrees.
    """
    tree, parents = Parentheses(nodes["depth"]), parents_of(nodes["depth"])
    ends, starts = tree.subtree_ends(), np.arange(len(parents))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(values)]
        return total[ends] - total[starts]

    convs = below(nodes["convs"])
    children = nodes["children"] + np.bincount(parents[1:], minlength=len(parents))
    least = nodes["least"].tolist()
    for node in range(len(parents) - 1, 0, -1):
        least[parents[node]] = min(least[parents[node]], least[node])
    return {"least": np.array(least), "convs": convs, "children": children,
            "leaves": below(nodes["leaves"] + (children == 0)),
            "saved": below(nodes["saved"] + (convs - 1) * nodes["size"])}, parents


class Shard:
    """The trie of a run of sorted distinct paths."""

    def __init__(self, first_place: int):
        self.first_place = first_place
        self.path: list[bytes] = []
        # The nodes on the latest path, from the root.
        self.spine = [0]
        self.first_end = None
        self.depth, self.size, self.convs, self.least = [0], [0], [0], [np.iinfo(np.int64).max]
        self.digest, self.end_key = [ROOT_KEY], [None]

    def add(self, path: list[bytes], sizes: list[int], end_key: bytes, convs: int, least: int) -> None:
        shared = next((i for i, (a, b) in enumerate(zip(path, self.path)) if a != b), min(len(path), len(self.path)))
        del self.spine[shared + 1:]
        for depth in range(shared, len(path)):
            self.spine.append(len(self.depth))
            for column, value in ((self.depth, depth + 1), (self.size, sizes[depth]), (self.convs, 0), (
                    self.least, np.iinfo(np.int64).max), (self.digest, path[depth]), (self.end_key, None)):
                column.append(value)
        self.path = path
        self.convs[self.spine[-1]], self.least[self.spine[-1]], self.end_key[self.spine[-1]] = convs, least, end_key
        if self.first_end is None:
            self.first_end = self.spine[-1]

    def rows(self) -> pa.RecordBatch:
        """All nodes.  Those on the first and last path have a key and hold only what ends
        there or hangs below them off these paths."""
        zeros = np.zeros(len(self.depth), np.int64)
        nodes = {name: np.array(getattr(self, name), np.int64) for name in ("depth", "size", "convs", "least")}
        nodes |= {"children": zeros, "leaves": zeros, "saved": zeros}
        sums, parents = subtree_sums(nodes)
        keys: list[bytes | None] = [None] * len(parents)
        keys[0] = ROOT_KEY
        for node in {*self._upwards(parents, self.first_end), *self._upwards(parents, self.spine[-1])}:
            keys[node] = b"open"
        for node, key in enumerate(keys):
            if key and node:
                keys[node] = sha256(keys[parents[node]] + self.digest[node]).digest()
        opened = np.array([key is not None for key in keys])
        hanging = np.flatnonzero(~opened & opened[parents])
        for name, values in sums.items():
            own = nodes[name].copy()
            if name == "least":
                np.minimum.at(own, parents[hanging], values[hanging])
            else:
                np.add.at(own, parents[hanging], 1 if name == "children" else values[hanging])
            values[opened] = own[opened]
        inner = ~opened & ~opened[parents]
        return _batch(sums, nodes["depth"], parent_conv_id=pa.array(sums["least"][parents], mask=~inner),
                      end_key=self.end_key, key=keys, size=self.size, place=self.first_place + np.arange(len(parents)),
                      parent_key=[keys[p] if own is None else None for p, own in zip(parents.tolist(), keys)])

    @staticmethod
    def _upwards(parents: np.ndarray, node: int) -> Iterator[int]:
        while node:
            yield node
            node = int(parents[node])


def _batch(sums: dict[str, np.ndarray], depth: np.ndarray, **others) -> pa.RecordBatch:
    columns = {"conv_id": sums["least"], "depth": depth, "n_convs": sums["convs"], "n_children": sums["children"],
               "n_leaves": sums["leaves"], "saved_tokens": sums["saved"]} | others
    names = [column.split()[0] for column in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], pa.binary() if "key" in name else pa.int64())
                                       for name in names], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _in_shards(shard_nodes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nodes of sorted distinct paths, a shard at a time.  Places number them in order."""
        place, shard = TaskContext.get().partitionId() << 40, None
        for row in _rows(batches):
            shard = shard or Shard(place)
            shard.add(*row)
            if len(shard.depth) >= shard_nodes:
                yield shard.rows()
                place, shard = place + len(shard.depth), None
        if shard:
            yield shard.rows()

    return shards


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole sums of the spines' nodes, which come in preorder."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    column = {name: table[name] for name in table.column_names}
    names = {"least": "conv_id", "convs": "n_convs", "children": "n_children", "leaves": "n_leaves", "saved": "saved_tokens",
             "depth": "depth", "size": "size"}
    nodes = {name: column[source].to_numpy() for name, source in names.items()}
    sums, parents = subtree_sums(nodes)
    none = pa.nulls(len(table), pa.binary())
    yield _batch(sums, nodes["depth"], parent_conv_id=pa.array(sums["least"][parents], mask=nodes["depth"] == 0),
                 end_key=column["end_key"].combine_chunks(), key=column["key"].combine_chunks(), parent_key=none,
                 size=nodes["size"], place=column["place"].to_numpy())


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, sizes, end_key): digests and code points of a conversation's turns in order.

    ``end_key`` names the trie's node where the conversation ends: equal for equal
    sequences of turns.  A conversation takes some 30 bytes per turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    ordered = F.sort_array(F.collect_list(F.when(F.col("turn").isNotNull(), F.struct(
        "turn", digest.alias("digest"), F.length(text).alias("size")))))
    return turns.groupBy("conv_id").agg(ordered.alias("t")).select(
        "conv_id", F.col("t.digest").alias("path"), F.col("t.size").alias("sizes"),
        F.aggregate("t.digest", F.lit(ROOT_KEY), lambda key, d: F.unhex(F.sha2(F.concat(key, d), 256))).alias("end_key"))


def prefix_trie(paths: DataFrame, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """A row per distinct prefix of the conversations in ``paths`` (see ``conversation_paths``).

    Returns conv_id (smallest conversation with the prefix), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes of the
    subtree), saved_tokens (code points that sharing the subtree's texts saves) and
    end_key (null where no conversation ends).  Equal conversations become one path
    first.  Without conversations there is no node.  A shard ends once it has
    ``shard_nodes`` nodes, which bounds the memory of a task.
    """
    distinct = paths.groupBy("path", "sizes", "end_key").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    nodes = materialize(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _in_shards(shard_nodes), NODES), "trie-nodes")
    spines = nodes.filter("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in (
            "n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("end_key").alias("end_key"), F.first("size").alias("size"), F.min("place").alias("place"))
    merged = materialize(spines.coalesce(1).sortWithinPartitions("place").mapInArrow(_merged, NODES), "trie-spines")
    above = merged.select(F.col("key").alias("above_key"), F.col("conv_id").alias("above_id"))
    if merged.count() <= BROADCAST_NODES:
        above = F.broadcast(above)
    inner = nodes.filter("key is null").join(above, F.col("parent_key") == F.col("above_key"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    return inner.unionByName(merged, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_key")


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"end_key": [r[0] for r in rows], "ends_sha256": [r[1] for r in rows]})

    rows, key, digest = [], None, sha256()
    for end_key, conv_id in _rows(batches):
        if end_key == key:
            digest.update(b",")
        else:
            if key is not None:
                rows.append((key, digest.hexdigest()))
            key, digest = end_key, sha256()
        digest.update(str(conv_id).encode())
        if len(rows) >= 10_000:
            yield batch(rows)
            rows = []
    if key is not None:
        yield batch([*rows, (key, digest.hexdigest())])


def end_digests(paths: DataFrame) -> DataFrame:
    """(end_key, ends_sha256): SHA-256 of the comma-joined ids that end at a node, ascending.

    A digest is a chain over its ids, so one task reads them, 40 bytes each, and
    holds none.
    """
    return (paths.select("end_key", "conv_id").repartition("end_key").sortWithinPartitions("end_key", "conv_id")
            .mapInArrow(_end_digests, "end_key binary, ends_sha256 string"))


def shared_prefixes(turns: DataFrame) -> DataFrame:
    """The prefix trie of conversations, with a digest of the conversations ending at each node.

    ``turns`` has conv_id, turn, role and text.  Null roles and texts are empty.  A row
    without a turn only names its conversation, which may have no other.  Turns of
    one conversation with equal numbers stand in a fixed order.
    """
    paths = materialize(conversation_paths(turns), "conversation-paths")
    digests = end_digests(paths).withColumnRenamed("end_key", "digest_key")
    return prefix_trie(paths).join(digests, F.col("end_key") == F.col("digest_key"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
