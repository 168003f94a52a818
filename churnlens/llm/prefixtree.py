"""The prefix tree of a set of conversations: which openings they share, and what that saves.

A node stands for one distinct opening of d turns.  Conversations are sorted by
their turns, so those under a node are neighbours, and two neighbours share as
many turns as their longest common opening.  Each block of neighbours gets its
part of the tree by union-find over these links, deepest first: joining two
components makes the node where they branch.  Nodes that only one block can
see are finished there.  What remains of a block is the path of its first and of
its last conversation; these few nodes are summed over all blocks, and corrected by
what the neighbours on both sides of a block's edge share.

No task ever holds more than one block, and a conversation that occurs a million
times is spread over as many blocks as its copies fill.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_root

#: Conversations and turns in a block at most; one longer conversation is a block of its own.
BLOCK_ROWS = 8_192
BLOCK_TURNS = 262_144
DIGEST = 16

NODE, SHARED, EDGE, ENDS = "node", "shared", "edge", "ends"
_PARTS = pa.schema([
    ("kind", pa.string()), ("block", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("member", pa.int64()),
    ("parent", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved", pa.int64()), ("ends", pa.string()), ("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("last_path", pa.binary())])
_PARTS_DDL = ("kind string, block bigint, key binary, parent_key binary, member bigint, parent bigint, depth bigint, n_convs bigint, "
              "n_children bigint, n_leaves bigint, saved bigint, ends string, path binary, sizes array<int>, last_path binary")
_NO_ENDS = sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, key: str, order: str, role: str, text: str, everyone: DataFrame | None) -> DataFrame:
    """(member, path, sizes): a conversation's turns as joined digests, and the length of each text."""
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    digest = F.md5(F.concat(F.length(by).cast("string"), F.lit(":"), by, said).cast("binary"))
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("member"), F.struct(F.col(order).alias("at"), digest.alias("turn"), F.length(said).alias("size")).alias("step"))
    if everyone is not None:
        silent = everyone.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("member"))
        rows = rows.unionByName(silent, allowMissingColumns=True)
    return rows.groupBy("member").agg(F.array_sort(F.collect_list("step")).alias("steps")).select(
        "member", F.unhex(F.array_join("steps.turn", "")).alias("path"), F.col("steps.size").alias("sizes"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * DIGEST] == b[:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each opening of a path, the empty one first."""
    running, keys = md5(), [md5().digest()]
    for at in range(0, len(path), DIGEST):
        running.update(path[at:at + DIGEST])
        keys.append(running.digest())
    return keys


class _Block:
    """The tree over some neighbouring conversations, built by union-find over what neighbours share."""

    def __init__(self, members: list[int], paths: list[bytes], sizes: list[np.ndarray]):
        n = len(members)
        self.members, self.paths = members, paths
        self.lengths = [len(p) // DIGEST for p in paths]
        self.sums = [np.concatenate([[0], np.cumsum(s, dtype=np.int64)]) for s in sizes]
        # A node starts as the end of one conversation: its depth, members, children, leaves below and savings below.
        self.depth = list(self.lengths)
        self.count, self.children, self.leaves, self.below = [1] * n, [0] * n, [1] * n, [0] * n
        self.least, self.first, self.last = list(members), list(range(n)), list(range(n))
        self.above: dict[int, int] = {}  # node -> the node it branches from
        group, top = list(range(n)), list(range(n))  # union-find over conversations; the top node of each component

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        common = [_shared_turns(paths[i - 1], paths[i]) for i in range(1, n)]
        for i in sorted(range(1, n), key=lambda i: -common[i - 1]):  # stable, so from left to right where depths tie
            left, right, at = find(i - 1), find(i), common[i - 1]
            node = top[left]
            if self.depth[node] > at:
                node = self._branch(node, at)
            if self.depth[top[right]] > at:
                self._attach(top[right], node)
            else:  # the same conversation once more
                self.count[node] += 1
                self.least[node] = min(self.least[node], self.members[i])
                self.last[node] = i
            group[right] = left
            top[left] = node
        self.top = top[find(0)]
        if self.depth[self.top]:
            self.top = self._branch(self.top, 0)

    def _branch(self, child: int, at: int) -> int:
        """A new node at depth ``at`` above a component's top node."""
        for values, value in ((self.depth, at), (self.count, 0), (self.children, 0), (self.leaves, 0), (self.below, 0),
                              (self.least, self.least[child]), (self.first, self.first[child]), (self.last, self.last[child])):
            values.append(value)
        node = len(self.depth) - 1
        self._attach(child, node)
        return node

    def _attach(self, child: int, node: int) -> None:
        if not self.children[node]:
            self.leaves[node] = 0  # it ended here alone so far
        self.above[child] = node
        self.children[node] += 1
        self.count[node] += self.count[child]
        self.leaves[node] += self.leaves[child]
        self.least[node] = min(self.least[node], self.least[child])
        self.last[node] = max(self.last[node], self.last[child])
        self.below[node] += self.saved(child, self.depth[node] + 1)

    def saved(self, node: int, depth: int) -> int:
        """Text saved by the openings of ``depth`` turns and more on the way down to and below a node."""
        sums = self.sums[self.first[node]]
        return self.below[node] + (self.count[node] - 1) * int(sums[self.depth[node]] - sums[max(depth - 1, 0)])

    def ends(self, node: int) -> list[int]:
        """The conversations that end at a node: its first ones, as they are sorted by path and then by number."""
        at, stop = self.first[node], self.first[node]
        while stop <= self.last[node] and self.lengths[stop] == self.depth[node]:
            stop += 1
        return self.members[at:stop]

    def rows(self, block: int) -> Iterator[dict]:
        """A row for each opening; those of the first and the last conversation are shared with other blocks."""
        keys = {0: _prefix_keys(self.paths[0]), len(self.paths) - 1: _prefix_keys(self.paths[-1])}

        def key_of(node: int) -> list[bytes] | None:
            return next((keys[i] for i in keys if self.first[node] <= i <= self.last[node]), None)

        for node in range(len(self.depth)):
            if node != self.top and node not in self.above:
                continue  # a copy that was counted with the one before it
            own, parent = key_of(node), self.above.get(node)
            lowest = 0 if parent is None else self.depth[parent] + 1
            outer = key_of(parent) if parent is not None else None
            ended = ",".join(map(str, self.ends(node)))
            for depth in range(self.depth[node], lowest - 1, -1):
                at_end = depth == self.depth[node]
                row = {"kind": NODE, "block": block, "member": self.least[node], "depth": depth, "n_convs": self.count[node],
                       "n_children": self.children[node] if at_end else 1, "n_leaves": self.leaves[node], "saved": self.saved(node, max(depth, 1))}
                if own is not None:
                    row |= {"kind": SHARED, "key": own[depth], "parent_key": own[depth - 1] if depth else None}
                    if at_end and ended:
                        yield {"kind": ENDS, "block": block, "key": own[depth], "ends": ended}
                else:
                    row["ends"] = sha256(ended.encode()).hexdigest() if at_end else _NO_ENDS
                    if depth > lowest:
                        row["parent"] = self.least[node]
                    elif outer is None:
                        row["parent"] = self.least[parent]
                    else:
                        row["parent_key"] = outer[depth - 1]
                yield row


def _edge_rows(before: bytes, path: bytes, sizes: np.ndarray, block: int) -> Iterator[dict]:
    """What two neighbours in different blocks share: both blocks counted these nodes, with one child and saving too many or too few."""
    shared, keys = _shared_turns(before, path), _prefix_keys(path)
    sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    extended = shared == len(before) // DIGEST  # the one before is no leaf, or the same leaf
    for depth in range(shared + 1):
        yield {"kind": EDGE, "block": block, "key": keys[depth], "parent_key": keys[depth - 1] if depth else None, "depth": depth, "n_convs": 0,
               "n_children": -int(depth < shared), "n_leaves": -int(extended), "saved": int(sums[shared] - sums[max(depth - 1, 0)])}


def _tables(rows: Iterator[dict], schema: pa.Schema = _PARTS) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= 20_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _grow(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """The parts of the tree from one range of sorted conversations."""

    def blocks() -> Iterator[tuple[list, list, list]]:
        members, paths, sizes, turns = [], [], [], 0
        for batch in batches:
            own = [np.asarray(s, dtype=np.int64) for s in batch["sizes"].to_pylist()]
            for member, path, size in zip(batch["member"].to_pylist(), batch["path"].to_pylist(), own, strict=True):
                if members and (len(members) >= block_rows or turns + len(size) > BLOCK_TURNS):
                    yield members, paths, sizes
                    members, paths, sizes, turns = [], [], [], 0
                members.append(member)
                paths.append(path)
                sizes.append(size)
                turns += len(size)
        if members:
            yield members, paths, sizes

    def rows() -> Iterator[dict]:
        number, before, first = TaskContext.get().partitionId() << 32, None, None
        for members, paths, sizes in blocks():
            if before is None:
                first = paths[0], sizes[0].tolist()
            else:
                yield from _edge_rows(before, paths[0], sizes[0], number)
            yield from _Block(members, paths, sizes).rows(number)
            before = paths[-1]
            number += 1
        if first is not None:
            yield {"kind": "range", "block": number, "path": first[0], "sizes": first[1], "last_path": before}

    return _tables(rows())


def _range_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for neighbours in different ranges."""
    return _tables(row for batch in batches for r in batch.to_pylist()
                   for row in _edge_rows(r["before"], r["path"], np.asarray(r["sizes"], dtype=np.int64), r["block"]))


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over the lists of its blocks, which come in order."""

    def rows() -> Iterator[dict]:
        key, digest = None, None
        for batch in batches:
            for row_key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if row_key == key:
                    digest.update(b"," + ends.encode())
                    continue
                if key is not None:
                    yield {"key": key, "ends": digest.hexdigest()}
                key, digest = row_key, sha256(ends.encode())
        if key is not None:
            yield {"key": key, "ends": digest.hexdigest()}

    return _tables(rows(), pa.schema([("key", pa.binary()), ("ends", pa.string())]))


def prefix_tree(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
                everyone: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A row per distinct opening of the conversations in ``turns``.

    =============== ==========================================================
    conv_id         smallest conversation that starts this way
    depth           number of turns of the opening; the root has none
    parent_conv_id  ``conv_id`` of the opening without its last turn
    n_convs         conversations that start this way
    n_children      different turns that follow
    n_leaves        openings at or below this one that nothing follows
    saved_tokens    characters that need not be processed again if each opening
                    at or below this one is processed once
    ends_sha256     SHA-256 of the ascending, comma-joined numbers of the
                    conversations that end here
    =============== ==========================================================

    Turns follow ``order``, nulls first; ties are settled by content.  Null roles
    and texts count as empty, repeated rows as repeated turns.  Turns without
    ``key`` belong to no conversation.  ``everyone`` names conversations by
    ``key``, once or more often, that may have no turns at all; they end at the
    root.  Without conversations there are no nodes.  Other columns play no part.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = turn_paths(turns, key, order, role, text, everyone)
    grown = paths.repartitionByRange(ranges, "path", "member").sortWithinPartitions("path", "member").mapInArrow(
        partial(_grow, block_rows=block_rows), _PARTS_DDL).checkpoint()

    # One row per range: its first conversation meets the last one of the range before.
    meeting = grown.where("kind = 'range'").select("block", "path", "sizes", F.lag("last_path").over(Window.orderBy("block")).alias("before"))
    edges = meeting.where("before IS NOT NULL").mapInArrow(_range_edges, _PARTS_DDL)
    shared = grown.where(F.col("kind").isin(SHARED, EDGE)).union(edges).groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("member").alias("member"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    ended = grown.where(F.col("kind") == ENDS).select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
    shared = shared.join(ended.select("key", "ends").mapInArrow(_joined_digests, "key binary, ends string"), "key", "left").checkpoint()

    known = shared.select(F.col("key").alias("parent_key"), F.col("member").alias("parent"))
    branches = shared.join(known, "parent_key", "left")
    # A node with many children has them in many blocks: each block looks its own openings up once.
    own = grown.where(F.col("kind") == SHARED).select("block", F.col("key").alias("parent_key")).join(known, "parent_key").withColumnRenamed("parent", "found")
    inner = grown.where(F.col("kind") == NODE)
    hanging = inner.where("parent_key IS NOT NULL").join(own, ["block", "parent_key"]).withColumn("parent", F.col("found"))
    columns = [F.col("member").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
               F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return branches.select(*columns).union(hanging.select(*columns)).union(inner.where("parent_key IS NULL").select(*columns))
