"""Find the openings that conversations share, as the nodes of a trie over their turns.

A conversation's path is the sequence of its turns, each as ``SYMBOL`` bytes: a
digest of role and text, and the text's length. Sorted paths are dealt out by
ranges, so that conversations with a common opening lie together and even a very
common one spreads over many tasks. Each task builds a Z-fast trie of its paths
and counts what lies under every node; nodes on the border between two ranges
are counted in both, and added up at the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazewatch.llm.tables import stored
from hazewatch.operators.joins import bounded_broadcast

#: Bytes of one turn in a path: 16 of the digest, 4 of the text's length.
SYMBOL = 20

#: Conversations whose paths one task puts into a trie, about.
PART_PATHS = 10_000

#: Paths that are located in the trie together before any of them is added.
BATCH_PATHS = 1_000

#: Border nodes that may be sent to every executor; more are joined by shuffling.
BROADCAST_NODES = 500_000

NO_ENDS = hashlib.sha256(b"").hexdigest()


def fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that is divisible by the largest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


def common(one: bytes, other: bytes, known: int = 0) -> int:
    """How many turns two paths have in common; the first ``known`` are."""
    low, high = known, min(len(one), len(other)) // SYMBOL
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * SYMBOL:middle * SYMBOL] == other[low * SYMBOL:middle * SYMBOL]:
            low = middle
        else:
            high = middle - 1
    return low


class ZFastTrie:
    """A trie with one node for each branch and each end, found through a table of hashed prefixes.

    Node ``i`` stands for the first ``depth[i]`` turns of ``path[i]``. Its handle
    is the prefix whose length is the fattest number between its parent's depth
    and its own, which lets a search halve the depths that are left.
    """

    def __init__(self):
        self.path, self.depth, self.parent = [b""], [0], [-1]
        self.children = [{}]
        self.handles = {}

    def _handle(self, node: int) -> bytes:
        return self.path[node][:SYMBOL * fattest(self.depth[self.parent[node]], self.depth[node])]

    def locate(self, path: bytes, node: int = 0) -> tuple[int, int]:
        """The exit node of ``path``, and how many turns it has in common with it; ``node`` is one that it passes."""
        low, high = self.depth[node], len(path) // SYMBOL
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[:SYMBOL * middle])
            if found is None:
                high = middle - 1
                continue
            shared = common(path, self.path[found][:SYMBOL * self.depth[found]], middle)
            if shared < self.depth[found]:
                return found, shared
            node, low = found, shared
        depth = self.depth[node]
        child = self.children[node].get(path[SYMBOL * depth:SYMBOL * (depth + 1)])
        if child is None:
            return node, depth
        return child, common(path, self.path[child][:SYMBOL * self.depth[child]], depth)

    def _add(self, parent: int, path: bytes, depth: int) -> int:
        node = len(self.path)
        self.path.append(path)
        self.depth.append(depth)
        self.parent.append(parent)
        self.children.append({})
        self._hang(node, parent)
        return node

    def _hang(self, node: int, parent: int) -> None:
        self.parent[node] = parent
        start = SYMBOL * self.depth[parent]
        self.children[parent][self.path[node][start:start + SYMBOL]] = node
        self.handles[self._handle(node)] = node

    def insert(self, paths: list[bytes]) -> list[int]:
        """Add paths; return the node at which each of them ends."""
        exits = [self.locate(path) for path in paths]
        passed = [node if shared == self.depth[node] else self.parent[node] for node, shared in exits]
        ends = []
        for path, node in zip(paths, passed):
            # earlier paths of the batch may have split the edge below, but the node is still passed
            node, shared = self.locate(path, node)
            if shared < self.depth[node]:
                del self.handles[self._handle(node)]
                middle = self._add(self.parent[node], path, shared)
                self._hang(node, middle)
                node = middle
            ends.append(node if len(path) == SYMBOL * shared else self._add(node, path, len(path) // SYMBOL))
        return ends


def _symbol(role: Column, text: Column) -> Column:
    """A turn's bytes as hexadecimal digits."""
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * (SYMBOL - 16), "0"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation in ``turns``. Texts are digested before they are shuffled."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digested = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", _symbol(role, text).alias("symbol")).alias("said"))
    in_order = F.transform(F.array_sort(F.collect_list("said")), lambda said: said["symbol"])
    return digested.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def _distinct_paths(paths: DataFrame, parts: int) -> DataFrame:
    """Each path once, with its range (``part``), how many conversations have it, the smallest, and a digest of all.

    Ids are gathered in lists of 4,096 at most; one task goes through the lists of
    a path without holding them together.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda one: one.cast("string")), ",")
    lists = paths.groupBy("path", F.shiftright("conv_id", 12).alias("stretch")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))

    def join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, digest, n, least = TaskContext.get().partitionId(), None, None, 0, None
        names = ["part", "path", "n", "least", "ends"]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    if path is not None:
                        done.append((part, path, n, least, digest.hexdigest()))
                    path, digest, n, least = row["path"], hashlib.sha256(), 0, row["least"]
                digest.update((("," if n else "") + row["ids"]).encode())
                n += row["n"]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
        if path is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n": [n], "least": [least], "ends": [digest.hexdigest()]})

    dealt = lists.repartitionByRange(parts, "path").sortWithinPartitions("path", "stretch")
    return stored(dealt.mapInArrow(join_lists, "part long, path binary, n long, least long, ends string"), "conversation-paths")


_NODES = """key binary, above binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,
n_leaves long, saved_tokens long, ends string, border boolean, under_border boolean"""


def _expand(rows: list[dict], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """All nodes of one range of paths, one for each depth, as rows of ``_NODES``.

    ``before`` and ``after`` are the paths next to the range. A node that
    ``before`` passes too was counted there, so only what is new counts here.
    """
    trie = ZFastTrie()
    ends = []
    for at in range(0, len(rows), BATCH_PATHS):
        ends += trie.insert([row["path"] for row in rows[at:at + BATCH_PATHS]])
    size = len(trie.path)
    n, leaves, children, saved = ([0] * size for _ in range(4))
    least, digest, edge, border = [math.inf] * size, [None] * size, [None] * size, [0] * size
    for node, row in zip(ends, rows):
        n[node], least[node], digest[node] = row["n"], row["least"], row["ends"]

    # from the leaves up: count what lies under each node, and under each depth of the edge above it
    by_depth = sorted(range(size), key=trie.depth.__getitem__)
    for node in reversed(by_depth):
        path, depth, parent = trie.path[node], trie.depth[node], trie.parent[node]
        old = 0 if before is None else common(path, before)
        next_too = 0 if after is None else common(path, after)
        border[node] = max(old, next_too)
        continued = trie.children[node] or after is not None and next_too == depth and len(after) > SYMBOL * depth
        leaves[node] += not continued
        edge[node] = []
        top = trie.depth[parent] if node else -1
        for at in range(depth, top, -1):
            length = int.from_bytes(path[SYMBOL * at - 4:SYMBOL * at], "big") if at else 0
            saved[node] += (n[node] - (at > old)) * length
            edge[node].append((at, children[node] if at == depth else int(at + 1 > old), saved[node]))
        if node:
            n[parent] += n[node]
            least[parent] = min(least[parent], least[node])
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            children[parent] += top + 1 > old

    # from the root down: a prefix's key extends the one above it
    hashes, keys = {-1: hashlib.md5()}, {-1: None}
    for node in by_depth:
        parent = trie.parent[node]
        so_far, above, over = hashes[parent].copy(), keys[parent], least[parent] if node else None
        for at, n_children, below in reversed(edge[node]):
            so_far.update(trie.path[node][SYMBOL * (at - 1):SYMBOL * at] if at else b"")
            key = so_far.digest()
            yield (key, above, at, least[node], over, n[node], n_children, leaves[node], below,
                   digest[node] if at == trie.depth[node] else None, at <= border[node], 0 < at <= border[node] + 1)
            above, over = key, least[node]
        hashes[node], keys[node] = so_far, above


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An opening is a sequence of first turns, from none at all to a whole
    conversation. Turns follow each other by ``turn`` (NULL first; equal numbers
    in a fixed order), and a NULL role or text is empty. Rows without
    ``conv_id`` are left out, repeated rows are repeated turns, other columns
    are ignored. ``conversations`` may name more ``conv_id``; those without
    turns end at the root. No conversations give no rows.

    Returns one row per opening: ``conv_id``, the smallest that starts with it;
    ``depth``, its turns; ``parent_conv_id``, the same of the opening one turn
    shorter; ``n_convs``, the conversations that start with it; ``n_children``,
    openings one turn longer; ``n_leaves``, openings under it (itself included)
    that nothing continues; ``saved_tokens``, the characters under it that need
    no second reading if shared turns are read once; and ``ends_sha256``, a
    digest of the ids of the conversations that end there.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        every = conversations.select("conv_id").where("conv_id is not null").distinct()
        paths = every.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    paths = stored(paths, "conversations")
    distinct = _distinct_paths(paths, max(1, -(-paths.count() // PART_PATHS)))

    by_part = Window.orderBy("part")  # one row for each range
    borders = distinct.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "part", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after"))
    rows = distinct.select("part", "path", "n", "least", "ends", F.lit(None).cast("binary").alias("before"), F.lit(None).cast("binary").alias("after"))
    rows = rows.unionByName(borders, allowMissingColumns=True)

    def build(table: pa.Table) -> pa.Table:
        found = table.to_pylist()
        beside = next(row for row in found if row["path"] is None)
        nodes = _expand([row for row in found if row["path"] is not None], beside["before"], beside["after"])
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*nodes), types)], names)

    names = [field.split()[0] for field in _NODES.split(",")]
    types = [{"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[field.split()[1]] for field in _NODES.split(",")]
    nodes = stored(rows.groupBy("part").applyInArrow(build, _NODES), "trie-nodes")

    border = stored(nodes.where("border").groupBy("key", "depth").agg(
        F.max("above").alias("above"), F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "border-nodes")
    above = border.select(F.col("key").alias("above"), F.col("conv_id").alias("least"))
    under = nodes.where("under_border and not border").drop("parent_conv_id").unionByName(border, allowMissingColumns=True)
    under = under.join(bounded_broadcast(above, BROADCAST_NODES), "above", "left").withColumnRenamed("least", "parent_conv_id")
    inner = nodes.where("not border and not under_border")
    return inner.unionByName(under, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
