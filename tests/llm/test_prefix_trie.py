import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazewatch.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def conversations(seed, n=300):
    """Made-up turns with shared openings, copies, one long conversation, NULLs and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        said = [("user", "hello" if rng.random() < 0.5 else "h" * rng.randrange(3))]
        said += [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "ä€", "", None])) for _ in range(rng.randrange(5))]
        rows += [(3 * conv - 40, turn, *one) for turn, one in enumerate(said)]
    rows += [(7001, turn, "user", f"t{turn % 5}") for turn in range(150)] + [(7002, turn, "user", f"t{turn % 5}") for turn in range(90)]
    rows += [(8000, None, "system", "first"), (8000, 0, "user", "hello"), (8001, 5, "user", "x"), (8001, 5, "user", "x"), (None, 0, "user", "no id")]
    return [(*row, "extra") for row in rows]


def expected(rows, others=()):
    told = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {conv: tuple((role, text) for *_, role, text in sorted(said)) for conv, said in told.items()} | {conv: () for conv in others}
    members = defaultdict(list)
    for conv, said in told.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    below = defaultdict(set)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].add(node)
    has_child = {node[:-1] for node in members if node}
    return sorted((
        min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
        sum(len(other) == len(node) + 1 for other in below[node]), sum(other not in has_child for other in below[node]),
        sum((len(members[other]) - 1) * len(other[-1][1]) for other in below[node] if other),
        hashlib.sha256(",".join(map(str, sorted(c for c in members[node] if told[c] == node))).encode()).hexdigest(),
    ) for node in members)


@pytest.mark.parametrize("part_paths", [10_000, 25])
def test_nodes_equal_those_of_all_openings_compared(spark, monkeypatch, part_paths):
    monkeypatch.setattr(prefix_trie, "PART_PATHS", part_paths)
    monkeypatch.setattr(prefix_trie, "BATCH_PATHS", 7)
    rows = conversations(part_paths)
    turns = spark.createDataFrame(rows, SCHEMA)
    others = spark.createDataFrame([(9000,), (9001,), (None,), (9000,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, others.unionByName(turns.select("conv_id"))).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, (9000, 9001))


def test_conversations_alone_and_none_at_all(spark):
    turns = spark.createDataFrame(conversations(3, 5), SCHEMA)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    only = prefix_trie.prefix_trie(turns.limit(0), turns.select(F.lit(5).cast("long").alias("conv_id"))).collect()
    assert [tuple(r)[:7] for r in only] == [(5, 0, None, 1, 0, 1, 0)]


def test_search_finds_the_exit_of_every_path():
    rng = random.Random(1)
    paths = [b"".join(bytes([rng.randrange(2)]) * prefix_trie.SYMBOL for _ in range(rng.randrange(40))) for _ in range(400)]
    trie = prefix_trie.ZFastTrie()
    for at in range(0, 400, 50):
        for path, node in zip(paths[at:at + 50], trie.insert(paths[at:at + 50])):
            assert trie.path[node][:prefix_trie.SYMBOL * trie.depth[node]] == path
        for path in paths:
            node, shared = trie.locate(path)
            assert shared == max(prefix_trie.common(path, other) for other in paths[:at + 50])
            assert trie.depth[trie.parent[node]] < shared or not node or shared == trie.depth[node]
