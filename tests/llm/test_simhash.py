import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from hazewatch.llm import simhash


def naive(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits=4):
    """Smallest member reachable, by comparing all pairs."""
    own = {p: p for p in prints}

    def root(p):
        while own[p] != p:
            p = own[p]
        return p

    for a, b in itertools.combinations(sorted(set(prints)), 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
            low, high = sorted((root(a), root(b)))
            own[high] = low
    return {p: root(p) for p in own}


def test_fingerprints_and_groups_of_documents(spark, docs):
    rows = docs.collect()
    prints = docs.select("doc_id", "text", simhash.fingerprints(F.col("text")).alias("print"))
    assert all(r.print % (1 << 64) == naive(r.text) for r in prints.collect())
    root = groups([naive(r.text) for r in rows])
    least = {}
    for r in rows:
        least.setdefault(root[naive(r.text)], []).append(r.doc_id)
    want = sorted((str(r.doc_id), str(min((i for i in least[root[naive(r.text)]] if i is not None), default=None))) for r in rows)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_copies(prints).collect())
    assert got == want
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(least)
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_masks_cover_every_set_of_four_bits():
    masks = simhash.covering_masks(4)
    assert all(any(not mask & bits for mask in masks) for bits in (sum(1 << b for b in c) for c in itertools.combinations(range(64), 4)))


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_full_buckets_lose_no_link(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(5)
    prints = set()
    for _ in range(6):
        one = rng.getrandbits(64)
        for _ in range(25):
            one ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 7)))
            prints.add(one - (1 << 64) if one >> 63 else one)
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(sorted(prints))], "doc_id long, print long")
    root = groups(sorted(prints))
    ids = {p: i for i, p in enumerate(sorted(prints))}
    assert {r.print: r.component_id for r in simhash.near_copies(frame).collect()} == {p: ids[root[p]] for p in prints}
