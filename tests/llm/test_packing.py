import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hazewatch.llm import packing


def one_by_one(lengths, capacity):
    """Best-fit decreasing, a length at a time."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - length)
        else:
            room.append(capacity - length)
    return sorted(room)


@pytest.mark.parametrize("seed", range(30))
def test_best_fit_decreasing_and_its_bound(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 60))
    lengths = rng.integers(1, capacity + 1, int(rng.integers(1, 80)))
    sequence, offset = packing.best_fit_decreasing(lengths, capacity)
    room = []
    for n in range(sequence.max() + 1):
        at = 0
        for start, length in sorted(zip(offset[sequence == n], lengths[sequence == n])):
            assert start == at
            at += length
        assert at <= capacity
        room.append(capacity - at)
    assert sorted(room) == one_by_one(lengths.tolist(), capacity)
    assert packing.least_sequences(lengths, capacity) <= len(room)


def test_pieces_hold_the_ids_of_the_tokenizer(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in packing.token_pieces(docs, packing.rank_file(), capacity=100).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    expected = defaultdict(list)
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 100 + 1
        cuts = [0, *range(first, len(ids) + 1, 100)]
        expected[r.doc_id] += [(i, a, b - a, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


@pytest.mark.parametrize("pool_rows", [20_000, 50])
def test_every_piece_gets_a_place_without_gaps(spark, monkeypatch, pool_rows):
    monkeypatch.setattr(packing, "POOL_ROWS", pool_rows)
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.integers(1, 140, 600), 100).tolist()
    pieces = spark.createDataFrame([(i % 590, n, "x", "y") for i, n in enumerate(lengths)], "doc_id long, length long, offset string, open string")
    rows = packing.pack_pieces(pieces, capacity=100).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted((i % 590, n) for i, n in enumerate(lengths))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 100
    pools = -(-len(lengths) // pool_rows)  # each may leave one sequence half empty
    assert len(sequences) <= 1.02 * packing.least_sequences(np.array(lengths), 100) + pools
    assert packing.pack_pieces(pieces.limit(0)).count() == 0
