import random
from collections import Counter

import numpy as np
import pytest

from hazewatch.llm import repeats
from hazewatch.llm.suffix_merge import common_prefixes, front_coded, merge_runs


def naive(texts, length=200):
    data = [(t or "").encode() for t in texts]
    times = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    result = []
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if times[b[i : i + length]] > 1:
                gone[i : i + length] = True
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        result.append((len(b), int(gone.sum()), [tuple(x) for x in edge.reshape(-1, 2).tolist()], bytes(np.frombuffer(b, np.uint8)[~gone])))
    return result


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rng = random.Random(1)
    for turn in range(200):
        runs = [sorted(bytes(rng.choice(b"ab" if turn % 2 else b"a\0\xff") for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 7))]
        order, common = merge_runs([front_coded(run) for run in runs])
        merged = [runs[run][i] for run, i in order]
        assert merged == sorted(sum(runs, [])) and common == common_prefixes(merged).tolist()
    assert merge_runs([]) == ([], [])


@pytest.mark.parametrize("part, crowded, held", [(20_000, 2_000, 200_000), (7, 5, 10), (20_000, 1, 200_000)])
def test_every_repeated_byte_and_no_other_goes(spark, docs, monkeypatch, part, crowded, held):
    monkeypatch.setattr(repeats, "MERGED_SUFFIXES", part)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "HELD_SUFFIXES", held)
    rng = random.Random(4)
    texts = [r.text for r in docs.collect()]
    body = "".join(rng.choice("abcd ") for _ in range(900))
    # pieces of one passage, cut and edited at random, next to each other and far apart
    for _ in range(40):
        a = rng.randrange(700)
        piece = body[a : a + rng.randrange(190, 420)]
        if rng.random() < 0.5:
            at = rng.randrange(len(piece))
            piece = piece[:at] + "#" + piece[at + 1 :]
        texts.append("".join(rng.choice("xy") for _ in range(rng.randrange(3))) + piece + rng.choice(["", body[:230], "é" * rng.randrange(90, 110), "z"]))
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, repeats int")
    got = {r.doc_id: (r.repeats.n_bytes, r.repeats.n_removed, [tuple(s) for s in r.repeats.spans], bytes(r.repeats.kept)) for r in repeats.cut_repeats(frame).collect()}
    assert got == dict(enumerate(naive(texts)))
    assert repeats.cut_repeats(frame.limit(0)).count() == 0


def test_very_long_texts(spark):
    rng = random.Random(8)
    long = "".join(map(chr, rng.choices(range(97, 123), k=700_000)))
    texts = [long, "0" + long[250_000:300_000], long[-300:] + long[:300]]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.repeats.spans] for r in repeats.cut_repeats(frame).collect()}
    assert got == {0: [(0, 300), (250_000, 300_000), (699_700, 700_000)], 1: [(1, 50_001)], 2: [(0, 600)]}


def test_near_copies_are_not_spelled_out_window_by_window(spark, monkeypatch):
    rows = {}

    def counted(df, label):
        table = stored(df, label)
        rows[label] = max(rows.get(label, 0), table.count())
        return table

    stored = repeats.stored
    monkeypatch.setattr(repeats, "stored", counted)
    monkeypatch.setattr(repeats, "CROWDED", 20)
    rng = random.Random(3)
    body = "".join(rng.choices("abcdefgh ", k=600))
    texts = []
    for _ in range(150):
        at = rng.randrange(len(body))
        texts.append(body[:at] + "".join(rng.choices("XYZ", k=6)) + body[at:])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.repeats.spans] for r in repeats.cut_repeats(frame).collect()}
    assert got == {i: spans for i, (_, _, spans, _) in enumerate(naive(texts))}
    assert max(rows.values()) <= 3 * rows["suffixes"]
