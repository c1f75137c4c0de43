import numpy as np
import pytest
from pyspark.sql import functions as F

from hazewatch.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, anchor string"


def vectors(seed, n=400, dims=40):
    """Made-up vectors around a few centres, with copies, an opposite, short, empty and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 40, (6, dims)) * np.linspace(3, 0.1, dims)
    rows = [(i, int(rng.integers(0, 3)), np.floor(centres[i % 6] + rng.normal(0, 25, dims)).tolist()) for i in range(n)]
    rows[10:14] = [(i, i % 2, rows[9][2]) for i in range(10, 14)]
    rows += [(500, 0, [-x for x in rows[0][2]]), (501, 1, rows[0][2][:7]), (502, 1, []), (503, 2, [0.0] * dims), (504, 9, rows[3][2]),
             (505, None, rows[0][2]), (506, 1, None), (507, 1, [None] * dims), (508, 1, [float("nan")]), (509, 1, [float("inf")]), (None, 1, rows[0][2])]
    return [(*row, "x", "y") for row in rows]


def expected(rows, step):
    usable = {i: (label, v) for i, label, v, *_ in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a in (i for i in usable if i % step == 0):
        score = {i: int(sum(x * y for x, y in zip(v, usable[a][1]))) for i, (_, v) in usable.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if usable[i][0] == usable[a][0]][:5]:
            hard = [i for i in best if usable[i][0] != usable[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("cell", [4096, 60])
def test_every_anchor_gets_its_hardest_negatives(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "CELL_VECTORS", cell)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell // 3)
    monkeypatch.setattr(hard_negatives, "SLICE", 16)
    rows = vectors(cell)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 4)


def test_no_vectors_and_no_anchors(spark):
    rows = spark.createDataFrame(vectors(1, 20), SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0


def test_index_leaves_out_what_cannot_matter():
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(0, 50, (500, 64)) * np.linspace(2, 0, 64))
    index, scores = hard_negatives.SuffixIndex(rows), rows[:20] @ rows.T
    for least in (scores.max() * 0.7, 0, scores.min() - 1):
        anchor, vector, score = index.at_least(rows[:20], np.full(20, least))
        assert sorted(zip(anchor, vector, score)) == [(a, v, scores[a, v]) for a, v in np.argwhere(scores >= least)]
