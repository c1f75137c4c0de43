import numpy as np
import pytest

from hazewatch.llm import vectors


def compared(rows, cosine):
    """Links and components by comparing all pairs."""
    links = {i: set() for i in range(len(rows))}
    sound = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) and label is not None and len(v) == 16 for _, v, label in rows]
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if sound[i] and sound[j] and la == lb:
                a64, b64 = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if a64 @ b64 / (np.linalg.norm(a64) * np.linalg.norm(b64)) >= cosine:
                    links[i].add(j)
                    links[j].add(i)
    return links


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_links_against_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((250, 16))
    near = base[:40].repeat(3, 0) + 0.09 * rng.standard_normal((120, 16))
    crowd = base[0] + 0.08 * rng.standard_normal((70, 16))
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(np.concatenate([base, near, base[5:9], crowd]))]
    rows = [(i, v, 1 if i > 370 else label) for i, v, label in rows]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [None] + [1.0] * 15, 1), (n + 3, [float("nan")] * 16, 1), (n + 4, [float("inf")] + [1.0] * 15, 1),
             (n + 5, rows[0][1], None), (n + 6, [1.0, 2.0], 1), (n + 7, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    links = compared(rows, 0.93)
    got = {r.vec_id: r for r in vectors.near_vectors(frame).collect()}
    assert len(got) == len(rows)
    total = sum(map(len, links.values()))
    found = sum(r.n_links for r in got.values())
    assert all(r.n_links <= len(links[i]) for i, r in got.items()) and found >= 0.97 * total > 0
    for i, r in got.items():
        assert r.kept == (r.component_id == i) and r.component_id <= i
        assert links[i] or r.component_id == i


def test_index_reaches_partners_in_a_dense_group():
    rng = np.random.default_rng(4)
    group = vectors.unit_rows(np.eye(64)[0] + 0.025 * rng.standard_normal((9000, 64)))
    others = vectors.unit_rows(rng.standard_normal((14000, 64)))
    index = vectors.fit_index(np.concatenate([group[:7000], others]), 1_000_000, 0.93)
    unseen = group[7000:]
    cells = index.cells(unseen, index.visits)
    meet = np.stack([(cells == home).any(1) for home in cells[:, 0]])
    near = np.triu(unseen @ unseen.T >= 0.93, 1)
    assert (meet | meet.T)[near].mean() >= 0.97


def test_copies_count_as_links_of_their_own(spark):
    rows = [(i, [1.0, 0.0, 0.0, 0.0], 1) for i in range(10, 3010)] + [(5, [1.0, 0.1, 0.0, 0.0], 1), (6, [0.0, 0.0, 1.0, 0.0], 1), (7, [1.0, 0.0, 0.0, 0.0], 2), (None, [0.0, 0.0, 1.0, 0.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(frame).collect()}
    assert all(got[i] == (3000, 5, False) for i in range(10, 3010))
    assert got[5] == (3000, 5, True) and got[7] == (0, 7, True)
    assert got[6] == (1, 6, True) and got[None][:2] == (1, 6)


def test_vectors_of_every_dimension_are_compared(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(rng.standard_normal((300, 8)))]
    wide = rng.standard_normal((100, 12)).repeat(2, 0) + 0.02 * rng.standard_normal((200, 12))
    rows += [(1000 + i, v.tolist(), 1) for i, v in enumerate(wide)]
    rows += [(2000, [1.0, 2.0], 1), (2001, [1.0, 2.1], 1), (2002, [1.0, 2.0], 1), (2003, [1.0, -2.0], 1)]
    rows += [(3000, [0.5], 1), (3001, [7.0], 1), (3002, [-1.0], 1), (3003, [-3.0], 1), (3004, [2.0], 1), (3005, [2.0], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect()}
    assert sum(got[1000 + i] == (1, 1000 + i - i % 2) for i in range(200)) >= 194
    assert [got[i] for i in range(2000, 2004)] == [(2, 2000)] * 3 + [(0, 2003)]
    assert [got[i] for i in range(3000, 3006)] == [(2, 3000), (2, 3000), (1, 3002), (1, 3002), (2, 3000), (0, 3005)]


def test_tables_without_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None, 1, "x"), (2, [0.0, 0.0], 1, "x")], "vec_id long, embedding array<float>, label int, least string")
    assert {(r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(frame).collect()} == {(0, 1, True), (0, 2, True)}
    assert vectors.near_vectors(frame.limit(0)).count() == 0
    lone = spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(lone).first().n_links == 0


def test_recall_on_the_embeddings_table(spark, monkeypatch):
    """The table holds no near copies, so pairs and a dense group are added; small cells make a large grid."""
    import os

    monkeypatch.setattr(vectors, "CELL_ROWS", 4)
    fitted, fit = [], vectors.fit_index
    monkeypatch.setattr(vectors, "fit_index", lambda *args: fitted.append(fit(*args)) or fitted[-1])
    frame = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/embeddings.parquet").select("vec_id", "embedding", "label")
    rows = [tuple(r) for r in frame.where("label is not null").collect()]
    rng = np.random.default_rng(6)
    base = vectors.unit_rows(np.array([v for _, v, _ in rows[:400]], float))
    near = base + 0.03 * rng.standard_normal(base.shape)
    group = base[0] + 0.028 * rng.standard_normal((1000, base.shape[1]))
    first = max(i for i, _, _ in rows) + 1
    rows += [(first + i, v.tolist(), rows[i][2] if i < len(near) else rows[0][2]) for i, v in enumerate(np.concatenate([near, group]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(frame).collect()}
    assert len(fitted[0].first) * len(fitted[0].second) > 4 * 64
    true = {}
    for label in {label for _, _, label in rows}:
        ids = [i for i, _, own in rows if own == label]
        m = vectors.unit_rows(np.array([v for _, v, own in rows if own == label], np.float32).astype(float))
        true |= dict(zip(ids, ((m @ m.T >= 0.93).sum(1) - 1).tolist()))
    assert all(got[i] <= n for i, n in true.items())
    for kind in ([i for i, n in true.items() if n == 1], [i for i, n in true.items() if n > 100]):
        assert len(kind) > 300 and sum(got[i] for i in kind) >= 0.97 * sum(true[i] for i in kind)
