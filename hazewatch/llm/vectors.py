"""Near-duplicate vectors within classes, found through an inverted multi-index and confirmed by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.llm.components import connected_components
from hazewatch.llm.tables import stored

#: Vectors at most on which the codebooks and the number of visited cells are fitted.
SAMPLE_ROWS = 20_000

#: Vectors for each cell of the grid.
CELL_ROWS = 64

#: Vectors of one cell that are compared with each other at a time.
BLOCK_ROWS = 2048

#: Comparisons that cost as much as taking a vector to one more cell.
VISIT_COST = 1000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each codeword."""
    return (points**2).sum(1)[:, None] - 2 * points @ book.T + (book**2).sum(1)[None]


def fit_codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means; fewer than ``size`` if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    book = distinct[rng.choice(len(distinct), min(size, len(distinct)), replace=False)]
    for _ in range(rounds):
        own = _nearest(points, book).argmin(1)
        total = np.zeros_like(book)
        np.add.at(total, own, points)
        n = np.bincount(own, minlength=len(book))
        book = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], book)
    return book


def merge_codewords(book: np.ndarray, points: np.ndarray, apart: float) -> np.ndarray:
    """Join codewords whose points have a mean squared distance of at most ``apart`` from each other.

    K-means places many codewords in a dense group, which would scatter near
    copies over as many cells.
    """
    distance = _nearest(points, book)
    own = distance.argmin(1)
    n = np.bincount(own, minlength=len(book))
    spread = np.bincount(own, distance.min(1), len(book)) / np.maximum(n, 1)
    between = _nearest(book, book) + spread[:, None] + spread[None]
    left, merged = n > 0, []
    for i in np.argsort(-n, kind="stable"):
        if left[i]:
            joined = left & (between[i] <= apart)
            joined[i] = True
            left &= ~joined
            merged.append(n[joined] @ book[joined] / n[joined].sum())
    return np.array(merged)


@dataclass
class MultiIndex:
    """Two codebooks, one for each half of the dimensions; their product is the grid of cells."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first.

        With the codewords of each half in order of distance, the k-th nearest
        cell stands at ranks (a, b) with a * b <= k, counted from 1. So the
        sequence is read off those few sums instead of the whole grid.
        """
        step = max(1, (1 << 22) // (visits * (1 + visits.bit_length())))
        if len(vectors) > step:
            return np.concatenate([self.cells(vectors[i : i + step], visits) for i in range(0, len(vectors), step)])
        half = vectors.shape[1] // 2
        sides = []
        for part, book in ((vectors[:, :half], self.first), (vectors[:, half:], self.second)):
            distance = _nearest(part, book)
            order = np.argsort(distance, axis=1, kind="stable")[:, :visits]
            sides.append((order, np.take_along_axis(distance, order, 1)))
        (one, near_one), (two, near_two) = sides
        ranks = np.array([(a, b) for a in range(one.shape[1]) for b in range(two.shape[1]) if (a + 1) * (b + 1) <= visits])
        sums = near_one[:, ranks[:, 0]] + near_two[:, ranks[:, 1]]
        best = np.argsort(sums, axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(one[:, ranks[:, 0]] * len(self.second) + two[:, ranks[:, 1]], best, 1)

    def places(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many visits each vector needs to reach its cell in ``cells``."""
        half = vectors.shape[1] // 2
        found = []
        for i in range(0, len(vectors), 64):
            part = vectors[i : i + 64]
            sums = _nearest(part[:, :half], self.first)[:, :, None] + _nearest(part[:, half:], self.second)[:, None]
            sums = sums.reshape(len(part), -1)
            found.append((sums <= np.take_along_axis(sums, cells[i : i + 64, None], 1)).sum(1))
        return np.concatenate(found)

    def visits_for(self, recall: float, one: np.ndarray, two: np.ndarray) -> int:
        """Visits with which ``recall`` of the pairs meet, in the home cell of either side."""
        needed = np.minimum(self.places(one, self.cells(two, 1)[:, 0]), self.places(two, self.cells(one, 1)[:, 0]))
        return int(np.sort(needed)[int(np.ceil(recall * len(needed))) - 1])


def _sample_pairs(probes: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Probes that have partners in the sample, each with one of them drawn at random."""
    one, two = [], []
    for i in range(0, len(probes), 100):
        part = probes[i : i + 100]
        near = part @ sample.T
        drawn = np.where((near >= cosine) & (near < 1 - 1e-12), rng.random(near.shape), -1.0)
        some = drawn.max(1) >= 0
        one.append(part[some])
        two.append(sample[drawn.argmax(1)[some]])
    return np.concatenate(one), np.concatenate(two)


def fit_index(sample: np.ndarray, n_vectors: int, cosine: float, recall: float = 0.99, seed: int = 7) -> MultiIndex:
    """Codebooks and the number of cells to visit so that ``recall`` of the partners are found.

    The grid grows with the number of vectors. Recall is measured on the
    hardest partners, made at exactly the least cosine from sample vectors by
    adding noise in random directions, and on the pairs that the sample holds.
    Each reaches ``recall``, however many visits that takes. Of grids with more
    or fewer codewords merged, the one with the least work is taken: a dense
    group is then compared within one cell instead of visiting many.
    """
    rng = np.random.default_rng(seed)
    sample = unit_rows(sample)
    half = sample.shape[1] // 2
    parts = sample[:, :half], sample[:, half:]
    size = int(min(256, max(2, round((n_vectors / CELL_ROWS) ** 0.5))))
    books = [fit_codebook(part, size, rng) for part in parts]
    probes = sample[rng.choice(len(sample), min(len(sample), 2000), replace=False)]
    noise = rng.standard_normal(probes.shape)
    noise = unit_rows(noise - (noise * probes).sum(1, keepdims=True) * probes)
    pairs = [(probes, cosine * probes + (1 - cosine**2) ** 0.5 * noise), _sample_pairs(probes, sample, cosine, rng)]
    fitted = {}
    for width in (0, 1, 2, 4):
        index = MultiIndex(*(merge_codewords(book, part, width * (1 - cosine)) for book, part in zip(books, parts)))
        shape = len(index.first), len(index.second)
        if shape not in fitted:
            index.visits = max(index.visits_for(recall, one, two) for one, two in pairs if len(one))
            residents = np.bincount(index.cells(sample, 1)[:, 0], minlength=shape[0] * shape[1]) * (n_vectors / len(sample))
            fitted[shape] = VISIT_COST * index.visits + residents[index.cells(probes, index.visits)].sum(1).mean(), index
    return min(fitted.values(), key=lambda found: found[0])[1]


def _spanning(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Links, no more than there are rows and columns, that hold together what the matrix ``linked`` does."""
    label = columns.astype(np.int64)
    most = np.iinfo(np.int64).max
    while True:
        own = np.where(linked, label[None], most).min(1)
        new = np.minimum(label, np.where(linked, own[:, None], most).min(0))
        if (new == label).all():
            break
        label = new
    touched = linked.any(1)
    links = np.concatenate([np.stack([rows[touched], own[touched]], 1), np.stack([columns, label], 1)])
    return links[links[:, 0] != links[:, 1]]


def _shortened(links: np.ndarray) -> np.ndarray:
    """Links from each node to the smallest that it reaches over ``links``."""
    nodes, ends = np.unique(links, return_inverse=True)
    one, two = ends.reshape(links.shape).T
    label = np.arange(len(nodes))
    while (label[one] != label[two]).any():
        least = np.minimum(label[one], label[two])
        for end in (label[one], label[two], one, two):
            np.minimum.at(label, end, least)
        label = label[label]
    return np.stack([nodes, nodes[label]], 1)[nodes[label] != nodes]


def near_vectors(embeddings: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each vector.

    Two vectors with the same label link if their cosine, in double precision,
    is at least ``cosine``. ``n_links`` counts a vector's links, ``component_id``
    is the smallest id that it reaches over links, its own included, and
    ``kept`` tells whether that is its own. NULL labels, and vectors that are
    NULL, zero, or hold NULL or non-finite components, link with nothing.
    Vectors of different dimensions don't link with each other. A repeated id
    stands for rows of their own.

    Equal vectors of a label, told by two 64-bit hashes, take part once with
    the number of their copies, so a vector that fills a third of the table
    costs no more than any other. One-dimensional vectors are equal if their
    signs are.

    Each dimension has an index of its own, fitted on SAMPLE_ROWS vectors at
    most; every vector is indexed. Dimensions with few vectors have one cell. Each visits its nearest cells and is compared there with the
    vectors at home. A pair that both sides would find is counted on one side
    only, so links need not be gathered to count them. A cell's visitors and
    residents are dealt into blocks of bounded size, and a block returns counts
    and spanning links, never all its pairs. Blocks of large cells are larger,
    since every block of visitors is sent to every block of residents.
    """
    out = [c for c in embeddings.columns if c not in ("n_links", "component_id", "kept")]
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sound = F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (length > 0)
    direction = F.when(F.size(vector) == 1, F.array(F.signum(F.get(vector, F.lit(0))))).otherwise(F.col(vector).cast("array<double>"))
    same = [F.when(sound, F.xxhash64(F.lit(seed), F.col(label), direction)) for seed in (1, 2)]
    rows = stored(embeddings.select(*out, F.monotonically_increasing_id().alias("_row"), same[0].alias("_one"), same[1].alias("_two")), "vectors")
    numbers = "array<float>" if embeddings.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    usable = rows.where("_one is not null").select(
        "_row", "_one", "_two", F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast(numbers).alias("vector"))
    distinct = stored(
        usable.groupBy("_one", "_two").agg(
            F.min("_row").alias("_row"), F.count("*").alias("copies"), F.min("id").alias("id"), F.min(F.size("vector")).alias("n_dims")),
        "distinct")
    # cells are numbered across the indexes; a dimension without an index has the cell of its negative number
    indexes, n_cells = {}, 0
    for n_dims, n_vectors in distinct.where("n_dims > 1").groupBy("n_dims").count().where(F.col("count") > CELL_ROWS).collect():
        share = int(min(1.0, SAMPLE_ROWS / n_vectors) * (1 << 30))
        drawn = distinct.where((F.col("n_dims") == n_dims) & (F.pmod(F.xxhash64("_row"), F.lit(1 << 30)) < share)).select("_row")
        sample = usable.join(F.broadcast(drawn.limit(2 * SAMPLE_ROWS)), "_row").select("vector")
        index = fit_index(np.array([r.vector for r in sample.collect()]), n_vectors, cosine)
        indexes[n_dims] = index, n_cells
        n_cells += len(index.first) * len(index.second)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector"))
            for n_dims in lengths.unique().to_pylist():
                part = batch.filter(pc.equal(lengths, n_dims))
                if n_dims in indexes:
                    index, start = indexes[n_dims]
                    matrix = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_dims)
                    cells = start + index.cells(unit_rows(matrix.astype(float)), index.visits)
                else:
                    cells = np.full((part.num_rows, 1), -n_dims)
                lists = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), cells.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["_row", "label", "vector", "copies", "cells"])

    compared = usable.select("_row", "label", "vector").join(distinct.where("n_dims > 1").select("_row", "copies"), "_row")
    kind = compared.schema["label"].dataType.simpleString()
    assigned = stored(compared.mapInArrow(assign, f"_row long, label {kind}, vector {numbers}, copies long, cells array<int>"), "cells")
    home = F.col("cells")[0]
    # how many blocks of residents and of visitors each cell needs: up to 8 of BLOCK_ROWS, then 8 or more of up to 8 * BLOCK_ROWS
    n_blocks = lambda n: F.greatest(F.least(F.ceil(F.col(n) / BLOCK_ROWS), F.lit(8)), F.ceil(F.col(n) / (8 * BLOCK_ROWS))).cast("int")
    n_home = assigned.groupBy("label", home.alias("cell")).agg(F.count("*").alias("n_home"))
    n_visit = assigned.select("label", F.explode("cells").alias("cell")).groupBy("label", "cell").agg(F.count("*").alias("n_visit"))
    blocks = n_home.join(n_visit, ["label", "cell"]).select(
        "label", "cell", n_blocks("n_home").alias("homes"), n_blocks("n_visit").alias("visitors"))
    deal = lambda n: F.pmod(F.xxhash64("_row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    residents = (
        assigned.withColumn("cell", home).join(blocks, ["label", "cell"])
        .withColumn("home_block", deal("homes")).withColumn("visit_block", every("visitors")).withColumn("resident", F.lit(True))
    )
    visitors = (
        assigned.withColumn("cell", F.explode("cells")).join(blocks, ["label", "cell"])
        .withColumn("visit_block", deal("visitors")).withColumn("home_block", every("homes")).withColumn("resident", F.lit(False))
        .withColumn("cells", F.slice("cells", 1, 1))
    )

    def compare(group: pa.Table) -> pa.Table:
        sides = []
        for side in (group.filter(pc.invert(group["resident"])), group.filter(group["resident"])):
            lists = [side[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(side), -1 if len(side) else 0) for c in ("vector", "cells")]
            sides.append((side["_row"].to_numpy(), side["copies"].to_numpy(), lists[0].astype(float), lists[1]))
        (row_a, copies_a, a, cells_a), (row_b, copies_b, b, cells_b) = sides
        norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        n_a, n_b, links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
        for i, j in product(range(0, len(a), BLOCK_ROWS), range(0, len(b), BLOCK_ROWS)):
            x, y = slice(i, i + BLOCK_ROWS), slice(j, j + BLOCK_ROWS)
            linked = a[x] @ b[y].T / (norm_a[x][:, None] * norm_b[y][None]) >= cosine
            linked &= row_a[x][:, None] != row_b[y][None]
            if not linked.any():
                continue
            links.append(_spanning(linked, row_a[x], row_b[y]))
            # residents that also visit the visitor's home meet it there: count the pair where the visitor's number is smaller
            homes, own = np.unique(cells_a[x, 0], return_inverse=True)
            visited = np.stack([(cells_b[y] == home).any(1) for home in homes])
            linked &= ~visited[own] | (row_a[x][:, None] < row_b[y][None])
            n_a[x] += linked @ copies_b[y]
            n_b[y] += copies_a[x] @ linked
        found = np.concatenate(links) if links else np.empty((0, 2), np.int64)
        if len(links) > 1:
            found = _shortened(found)
        row, n = np.concatenate([row_a, row_b]), np.concatenate([n_a, n_b])
        some = np.flatnonzero(n)
        return pa.table({
            "a": np.concatenate([row[some], found[:, 0]]),
            "b": np.concatenate([np.full(len(some), -1), found[:, 1]]),
            "n": np.concatenate([n[some], np.zeros(len(found), np.int64)]),
        })

    fields = ["label", "cell", "home_block", "visit_block", "_row", "vector", "copies", "cells", "resident"]
    found = stored(
        residents.select(*fields).unionByName(visitors.select(*fields))
        .groupBy("label", "cell", "home_block", "visit_block").applyInArrow(compare, "a long, b long, n long"),
        "compared",
    )
    counts = found.where("b < 0").groupBy(F.col("a").alias("_row")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b >= 0"), "a", "b").withColumnRenamed("node", "_row")
    grouped = distinct.join(groups, "_row", "left").withColumn("component", F.coalesce("component", "_row"))
    least = stored(grouped.groupBy("component").agg(F.min("id").alias("_least")), "least")
    told = stored(
        grouped.join(least, "component").join(counts, "_row", "left")
        .select("_one", "_two", "_least", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "told")
    return (
        rows.join(told, ["_one", "_two"], "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long")))
        .withColumn("component_id", F.coalesce("_least", F.col(vec_id).cast("long")))
        .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True)))
        .select(*out, "n_links", "component_id", "kept")
    )
