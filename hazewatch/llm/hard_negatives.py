"""Find, for pairs of similar vectors, vectors of other labels that score nearly as high.

Every anchor is compared with every vector, in cells of some anchors by some
vectors. A cell indexes its vectors by dimension, but only as far as needed for
a score threshold: once the rest of a vector is so short that even the longest
anchor can't reach the threshold through it, its remaining dimensions stay out.
Scores add up over the indexed dimensions, the norms of what is left bound the
rest, and only pairs that may reach the threshold are scored in full. Anchors
that found too few partners try again with a lower threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazewatch.llm.tables import stored

#: Vectors and anchors of one cell.
CELL_VECTORS = 4096
CELL_ANCHORS = 4096

#: Anchors of a cell that are scored together.
SLICE = 256

#: Dimensions that enter the index together.
STEP = 16

#: Thresholds as shares of the way from the least score of interest to the largest.
LEVELS = (0.8, 0.5, 0.2, 0.0)


class SuffixIndex:
    """Vectors by dimension, with the norm of what follows each group of ``STEP`` dimensions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rest = self.rests(vectors)

    @staticmethod
    def rests(vectors: np.ndarray) -> np.ndarray:
        """Norms of each vector from dimension 0, ``STEP``, ... on; the last is 0."""
        squares = np.add.reduceat(vectors * vectors, range(0, vectors.shape[1], STEP), axis=1)
        return np.sqrt(np.hstack([squares[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(vectors), 1))]))

    def at_least(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of an anchor and a vector whose score is ``least`` (one for each anchor) or more, with their scores."""
        anchor_rest = self.rests(anchors)
        least = least - 1e-9 * np.abs(least)  # norms are rounded, scores of whole numbers aren't
        # groups of dimensions that the index needs for each vector; the rest can't reach any threshold alone
        indexed = (self.rest * anchor_rest[:, 0].max() >= least.min()).sum(axis=1).clip(max=self.rest.shape[1] - 1)
        order = np.argsort(-indexed, kind="stable")
        indexed = indexed[order]
        scores = np.zeros((len(anchors), np.count_nonzero(indexed)))
        for group in range(indexed.max(initial=0)):
            listed = order[:np.count_nonzero(indexed > group)]  # the vectors in this group's lists come first
            part = slice(group * STEP, (group + 1) * STEP)
            scores[:, :len(listed)] += anchors[:, part] @ self.vectors[listed, part].T
        order, indexed = order[:scores.shape[1]], indexed[:scores.shape[1]]
        possible = scores + anchor_rest[:, indexed] * (self.rest[order, indexed] * (1 + 1e-9)) >= least[:, None]
        anchor, at = np.nonzero(possible)
        score = scores[anchor, at]
        for group in range(indexed.min(initial=0), self.rest.shape[1] - 1):
            open_ = np.flatnonzero(indexed[at] <= group)
            part = slice(group * STEP, (group + 1) * STEP)
            for some in np.array_split(open_, len(open_) // 100_000 + 1):
                score[some] += np.einsum("ij,ij->i", anchors[anchor[some], part], self.vectors[order[at[some]], part])
        enough = score >= least[anchor]
        return anchor[enough], order[at[enough]], score[enough]


def _first(groups: np.ndarray, n: int) -> np.ndarray:
    """Whether each element is among the first ``n`` of its run of equal ``groups``."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups))) < n


def best_in_windows(index: SuffixIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
                    anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, n: int) -> list[np.ndarray]:
    """The ``n`` best vectors in each score window of each anchor, of its own label (``same``) or of others.

    ``low`` and ``high`` hold one row of window ends for each anchor, NaN where
    it has fewer windows. Returns anchors, windows, vectors and scores.
    """
    found = []
    reach = np.sqrt((anchors * anchors).sum(axis=1)) * index.rest[:, 0].max(initial=0) + 1
    bottom = np.maximum(np.fmin.reduce(low, axis=1), -reach)
    top = np.minimum(np.fmax.reduce(high, axis=1), reach)
    open_ = np.flatnonzero(bottom <= top)
    for level in LEVELS:
        if not len(open_):
            break
        least = np.ceil(bottom[open_] + level * (top - bottom)[open_])
        anchor, vector, score = index.at_least(anchors[open_], least)
        fits = (labels[vector] == anchor_labels[open_[anchor]]) == same
        fits &= ids[vector] != anchor_ids[open_[anchor]]
        anchor, vector, score = anchor[fits], vector[fits], score[fits]
        order = np.lexsort((ids[vector], -score, anchor))
        anchor, vector, score = anchor[order], vector[order], score[order]
        filled = np.ones(len(open_), bool)
        picked = []
        for window in range(low.shape[1]):
            begin, end = low[open_, window], high[open_, window]
            inside = np.flatnonzero((score >= begin[anchor]) & (score <= end[anchor]))
            inside = inside[_first(anchor[inside], n)]
            picked.append((inside, np.full(len(inside), window)))
            enough = np.bincount(anchor[inside], minlength=len(open_)) == n
            filled &= enough | (least <= begin) | np.isnan(begin)
        filled |= level == LEVELS[-1]
        at, window = (np.concatenate(parts) for parts in zip(*picked))
        final = filled[anchor[at]]
        at, window = at[final], window[final]
        found.append((open_[anchor[at]], window, vector[at], score[at]))
        open_ = open_[~filled]
    return [np.concatenate(parts) for parts in zip(*found)] if found else [np.zeros(0, int)] * 3 + [np.zeros(0)]


def _matrix(column: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Vectors as rows, with the dimensions in ``order``; shorter ones end in zeros."""
    vectors = column.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), len(order)))
    out[np.arange(len(order)) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out[:, order]


def _cells(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, order: np.ndarray, same: bool, n: int) -> DataFrame:
    """The ``n`` best partners in every cell, for each window of each anchor (columns ``low`` and ``high``)."""
    blocks, groups = max(1, -(-n_rows // CELL_VECTORS)), max(1, -(-n_anchors // CELL_ANCHORS))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = (left.column(name).to_numpy() for name in ("vec_id", "label"))
        index = SuffixIndex(_matrix(left.column("vector"), order))
        vectors = _matrix(right.column("vector"), order)
        anchor_ids, anchor_labels = (right.column(name).to_numpy() for name in ("vec_id", "label"))
        width = max(map(len, right.column("low").to_pylist()), default=0)
        low, high = (np.array([one + [np.nan] * (width - len(one)) for one in right.column(name).to_pylist()]) for name in ("low", "high"))
        parts = []
        for at in range(0, len(vectors) if len(ids) else 0, SLICE):
            s = slice(at, at + SLICE)
            anchor, window, vector, score = best_in_windows(
                index, ids, labels, vectors[s], anchor_ids[s], anchor_labels[s], low[s], high[s], same, n)
            parts.append((anchor_ids[s][anchor], window, ids[vector], score.astype(np.int64)))
        columns = [np.concatenate(part) for part in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
        return pa.Table.from_arrays([pa.array(column, pa.int64()) for column in columns], ["anchor_id", "window", "vec_id", "score"])

    def dealt(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).cast("int").alias(own)
        own_columns = [F.col(name).alias(name) for name in df.columns]  # both sides may come from one table
        return df.select(*own_columns, place, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other)).groupBy("block", "group")

    cells = dealt(rows, "block", blocks, "group", groups).cogroup(dealt(anchors, "group", groups, "block", blocks))
    best = cells.applyInArrow(search, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` that fulfil ``is_anchor``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, whose components are
    whole numbers (floating-point embeddings are to be scaled and rounded
    first); ``label`` is a whole number too; a score is the inner product, exact below 2**53. An anchor's
    positives are its ``n_positives`` best other rows of the same label. A
    positive's hard negatives are the ``n_negatives`` best rows of other labels
    that score between ``least_percent`` and ``most_percent`` of the positive.
    Equal scores are ordered by ``vec_id``.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, take
    no part. Shorter vectors count as if they ended in zeros. Of several rows
    with one id, the least by label and vector counts. Other columns are
    ignored, and empty tables give no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = rows.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"), is_anchor.alias("anchor")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()

    # dimensions with large components first: what is left then shrinks fastest
    strength = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(F.col("col") * F.col("col")).alias("sum")).collect()
    order = np.array([r.pos for r in sorted(strength, key=lambda r: (-r["sum"], r.pos))] or [0], np.int64)
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    anywhere = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    positives = stored(_cells(rows, anywhere, n_rows, n_anchors, order, True, n_positives), "positives")
    score = F.col("score").cast("double")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.ceil(score * least_percent / 100).cast("double").alias("low"), F.floor(score * most_percent / 100).cast("double").alias("high")))).alias("w"))
    windows = windows.select("vec_id", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    negatives = _cells(rows, anchors.join(windows, "vec_id"), n_rows, n_anchors, order, False, n_negatives)
    pairs = positives.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
