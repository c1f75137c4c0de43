"""Keep documents that read like trusted text: simple rules, then a hashed n-gram likelihood ratio."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed into; tables of this size are all that reaches the driver.
BUCKETS = 1 << 14

#: Bytes in an n-gram.
GRAM = 4

#: Labelled documents at most, of good and of bad quality each, on which the trusted model and the threshold are fitted.
LABELLED_ROWS = 10_000

#: Part of the trusted documents that the threshold keeps at least.
KEEP = 0.998

#: Characters that are hashed at a time.
AT_A_TIME = 1 << 20

_SPACE = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"


def text_measures(text: str | None, code: dict[bytes, int]) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; all 0 for NULL.

    ``code`` numbers words as they come up and may be shared between texts.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        ids = np.array([code.setdefault(word, len(code)) for word in words], dtype=np.int64)
        if len(code) >= 1 << 21:  # three numbers must fit into 63 bits
            ids = np.unique(ids, return_inverse=True)[1]
        windows = (ids[:-2] << 42) | (ids[1:-1] << 21) | ids[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(len(words), bool)
        again = np.union1d(order[1:][same], order[:-1][same])
        for shift in range(3):
            twice[again + shift] = True
        repeated = int(twice.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte n-gram of the texts laid end to end, and where each text's n-grams begin and end.

    N-grams do not cross texts; a text shorter than GRAM bytes has none.
    """
    data = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    ends = np.cumsum([len(one) for one in data], dtype=np.int64)
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    n = max(len(joined) - GRAM + 1, 0)
    packed = joined[:n].copy()
    for shift in range(1, GRAM):
        packed = (packed << np.uint32(8)) | joined[shift : shift + n]
    buckets = ((packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)).astype(np.int32)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    return buckets, np.stack([starts, np.maximum(ends - GRAM + 1, starts)], 1) if len(ends) else np.empty((0, 2), np.int64)


def few_at_a_time(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in turn, in lists of at most AT_A_TIME characters or of one longer text; keeps hashing within a task's memory."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text or "") > AT_A_TIME:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def mean_scores(texts: list[str | None], ratio: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio per n-gram of each text; 0 for a text without n-grams."""
    means = [np.zeros(0)]
    for part in few_at_a_time(texts):
        buckets, spans = gram_buckets(part)
        total = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
        means.append((total[spans[:, 1]] - total[spans[:, 0]]) / np.maximum(spans[:, 1] - spans[:, 0], 1))
    return np.concatenate(means)


def _gram_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket comes up in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in few_at_a_time(batch.column(0).to_pylist()):
                buckets, spans = gram_buckets(texts)
                within = np.zeros(len(buckets) + 1, np.int8)
                begin, end = spans[spans[:, 0] < spans[:, 1]].T
                np.add.at(within, begin, 1)
                np.add.at(within, end, -1)
                counts += np.bincount(buckets[np.cumsum(within[:-1], dtype=np.int8) > 0], minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": counts[some]})

    totals = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[totals["bucket"].to_numpy(np.int64)] = totals["n"]
    return counts


class QualityModel:
    """Log-likelihood ratio of trusted to raw text by n-gram bucket, and the least mean that passes."""

    def __init__(self, ratio: np.ndarray, threshold: float):
        self.ratio, self.threshold = ratio, threshold


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit the ratio on trusted labelled documents and the whole corpus.

    ``labels`` holds the document id, ``quality`` (1: good) and ``toxic``.
    Documents labelled good and not toxic are trusted. The raw model counts
    every document; the trusted one a fixed sample of LABELLED_ROWS at most.
    The threshold is the score that best parts good from bad labelled
    documents, but never above what KEEP of the good ones reach. Without
    labels of either kind every document passes.
    """
    sample = lambda rows: rows.select(doc_id).distinct().orderBy(F.xxhash64(doc_id), doc_id).limit(LABELLED_ROWS)
    good = sample(labels.where("quality = 1 and coalesce(toxic, 0) = 0")).withColumn("good", F.lit(True))
    bad = sample(labels.where("quality = 0")).withColumn("good", F.lit(False))
    labelled = docs.select(doc_id, text).join(F.broadcast(good.unionByName(bad)), doc_id)
    trusted, raw = _gram_counts(labelled.where("good"), text), _gram_counts(docs, text)
    smooth = lambda counts: (counts + 1) / (counts.sum() + BUCKETS)
    ratio = np.log(smooth(trusted)) - np.log(smooth(raw)) if trusted.any() else np.zeros(BUCKETS)
    scores = labelled.select("good", quality_score(F.col(text), ratio).alias("score")).toPandas()
    high, low = (np.sort(scores["score"][scores["good"] == kind].to_numpy(float)) for kind in (True, False))
    if not len(high) or not len(low):
        return QualityModel(ratio, -np.inf)
    cuts = np.concatenate([high, low])
    kept = 1 - np.searchsorted(high, cuts) / len(high)
    dropped = np.searchsorted(low, cuts) / len(low)
    best = np.where(kept >= KEEP, kept + dropped, -1.0)
    return QualityModel(ratio, float(cuts[best.argmax()]))


def quality_score(text: Column, ratio: np.ndarray) -> Column:
    """``mean_scores`` as a column."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(mean_scores(texts.tolist(), ratio))

    return score(text)


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add a column ``quality`` with each whole text's measures and verdict.

    Its fields: ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, the words in three-word windows found twice or
    more; ``base_failed`` for fewer than 50 words or over half of them
    repeated; ``score``, the mean log-likelihood ratio; and ``kept``, false if
    ``base_failed`` or the score is below the model's threshold. A NULL or
    empty text fails. A column of ``docs`` named ``quality`` is replaced.
    """
    ratio, threshold = model.ratio, model.threshold

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            texts, code = series.tolist(), {}
            rows = pd.DataFrame([text_measures(one, code) for one in texts],
                                columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], dtype="int64")
            rows["base_failed"] = (rows.n_words < 50) | (100 * rows.n_repeat_words > 50 * rows.n_words)
            rows["score"] = mean_scores(texts, ratio)
            rows["kept"] = ~rows.base_failed & (rows.score >= threshold)
            yield rows

    return docs.withColumn("quality", judge(F.col(text)))
