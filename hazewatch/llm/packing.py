"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hazewatch.llm.tables import stored

#: How the byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000

#: Documents that one task packs together.
POOL_ROWS = 20_000

#: How often partitions with gaps exchange documents.
EXCHANGES = 3


class WordIds(dict):
    """Token ids of text, as little-endian 32-bit integers, remembered by word.

    The vocabulary never merges across a space that a word follows, so a text
    whose spaces all stand alone is encoded word by word.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if any(not word or word[0].isspace() for word in words):
            return self.ids(text)
        return self.ids(first) + b"".join(map(self.__getitem__, words))


def rank_file(folder: str | None = None) -> str:
    """The rank file of the public byte-level BPE vocabulary; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 2,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each whole text and an end id, cut where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (binary, little-endian 32-bit integers). Only
    longer documents are cut, into full pieces after a first one that may be
    shorter. A NULL or empty text is just the end id; repeated rows stay
    repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(ranks), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for one, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(value.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(one, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    source = docs.select(F.col(doc_id).cast("long"), F.col(text))
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of sequences, from dual-feasible functions.

    Such a function maps lengths so that whatever fits into one sequence still
    sums to at most 1; the sum over all lengths is then a bound. Two families
    are tried: one counts lengths above capacity - e whole and drops those
    below e, the other rounds down to multiples of 1 / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    for e in range(1, capacity // 2 + 1):
        value = np.where(size > capacity - e, capacity, np.where(size < e, 0, size))
        best = max(best, -(-int(counts @ value) // capacity))
    for k in range(1, 33):
        whole = (k + 1) * size % capacity == 0
        value = np.where(whole, size * k, (k + 1) * size // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length: longest first, each into the fullest sequence that has room.

    Equal lengths are placed together. The fullest sequence with room takes as
    many of them as it can before the next one does, just as one by one.
    """
    order = np.argsort(-lengths, kind="stable")
    falling = -lengths[order]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[np.ndarray]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    opened = at = 0
    while at < len(order):
        length = -int(falling[at])
        same = order[at : np.searchsorted(falling, -length, side="right")]
        at += len(same)
        gap = length
        while len(same):
            while gap <= capacity and not room[gap]:
                gap += 1
            each = min(gap, capacity) // length
            wanted = -(-len(same) // each)
            if gap > capacity:
                gap, found = capacity, np.arange(opened, opened + wanted)
                opened += wanted
            else:
                found = np.concatenate(room[gap])
                room[gap] = [found[wanted:]] if len(found) > wanted else []
                found = found[:wanted]
            now, same = same[: len(found) * each], same[len(found) * each :]
            place = np.arange(len(now))
            sequence[now] = found[place // each]
            offset[now] = capacity - gap + place % each * length
            filled = np.bincount(place // each, minlength=len(found))
            for n in np.unique(filled):
                if left := gap - int(n) * length:
                    room[left].append(found[filled == n])
            gap = length
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces of full length are sequences of their own. The others are dealt
    into pools of about POOL_ROWS, and each pool is packed best-fit decreasing.
    A pool that needs no more sequences than the lower bound is proven optimal
    and final. From the others, full sequences are final too; the documents of
    sequences with gaps are dealt anew into pools and packed again, as long as
    that saves sequences and EXCHANGES times at most. Every row is placed
    once, and other columns are carried along.
    """
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*names, F.monotonically_increasing_id().alias("_row")), "pieces")
    whole = rows.where(F.col("length") == capacity)
    done = [whole.select(*names, (F.col("_row") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    added = [StructField(name, LongType()) for name in ("sequence_id", "offset", "_open")]
    packed_type = StructType([*rows.schema.fields, *added])

    def pack(pool: pa.Table) -> pa.Table:
        lengths, row = pool["length"].to_numpy().astype(np.int64), pool["_row"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        gaps = capacity - np.bincount(sequence, weights=lengths).astype(np.int64)
        proven = len(gaps) == least_sequences(lengths, capacity)
        first = np.full(len(gaps), np.iinfo(np.int64).max)
        np.minimum.at(first, sequence, row)
        is_open = np.zeros(len(row), np.int64) if proven else (gaps[sequence] > 0).astype(np.int64)
        pool = pool.drop_columns("_pool")
        for name, values in (("sequence_id", first[sequence] * 2), ("offset", offset), ("_open", is_open)):
            pool = pool.append_column(name, pa.array(values))
        return pool

    n_sequences = lambda df: df.where("offset = 0").count()
    placed = lambda df: df.select(*names, "sequence_id", "offset")
    waiting = rows.where(F.col("length") < capacity)
    needed = None
    for turn in range(EXCHANGES + 1):
        pools = -(-waiting.count() // POOL_ROWS)
        if not pools:
            break
        dealt = waiting.select(*rows.columns, F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(pools)).alias("_pool"))
        packed = stored(dealt.groupBy("_pool").applyInArrow(pack, packed_type), "packed")
        if needed is not None and n_sequences(packed) >= needed:
            break
        done.append(placed(packed.where("_open = 0")))
        waiting = packed.where("_open = 1")
        needed = n_sequences(waiting)
        if pools == 1:
            break
    if needed:
        done.append(placed(waiting))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
