"""Cut passages that repeat anywhere in a corpus, byte for byte, through a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.llm.suffix_merge import common_prefixes, front_coded, merge_runs
from hazewatch.llm.tables import stored

#: Bytes from a sampled suffix's start that must repeat for it to be sorted at all.
CORE = 64

#: Bytes of text that are hashed at a time.
HASHED_BYTES = 1 << 18

#: Suffixes that one task merges.
MERGED_SUFFIXES = 20_000

#: Suffixes with the same core up to which they are merged in one task; more of them are told apart by longer cores first.
CROWDED = 2_000

#: Into how many ranges the places of a crowded core in its windows are split at a time.
SPLIT = 4

#: Suffixes that a task holds before it writes them out as runs.
HELD_SUFFIXES = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _powers(n: int, base: np.uint64) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class SuffixSampler:
    """Choose suffixes so that equal strings of ``length`` bytes have one chosen at the same place.

    In each window of ``length`` bytes the start with the smallest hash of its
    next CORE bytes is chosen, the leftmost of equals. The choice depends on
    the window's bytes alone. Windows with the same chosen suffix follow each
    other, so one row stands for all of them.
    """

    def __init__(self, length: int):
        self.length, self.reach = length, length - CORE + 1
        self.powers = _powers(0, _BASE)
        self.inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))

    def sample(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hash of the core, hash of all bytes in the suffix's windows, first window, last window, and suffix start."""
        n = len(data)
        if len(self.powers) <= n:
            self.powers, self.back = _powers(n + HASHED_BYTES, _BASE), _powers(n + HASHED_BYTES, self.inverse)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:n], dtype=np.uint64)])
        cores = _mixed((sums[CORE:] - sums[:-CORE]) * self.back[: n - CORE + 1])
        # the low bits hold the place, so that the minimum also tells where it stands
        bits = np.uint64(max(1, int(n).bit_length()))
        least = (cores >> bits << bits) | np.arange(len(cores), dtype=np.uint64)
        span = 1
        while 2 * span <= self.reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if rest := self.reach - span:
            least = np.minimum(least[:-rest], least[rest:])
        chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        edge = np.flatnonzero(chosen[1:] != chosen[:-1])
        first, last = np.concatenate([[0], edge + 1]), np.concatenate([edge, [len(chosen) - 1]])
        start = chosen[first]
        context = (sums[last + self.length] - sums[first]) * self.back[first]
        context = _mixed(context ^ _mixed(((last - first) * 256 + start - first).astype(np.uint64)))
        return cores[start].view(np.int64), context.view(np.int64), first, last, start


def _text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _sampled(docs: DataFrame, length: int) -> DataFrame:
    """Rows (core, context, doc, first, last, start) of every sampled suffix; ``docs`` has ``doc`` and ``text``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, names = SuffixSampler(length), ["core", "context", "first", "last", "start"]
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(_text_bytes(text.as_py()), np.uint8)
                # pieces overlap by one byte less than a window; a suffix chosen in both may give two rows
                for begin in range(0, max(len(data) - length + 1, 0), HASHED_BYTES):
                    columns = sampler.sample(data[begin : begin + HASHED_BYTES + length - 1])
                    columns = [*columns[:2], *(column + begin for column in columns[2:])]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(columns[0]), doc))], names=[*names, "doc"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in sample(batches):
            waiting.append(batch)
            n += batch.num_rows
            if n >= 100_000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, n = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return docs.select("doc", "text").mapInArrow(gathered, "core long, context long, first long, last long, start long, doc long")


def _surrounded(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Wanted suffixes with the bytes of all their windows in a column ``around``. Texts are shuffled here only."""
    places = stored(wanted.groupBy("doc").agg(F.collect_set(F.struct("core", "crowded", "first", "last", "start")).alias("places")), "wanted")
    schema = "core long, crowded boolean, first long, last long, start long, doc long, around binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for i, doc in enumerate(batch.column(0).to_pylist()):
                if doc in seen:  # copies of a text once
                    continue
                seen.add(doc)
                data, found = _text_bytes(batch.column(1)[i].as_py()), batch.column(2)[i].values
                for part in range(0, len(found), 1000):
                    some = found.slice(part, 1000)
                    columns = dict(zip(["core", "crowded", "first", "last", "start"], some.flatten()))
                    around = [data[first : last + length] for first, last in zip(columns["first"].to_pylist(), columns["last"].to_pylist())]
                    yield pa.RecordBatch.from_pydict(columns | {"doc": pa.array(np.full(len(some), doc)), "around": pa.array(around, pa.binary())})

    return stored(docs.select("doc", "text").join(places, "doc").select("doc", "text", "places").mapInArrow(cut, schema), "surrounded")


def _runs(suffixes: DataFrame, length: int, parts: int) -> DataFrame:
    """Each task's suffixes as sorted, front-coded runs, one or a few for each part of the core hashes."""

    def coded(suffixes: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for part, rows in suffixes.items():
            rows.sort(key=lambda row: row[0])
            strings, before, *numbers = zip(*rows)
            shared, rest, tails = front_coded(strings)
            numbers = np.array(numbers, dtype="<i8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *(pa.array([one], pa.binary()) for one in (shared, rest, tails, b"".join(before), numbers))],
                names=["part", "shared", "rest", "tails", "before", "numbers"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, n = {}, 0
        for batch in batches:
            for core, doc, first, last, start, around in zip(*(column.to_pylist() for column in batch.columns)):
                at = start - first
                suffixes.setdefault(core % parts, []).append((around[at : at + length], around[:at][::-1], doc, first, last, start))
            n += batch.num_rows
            if n >= HELD_SUFFIXES:
                yield from coded(suffixes)
                suffixes, n = {}, 0
        yield from coded(suffixes)

    return suffixes.select("core", "doc", "first", "last", "start", "around").mapInArrow(
        code, "part int, shared binary, rest binary, tails binary, before binary, numbers binary")


def _split(suffixes: DataFrame, width: int, length: int) -> DataFrame:
    """Deal the windows of each suffix into ranges in which the suffix starts at ``width`` neighbouring places.

    All windows of a range share ``length - width + 1`` bytes, which become
    its core. The narrower the range, the longer the core.
    """
    lows = F.expr(f"sequence((start - last) div {width} * {width}, start - first, {width}L)")
    ranges = suffixes.select("*", F.explode(lows).alias("low")).select(
        "*", F.greatest("low", F.expr("start - last")).alias("near"), F.least(F.expr(f"low + {width - 1}"), F.expr("start - first")).alias("far"))
    shared = F.expr(f"substring(around, int(start - low - first + 1), {length - width + 1})")
    around = F.expr(f"substring(around, int(start - far - first + 1), int({length} + far - near))")
    return ranges.select(
        F.xxhash64("low", shared).alias("core"), F.xxhash64("near", "far", around).alias("context"),
        "doc", F.expr("start - far").alias("first"), F.expr("start - near").alias("last"), "start", around.alias("around"))


def repeated_windows(after: np.ndarray, before: list[bytes], near: np.ndarray, far: np.ndarray, length: int) -> np.ndarray:
    """Which windows around sorted suffixes occur around another one too.

    ``after`` holds the common prefixes of neighbours in suffix order and
    ``before`` the reversed bytes in front of each suffix. A window that begins
    o bytes before its suffix (``near`` <= o <= ``far``) repeats if another
    suffix shares length - o bytes after its start and o bytes before it. Both
    are read off the two sorted orders: suffixes between which no neighbours
    share fewer bytes form a class. Returns a row for each suffix with a flag
    for each o.
    """
    n = len(before)
    order = np.array(sorted(range(n), key=before.__getitem__), dtype=np.int64)
    shared = common_prefixes([before[i] for i in order])
    result = np.zeros((n, int(far.max(initial=0)) + 1), bool)
    left = np.empty(n, np.int64)
    for o in range(result.shape[1]):
        some = np.flatnonzero((near <= o) & (o <= far))
        left[order] = np.cumsum(shared < o)
        pair = (np.cumsum(after < length - o) * (n + 1) + left)[some]
        _, which, times = np.unique(pair, return_inverse=True, return_counts=True)
        result[some, o] = times[which] > 1
    return result


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """Merge the runs of each part and return the windows that repeat: (doc, first, last)."""

    def merge(group: pa.Table) -> pa.Table:
        runs = group.to_pylist()
        order, common = merge_runs([(run["shared"], run["rest"], run["tails"]) for run in runs])
        numbers, before = [], []
        for run in runs:
            table = np.frombuffer(run["numbers"], "<i8").reshape(4, -1)
            numbers.append(table)
            ends = np.cumsum(table[3] - table[1]).tolist()
            before.append([run["before"][a:b] for a, b in zip([0, *ends], ends)])
        doc, first, last, start = np.array([numbers[run][:, i] for run, i in order]).T
        before = [before[run][i] for run, i in order]
        # copies of a text send the same suffix; only the first of them counts
        _, kept = np.unique(np.stack([doc, first, start]), axis=1, return_index=True)
        kept.sort()
        after = np.minimum.reduceat(np.array(common), np.concatenate([[0], kept[:-1] + 1])) if len(kept) else np.array(common)
        doc, first, last, start = doc[kept], first[kept], last[kept], start[kept]
        flags = repeated_windows(after, [before[i] for i in kept], start - last, start - first, length)
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1
        return pa.table({"doc": doc[row], "first": start[row] - end, "last": start[row] - begin})

    return runs.groupBy("part").applyInArrow(merge, "doc long, first long, last long")


def _compared(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Those whose windows all repeat, and one of each kind that shares its core with other kinds.

    The second table also tells whether the core is ``crowded``.
    """
    row = [name for name in suffixes.columns if name not in ("core", "context")]
    # stored, so that the joins below meet plain rows on both sides and Spark can split a very frequent core
    groups = stored(
        suffixes.groupBy("core").agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed"), (F.col("n") > CROWDED).alias("crowded")), "cores")
    again = stored(suffixes.join(groups, "core").select(*suffixes.columns, "mixed", "crowded"), "repeated")
    kinds = stored(
        again.where("mixed").groupBy("core", "context", "crowded").agg(F.count("*").alias("n"), F.min(F.struct(*row)).alias("one")), "kinds")
    whole = again.where("not mixed").select("doc", "first", "last").unionByName(
        again.where("mixed").join(kinds.where("n > 1").select("core", "context"), ["core", "context"]).select("doc", "first", "last"))
    return whole, kinds.select("core", "crowded", "one.*")


def repeated_places(docs: DataFrame, length: int = 200) -> DataFrame:
    """Where strings of ``length`` bytes start that also start anywhere else: (doc, first, last) runs of starts.

    ``docs`` has ``text`` and ``doc``, a 64-bit hash that tells texts apart.

    1. Suffixes are sampled so that equal strings have one at the same place.
    2. One whose first CORE bytes occur nowhere else can't be in a repeated
       string and is left out, as in duplicate detection before a string sort.
    3. Where the bytes of all its windows repeat as a whole, the windows do.
    4. Suffixes of a core found more than CROWDED times would all meet in one
       task. Their windows are split into ranges with longer cores, for which
       steps 2 and 3 are repeated, until no core is crowded. A range of one
       window is its own core, so this ends.
    5. The rest, and one of each kind from step 3 that meets them, are sorted:
       tasks exchange front-coded sorted runs, merged by loser trees that keep
       the common prefixes. These tell which windows repeat, to the byte.
    """
    whole, kinds = _compared(stored(_sampled(docs, length), "suffixes"))
    kinds, width = _surrounded(docs, kinds, length), length - CORE + 1
    merged = kinds.where("not crowded")
    while width > 1 and not (crowded := kinds.where("crowded")).isEmpty():
        width = -(-width // SPLIT)
        more, kinds = _compared(stored(_split(crowded, width, length), "ranges"))
        whole, merged = whole.unionByName(more), merged.unionByName(kinds.where("not crowded"))
    parts = max(1, -(-merged.count() // MERGED_SUFFIXES))
    return whole.distinct().unionByName(_merged(_runs(merged, length, parts), length))


def cut_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes, matches stay within a text, overlaps count, and all
    is judged on the input. Adds a column ``repeats``: ``n_bytes``,
    ``n_removed``, ``spans`` (begin and end of each maximal removed run) and
    ``kept``, the remaining bytes, which may break a character at a cut. A NULL
    or shorter text loses nothing. Repeated rows repeat each other, so all of
    them lose their text if it is long enough. A column of ``docs`` named
    ``repeats`` is replaced.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64(F.lit(length), F.col(text)))
    places = repeated_places(keyed.select(F.col("_text_key").alias("doc"), F.col(text).alias("text")), length)
    # stored, so that Spark can split the copies of a very frequent text in the join
    found = stored(
        places.groupBy(F.col("doc").alias("_text_key")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_places")),
        "places")

    @F.pandas_udf("n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept binary")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for one, starts in zip(texts, places):
            data, spans, kept, at = _text_bytes(one), [], [], 0
            for place in starts if starts is not None else ():
                begin, end = place["first"], place["last"] + length
                if spans and begin <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"begin": begin, "end": end})
            for span in spans:
                kept.append(data[at : span["begin"]])
                at = span["end"]
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), spans, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "spans", "kept"])

    return keyed.join(found, "_text_key", "left").withColumn("repeats", cut(F.col(text), F.col("_places"))).drop("_text_key", "_places")
