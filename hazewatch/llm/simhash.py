"""Near-duplicate texts by 64-bit SimHash fingerprints within a maximum bit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch.llm.components import connected_components
from hazewatch.llm.tables import stored

#: Fingerprints in one bucket that a task compares with each other; fuller buckets are linked by shared neighbours.
BUCKET_ROWS = 4096


def fingerprint(text: str | None, n_words: int = 4) -> int:
    """SimHash of a text's word shingles: each bit is 1 if it is set in over half of their XXH64 hashes.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of
    fewer than ``n_words`` words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *(np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)).tolist()]
    ends = starts[n_words:] or starts[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], 42) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, n_words: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(one, n_words) for one in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks of which one misses all differing bits of any pair within ``max_bits``.

    Each bit position has a nonzero vector of ``max_bits`` + 1 binary digits,
    and each nonzero vector v makes a mask of the positions whose vector has
    an odd product with v. Up to ``max_bits`` positions leave some v that has
    an even product with all of theirs, so that mask skips them all.
    """
    n = (1 << (max_bits + 1)) - 1
    vectors = [1 + position % n for position in range(64)]
    return [sum(1 << p for p, vector in enumerate(vectors) if (vector & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that hold together what all such links would, one fewer than a group's members."""
    left, links = members.astype(np.int64).view(np.uint64), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            found, left = left[near], left[~near]
            links += [(int(np.int64(one.view(np.int64))), int(other)) for other in found.view(np.int64)]
            queue += list(found)
    return links


def _shared_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that have a common neighbour within half the distance.

    Two values within ``max_bits`` (even) meet at such a neighbour, and any two
    that do are within ``max_bits``; so each is linked to the smallest one
    there, and no pairs are compared.
    """
    one = [1 << a for a in range(64)]
    flips = {0}
    for _ in range(max_bits // 2):
        flips |= {flip ^ bit for flip in flips for bit in one}
    around = prints.withColumn("near", F.explode(F.array(*[F.lit(_signed(f)) for f in sorted(flips)]))).select(
        "print", F.col("print").bitwiseXOR(F.col("near")).alias("near"))
    least = around.groupBy("near").agg(F.min("print").alias("least"), F.count("*").alias("n")).where("n > 1")
    return around.join(least, "near").where("print != least").select(F.col("print").alias("a"), F.col("least").alias("b")).distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs within ``max_bits``.

    ``prints`` holds distinct fingerprints in ``print``. Every mask of a
    covering family makes a table keyed by the bits that it keeps, and pairs
    within the distance share a key in at least one table. A bucket of two is
    compared in place. A larger one is gathered, once its size is known to be
    at most BUCKET_ROWS, and gives spanning links only. Members of still
    fuller buckets are linked through shared neighbours, which is as exact.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(covering_masks(max_bits))])
    keyed = prints.select("print", F.explode(masks).alias("m")).select(
        "print", F.col("m.table").alias("table"), F.col("print").bitwiseAND(F.col("m.mask")).alias("key"))
    buckets = stored(
        keyed.groupBy("table", "key").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1"),
        "buckets",
    )
    pairs = buckets.where(f"n = 2 and bit_count(a ^ b) <= {max_bits}").select("a", "b")
    shared = keyed.join(buckets.where("n > 2").select("table", "key", "n"), ["table", "key"])

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def span(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(group), max_bits)] for group in groups])

    gathered = (
        shared.where(F.col("n") <= BUCKET_ROWS).groupBy("table", "key").agg(F.collect_list("print").alias("members"))
        .select(F.explode(span("members")).alias("link")).select("link.a", "link.b")
    )
    full = shared.where(F.col("n") > BUCKET_ROWS).select("print").distinct()
    return pairs.unionByName(gathered).unionByName(_shared_neighbours(full, max_bits)).distinct()


def near_copy_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Add ``group`` to rows with a ``print``: the same for all that links hold together, directly or not.

    ``prints`` is read several times, so store it first.
    """
    distinct = prints.select("print").distinct()
    joined = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    groups = distinct.join(joined, F.col("print") == F.col("node"), "left").select("print", F.coalesce("component", "print").alias("group"))
    groups = stored(groups, "groups")  # plain rows on both sides of the join, so that Spark can split a large group
    return prints.drop("group").join(groups, "print")


def near_copies(prints: DataFrame, max_bits: int = 4, doc_id: str = "doc_id") -> DataFrame:
    """Add ``component_id`` to rows with a ``print``: the smallest id reachable over links, a row's own included.

    Rows with equal fingerprints belong together; equal ids with other texts
    do not for that reason. NULL ids are passed over; a component of only
    those has a NULL id.
    """
    grouped = near_copy_groups(prints.drop("component_id"), max_bits)
    least = stored(grouped.groupBy("group").agg(F.min(doc_id).alias("component_id")), "least")
    return grouped.join(least, "group").drop("group")


def drop_near_copies(docs: DataFrame, n_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, one row of it if that repeats.

    The rows are stored with a number each, so that the choice holds for the
    same rows when they are read again.
    """
    numbered = stored(
        docs.select(*docs.columns, fingerprints(F.col(text), n_words).alias("_print"), F.monotonically_increasing_id().alias("_row")),
        "numbered",
    )
    grouped = near_copy_groups(numbered.select(F.col(doc_id).alias("id"), F.col("_print").alias("print"), "_row"), max_bits)
    first = grouped.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row"))["_row"].alias("_row"))
    return numbered.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)
