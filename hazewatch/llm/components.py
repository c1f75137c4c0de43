"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("least"))
    return (
        both.join(least, "high")
        .where("low > high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.unionByName(least.withColumnRenamed("least", "low")).distinct()


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("long"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    ``links`` holds pairs of integers in ``left`` and ``right``, in any
    direction and any number of times. Returns ``node`` and ``component`` for
    every node that has a link to another node; a link to itself or with a
    NULL end counts for nothing, and an empty table gives an empty result.

    Large-star and small-star steps alternate until every node hangs on its
    component's smallest node. A step is a grouped minimum, which combines
    before the shuffle, and a join whose large keys Spark can split, so a node
    with very many links needs no task of its own. The number of rounds grows
    with the logarithm of the component size.
    """
    links = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).cast("long").alias("high"), F.least(left, right).cast("long").alias("low"))
        .distinct()
    )
    links = stored(links, "links")
    seen = None
    while (now := _checksum(links)) != seen:
        seen = now
        if not now[0]:
            break
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
