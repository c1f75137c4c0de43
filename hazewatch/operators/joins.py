"""Joins against dimension-sized inputs with a checked broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only when it holds at most ``max_rows`` rows.

    Counting is one cheap job over a stored or checkpointed dimension. Above
    the bound the plain DataFrame is returned, so the join falls back to a
    shuffle join (sort-merge, with adaptive skew handling).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def star_join(fact: DataFrame, dates: DataFrame, locations: DataFrame, max_rows: int) -> DataFrame:
    """Inner join of the fact to both dimensions on their hash keys.

    A dimension of at most ``max_rows`` rows is broadcast, so the fact is not
    shuffled; above that the join falls back to sort-merge. A location key
    shared by several rows of ``locations`` pairs each fact row with each of them.
    """
    dates, locations = bounded_broadcast(dates, max_rows), bounded_broadcast(locations, max_rows)
    return fact.join(dates, F.col("date_fk") == F.col("date_pk")).join(locations, F.col("location_fk") == F.col("location_pk"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate so later counts and joins reuse it.

    Uses a reliable checkpoint in the session's checkpoint directory when one
    is set (survives executor loss); otherwise fills a cache.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached


def number_groups(df: DataFrame, columns: tuple[str, ...], name: str, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with a number ``name`` in place of ``columns``, and the table of numbers.

    Equal values, NULL equal to NULL, have the same number. Grouping by the
    number moves and sorts far less than grouping by several text columns.
    """
    groups = bounded_broadcast(cut_lineage(df.select(*columns).distinct().withColumn(name, F.monotonically_increasing_id())), max_rows)
    same = reduce(lambda a, b: a & b, [F.col(f"_row.{c}").eqNullSafe(F.col(f"_group.{c}")) for c in columns])
    rest = [F.col(f"_row.{c}") for c in df.columns if c not in columns]
    return df.alias("_row").join(groups.alias("_group"), same).select(*rest, F.col(f"_group.{name}")), groups
