"""Allow and block URLs by rules on hosts and path prefixes."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _short_hash(expression: Column) -> Column:
    """The first 32 bits of the digest: short enough to join on, confirmed by the whole digest afterwards."""
    return F.substring(expression, 1, 8)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    A rule fits its host and every subdomain where the URL's path starts with
    the rule's path. Of several that fit, the longest wins (then the one with
    the longer host, then ``block``). ``rule`` is its host and path, or NULL
    where none fits; ``verdict`` is then ``default``. A NULL URL, or one
    without ``://``, has an empty host and path.

    Each distinct address is spelled out as its host suffixes times its path
    prefixes, of just those label counts and path lengths that rules have.
    The expressions meet the rules in an equi-join on a short hash prefix, and
    whole SHA-256 digests settle the matches. Columns of ``pages`` named like
    the four results are replaced.
    """
    spark = pages.sparkSession
    rules = sorted(set(rules))
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # the separator keeps host "a" with path "b/" apart from host "ab" with path "/"
    spell = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    table = (
        spark.createDataFrame(pa.Table.from_pylist([dict(zip(("rule_verdict", "rule_host", "rule_path"), rule)) for rule in rules]))
        .withColumn("digest", spell(F.col("rule_host"), F.col("rule_path")))
        .withColumn("short", _short_hash(F.col("digest")))
    )
    labels = sorted({host.count(".") + 1 for _, host, _ in rules})
    lengths = sorted({len(path) for _, _, path in rules})
    addresses = pages.select("host", "path").distinct()
    spelled = (
        addresses.withColumn("n_labels", F.size(F.split("host", r"\.")))
        .withColumn("suffix_labels", F.explode(F.array(*map(F.lit, labels))))
        .where("suffix_labels <= n_labels")
        .withColumn("suffix", F.expr("substring_index(host, '.', -suffix_labels)"))
        .withColumn("prefix_length", F.explode(F.array(*map(F.lit, lengths))))
        .where("prefix_length <= length(path)")
        .withColumn("digest", spell(F.col("suffix"), F.expr("left(path, prefix_length)")))
        .select("host", "path", "digest", _short_hash(F.col("digest")).alias("short"))
    )
    rank = F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("rule_verdict"),
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    best = (
        spelled.join(table.withColumnRenamed("digest", "rule_digest"), "short")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict"))
    )
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
