"""Mix document sources to target weights by repeating and thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazewatch.llm.tables import stored

#: Runs of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Into how many shares the hash range of a source is cut when its word mass is measured.
HASH_SHARES = 1024


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add the words that the mix should take from each source as ``target``.

    ``sources`` has one row per source: ``source`` and ``source_size``. Sources
    in code-point order, NULL last, get the weights in turn and share the total
    size by them. No target passes ``most`` times its source's size; what is
    over goes to the other sources by weight, until none is above.

    That end state is solved for directly: with sources ordered by the level
    (target per weight) at which they reach their limit, the sources below the
    common level are full and the others stand exactly at it. The windows run
    over one row per source, not over documents.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    up_to = Window.orderBy("full_at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    levels = (
        sources.withColumn("turn", F.row_number().over(in_order))
        .withColumn("weight", F.get(turns, (F.col("turn") - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(whole).cast("double"))
        .withColumn("limits_so_far", F.sum("limit").over(up_to))
        .withColumn("weight_left", F.sum("weight").over(whole) - F.sum("weight").over(up_to))
        .withColumn("full", F.col("limits_so_far") + F.col("full_at") * F.col("weight_left") <= F.col("total"))
    )
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return levels.withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", left * F.col("weight") / open_weight))
    ).select("source", "source_size", "target")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    A source's repetition rate is its target over its size. Each document gets
    floor(rate) copies, and one more with a probability of the fraction, drawn
    from a seeded hash of its id and text. The draw is scaled by the source's
    own words: its hash range is cut into shares, the words in each are summed,
    and the copy is given below the point where the fraction of the words is
    reached. So the words taken come within about a document of the target
    even for small sources, and reruns agree.

    A NULL text has size 0; NULL is a source of its own; equal rows get equal
    draws. A source without words has target 0 and no copies. Columns of
    ``docs`` named like the four results are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumns({
        "size": word_count(F.col(text)),
        "_draw": F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 40)) / F.lit(float(1 << 40)),
    })
    shares = (
        docs.groupBy(F.col(source).alias("source"), F.floor(F.col("_draw") * HASH_SHARES).alias("share"))
        .agg(F.sum("size").alias("words"))
    )
    targets = source_targets(shares.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = targets.withColumn("rate", rate).withColumn("_whole_copies", F.floor("rate")).withColumn(
        "more_words", (F.col("rate") - F.col("_whole_copies")) * F.col("source_size"))
    line = Window.partitionBy("source").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.withColumn("words_before", F.coalesce(F.sum("words").over(line), F.lit(0)))
    # the share in which the wanted words are reached, and how far into it
    reached = (F.col("share") + F.least(F.lit(1.0), (F.col("more_words") - F.col("words_before")) / F.col("words"))) / HASH_SHARES
    cut = (
        before.withColumnRenamed("source", "share_source")
        .join(rated, F.col("share_source").eqNullSafe(F.col("source")))
        .where((F.col("words") > 0) & (F.col("words_before") < F.col("more_words")))
        .groupBy(F.col("source").alias("cut_source")).agg(F.max(reached).alias("_below"))
    )
    plan = rated.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("_plan_source"), "source_size", "target", "_whole_copies", F.coalesce("_below", F.lit(0.0)).alias("_below"))
    plan = stored(plan, "mix")  # one row per source, of known size: small enough to broadcast, texts stay where they are
    return (
        docs.join(plan, docs[source].eqNullSafe(F.col("_plan_source")), "left")
        .withColumn("copies", (F.col("_whole_copies") + (F.col("_draw") < F.col("_below")).cast("long")).cast("long"))
        .drop("_draw", "_plan_source", "_whole_copies", "_below")
    )


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as many times as ``mix_plan`` gives it copies, with the columns of ``docs`` as they were."""
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    return (
        mix_plan(rows, **options)
        .where("copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
