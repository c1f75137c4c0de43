"""Prepare a corpus for training: filter, remove near copies and repeats, mix, pack.

Each stage takes the session, the documents that the stage before it kept and
the folder of input tables. All but the last return the columns of
``documents``; the last returns token pieces and their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.llm import mixing, packing, quality, repeats, simhash
from hazewatch.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike trusted text."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model).where("quality.kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group within 4 bits of SimHash distance over four-word shingles."""
    return simhash.drop_near_copies(docs, n_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take 200-byte strings that occur elsewhere too out of the texts; a character broken by a cut becomes U+FFFD."""
    text = F.make_valid_utf8(F.col("repeats.kept").cast("string"))
    cut = repeats.cut_repeats(docs).withColumn("text", F.when(F.col("repeats.n_removed") > 0, text).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents so that each source comes near its target share of words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, packing.rank_file())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
