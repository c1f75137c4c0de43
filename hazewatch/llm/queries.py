"""Ready-to-run jobs over a folder of input tables: ``documents``, ``pages``, ``embeddings``, ``labels``.

Each takes a Spark session and the folder of Parquet tables, works on whole
tables and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.llm import licenses, mixing, packing, quality, repeats, simhash, token_counts, token_files, url_rules, vectors
from hazewatch.llm.tables import read_table, stored


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that decides on it and the verdict."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.vocabulary_scores()).drop("text")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "license.*")


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group within 4 bits."""
    docs = read_table(spark, tables_dir, "documents")
    prints = stored(docs.select("doc_id", simhash.fingerprints(F.col("text")).alias("print")), "prints")
    return simhash.near_copies(prints, max_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), packing.rank_file())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links of cosine 0.93 or more within its label, and its group."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")).select(
        "vec_id", "n_links", "component_id", "kept")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_plan(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model).select("doc_id", "quality.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.cut_repeats(docs).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files, in order of their ids, and describe what the files hold."""
    docs = read_table(spark, tables_dir, "documents")
    folder = token_files.new_folder(docs)
    files = token_files.write_token_files(docs, folder, token_files.tokenizer_file())
    return token_files.read_token_files(files, folder, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
