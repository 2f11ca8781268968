"""One runnable job per corpus operator: `(spark, root)` with `root` a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (alignment, byte_bpe, chat, decontaminate, fingerprints, lexicon, licences, line_dedup, quality,
                          search, simhash, token_counts, token_files)
from aerolake.llm.common import saved
from aerolake.session import scratch_path

#: Closes each document in the token files.
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the bytes per document."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = _table(spark, root, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens that fit, and truncated totals, for every context limit."""
    counts = token_counts.token_count(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return token_counts.length_report(_table(spark, root, "documents").select(counts.alias("n_tokens")))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids as packed files and read them back: place, length and checksum of each."""
    folder = scratch_path(spark, "token-files")
    token_files.write(_table(spark, root, "documents"), folder, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.checksums(spark, folder).withColumnsRenamed({"n_ids": "n_tokens", "crc32": "ids_crc32"})


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint and smallest reachable id per document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.expr("lower(lpad(hex(fp), 16, '0'))").alias("fingerprint"), "component_id")


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without runs of over 50 words that repeat earlier lines."""
    return line_dedup.dedup_lines(_table(spark, root, "documents"))


def chat_format_job(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations as training texts, each in its longest snapshot."""
    return chat.render(_table(spark, root, "conversations"))


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents state."""
    return licences.scan(_table(spark, root, "documents"))


def fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last quarter begins the next document."""
    rows = fingerprints.beside_next(_table(spark, root, "documents").select("doc_id", "text"),
                                    lambda r: r.withColumn("fp", fingerprints.sketch(F.col("text"))))
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    quarter = F.floor(F.length(text) / 4).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(following, F.lit(1), quarter))
    both = rows.withColumn("edited", edited).withColumn("edited_fp", fingerprints.sketch(F.col("edited")))
    return both.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fp")).alias("fingerprint"), fingerprints.as_text(F.col("edited_fp")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        fingerprints.resemblance(F.col("fp"), F.coalesce("next_fp", F.array().cast("array<bigint>"))).alias("near_next"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that read like those labelled good, with their perplexity."""
    return quality.readable(_table(spark, root, "documents"), _table(spark, root, "labels"))


def decontaminate_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain no benchmark question."""
    return decontaminate.without_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def alignment_job(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level tokenizer's tokens correspond to a sentencepiece model's, per document and corpus-wide."""
    aligned = alignment.align(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return alignment.with_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark question best."""
    return search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def lexicon_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a lexicon of frequent words and decode it again; digests of both."""
    coded = lexicon.coded(_table(spark, root, "documents").select("doc_id", "text"), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
