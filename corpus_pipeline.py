"""From raw documents to token ids: the stages that prepare a training corpus, in order.

    from corpus_pipeline import run
    run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/corpus")

Each stage takes `(spark, docs, sf_dir)`, where `docs` is what the stage before it kept, and returns a DataFrame.
All but the last return the columns of `documents`. A stage's result is written to the shared checkpoint folder
and read back, so a lost executor or a failed stage never repeats the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import byte_bpe, decontaminate, line_dedup, quality, simhash
from aerolake.llm.common import saved


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that read unlike those labelled good."""
    return quality.readable(docs, _table(spark, sf_dir, "labels")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of over 50 words that repeat earlier lines; `n_chars` follows the text."""
    rest = line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return rest.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    return decontaminate.without_leaks(docs, _table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids as `ids`; the text is what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = docs.withColumn("_coded", byte_bpe.round_trip(F.col("text"), ranks))
    return coded.withColumns({"text": F.decode("_coded.decoded", "UTF-8"), "ids": F.col("_coded.ids")}).drop("_coded")


STAGES = [
    ("quality classifier", keep_readable),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in a folder that also holds `labels` and `benchmark`."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
