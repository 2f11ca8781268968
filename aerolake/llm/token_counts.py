"""How many tokens a corpus gives under every context limit, from one histogram of document lengths."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.byte_bpe import PATTERN, read_ranks
from aerolake.llm.common import running_totals, saved
from aerolake.llm.pieces import by_size

#: Lengths that are summed as one range; lengths are few, so a few ranges hold them all.
_RANGE = 4096


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of a text column by a rank file; null and empty texts have none."""
    @F.arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([len(_encoding(path).encode_ordinary(t)) for part in by_size(texts) for t in part], pa.int64())

    return counts(text)


def length_report(lengths: DataFrame) -> DataFrame:
    """One row per document length that occurs, each taken as a context limit.

    From a column `n_tokens`: the `documents` of exactly that length, `longer_documents`, the `share` of
    documents that fit, the `total_tokens` of those that fit, and `truncated_tokens`, what all documents give
    if cut at the limit. Limits between two lengths follow from the lower one: each token more adds one per
    longer document. Null lengths are left out; an empty table gives no rows.
    """
    counted = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    histogram = (saved(counted, "lengths")
                 .withColumns({"tokens": F.col("n_tokens") * F.col("documents"), "down": -F.col("n_tokens")}))
    longer = running_totals(histogram, [], "down", ["documents"], _RANGE) \
        .withColumnRenamed("before_documents", "longer_documents")
    both = running_totals(longer, [], "n_tokens", ["documents", "tokens"], _RANGE)
    fitting = F.col("before_documents") + F.col("documents")
    total = F.col("before_tokens") + F.col("tokens")
    return both.select("n_tokens", "documents", "longer_documents",
                       (fitting / (fitting + F.col("longer_documents"))).alias("share"), total.alias("total_tokens"),
                       (total + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"))
