"""Keep documents that read like trusted text, judged by a character n-gram language model.

The model is an interpolated modified Kneser-Ney model over sequences of four characters, counted over all trusted
documents. Its tables grow with the corpus and stay distributed: the sequences that occur anywhere are joined with
the counts of each order, shard by shard. Documents are scored in blocks of neighbouring ids, and each block
receives the costs of just the sequences that it contains.

Part of the trusted documents is held out of the counts. Quantiles of their perplexity, language by language, set
the limit above which a document is rejected. Text that repeats likely words over and over reads as likely too and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import saved, small_side
from aerolake.llm.pieces import by_size

ORDER = 4
#: One of so many trusted documents is held out to set the limits.
HELD_OUT = 5
#: The limit lies so many times the distance from the median to the upper quantile above that quantile.
QUANTILE, MARGIN = 0.95, 0.5
#: Characters of typical text that are added to each document, so that a few odd words reject no short one.
PRIOR = 100
#: Documents in a block.
_BLOCK = 4096
_UNIT = 16


def _sequences(text: str) -> np.ndarray:
    """Each character with the three before it as one number; blank lines come before the first."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    n = len(units) - ORDER + 1
    found = np.zeros(n, np.uint64)
    for i in range(ORDER):
        found = found << np.uint64(_UNIT) | units[i:i + n]
    return found.view(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences and how often they occur, summed over a part of the texts at a time."""
    for batch in batches:
        for texts in by_size(batch.column("text")):
            grams, counts = np.unique(np.concatenate([_sequences(t) for t in texts]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": grams, "n": counts})


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequences that occur in each block of documents."""
    for batch in batches:
        blocks, texts = batch.column("_block").to_numpy(), batch.column("text")
        for block in np.unique(blocks):
            for part in by_size(texts.filter(pa.array(blocks == block)), 1 << 22):
                grams = np.unique(np.concatenate([_sequences(t) for t in part]))
                yield pa.RecordBatch.from_pydict({"_block": np.full(len(grams), block), "gram": grams})


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of one, of two and of more, from how many sequences occur one to four times."""
    n = [float(x) for x in counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()]
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(i + 0.95, max(0.05, i + 1 - (i + 2) * y * n[i + 1] / n[i])) for i in range(3)]


def _tail(order: int) -> Column:
    """The last `order` characters of a sequence."""
    return F.col("gram").bitwiseAND((1 << _UNIT * order) - 1)


def _head() -> Column:
    """A sequence without its last character."""
    return F.shiftrightunsigned("gram", _UNIT)


def costs(trusted: DataFrame, grams: DataFrame) -> DataFrame:
    """`(gram, cost)`: the negative logarithm of each sequence's last character's probability after the others.

    `trusted` has a column `text`, `grams` distinct sequences. Each order takes a discounted share from its counts
    and the rest from the order below; below the first, all characters are equally likely.
    """
    counts = {ORDER: saved(trusted.select("text").mapInArrow(_counts, "gram bigint, n bigint")
                           .groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")}
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters that come before
        counts[order] = saved(counts[order + 1].groupBy(_tail(order).alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
    asked = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):
        asked[order] = asked[order + 1].select(_tail(order).alias("gram")).distinct()
    below = asked[1].select("gram", F.lit(1.0 / (counts[1].count() + 1)).alias("p"))
    for order in range(1, ORDER + 1):
        one, two, more = _discounts(counts[order])
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        after = counts[order].groupBy(_head().alias("head")).agg(F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("rest"))
        lower = below.withColumnRenamed("gram", "tail")
        found = (asked[order].withColumns({"head": _head(), "tail": _tail(max(1, order - 1))})
                 .join(counts[order].withColumn("left", F.col("n") - off).select("gram", "left"), "gram", "left")
                 .join(after, "head", "left").join(lower, "tail"))
        p = F.coalesce(F.col("left") / F.col("total"), F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("p")
        below = saved(found.select("gram", p.alias("p")), "gram-shares")
    return below.select("gram", (-F.log("p")).cast("float").alias("cost"))


def _blocked(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_block", F.floor(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")) / _BLOCK))


def _scored(docs: DataFrame, table: DataFrame) -> DataFrame:
    """The documents with `_cost`, the sum over their characters, and `_chars`; `table` has the costs by block."""
    columns = docs.columns
    schema = docs.select("*", F.lit(0.0).alias("_cost"), F.lit(0).cast("long").alias("_chars")).schema

    def score(rows: pa.Table, block: pa.Table) -> pa.Table:
        grams, cost = block.column("gram").to_numpy(), block.column("cost").to_numpy().astype(float)
        order = np.argsort(grams)
        grams, cost, sums, chars = grams[order], cost[order], [np.empty(0)], [np.empty(0, np.int64)]
        for texts in by_size(rows.column("text")):
            found = [_sequences(t) for t in texts]
            ends = np.cumsum([0, *map(len, found)])
            totals = np.concatenate([[0.0], np.cumsum(cost[np.searchsorted(grams, np.concatenate(found))])])
            sums.append(totals[ends[1:]] - totals[ends[:-1]])
            chars.append(np.diff(ends))
        return (rows.select(columns).append_column("_cost", pa.array(np.concatenate(sums)))
                .append_column("_chars", pa.array(np.concatenate(chars))))

    return _blocked(docs).groupBy("_block").cogroup(table.groupBy("_block")).applyInArrow(score, schema)


def _quantiles() -> list[Column]:
    each = F.percentile_approx(F.col("_cost") / F.col("_chars"), [0.5, QUANTILE])
    return [each[0].alias("_typical"), (each[1] + MARGIN * (each[1] - each[0])).alias("_limit")]


def with_perplexity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with `perplexity`, per character, and `max_perplexity`, the limit for their language.

    Trusted are the documents that `labels` gives a `quality` of 1 and no `toxic` 1. The perplexity is drawn
    towards that of typical text by as much as 100 characters of it would; null and empty texts have just that.
    A language without held-out documents takes the limit over all languages. Without any, both columns are null.
    Rows without an id take part. Repeated rows are returned as often as they come.
    """
    good = small_side(labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct())
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    trusted = docs.select("doc_id", "lang", "text").join(good, "doc_id")
    asked = saved(_blocked(docs).select("_block", "text").mapInArrow(_requests, "_block bigint, gram bigint"), "gram-requests")
    table = saved(asked.join(costs(trusted.where(~held), asked.select("gram").distinct()), "gram"), "gram-costs")
    sample = saved(_scored(trusted.where(held), table).where("_chars > 0").select("lang", "_cost", "_chars"), "held-out")
    limits = small_side(sample.groupBy(F.col("lang").alias("_lang")).agg(*_quantiles()))
    typical, limit = sample.agg(*_quantiles()).first()
    near = F.coalesce("_typical", F.lit(typical).cast("double"))
    cost = (F.col("_cost") + PRIOR * near) / (F.col("_chars") + PRIOR)
    return (_scored(docs, table).join(limits, F.col("lang") == F.col("_lang"), "left")
            .select(*docs.columns, F.exp(cost).alias("perplexity"),
                    F.exp(F.coalesce("_limit", F.lit(limit).cast("double"))).alias("max_perplexity")))


def readable(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents within the limit of their language, with `perplexity`; all of them if nothing is trusted."""
    return with_perplexity(docs, labels).where("coalesce(perplexity <= max_perplexity, true)").drop("max_perplexity")
