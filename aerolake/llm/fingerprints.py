"""Document fingerprints: the smallest hashes of a text's word shingles.

The k smallest hashes of a union are the k smallest of its parts' smallest, so the sketches of parts merge into
that of the whole, and two sketches tell how much the texts have in common. Everything here is a column
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import let, small_side

#: Hashes kept per text; the standard error of a likeness is at most 0.5 / sqrt(SIZE).
SIZE = 128
SHINGLE = 5
#: Documents per range of ids, which a task orders at once.
_RANGE = 1024


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, shingle: int = SHINGLE, size: int = SIZE) -> Column:
    """Sorted smallest hashes of the text's shingles of words parted by white space.

    A text of fewer words is one shingle. A null text, or one without words, has an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(h) - (shingle - 1)))
        return F.when(F.size(h) > 0, _smallest(F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, shingle))), size)) \
            .otherwise(F.array().cast("array<bigint>"))

    return let(hashes, shingles)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together, from the sketches of the parts."""
    return _smallest(F.concat(a, b), size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for fewer than `size`."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""
    both = let(merged(a, b, size), lambda m: F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(both)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    alike = resemblance(a, b, size)
    common = alike / (alike + 1) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def _next_range(ranges: DataFrame, most: int) -> DataFrame:
    """`(range, next)` for ranges numbered up to `most`: the next number that occurs, null after the last."""
    if most <= 4096:
        return ranges.withColumn("next", F.lead("range").over(Window.orderBy("range")))
    grouped = ranges.withColumn("group", F.floor(F.col("range") / 4096))
    firsts = grouped.groupBy("group").agg(F.min("range").alias("first"))
    later = _next_range(firsts.select(F.col("group").alias("range")), most // 4096)
    heads = later.join(firsts.withColumnRenamed("group", "next"), "next").select(F.col("range").alias("group"), "first")
    near = F.lead("range").over(Window.partitionBy("group").orderBy("range"))
    return grouped.withColumn("next", near).join(heads, "group", "left").select("range", F.coalesce("next", "first").alias("next"))


def beside_next(docs: DataFrame, add) -> DataFrame:
    """Rows of `(doc_id, text)` beside the next document's, in ascending id; after the last comes the first.

    `next_text` is the text that follows. `add` then adds columns, and for each column `c` of those, `next_c` is
    the next document's. Documents are ordered in ranges of ids; the first one of each range also goes to the
    range before it. Rows without an id have no next document. Rows that share an id follow each other.
    """
    known = docs.where("doc_id is not null")
    low, high, count = known.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    most = count // _RANGE
    width = max(1.0, ((high or 0) - (low or 0) + 1) / max(1, most))
    ranged = known.withColumn("range", F.floor(F.col("doc_id") / width - F.lit((low or 0) / width)))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    before = _next_range(firsts.select("range"), most + 1).select(
        F.col("range").alias("to"), F.coalesce("next", F.lit(0)).alias("range"))
    heads = small_side(firsts.join(before, "range").select("doc_id", "to"))
    guests = known.join(heads, "doc_id").select("doc_id", "text", F.col("to").alias("range"), F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", "doc_id")
    paired = (ranged.select("doc_id", "text", "range", F.lit(False).alias("guest")).unionByName(guests)
              .withColumn("next_text", F.lead("text").over(order)))
    alone = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("string").alias("next_text"))
    added = add(paired)
    new = [c for c in added.columns if c not in paired.columns]
    full = added.withColumns({f"next_{c}": F.lead(c).over(order) for c in new}).where("not guest").drop("range", "guest")
    rest = add(alone)
    return full.unionByName(rest.withColumns({f"next_{c}": F.lit(None).cast(rest.schema[c].dataType) for c in new}))
