"""Remove runs of lines that repeat an earlier run, within a document or across documents.

The unit is a window: the fewest neighbouring lines that hold `min_words` words, from each line on and up to each
line. Its smallest line hash is its fingerprint. Equal windows choose equal fingerprints, so any repeated run of
that many words shares one with the earlier run. The positions of shared fingerprints are joined, and the windows
around them, reaching from each match both ways, are compared by the hash of all their lines. Windows seen earlier
mark their lines, overlapping windows join up to the whole repeated run, and its lines go.

Only column expressions are used. Each window meets the first of its equals, never all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import let, saved

MIN_WORDS = 50


def _lines(text: Column) -> Column:
    """Position, hash and number of words of each line that is not blank."""
    lines = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(F.trim(x)).alias("hash"), F.regexp_count(x, F.lit(r"\S+")).alias("words")))
    return F.filter(lines, lambda x: x.words > 0)


def _windows(lines: Column, min_words: int, salt: int) -> Column:
    """The window that starts at each line, in the order given; lines too near the end have none."""
    start = F.struct(F.lit(0).alias("words"), F.lit(salt).cast("bigint").alias("run"),
                     F.lit(2 ** 63 - 1).alias("mark"), F.lit(-1).alias("end"))

    def extend(w: Column, line: Column) -> Column:
        longer = F.struct((w.words + line.words).alias("words"), F.xxhash64(w.run, line.hash).alias("run"),
                          F.least(w.mark, line.hash).alias("mark"), line["at"].alias("end"))
        return F.when(w.words >= min_words, w).otherwise(longer)

    def around(x: Column, i: Column) -> Column:
        return let(F.aggregate(F.slice(lines, i + 1, min_words), start, extend), lambda w: F.struct(
            w.words.alias("words"), w.run.alias("run"), w.mark.alias("mark"),
            F.least(x["at"], w.end).alias("first"), F.greatest(x["at"], w.end).alias("last")))

    return F.filter(F.transform(lines, around), lambda w: w.words >= min_words)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`(doc_id, text_hash, first, last)`: lines of windows that repeat an earlier one, by id and then position."""
    both = let(_lines(F.col("text")), lambda x: F.concat(_windows(x, min_words, 0), _windows(F.reverse(x), min_words, 1)))
    windows = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(both).alias("w"))
                    .select("doc_id", "text_hash", "w.run", "w.mark", "w.first", "w.last"), "line-windows")
    place = F.struct("doc_id", "text_hash", "first")
    shared = (windows.groupBy("mark").agg(F.min(place).alias("low"), F.max(place).alias("high"))
              .where("low != high").select("mark"))
    met = windows.join(shared, "mark", "left_semi")
    firsts = met.groupBy("run").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    return met.join(firsts, "run").where(place != F.col("low")).select("doc_id", "text_hash", "first", "last")


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with their texts less repeated runs of lines, and a column `removed_lines`.

    Lines are equal if they are so without blanks at their ends. The first of equal runs stays: that of the
    smallest `doc_id` (nulls first), then the topmost. Copies that overlap each other shrink to one. Rows equal
    in id and text count as one document, so both keep their text. Blank lines go only within a removed run.
    Null texts stay null; a text may become empty, but no row goes. Other columns pass through.
    """
    runs = repeated_runs(docs, min_words).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.sequence("first", "last").alias("lines"))
    gone = runs.groupBy("_id", "_hash").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("_gone"))
    matched = docs.join(gone, docs.doc_id.eqNullSafe(F.col("_id")) & (F.xxhash64(docs.text) == F.col("_hash")), "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n", -1), rest))
    return matched.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns],
                          F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"))
