"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Pairs of close fingerprints are found by balls that meet half way: two fingerprints at most three bits apart
both reach some common variant, one by flipping at most one bit and the other by flipping at most two. A ball of
two flips has 2,081 variants, so a cheaper screen goes first. Of any differing bits, at least one lies in one of
three blocks of the fingerprint; with that block blanked out at most two bits differ, and balls of one flip
meet. Only fingerprints that share such a variant with another one go on to the full balls.

All fingerprints around one variant link to one of those a single flip away, in place of all pairs, and at most
2,081 fingerprints can lie around a variant. The work thus grows with the number of distinct fingerprints
alone, however large the groups of copies are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import saved
from aerolake.llm.components import components

BITS = 64
SEED = 42
#: The largest bit distance at which fingerprints link; the ball radii, one flip and two flips, add up to it.
DISTANCE = 3
#: Hashes whose bits are counted at once, which bounds the memory for very long texts.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; without words, zero.

    A-Z are lower-cased, words are parted by ASCII white space, and a text of fewer words is one shingle. A bit
    is set if it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at:at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text, shingle: int):
    """The fingerprint of a text column as a column."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


def _flips(*radii: int, within: int = (1 << BITS) - 1) -> list[int]:
    """All masks that flip so many of the bits in `within`."""
    bits = [1 << i for i in range(BITS) if within >> i & 1]
    return [sum(chosen) for radius in radii for chosen in combinations(bits, radius)]


def _longs(values: list[int]) -> str:
    """A SQL array of 64-bit patterns."""
    signed = (v - (1 << BITS) if v >> (BITS - 1) else v for v in values)
    return "array(" + ",".join("-9223372036854775807L - 1L" if v == -1 << 63 else f"{v}L" for v in signed) + ")"


def _screened(nodes: DataFrame) -> DataFrame:
    """Those fingerprints that may have another one within the distance; all that have one are among them."""
    blocks = [sum(1 << i for i in range(BITS) if i * DISTANCE // BITS == b) for b in range(DISTANCE)]
    keys = []
    for block in blocks:
        kept = ~block & (1 << BITS) - 1
        keys.append(f"transform({_longs(_flips(0, 1, within=kept))}, f -> f ^ (fp & {_longs([kept])}[0]))")
    variants = nodes.select("fp", "node", F.explode(F.expr(f"concat({', '.join(keys)})")).alias("variant"))
    around = Window.partitionBy("variant")
    return (variants.withColumns({"low": F.min("fp").over(around), "high": F.max("fp").over(around)})
            .where("low != high").select("fp", "node").distinct())


def _links(nodes: DataFrame) -> DataFrame:
    """Links `(u, v)` that join all fingerprints within the distance into the same components.

    A fingerprint with an odd number of ones emits the ball of two flips, any other the ball of one. Those an
    odd distance apart differ in that, and those two apart meet within one flip.
    """
    near, far = _flips(0, 1), _flips(0, 1, 2)
    balls = nodes.select("fp", "node", F.posexplode(F.expr(
        f"if(bit_count(fp) % 2 = 1, {_longs(far)}, {_longs(near)})")).alias("at", "flip"))
    spread = balls.select("fp", "node", F.expr("fp ^ flip").alias("variant"),
                          F.expr(f"if(at < {len(near)}, struct(node, fp), null)").alias("centre"))
    met = spread.withColumn("centre", F.min("centre").over(Window.partitionBy("variant")))
    return (met.where(f"centre.node != node and bit_count(fp ^ centre.fp) <= {DISTANCE}")
            .select(F.col("node").alias("u"), F.col("centre.node").alias("v")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`(doc_id, fp, component_id)`: the fingerprint of each row and the smallest id that its links reach.

    Null and empty texts, and texts of white space, have the fingerprint zero and link like any other. Repeated
    rows are returned as often as they come. A row without an id takes part, and its component is the smallest
    id of the others in it, or null. An empty table gives an empty table.
    """
    prints = saved(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")), "simhash")
    groups = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash-groups")
    roots = components(_links(saved(_screened(groups.where("node is not null")), "simhash-screened")))
    named = groups.join(roots.withColumnRenamed("u", "node"), "node", "left")
    return prints.join(named.select("fp", F.coalesce("v", "node").alias("component_id")), "fp", "left") \
        .select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near-duplicates of a smaller id; repeated rows of an id count once.

    Rows without an id are kept: nothing tells which document they are.
    """
    kept = near_duplicates(docs.where("doc_id is not null"), shingle).where("doc_id = component_id")
    known = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).unionByName(docs.where("doc_id is null"))
