"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import saved


def _nearest(edges: DataFrame) -> DataFrame:
    """Per node `u`, the smallest of itself and the nodes it links to."""
    return edges.groupBy("u").agg(F.min("v").alias("_low")).select("u", F.least("u", "_low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_nearest(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    low = _nearest(edges)
    moved = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v")))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of links (but for a collision of 64-bit hashes)."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def components(links: DataFrame) -> DataFrame:
    """`(u, v)`: every linked node with the smallest node that it reaches, itself left out.

    `links` has two whole-number columns `u` and `v`. Each step writes the links that remain, at most as many
    as before, to the shared folder; only their count and hash reach the driver. Links with a null are ignored;
    no links give an empty table.
    """
    edges = saved(_tidy(links.where("u is not null and v is not null")
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))), "links")
    before, now = None, _mark(edges)
    while now != before:
        edges = saved(_tidy(_small_star(_tidy(_large_star(edges)))), "links")
        before, now = now, _mark(edges)
    return edges
