"""What the corpus operators share: saved intermediate tables, running totals and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import scratch_path

#: Rows of ids or counts that a broadcast may hold: some tens of MB in each executor.
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the cluster's shared checkpoint folder and read back, which ends the lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Hint a broadcast only if a count proves that the rows fit; any larger table joins by a shuffle."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def running_totals(df: DataFrame, by: list[str], order: str, values: list[str], width: int) -> DataFrame:
    """Add `before_<value>`: the sum of each value over the rows of its group with a smaller `order`.

    `order` is a whole number, unique within `by`. Rows are summed in ranges of `width` order values, then
    the ranges are summed in turn, so no task orders a whole group: it holds one range, or the totals of ranges.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(width)))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    starts = totals.select(*by, "_range", *[
        F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_start_{v}") for v in values])
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*by, "_range"]]
    within = ranged.withColumns({
        f"before_{v}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values}).alias("a")
    return within.join(starts.alias("b"), same).select(
        *[F.col(f"a.{c}") for c in df.columns],
        *[(F.col(f"a.before_{v}") + F.col(f"b._start_{v}")).alias(f"before_{v}") for v in values])


def let(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often and however deep in lambdas it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)
