"""Regression forests fitted for many groups at once.

The daily job needs one forest per landing date. A tree sees only binned features, so one pass over the rows sums the
labels per group, cell of bins and tree. Those sums are all that a forest needs, and their number depends on the bins
and not on the rows: at most 1,024 cells for two features. Each group's trees then grow from its sums in one grouped
function, all groups side by side. Neither the number of Spark jobs nor the size of a task grows with dates or rows.

A forest is constant within the cells that its thresholds cut out. Scoring therefore tabulates it once per group and
looks each row's cell up after a single join on the group.

The settings are those of the daily model: 10 trees, depth 5, at most 32
bins per feature, variance (squared error) impurity, bootstrap samples, and
one feature drawn at random for each split. The randomness is a function of
the data only, never of where rows sit:

* a row's bootstrap count in each tree is a Poisson(1) draw from a hash of
  the row's values, so repeats of a row share it;
* the feature tried at a node is drawn from a hash of (group, tree, node);
* bin edges come from exact per-group minima and maxima and a fine
  equal-width histogram, cut at 1/32 quantiles;
* label sums are exact decimals, and the cells of a group are put in order, so
  the same split and the same leaf values come out of any order of rows.

So the same rows give the same forest in any partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerolake.session import scratch_path
from aerolake.sources import fs

TREES = 10
MAX_DEPTH = 5
MAX_BINS = 32
FINE_BINS = 1024
SEED = 20260512
# Node keys within one group: tree * NODE_SPAN + node, nodes numbered 1.. in heap order.
NODE_SPAN = 1 << (MAX_DEPTH + 1)
# Labels and their squares are summed as exact decimals, with room for any realistic total.
SUM_TYPE = T.DecimalType(38, 10)
FRACTION = 10 ** 10
#: Labels below this are summed as whole numbers without running out of 64 bits.
USUAL_LABEL = 1e4
#: Rows whose labels are summed at once.
ROWS_AT_ONCE = 1 << 16
NODES = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()), T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("value", T.DoubleType()), T.StructField("gain", T.DoubleType())])
# A forest as the cuts of each feature and the value of every cell, the last feature's cells next to each other.
TABULATED = T.StructType([
    T.StructField("_cuts", T.ArrayType(T.ArrayType(T.DoubleType()))), T.StructField("_values", T.ArrayType(T.DoubleType()))])


def _poisson_cdf(k_max: int = 12) -> list[float]:
    """Cumulative probabilities of Poisson(1) for 0..k_max, the bootstrap counts."""
    out, acc, term = [], 0.0, math.exp(-1.0)
    for k in range(k_max + 1):
        acc += term
        out.append(acc)
        term /= (k + 1)
    return out


def _unit(h: Column) -> Column:
    """A 64-bit hash mapped to [0, 1)."""
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def _poisson(u: Column) -> Column:
    cdf = _poisson_cdf()
    expr = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        expr = F.when(u < cdf[k], F.lit(k)).otherwise(expr)
    return expr


def _keys(keys) -> list[str]:
    return list(keys)


def _prepare(data: DataFrame, keys, label: str, features) -> DataFrame:
    """Rows with the group key, label, feature array and the hash that their bootstrap counts are drawn from."""
    return data.select(*keys, F.col(label).cast("double").alias("_y"),
                       F.array(*[F.col(f).cast("double") for f in features]).alias("_x"),
                       F.xxhash64(*[F.col(c) for c in data.columns]).alias("_rh"))


def _bin_edges(prepared: DataFrame, keys, n_features: int) -> DataFrame:
    """Per group and feature: up to MAX_BINS - 1 split thresholds at approximate quantiles.

    Exact minimum and maximum first, then counts in FINE_BINS equal-width
    buckets; a bucket whose cumulative count crosses a 1/MAX_BINS quantile
    contributes its upper edge. Both passes are mergeable aggregations.
    """
    long = prepared.select(*keys, F.posexplode("_x").alias("_f", "_v"))
    span = long.groupBy(*keys, "_f").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                         F.count(F.lit(1)).alias("_n"))
    width = (F.col("_hi") - F.col("_lo")) / FINE_BINS
    bucket = F.when(F.col("_hi") > F.col("_lo"), F.least(
        F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(FINE_BINS - 1))).otherwise(0)
    fine = (long.join(F.broadcast(span), [*keys, "_f"])
            .groupBy(*keys, "_f", bucket.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.first("_lo").alias("_lo"),
                 F.first("_hi").alias("_hi"), F.first("_n").alias("_n")))
    w = Window.partitionBy(*keys, "_f").orderBy("_b")
    cum = F.sum("_c").over(w)
    edge = F.col("_lo") + (F.col("_b") + 1) * (F.col("_hi") - F.col("_lo")) / FINE_BINS
    cuts = (fine.withColumn("_cum", cum)
            .withColumn("_q_hi", F.floor(F.col("_cum") * MAX_BINS / F.col("_n")))
            .withColumn("_q_lo", F.floor((F.col("_cum") - F.col("_c")) * MAX_BINS / F.col("_n")))
            .where((F.col("_q_hi") > F.col("_q_lo")) & (F.col("_b") < FINE_BINS - 1)
                   & (F.col("_hi") > F.col("_lo")))
            .withColumn("_edge", edge)
            .where(F.col("_edge") < F.col("_hi")))
    per_feature = cuts.groupBy(*keys, "_f").agg(F.array_sort(F.collect_set("_edge")).alias("_t"))
    # Features without a usable cut keep an empty list so every group has all of them.
    full = span.select(*keys, "_f").join(per_feature, [*keys, "_f"], "left").select(
        *keys, "_f", F.coalesce(F.col("_t"), F.array().cast("array<double>")).alias("_t"))
    return full.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_f", "_t"))),
                    lambda s: s["_t"]).alias("_edges"))


def _binned(rows: DataFrame, cuts: Column, values: dict[str, Column]) -> DataFrame:
    """Add per name how many cuts of its feature lie below its value; `cuts` has an ascending list for each.

    The range is halved five times, each time in columns of their own, which Spark compiles, unlike a lambda.
    """
    own = {name: f"{name}_cuts" for name in values}
    rows = rows.withColumns({own[name]: F.element_at(cuts, i + 1) for i, name in enumerate(values)} | {name: F.lit(0) for name in values})
    step = MAX_BINS // 2
    while step:
        rows = rows.withColumns({name: F.col(name) + F.when(F.get(F.col(own[name]), F.col(name) + (step - 1)) < x, step).otherwise(0)
                                 for name, x in values.items()})
        step //= 2
    return rows.drop(*own.values())


def _match(left: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with its group's row of `table`, whose key columns are renamed away; null keys match."""
    named = table.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[c for c in table.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return left.join(named, reduce(Column.__and__, same, F.lit(True)), "left").drop(*[f"_k{i}" for i in range(len(keys))])


def _summed(rows: pa.Table, keys: list[str], hashed: bool) -> pa.Table:
    """Per group and cell of bins: bootstrap weights and weighted labels of each tree, as whole numbers.

    Labels and their squares are split into units (`a`, `c`) and fractions (`b`, `d`).
    """
    def flat(name: str) -> np.ndarray:
        return rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)

    weights, bins, label = flat("_w").T, flat("_bins"), rows["_y"].to_numpy()
    if hashed:
        weights = np.searchsorted(_poisson_cdf(), (weights & ((1 << 53) - 1)) / float(1 << 53), "right")
    parts = {"w": np.int64(1)}
    for (units, fractions), value in zip(("ab", "cd"), (label, label * label)):
        whole = np.floor(value)
        parts |= {units: whole.astype(np.int64), fractions: np.floor((value - whole) * FRACTION + 0.5).astype(np.int64)}
    sums = {f"{part}{t}": pa.array((weight * value).astype(np.int64)) for t, weight in enumerate(weights) for part, value in parts.items()}
    places = MAX_BINS ** np.arange(bins.shape[1])
    by = [*keys, "_cell"]
    found = pa.table({**{k: rows[k] for k in keys}, "_cell": bins @ places, **sums}).group_by(by, use_threads=False).aggregate(
        [(name, "sum") for name in sums])
    cells = found["_cell"].to_numpy()[:, None] // places % MAX_BINS
    return pa.table({**{k: found[k] for k in keys}, "_bins": pa.array(cells.astype(np.int32).tolist(), pa.list_(pa.int32())),
                     **{name: found[f"{name}_sum"] for name in sums}})


def _cells(rows: DataFrame, keys: list[str], hashed: bool = False) -> DataFrame:
    """Bootstrap-weighted label sums per group and cell of bins, one of each tree: the only pass over the rows.

    `_w` has a row's count in each tree or, if `hashed`, the hashes that these are drawn from. Sums are exact. Those of
    usual labels are kept as whole numbers, units apart from fractions, and are summed up as arrays within
    each task; only labels too large for that are summed as decimals.
    """
    usual = F.abs("_y") < USUAL_LABEL

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                yield from _summed(pa.Table.from_batches(held), keys, hashed).to_batches()
                held = []
        if sum(map(len, held)):
            yield from _summed(pa.Table.from_batches(held), keys, hashed).to_batches()

    def each(value: Callable[[int], Column]) -> Column:
        return F.array(*[value(t) for t in range(TREES)])

    def joined(units: str, fractions: str) -> Column:
        return each(lambda t: (F.sum(f"{units}{t}").cast(SUM_TYPE) + F.sum(f"{fractions}{t}").cast(SUM_TYPE)
                               / F.lit(FRACTION).cast("decimal(11,0)")).cast(SUM_TYPE))

    def exact(value: Column) -> Column:
        return each(lambda t: F.sum((F.element_at("_w", t + 1) * value).cast(SUM_TYPE)))

    rows = rows.select(*keys, "_bins", "_y", "_w")
    whole = T.StructType([*[rows.schema[name] for name in (*keys, "_bins")],
                          *[T.StructField(f"{part}{t}", T.LongType()) for t in range(TREES) for part in "wabcd"]])
    sums = rows.where(usual).mapInArrow(add_up, whole).groupBy(*keys, "_bins").agg(
        each(lambda t: F.sum(f"w{t}")).alias("_sw"), joined("a", "b").alias("_swy"), joined("c", "d").alias("_swyy"))
    large = rows.where(~usual)
    if hashed:
        large = large.withColumn("_w", F.transform("_w", lambda h: _poisson(_unit(h))))
    large = large.groupBy(*keys, "_bins").agg(
        each(lambda t: F.sum(F.element_at("_w", t + 1).cast("long"))).alias("_sw"),
        exact(F.col("_y")).alias("_swy"), exact(F.col("_y") * F.col("_y")).alias("_swyy"))
    return sums.unionByName(large).groupBy(*keys, "_bins").agg(*[
        each(lambda t: F.sum(F.element_at(name, t + 1)).cast("double")).alias(name) for name in ("_sw", "_swy", "_swyy")])


def _tree(bins: np.ndarray, sums: np.ndarray, feature: np.ndarray, edges: list[list[float]], max_depth: int):
    """The nodes of one tree: number, feature, threshold, value and gain.

    `bins` has a row per cell and `sums` the weight, labels and squared labels of each; `feature` names the feature tried
    at each node. A node splits where the squared error falls most, at the lowest of equal bins, or is a leaf.
    """
    def error(part: np.ndarray) -> np.ndarray:
        return part[2] - part[1] ** 2 / part[0]

    open_nodes = [(1, np.flatnonzero(sums[0] > 0))]
    while open_nodes:
        node, held = open_nodes.pop()
        if not len(held):
            continue  # a tree that drew no rows
        tried = int(feature[node])
        at = bins[held, tried]
        left = np.cumsum([np.bincount(at, part[held]) for part in sums], axis=1)
        whole = left[:, -1]
        if node < 1 << max_depth:
            inner = np.flatnonzero((left[0] > 0) & (left[0] < whole[0]))
            gains = error(whole) - error(left[:, inner]) - error(whole[:, None] - left[:, inner])
            best = int(gains.argmax()) if len(inner) else 0
            if len(inner) and gains[best] > max(1e-12 * abs(error(whole)), 1e-300):
                cut = int(inner[best])
                yield node, tried, edges[tried][cut], None, float(gains[best])
                open_nodes += [(2 * node, held[at <= cut]), (2 * node + 1, held[at > cut])]
                continue
        yield node, None, None, float(whole[1] / whole[0]), None


def _surface(nodes: dict[int, tuple], coordinates: np.ndarray, max_depth: int) -> np.ndarray:
    """One tree's value at every point; `nodes` has feature, threshold and value by number."""
    feature, threshold, value = np.full(2 << max_depth, -1), np.zeros(2 << max_depth), np.zeros(2 << max_depth)
    for node, (f, t, v) in nodes.items():
        feature[node], threshold[node], value[node] = (-1, 0.0, v) if f is None else (f, t, 0.0)
    at, points = np.ones(coordinates.shape[1], np.int64), np.arange(coordinates.shape[1])
    for _ in range(max_depth):
        split = feature[at] >= 0
        at = np.where(split, 2 * at + (coordinates[feature[at], points] > threshold[at]), at)
    return value[at]


def _materialise(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to the fit's folder and read it back.

    One job computes it; the read-back cuts the lineage, so later levels
    never recompute earlier ones, even after an executor is lost.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_forests(data: DataFrame, keys, label: str, features,
                seed: int = SEED, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Fit one forest per group of ``keys`` on the rows of ``data``.

    Returns the model as a table of nodes: ``keys, tree, node, feature,
    threshold, value, gain``; split nodes carry a feature index, threshold
    (greater goes right) and the bootstrap-weighted squared error the split
    removed, leaves a value.
    """
    keys, features = _keys(keys), list(features)
    folder = scratch_path(data.sparkSession, "forest")
    prepared = _materialise(_prepare(data, keys, label, features), folder, "rows")
    number = F.sequence(F.lit(0), F.lit(TREES * NODE_SPAN - 1))
    tried = F.transform(number, lambda i: F.pmod(F.xxhash64(
        F.lit(seed), *keys, F.floor(i / NODE_SPAN).cast("int"), (i % NODE_SPAN).cast("int")), F.lit(len(features))).cast("int"))
    edges = _materialise(_bin_edges(prepared, keys, len(features)).withColumn("_tried", tried), folder, "edges")
    bins = {f"_b{i}": F.element_at("_x", i + 1) for i in range(len(features))}
    binned = _binned(_match(prepared, edges.drop("_tried"), keys), F.col("_edges"), bins)
    draws = F.array(*[F.xxhash64(F.lit(seed), F.lit(t), F.col("_rh")) for t in range(TREES)])
    cells = _cells(binned.select(*keys, "_y", F.array(*bins).alias("_bins"), draws.alias("_w")), keys, hashed=True)

    def grow(cells: pa.Table, edges: pa.Table) -> pa.Table:
        held = sorted(zip(*(cells[name].to_pylist() for name in ("_bins", "_sw", "_swy", "_swyy"))))
        bins, sums = np.array([cell[0] for cell in held]), np.array([cell[1:] for cell in held])  # cell, sum, tree
        tried = np.array(edges["_tried"][0].as_py()).reshape(TREES, NODE_SPAN)
        nodes = [(tree, *node) for tree in range(TREES)
                 for node in _tree(bins, sums[:, :, tree].T, tried[tree], edges["_edges"][0].as_py(), max_depth)]
        columns = [*([edges[k][0].as_py()] * len(nodes) for k in keys), *zip(*nodes)]
        return pa.table([pa.array(values, kind.type) for values, kind in zip(columns, arrow)], schema=arrow)

    schema = T.StructType([*[data.schema[k] for k in keys], *NODES.fields])
    arrow = to_arrow_schema(schema)
    if data.isEmpty():
        return data.sparkSession.createDataFrame([], schema)
    # The sums are small, but growing from them is not: a stated number of partitions keeps them from being merged.
    tasks = data.sparkSession.sparkContext.defaultParallelism if keys else 1
    group = keys or ["_all"]
    cells, edges = (side.withColumn("_all", F.lit(0)).repartition(tasks, *group) for side in (cells, edges))
    grown = cells.groupBy(*group).cogroup(edges.groupBy(*group)).applyInArrow(grow, schema)
    model = _materialise(grown, folder, "model")
    for name in ("rows", "edges"):
        fs.delete(data.sparkSession, f"{folder}/{name}")
    return model


def predict_forests(data: DataFrame, model: DataFrame, keys, features,
                    out: str = "prediction", max_depth: int = MAX_DEPTH) -> DataFrame:
    """Add the mean of the group's tree predictions to every row of ``data``.

    The thresholds of a group's trees cut each feature into at most 32 bins,
    and the forest has one value per cell of those bins. One join on the group
    brings the bins and values, and each row looks its cell up. Trees that drew no rows
    contribute nothing; groups without a model and rows that lack a feature get null.
    """
    keys, features = _keys(keys), list(features)

    def tabulate(nodes: pa.Table) -> pa.Table:
        trees: dict[int, dict] = {}
        for tree, node, feature, threshold, value in zip(*(nodes[c].to_pylist() for c in ("tree", "node", "feature", "threshold", "value"))):
            trees.setdefault(tree, {})[node] = (feature, threshold, value)
        splits = {(f, t) for tree in trees.values() for f, t, _ in tree.values() if f is not None}
        cuts = [sorted(t for f, t in splits if f == i) for i in range(len(features))]
        grid = np.meshgrid(*[[*c, np.inf] for c in cuts], indexing="ij")  # the upper end of each cell belongs to it
        points = np.stack([axis.reshape(-1) for axis in grid])
        total = sum(_surface(trees[tree], points, max_depth) for tree in sorted(trees)) / len(trees)
        columns = [*([nodes[k][0].as_py()] for k in keys), [cuts], [total.tolist()]]
        return pa.table([pa.array(values, kind.type) for values, kind in zip(columns, arrow)], schema=arrow)

    schema = T.StructType([*[model.schema[k] for k in keys], *TABULATED.fields])
    arrow = to_arrow_schema(schema)
    table = model.withColumn("_all", F.lit(0)).groupBy(*(keys or ["_all"])).applyInArrow(tabulate, schema)
    bins = {f"_b{i}": F.col(name).cast("double") for i, name in enumerate(features)}
    rows = _binned(_match(data, table, keys), F.col("_cuts"), bins)
    cell = reduce(lambda before, i: before * (F.size(F.element_at("_cuts", i + 1)) + 1) + F.col(f"_b{i}"), range(len(features)), F.lit(0))
    known = reduce(Column.__and__, [F.col(name).isNotNull() for name in features])
    value = F.when(known & F.col("_values").isNotNull(), F.element_at("_values", cell + 1))
    return rows.select(*data.columns, value.alias(out))


def feature_importance(model: DataFrame, keys, features) -> DataFrame:
    """Per group and feature: squared error its splits removed, and its share of the group's total."""
    keys = _keys(keys)
    names = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("feature") + 1)
    g = (model.where(F.col("feature").isNotNull())
         .groupBy(*keys, names.alias("feature")).agg(F.sum("gain").alias("gain")))
    full = g.select(*keys).distinct().crossJoin(
        model.sparkSession.createDataFrame([(f,) for f in features], "feature string"))
    out = full.join(g, [*keys, "feature"], "left").withColumn(
        "gain", F.coalesce(F.col("gain"), F.lit(0.0)))
    total = F.sum("gain").over(Window.partitionBy(*keys)) if keys else F.sum("gain").over(
        Window.partitionBy())
    return out.withColumn("share", F.when(total > 0, F.col("gain") / total))
