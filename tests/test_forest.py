"""Laws of the per-date forest: planted signal, range, repeatability, partition invariance."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aerolake.operators import forest

FEATURES = ["temperature", "windspeed"]


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up readings with a planted law: PM2.5 = 80 - 2 * wind + temperature + noise.
    rng = random.Random(7)
    rows = []
    for day in range(3):
        for _ in range(400):
            t, w = rng.uniform(-5, 35), rng.uniform(0, 30)
            rows.append((dt.date(2026, 6, 1 + day), t, w, 80 - 2 * w + t + rng.gauss(0, 2)))
    rows += [(dt.date(2026, 6, 4), 10.0, 5.0, 7.0)]
    return spark.createDataFrame(rows, "ds date, temperature double, windspeed double, value double")


def _fit_predict(df):
    model = forest.fit_forests(df, ["ds"], "value", FEATURES)
    return model, forest.predict_forests(df, model, ["ds"], FEATURES)


def test_forest_learns_planted_signal_within_label_range(spark, planted):
    _, scored = _fit_predict(planted)
    stats = (scored.where(F.col("ds") < "2026-06-04").groupBy("ds").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.min("prediction").alias("plo"), F.max("prediction").alias("phi"),
        F.sqrt(F.avg((F.col("value") - F.col("prediction")) ** 2)).alias("rmse"),
        F.stddev_pop("value").alias("sd")).collect())
    assert len(stats) == 3
    for r in stats:
        assert r["lo"] <= r["plo"] <= r["phi"] <= r["hi"]
        assert r["rmse"] < 0.5 * r["sd"]
    single = scored.where(F.col("ds") == "2026-06-04").first()
    assert single["prediction"] == 7.0


def test_model_shape(spark, planted):
    model, _ = _fit_predict(planted)
    per_tree = model.groupBy("ds", "tree").agg(F.max("node").alias("deepest")).collect()
    assert {r["tree"] for r in per_tree} <= set(range(forest.TREES))
    assert max(r["deepest"] for r in per_tree) < 2 ** (forest.MAX_DEPTH + 1)
    splits = model.where(F.col("feature").isNotNull())
    assert splits.where(F.col("value").isNotNull()).count() == 0


def test_same_rows_same_predictions_in_any_layout(spark, planted):
    _, a = _fit_predict(planted)
    shuffled = planted.repartition(7, "windspeed").sortWithinPartitions(F.desc("value"))
    _, b = _fit_predict(shuffled)
    key = ["ds", "temperature", "windspeed", "value"]
    left = {tuple(r[k] for k in key): r["prediction"] for r in a.collect()}
    right = {tuple(r[k] for k in key): r["prediction"] for r in b.collect()}
    assert left == right


def test_equal_features_equal_predictions(spark, planted):
    twice = planted.unionByName(planted.withColumn("value", F.col("value") + 1))
    _, scored = _fit_predict(twice)
    spread = scored.groupBy("ds", *FEATURES).agg(
        (F.max("prediction") - F.min("prediction")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] == 0.0


def test_feature_importance_finds_the_stronger_feature(spark, planted):
    model, _ = _fit_predict(planted)
    imp = forest.feature_importance(model, ["ds"], FEATURES).where(F.col("ds") < "2026-06-04")
    rows = imp.collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["ds"], {})[r["feature"]] = r["share"]
    assert len(by_day) == 3
    for shares in by_day.values():
        assert abs(sum(shares.values()) - 1.0) < 1e-9
        assert shares["windspeed"] > shares["temperature"]


def test_label_sums_are_exact_for_small_and_huge_labels(spark):
    labels = [0.1] * 10 + [-2.35, 12.3, 1e13]
    rows = spark.createDataFrame([(1, [0], y, [2] * forest.TREES) for y in labels], "ds int, _bins array<int>, _y double, _w array<int>")
    cell = forest._cells(rows, ["ds"]).first()
    assert cell["_sw"][0] == 26 and cell["_swy"][0] == 2 * (1e13 + 10.95)
    small = forest._cells(rows.where("_y < 1e4"), ["ds"]).first()
    assert (small["_swy"][9], small["_swyy"][9]) == (21.9, 313.825)


def test_rows_are_binned_by_compiled_columns(spark):
    rows = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 0.5, 30.0, 31.0, float("inf"), float("nan"))], "x double")
    cuts = F.array(F.array(*[F.lit(float(i)) for i in range(31)]))
    binned = forest._binned(rows, cuts, {"_b0": F.col("x")})
    assert [r["_b0"] for r in binned.collect()] == [0, 0, 1, 30, 31, 31, 31]
    model = spark.createDataFrame([(0, 1, 0, 0.5, None, 1.0), (0, 2, None, None, 3.0, None), (0, 3, None, None, 7.0, None)], forest.NODES)
    scored = forest.predict_forests(rows, model, [], ["x"])
    assert [r["prediction"] for r in scored.collect()] == [3.0, 3.0, 3.0, 7.0, 7.0, 7.0, 7.0]
    assert "lambda" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_a_fit_leaves_only_its_model_on_disk(spark, planted):
    model = forest.fit_forests(planted, ["ds"], "value", FEATURES)
    folder = Path(model.inputFiles()[0].removeprefix("file:")).parent.parent
    assert [path.name for path in folder.iterdir()] == ["model"]
    assert model.count() > 0
