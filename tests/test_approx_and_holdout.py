"""Jobs without a fixed result, checked against brute force or their stated laws."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from aerolake.plans import jobs


def test_percentiles_within_rank_error(spark, sf001):
    got = {r["city_name"]: r for r in jobs.pm25_percentiles_approx_job(spark, sf001).collect()}
    values = defaultdict(list)
    air = jobs.flatten_air_quality_job(spark, sf001)
    raw = jobs.tables.air_raw(spark, sf001).dropDuplicates()
    for r in jobs.flatten_air_quality(raw).where(~F.isnan("value") & F.col("value").isNotNull()) \
            .select("city_name", "value").collect():
        values[r["city_name"]].append(r["value"])
    assert set(got) == set(values) and air.count() > 0
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[city]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            p = got[city][col]
            below = bisect.bisect_left(vs, p)
            at_or_below = bisect.bisect_right(vs, p)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (city, q)
            assert vs[0] <= p <= vs[-1]


def test_distinct_points_within_five_percent(spark, sf001):
    got = {r["ds"]: r for r in jobs.distinct_points_approx_job(spark, sf001).collect()}
    raw = jobs.tables.air_raw(spark, sf001)
    exact = {r["ds"]: (r["n"], r["p"]) for r in raw.groupBy("ds").agg(
        F.count("*").alias("n"),
        F.count_distinct(F.struct("city_name", "latitude", "longitude")).alias("p")).collect()}
    assert set(got) == set(exact)
    for ds, (n, p) in exact.items():
        assert got[ds]["n_rows"] == n
        assert abs(got[ds]["points"] - p) <= 0.05 * p


def test_holdout_forest_beats_the_training_mean(spark, sf001):
    row = jobs.forest_holdout_accuracy_job(spark, sf001).first()
    assert row["n_train"] > 0 and row["n_test"] > 0
    assert row["rmse"] < row["baseline_rmse"]
