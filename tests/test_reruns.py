"""Jobs run again on changed input, late responses, large dates and refused documents. All values are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from aerolake.functions.timeparse import parse_reading_time
from aerolake.operators import forest
from aerolake.plans import daily
from aerolake.schemas import AIR_RAW, FETCHES, WEATHER_RAW
from aerolake.sources.lake import Lake, write_dates
from tests.conftest import air_payload, weather_payload

D = dt.date(2026, 5, 12)
NOON = dt.datetime(2026, 5, 12, 12, 0)
BODY = json.dumps({"latitude": 1.0, "current": {"time": "2026-05-12T12:00", "pm2_5": 5.0}})


def _fetch(spark, *rows):
    return spark.createDataFrame([(i, "air_quality", 1, "Lima", D, at, status, body) for i, at, status, body in rows], FETCHES)


def test_time_with_a_line_end_is_no_time(spark):
    times = spark.createDataFrame([("2026-05-12T12:00\n",), ("2026-05-12T12:00",)], "t string")
    assert [r.t is None for r in times.select(parse_reading_time("t").alias("t")).collect()] == [True, False]


def test_landing_again_clears_payloads_that_are_gone(spark, tmp_path):
    lake = Lake(str(tmp_path))
    assert daily.land_raw_feeds(spark, lake, _fetch(spark, (1, NOON, 200, BODY))).count() == 1
    assert daily.land_raw_feeds(spark, lake, _fetch(spark, (1, NOON, 503, "busy"))).count() == 0


def test_backfill_takes_corrections_and_drops_stale_models(spark, tmp_path):
    lake = Lake(str(tmp_path))
    weather = spark.createDataFrame([weather_payload("Lima", "2026-05-12T12:00", 10.0, 5.0)], WEATHER_RAW)

    def run(value, name=None):
        air = spark.createDataFrame([air_payload("Lima", 1.0, 2.0, "2026-05-12T12:00", value, 4.0)], AIR_RAW)
        return [r.value for r in daily.backfill_dates(spark, lake, air, weather, run=name).collect()]

    assert run(3.0, "first") == [3.0]
    assert run(99.0, "first") == [3.0]  # that run has finished the date
    assert run(99.0) == [99.0]
    assert daily.read_models(spark, lake, D).count() > 0
    assert run(None) == [None]
    assert daily.read_models(spark, lake, D).count() == 0


def test_backfill_formats_all_dates_in_one_pass(spark, tmp_path, monkeypatch):
    times = ["2026-05-12T12:00", "2026-05-13T12:00"]
    days = [dt.date.fromisoformat(t[:10]) for t in times]
    air = spark.createDataFrame([air_payload("Lima", 1.0, 2.0, t, 3.0, 4.0, d) for t, d in zip(times, days)], AIR_RAW)
    weather = spark.createDataFrame([weather_payload("Lima", t, 10.0, 5.0, d) for t, d in zip(times, days)], WEATHER_RAW)
    passes, format_day = [], daily.format_day
    monkeypatch.setattr(daily, "DATES_PER_STEP", 1)
    monkeypatch.setattr(daily, "format_day", lambda *args, **named: passes.append(1) or format_day(*args, **named))
    found = daily.backfill_dates(spark, Lake(str(tmp_path)), air, weather).collect()
    assert sorted(str(r.ds) for r in found) == ["2026-05-12", "2026-05-13"]
    assert len(passes) == 1


def test_one_large_date_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_dates(spark.range(300_000).select(F.lit(D).alias("ds"), F.xxhash64("id").alias("x")), str(tmp_path / "t"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t").glob(f"version=*/ds={D}/*.parquet"))) > 1


def test_forest_takes_very_large_labels(spark):
    rows = spark.range(50).select(F.lit(D).alias("ds"), F.col("id").cast("double").alias("x"), F.lit(2e7).alias("y"))
    model = forest.fit_forests(rows, ["ds"], "y", ["x"])
    assert {r.prediction for r in forest.predict_forests(rows, model, ["ds"], ["x"]).collect()} == {2e7}
