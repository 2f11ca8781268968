"""Fetching a day, taking over an older lake, keeping the index in line, estimates and forecasts. All values are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolake.operators import forecast, reports
from aerolake.operators.flatten import flatten_air_quality, flatten_weather
from aerolake.operators.model import estimate_unmeasured
from aerolake.plans import daily
from aerolake.schemas import AIR_RAW, COMBINED, FEEDS, LOCATIONS, WEATHER_RAW
from aerolake.sources.lake import Lake
from tests.conftest import DAY, air_payload, weather_payload

NOON = "2026-05-12T12:00"


def test_ingest_day_lands_good_answers_and_keeps_failures(spark, tmp_path):
    def answer(request, timeout):
        if request["loc_id"] == 3:
            raise TimeoutError("no answer")
        return (200, json.dumps({"current": {"time": NOON, "pm2_5": 5.0}, "more": [1]})) if request["loc_id"] == 1 else (500, "down")

    places = spark.createDataFrame([(i, "Lima", 1.0, 2.0, "XA") for i in (1, 2, 3)] + [(4, "Oslo", None, 2.0, "XB")], LOCATIONS)
    feeds = spark.createDataFrame([("air_quality", "https://none.invalid", "a"), ("weather", "https://none.invalid", "b")], FEEDS)
    lake = Lake(str(tmp_path))
    found = daily.ingest_day(spark, lake, places, feeds, DAY, answer).collect()
    assert {(r.loc_id, r.feed): (r.status, r.landed) for r in found} == {
        (i, feed): state for feed in ("air_quality", "weather") for i, state in ((1, (200, True)), (2, (500, False)), (3, (None, False)))}
    assert daily.read_failures(spark, lake).count() == 4
    raw = daily.read_raw(spark, lake, "air_quality", DAY).collect()
    assert [json.loads(r.payload)["more"] for r in raw] == [[1]]
    assert [r["city_name"] for r in flatten_air_quality(daily.raw_as_table(spark, lake, "air_quality", DAY)).collect()] == ["Lima"]


def test_older_lake_is_taken_over(spark, tmp_path):
    old, lake = tmp_path / "old", Lake(str(tmp_path / "new"))
    texts = {"air/2026-05-12": '[{"city_name": "Lima", "latitude": 1, "current": {"time": "x", "pm2_5": NaN, "pm10": 3}, "notes": {"a": [1]}},\n'
                               '{"city_name": "NaN", "longitude": 2.5, "current": null}]',
             "air/2026-05-13": "[]", "air/other": "[1]",
             "weather/2026-05-12": '[{"city_name": "Lima", "current_weather": {"time": "y", "temperature": 7.5, "windspeed": null}}]'}
    for folder, text in texts.items():
        (old / folder).mkdir(parents=True)
        (old / folder / "day.json").write_text(text)
    row = (DAY, "Lima", 1.0, 2.0, 3.0, 4.0, dt.datetime(2026, 5, 12), 5.0, 6.0, "y", 9.5)
    spark.createDataFrame([row], COMBINED).drop("ds").write.parquet(str(old / "scored" / "2026-05-12"))
    found = daily.adopt_lake(spark, lake, {"air_quality": str(old / "air"), "weather": str(old / "weather")}, str(old / "scored"))
    rows = {(r.feed, r.city_name): tuple(map(str, r[1:2] + r[3:])) for r in found.collect()}
    none = ("None",)
    assert rows == {("air_quality", "Lima"): ("2026-05-12", "1.0", "None", "x", "nan", "3.0", *none * 3),
                    ("air_quality", "NaN"): ("2026-05-12", "None", "2.5", *none * 6),
                    ("weather", "Lima"): ("2026-05-12", *none * 2, "y", *none * 2, "7.5", *none * 2)}
    payloads = [json.loads(r.payload) for r in daily.read_raw(spark, lake, "air_quality").collect()]
    assert {"a": [1]} in [p.get("notes") for p in payloads]
    assert [tuple(r) for r in daily.scan_layer(spark, lake.combined, COMBINED).collect()] == [row]


def test_estimates_use_the_saved_forest_where_nothing_was_measured(spark, tmp_path):
    later = DAY + dt.timedelta(1)
    air = [air_payload("Lima", 1.0, 2.0, NOON, 8.0, 4.0), air_payload("Oslo", 1.0, 2.0, NOON, float("nan"), 4.0)]
    weather = [weather_payload(c, NOON, 10.0, 5.0, d) for c in ("Lima", "Oslo", "Oslo") for d in (DAY, later)]
    weather.append(weather_payload("Rome", NOON, None, 5.0))
    air, weather = spark.createDataFrame(air, AIR_RAW), spark.createDataFrame(weather, WEATHER_RAW)
    lake = Lake(str(tmp_path))
    daily.format_day(spark, lake, air, weather)
    daily.combine_and_predict(spark, lake)
    found = estimate_unmeasured(flatten_air_quality(air), flatten_weather(weather), daily.read_models(spark, lake)).collect()
    assert sorted((r.ds, r.city_name, r.prediction) for r in found) == [
        (DAY, "Oslo", 8.0), (DAY, "Oslo", 8.0), (later, "Lima", 0.0), (later, "Oslo", 0.0), (later, "Oslo", 0.0)]


def test_forecast_learns_a_rule_and_is_saved(spark, tmp_path):
    start = dt.date(2026, 6, 1)
    pollution = [("Lima", start + dt.timedelta(d), 5.0 + d * 7 % 11) for d in range(40)]
    # Tomorrow's pollution decides today's temperature here, so a line can forecast it.
    features = [(c, day, p, after[2] * 2 - 3, float(day.day % 5)) for (c, day, p), after in zip(pollution, pollution[1:])]
    days = forecast.with_next_day(
        spark.createDataFrame(features + [("Oslo", start, None, 1.0, 1.0)], "city_name string, reading_day date, pm25_mean double, temperature_mean double, windspeed_mean double"),
        spark.createDataFrame(pollution, "city_name string, reading_day date, pm25_mean double"))
    assert days.count() == 39
    path = str(tmp_path / "model")
    assert forecast.fit_forecast(days, path)
    for r in forecast.forecast(days, path).collect():
        assert r.prediction == pytest.approx(r.actual)
    assert not forecast.fit_forecast(days.where("false"), path)
    assert forecast.forecast(days, None).where(F.col("prediction").isNull()).count() == 0


def test_country_of_the_nearest_place_of_that_name(spark):
    places = [(1, "Lima", 0.0, 179.5, "XA"), (2, "Lima", 0.0, 170.0, "XB"), (3, "Oslo", 50.0, 5.0, "XA"), (4, "Rome", 1.0, 1.0, None)]
    air = [air_payload("Lima", 0.0, -179.5, NOON, 10.0, None), air_payload("Lima", 0.0, 171.0, NOON, 20.0, None),
           air_payload("Oslo", 9.0, 9.0, "2026-06-01T00:00", 30.0, None), air_payload("Rome", 1.0, 1.0, NOON, 40.0, None)]
    found = reports.country_pollution_monthly(spark.createDataFrame(air + air[:1], AIR_RAW), spark.createDataFrame(places, LOCATIONS)).collect()
    assert {r.country: (r.n, r.pm25_mean) for r in found if r.level == "country"} == {"XA": (2, 20.0), "XB": (1, 20.0), None: (1, 40.0)}
    assert [(r.n, r.pm25_mean, r.pm25_max) for r in found if r.level == "world"] == [(4, 25.0, 40.0)]
    assert sorted((r.month.month, r.n) for r in found if r.level == "month") == [(5, 3), (6, 1)]
