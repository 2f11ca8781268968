"""The daily jobs on the hand-made day and its variations."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from aerolake.operators.combine import complete_cases, join_feeds, trainable_count
from aerolake.operators.flatten import (flatten_air_quality, flatten_passthrough,
                                        flatten_weather)
from aerolake.plans import daily
from aerolake.schemas import AIR_RAW, FORMATTED_AIR, WEATHER_RAW
from aerolake.sources.lake import Lake, scan_layer, write_date, write_dates

from .conftest import DAY, air_payload, weather_payload


def test_hand_day_join_and_score(spark, hand_day, tmp_path):
    air, weather = hand_day
    lake = Lake(str(tmp_path / "lake"))
    daily.format_day(spark, lake, air, weather, DAY)
    out = daily.combine_and_predict(spark, lake, DAY).collect()
    assert sorted(r["city_name"] for r in out) == ["Delhi", "Lagos", "Paris"]
    assert all(r["prediction"] is not None for r in out)
    joined = join_feeds(flatten_air_quality(air), flatten_weather(weather))
    assert joined.count() == 4
    assert trainable_count(joined).first()["complete"] == 3


def test_empty_feed_gives_typed_empty_tables(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    air = spark.createDataFrame([], AIR_RAW)
    weather = spark.createDataFrame([], WEATHER_RAW)
    out = daily.format_day(spark, lake, air, weather, DAY)
    assert out.count() == 0
    assert out.schema == scan_layer(spark, lake.formatted_air, FORMATTED_AIR).schema
    assert dict(out.dtypes)["value"] == "double"


def test_passthrough_and_refusal(spark, hand_day):
    air, _ = hand_day
    flat = flatten_air_quality(air)
    assert flatten_passthrough(flat).collect() == flat.collect()
    with pytest.raises(ValueError, match="pm10"):
        flatten_passthrough(flat.drop("pm10"))


def test_bad_time_keeps_row(spark):
    air = spark.createDataFrame([air_payload("Paris", 1.0, 2.0, "bad", 3.0, 4.0)], AIR_RAW)
    row = flatten_air_quality(air).first()
    assert row["timestamp_utc"] is None and row["value"] == 3.0


def test_repeats_multiply_and_dates_do_not_mix(spark):
    air = spark.createDataFrame([air_payload("Paris", 1.0, 2.0, "2026-05-12T14:00", 3.0, 4.0)] * 2
                                + [air_payload("Paris", 1.0, 2.0, "2026-05-13T14:00", 3.0, 4.0,
                                               ds=DAY.replace(day=13))], AIR_RAW)
    weather = spark.createDataFrame([weather_payload("Paris", "2026-05-12T14:00", 10.0, 5.0)] * 2,
                                    WEATHER_RAW)
    joined = join_feeds(flatten_air_quality(air), flatten_weather(weather))
    assert joined.count() == 4
    assert joined.where(F.col("ds") == DAY.replace(day=13)).count() == 0


def test_nan_counts_as_missing(spark, hand_day):
    air, weather = hand_day
    w = weather.withColumn("current_weather", F.col("current_weather").withField(
        "temperature", F.when(F.col("city_name") == "Paris", F.lit(float("nan")))
        .otherwise(F.col("current_weather.temperature"))))
    joined = join_feeds(flatten_air_quality(air), flatten_weather(w))
    assert complete_cases(joined).count() == 2


def test_no_complete_row_falls_back_to_zero(spark, hand_day, tmp_path):
    air, weather = hand_day
    air = air.withColumn("current", F.col("current").withField("pm2_5", F.lit(None).cast("double")))
    lake = Lake(str(tmp_path / "lake"))
    daily.format_day(spark, lake, air, weather, DAY)
    out = daily.combine_and_predict(spark, lake, DAY).collect()
    assert len(out) == 4 and {r["prediction"] for r in out} == {0.0}


def test_rewriting_a_date_replaces_only_that_date(spark, hand_day, tmp_path):
    air, _ = hand_day
    path = str(tmp_path / "layer")
    flat = flatten_air_quality(air)
    other = flat.withColumn("ds", F.date_add("ds", 1))
    write_dates(flat.unionByName(other), path)
    write_date(flat, path, DAY)
    write_date(other.limit(0), path, DAY.replace(day=13))
    counts = {r["ds"]: r["n"] for r in scan_layer(spark, path, FORMATTED_AIR)
              .groupBy("ds").agg(F.count("*").alias("n")).collect()}
    assert counts == {DAY: 5}


def _scored(city, latitude=1.0, temperature=5.0, prediction=9.0):
    """One combined row, made up for the tests."""
    return DAY, city, latitude, 2.0, 3.0, None, dt.datetime(2026, 5, 12), temperature, 6.0, "2026-05-12T00:00", prediction
