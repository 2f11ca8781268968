"""Reports over daily series of one city, on made-up readings."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from aerolake.operators import reports
from aerolake.schemas import AIR_RAW, WEATHER_RAW
from tests.conftest import air_payload, weather_payload

START = dt.date(2026, 6, 1)


def _noon(day):
    return f"{START + dt.timedelta(days=day)}T12:00"


def test_sudden_temperature_is_drift(spark):
    degrees = {d: 20.0 + d % 2 for d in range(20)} | {20: 40.0, 21: 20.0, 60: 90.0}
    rows = [weather_payload("Lima", _noon(d), t, 5.0) for d, t in degrees.items()]
    found = reports.weather_station_drift(spark.createDataFrame(rows, WEATHER_RAW)).collect()
    assert [(r.reading_day, r.days_30d, r.mean_30d, round(r.deviation_30d, 6)) for r in found] == [(START + dt.timedelta(days=20), 20, 20.5, 0.5)]


def test_episodes_end_at_gaps_and_clean_days(spark):
    values = {0: 16.0, 1: 30.0, 2: 15.0, 3: 20.0, 5: 21.0, 6: None}
    rows = [air_payload("Lima", 1.0, 2.0, _noon(d), v, 4.0) for d, v in values.items()]
    found = reports.pollution_episodes(spark.createDataFrame(rows, AIR_RAW)).orderBy("start_day").collect()
    assert [((r.start_day - START).days, (r.end_day - START).days, r.days, r.n, r.pm25_peak) for r in found] == [
        (0, 1, 2, 2, 30.0), (3, 3, 1, 1, 20.0), (5, 5, 1, 1, 21.0)]


def test_equal_means_rank_by_name_in_any_order(spark):
    # The same made-up readings in every city, so all means are equal but for the order in which they are added.
    values = [20.1, 19.98, 0.3, 33.33, 26.49, 7.7, 1.1]
    rng = random.Random(4)
    rows = [air_payload(city, 1.0 + i, 2.0, _noon(0), v, None) for city in "EDCBA" for i, v in enumerate(rng.sample(values, len(values)))]
    ranks = []
    for parts in (1, 3, 7):
        rng.shuffle(rows)
        found = reports.top_polluted_cities_daily(spark.createDataFrame(rows, AIR_RAW).repartition(parts), 3).orderBy("position").collect()
        ranks.append([(r.city_name, r.pm25_mean) for r in found])
    assert [city for city, _ in ranks[0]] == ["A", "B", "C"]
    assert ranks[0] == ranks[1] == ranks[2]


def test_correlation_of_all_cities_comes_from_their_moments(spark):
    rng = random.Random(9)
    rows = [(c, 10 * i + rng.gauss(0, 3), rng.choice([None, float("nan"), rng.random()]), rng.random() - i, rng.random())
            for i, c in enumerate(["Lima", "Oslo", "Rome"]) for _ in range(40)] + [("Bonn", None, 1.0, 2.0, None)]
    joined = spark.createDataFrame(rows, "city_name string, value double, pm10 double, temperature double, windspeed double")
    found = {(r.city_name, r.pollutant, r.factor): (r.n, r.r) for r in reports.weather_correlation(joined).collect()}
    assert len(found) == 5 * 4 and found["Bonn", "pm2_5", "temperature"] == (0, None)
    for pollutant, column in (("pm2_5", "value"), ("pm10", "pm10")):
        usable = joined.where(F.col(column).isNotNull() & ~F.isnan(column) & F.col("temperature").isNotNull())
        for city in (None, "Oslo"):
            own = usable if city is None else usable.where(F.col("city_name") == city)
            n, r = own.agg(F.count("*"), F.corr(column, "temperature")).first()
            assert found[city, pollutant, "temperature"] == (n, pytest.approx(r, abs=1e-9))
