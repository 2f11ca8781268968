"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from aerolake.schemas import AIR_RAW, WEATHER_RAW


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]").appName("aerolake-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(ckpt))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


DAY = dt.date(2026, 5, 12)


def air_payload(city, lat, lon, time, pm25, pm10, ds=DAY):
    """One raw air-quality row; every value passed in is made up for the tests."""
    return (ds, city, lat, lon, 0.1, 0, "GMT", "GMT", 10.0,
            ("iso8601", "seconds", "μg/m³", "μg/m³"), (time, 900, pm10, pm25))


def weather_payload(city, time, temperature, windspeed, ds=DAY, precipitation=None):
    """One raw weather row; every value passed in is made up for the tests."""
    return (ds, city, 1.0, 2.0, 0.1, 0, "GMT", "GMT", 10.0,
            (time, 900, temperature, windspeed, 180, 1, 3), (time, 900, precipitation, None))


@pytest.fixture()
def hand_day(spark):
    """The hand-made day: five air and five weather payloads, all invented."""
    air = [
        air_payload("Paris", 48.9, 2.4, "2026-05-12T14:00", 8.5, 14.0),
        air_payload("Delhi", 28.6, 77.2, "2026-05-12T14:00", 96.0, None),
        air_payload("Lagos", None, 3.4, "2026-05-12T14:00", 31.2, 55.1),
        air_payload("Cairo", 30.0, 31.2, "2026-05-12T14:00", None, 80.3),
        air_payload("Tokyo", 35.7, 139.7, "2026-05-12T14:00", 12.3, 18.9),
    ]
    weather = [
        weather_payload("Paris", "2026-05-12T14:15", 17.5, 12.0),
        weather_payload("Delhi", "2026-05-12T14:15", 38.1, 4.2),
        weather_payload("Lagos", "2026-05-12T14:15", 30.4, 9.7),
        weather_payload("Cairo", "2026-05-12T14:15", 33.0, 15.5),
        weather_payload("Berlin", "2026-05-12T14:15", 14.2, 18.1),
    ]
    return spark.createDataFrame(air, AIR_RAW), spark.createDataFrame(weather, WEATHER_RAW)
