"""Flatten the nested service payloads into the formatted feed tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timeparse import parse_reading_time
from aerolake.schemas import AIR_COLUMNS

AIR_NESTED = "current"
WEATHER_NESTED = "current_weather"
#: Rows that a task searches for repeats.
ROWS_PER_PART = 250_000
#: Parts that the grid points of one city are spread over at most.
POINT_PARTS = 1024


def distinct_payloads(raw: DataFrame, by_point: bool = False) -> DataFrame:
    """Raw rows of either feed without exact repeats.

    Rows are brought together first, by date and city or, for reports over all dates, by city and grid point. The
    number of parts grows with the table, so a task never keeps more than about ``ROWS_PER_PART`` distinct rows.
    """
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / ROWS_PER_PART))
    if by_point:
        point = F.pmod(F.hash("latitude", "longitude"), F.lit(POINT_PARTS))
        return raw.withColumn("_point", point).repartition(parts, "city_name", "_point").dropDuplicates().drop("_point")
    return raw.repartition(parts, "ds", "city_name").dropDuplicates()


def flatten_air_quality(raw: DataFrame) -> DataFrame:
    """Air-quality payloads to ``ds, city_name, latitude, longitude, value, pm10, timestamp_utc``.

    ``value`` is PM2.5. Coordinates are the service's grid point. Readings are
    lifted unchanged (NaN and negatives stay); the reading time becomes a UTC
    instant and bad text gives null with the row kept. A null ``current``
    gives null readings.
    """
    return raw.select(
        "ds", "city_name", "latitude", "longitude",
        F.col("current.pm2_5").alias("value"),
        F.col("current.pm10").alias("pm10"),
        parse_reading_time(F.col("current.time")).alias("timestamp_utc"),
    )


def flatten_weather(raw: DataFrame, keep_precipitation: bool = False) -> DataFrame:
    """Weather payloads to ``ds, city_name, temperature, windspeed, weather_time``.

    The reading time stays the text as landed; coordinates and other fields
    are dropped. ``keep_precipitation`` carries ``current.precipitation``
    along for models that use it.
    """
    cols = [
        "ds", "city_name",
        F.col("current_weather.temperature").alias("temperature"),
        F.col("current_weather.windspeed").alias("windspeed"),
        F.col("current_weather.time").alias("weather_time"),
    ]
    if keep_precipitation:
        cols.append(F.col("current.precipitation").alias("precipitation"))
    return raw.select(*cols)


def flatten_passthrough(df: DataFrame, nested: str = AIR_NESTED,
                        flat_columns: list[str] | None = None,
                        flatten=flatten_air_quality) -> DataFrame:
    """Flatten when the nested reading column exists, else pass flat input through.

    The check runs on the schema while the plan is built, before any row is
    read. Input of neither shape is refused with the missing columns named.
    """
    flat_columns = flat_columns or AIR_COLUMNS
    if nested in df.columns:
        required = ["ds", "city_name"] + (["latitude", "longitude"] if nested == AIR_NESTED else [])
        absent = [c for c in required if c not in df.columns]
        if absent:
            raise ValueError(f"nested input lacks columns: {', '.join(absent)}")
        return flatten(df)
    absent = [c for c in flat_columns if c not in df.columns]
    if absent:
        raise ValueError(
            f"input has no '{nested}' column and lacks flat columns: {', '.join(absent)}")
    return df


def parse_timestamp_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null reading-time text with the UTC instant it denotes."""
    texts = raw.select(F.col("current.time").alias("time_text")).where(
        F.col("time_text").isNotNull()).distinct()
    return texts.select("time_text", parse_reading_time("time_text").alias("timestamp_utc"))


def normalize_utc(weather: DataFrame, column: str = "weather_time",
                  out: str = "weather_time_utc") -> DataFrame:
    """Add the weather reading time as a UTC instant beside the original text."""
    return weather.withColumn(out, parse_reading_time(column))
