"""Join the two feeds and pick the rows a model can learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timeparse import parse_reading_time, utc_day_index, utc_hour_index
from aerolake.functions.values import all_usable
from aerolake.schemas import JOINED_COLUMNS

MODEL_INPUTS = ("value", "temperature", "windspeed")


def join_feeds(air: DataFrame, weather: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Inner equi-join of formatted air quality and weather on exact city and landing date.

    Spelling, case, blanks and Unicode form all matter; repeats multiply and
    unmatched rows drop out. No broadcast hint: both feeds grow with the
    number of places, so the planner (with AQE) picks the strategy and splits
    a skewed city at run time.
    """
    extra = extra or []
    w = weather.select("ds", "city_name", "temperature", "windspeed", "weather_time", *extra)
    joined = air.join(w, ["ds", "city_name"], "inner")
    return joined.select(*JOINED_COLUMNS, *extra)


def complete_cases(joined: DataFrame, columns=MODEL_INPUTS) -> DataFrame:
    """Rows whose model inputs are all present, NaN counting as missing."""
    return joined.where(all_usable(*columns))


def trainable_count(joined: DataFrame, columns=MODEL_INPUTS) -> DataFrame:
    """Per date: joined rows, complete rows and whether a model is fitted."""
    complete = F.sum(F.when(all_usable(*columns), 1).otherwise(0)).cast("long")
    return (joined.groupBy("ds")
            .agg(F.count(F.lit(1)).alias("joined"), complete.alias("complete"))
            .withColumn("fit", F.col("complete") > 0))


def join_city_time(air: DataFrame, weather: DataFrame, grain: str = "hour") -> DataFrame:
    """Match readings on exact city and the same UTC hour (or day) of their times.

    ``air`` is formatted air quality; ``weather`` is formatted weather, whose
    text time is normalised here. Landing dates play no part, so late rows
    pair with their own time. Null times never match.
    """
    if grain not in ("hour", "day"):
        raise ValueError("grain must be 'hour' or 'day'")
    bucket = utc_hour_index if grain == "hour" else utc_day_index
    a = air.where(F.col("timestamp_utc").isNotNull()).withColumn("_t", bucket("timestamp_utc"))
    w = (weather.withColumn("weather_time_utc", parse_reading_time("weather_time"))
         .where(F.col("weather_time_utc").isNotNull())
         .select(F.col("city_name").alias("_wc"), "temperature", "windspeed", "weather_time",
                 "weather_time_utc", bucket("weather_time_utc").alias("_wt")))
    joined = a.join(w, (a.city_name == w._wc) & (a._t == w._wt), "inner")
    return joined.select(*JOINED_COLUMNS, "weather_time_utc")


def join_coordinates(air_raw: DataFrame, weather_raw: DataFrame, cell: float = 0.5) -> DataFrame:
    """Match raw readings by grid cell of the returned coordinates and UTC hour.

    Names are not compared. A cell is ``(floor(lat / cell), floor(lon / cell))``;
    rows with a null coordinate or time never match.
    """
    def keyed(df, time_col):
        t = parse_reading_time(time_col)
        return (df.withColumn("_ts", t)
                .where(F.col("_ts").isNotNull() & F.col("latitude").isNotNull()
                       & F.col("longitude").isNotNull())
                .withColumn("_cy", F.floor(F.col("latitude") / cell))
                .withColumn("_cx", F.floor(F.col("longitude") / cell))
                .withColumn("_h", utc_hour_index("_ts")))

    a = keyed(air_raw, F.col("current.time")).select(
        "ds", "city_name", "latitude", "longitude",
        F.col("current.pm2_5").alias("value"), F.col("current.pm10").alias("pm10"),
        F.col("_ts").alias("timestamp_utc"), "_cy", "_cx", "_h")
    w = keyed(weather_raw, F.col("current_weather.time")).select(
        F.col("city_name").alias("weather_city_name"),
        F.col("current_weather.temperature").alias("temperature"),
        F.col("current_weather.windspeed").alias("windspeed"),
        F.col("current_weather.time").alias("weather_time"),
        F.col("_cy").alias("_wcy"), F.col("_cx").alias("_wcx"), F.col("_h").alias("_wh"))
    j = a.join(w, (a._cy == w._wcy) & (a._cx == w._wcx) & (a._h == w._wh), "inner")
    return j.select("ds", "city_name", "weather_city_name", "latitude", "longitude", "value",
                    "pm10", "timestamp_utc", "temperature", "windspeed", "weather_time")
