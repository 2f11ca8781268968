"""Forecast a city's mean PM2.5 of the next day from the means of today's pollution and weather."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ["pm25_mean", "temperature_mean", "windspeed_mean"]


def with_next_day(features: DataFrame, daily: DataFrame) -> DataFrame:
    """City days with all three means, the day after as ``forecast_day``, and its measured mean as ``actual``."""
    days = features.dropna(subset=INPUTS).select("city_name", F.date_add("reading_day", 1).alias("forecast_day"), *INPUTS)
    measured = daily.select("city_name", F.col("reading_day").alias("forecast_day"), F.col("pm25_mean").alias("actual"))
    return days.join(measured, ["city_name", "forecast_day"], "left")


def fit_forecast(days: DataFrame, path: str) -> bool:
    """Fit a linear model on the days with a measured next day and save it; False if there are none."""
    known = days.where("actual is not null")
    if known.isEmpty():
        return False
    line = LinearRegression(featuresCol="features", labelCol="actual", solver="normal")
    Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), line]).fit(known).write().overwrite().save(path)
    return True


def forecast(days: DataFrame, path: str | None) -> DataFrame:
    """``city_name, forecast_day, prediction, actual`` by a saved model; without one, tomorrow is like today."""
    scored = PipelineModel.load(path).transform(days) if path else days.withColumn("prediction", F.col("pm25_mean"))
    return scored.select("city_name", "forecast_day", "prediction", "actual")
