"""Readers for the landed tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of air_raw, weather_raw, fetches, locations, feeds under ``root``.

    The declared schema is applied so no inference pass runs, and Parquet
    still prunes columns and pushes filters down to the scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def air_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "air_raw")


def weather_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_raw")


def fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetches")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feeds")
