"""The date-partitioned lake: dataset addresses, partition scans and date-exact writes.

Every dataset lives under ``<root>/<layer>/<name>`` as a versioned table with one
partition a date. Reads list only the requested date's folder; writes replace exactly
the dates they carry (or one named date, even with no rows), leave every other
date untouched, and take effect all at once or not at all.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sources import versions


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw", "payloads")

    @property
    def failures(self) -> str:
        return self.path("raw", "failures")

    @property
    def formatted_air(self) -> str:
        return self.path("formatted", "air_quality")

    @property
    def formatted_weather(self) -> str:
        return self.path("formatted", "weather")

    @property
    def combined(self) -> str:
        return self.path("combined", "air_quality_prediction")

    @property
    def markers(self) -> str:
        return self.path("_markers", "backfill")

    @property
    def models(self) -> str:
        return self.path("models", "forest")

    @property
    def index(self) -> str:
        return self.path("index", "documents")


def ds_text(ds) -> str:
    if isinstance(ds, (dt.date, dt.datetime)):
        return ds.strftime("%Y-%m-%d")
    return str(ds)


def partition_path(dataset: str, ds) -> str:
    return f"{dataset.rstrip('/')}/ds={ds_text(ds)}"


def with_ds(schema: T.StructType) -> T.StructType:
    """The schema of a dataset read back with its ``ds`` partition column first."""
    fields = [f for f in schema.fields if f.name != "ds"]
    return T.StructType([T.StructField("ds", T.DateType(), True), *fields])


def scan_layer(spark: SparkSession, dataset: str, schema: T.StructType, ds=None) -> DataFrame:
    """Read a dated dataset with its declared schema, optionally one date only.

    Only the folders of that date are listed and read. A missing dataset or date gives an empty frame of the schema.
    """
    if ds is None:
        return versions.read(spark, dataset, with_ds(schema))
    rows = versions.read(spark, dataset, with_ds(schema), lambda partition: partition == f"ds={ds_text(ds)}")
    return rows.where(F.col("ds") == F.lit(ds_text(ds)).cast("date"))


def write_dates(df: DataFrame, dataset: str, dates=(), gathered: bool = False) -> None:
    """Replace exactly the dates present in ``df``; those of ``dates`` that it lacks are left without rows.

    All of them change at once, when everything is written; until then readers find the old rows.
    """
    versions.replace(df, dataset, ["ds"], [f"ds={ds_text(d)}" for d in dates], gathered)


def write_date(df: DataFrame, dataset: str, ds) -> None:
    """Replace one date with the rows of ``df``, all of which get that date; no rows leave it empty."""
    write_dates(df.withColumn("ds", F.lit(ds_text(ds)).cast("date")), dataset, [ds])
