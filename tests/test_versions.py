"""Versioned tables: a write counts as a whole or not at all, whenever it stops."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators.flatten import flatten_air_quality
from aerolake.sources import versions
from aerolake.sources.lake import scan_layer, with_ds, write_date, write_dates

DAY = dt.date(2026, 6, 1)
SCHEMA = with_ds(T.StructType().add("x", T.IntegerType()))


def _rows(spark, *rows):
    return spark.createDataFrame([(DAY + dt.timedelta(day), x) for day, x in rows], SCHEMA)


def _held(spark, table, ds=None):
    return sorted(((r.ds - DAY).days, r.x) for r in scan_layer(spark, table, SCHEMA, ds).collect())


def test_dates_are_replaced_together(spark, tmp_path):
    table = str(tmp_path / "t")
    write_dates(_rows(spark, (0, 1), (1, 2), (2, 3)), table)
    write_dates(_rows(spark, (0, 4), (0, 5)), table, [DAY, DAY + dt.timedelta(1), DAY + dt.timedelta(9)])
    assert _held(spark, table) == [(0, 4), (0, 5), (2, 3)]
    assert _held(spark, table, DAY) == [(0, 4), (0, 5)]
    assert _held(spark, table, DAY + dt.timedelta(1)) == []
    write_date(_rows(spark), table, DAY)
    write_date(_rows(spark), table, DAY + dt.timedelta(2))
    assert _held(spark, table) == []


@pytest.mark.parametrize("stopped", ["while writing", "before the switch", "while switching"])
def test_a_stopped_write_leaves_the_old_rows(spark, tmp_path, monkeypatch, stopped):
    table = str(tmp_path / "t")
    write_dates(_rows(spark, (0, 1), (1, 2)), table)
    new = _rows(spark, (0, 7), (1, 8))
    if stopped == "while writing":
        new = new.withColumn("x", F.when(F.col("x") == 8, F.raise_error(F.lit("lost")).cast("int")).otherwise(F.col("x")))
    else:
        where, name = (versions, "publish") if stopped == "before the switch" else (versions.fs, "create_once")

        def stop(*_):
            raise RuntimeError("lost")

        monkeypatch.setattr(where, name, stop)
    with pytest.raises(Exception, match="lost"):
        write_dates(new, table)
    monkeypatch.undo()
    assert _held(spark, table) == [(0, 1), (1, 2)]
    assert len(versions.superseded(spark, table)) == (stopped != "while writing")
    write_dates(_rows(spark, (0, 7), (1, 8)), table)
    assert _held(spark, table) == [(0, 7), (1, 8)]


def test_two_writers_keep_each_others_dates(spark, tmp_path, monkeypatch):
    table, create = str(tmp_path / "t"), versions.fs.create_once
    write_dates(_rows(spark, (0, 1)), table)

    def overtaken(*args):
        monkeypatch.undo()
        write_dates(_rows(spark, (1, 2)), table)
        return create(*args)

    monkeypatch.setattr(versions.fs, "create_once", overtaken)
    write_dates(_rows(spark, (2, 3)), table)
    assert _held(spark, table) == [(0, 1), (1, 2), (2, 3)]


def test_plain_partition_folders_are_taken_over(spark, tmp_path):
    table = str(tmp_path / "t")
    _rows(spark, (0, 1), (1, 2)).write.partitionBy("ds").parquet(table)
    assert _held(spark, table) == [(0, 1), (1, 2)]
    write_dates(_rows(spark, (1, 5), (2, 6)), table)
    assert _held(spark, table) == [(0, 1), (1, 5), (2, 6)]
