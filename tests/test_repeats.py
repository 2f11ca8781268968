"""Exact repeats are dropped in parts whose size doesn't grow with the table."""

import pytest
from pyspark.sql import functions as F

from aerolake.operators import flatten
from aerolake.schemas import AIR_RAW
from tests.conftest import air_payload


@pytest.mark.parametrize("by_point", [False, True])
def test_repeats_are_dropped_in_small_parts(spark, monkeypatch, by_point):
    """Made-up readings, each landed twice; without coordinates some lie together by their city only."""
    monkeypatch.setattr(flatten, "ROWS_PER_PART", 20)
    rows = [air_payload(f"City {i % 40}", None if i % 7 == 0 else i / 10, 1.0, "2026-05-12T14:00", float(i), None) for i in range(400)]
    found = flatten.distinct_payloads(spark.createDataFrame(rows * 2, AIR_RAW), by_point)
    parts = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 400
    assert max(r["count"] for r in parts) <= 100
