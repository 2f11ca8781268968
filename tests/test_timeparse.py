import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions.timeparse import (iso_utc_text, parse_reading_time, utc_day,
                                          utc_hour_of_day)

UTC14 = dt.datetime(2026, 5, 12, 14, 0)

CASES = [
    ("2026-05-12T14:00", UTC14),
    ("2026-05-12T14:00:00", UTC14),
    ("2026-05-12T18:00+04:00", UTC14),
    ("2026-05-12T09:00-05:00", UTC14),
    ("2026-05-12T14:00Z", UTC14),
    ("2026-05-12T14:00:00.250Z", dt.datetime(2026, 5, 12, 14, 0, 0, 250000)),
    ("2026-02-30T10:00", None),
    ("2026-05-12T24:00", None),
    ("2026/06/01 10:00", None),
    ("", None),
    ("  ", None),
    ("n/a", None),
    ("yesterday", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_reading_time_rule_ignores_session_zone(spark, zone):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = df.select("t", F.unix_micros(parse_reading_time("t")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    got = {r["t"]: r["us"] for r in out}
    for text, want in CASES:
        expected = None if want is None else int((want - epoch).total_seconds() * 1_000_000)
        assert got[text] == expected, text


def test_utc_day_hour_and_iso_text(spark):
    df = spark.createDataFrame([("2026-05-12T23:30-02:00",), ("2026-05-12T14:00:00.5",)],
                               "t string").select(parse_reading_time("t").alias("ts"))
    rows = df.select(utc_day("ts").alias("d"), utc_hour_of_day("ts").alias("h"),
                     iso_utc_text("ts").alias("iso")).collect()
    assert rows[0]["d"] == dt.date(2026, 5, 13) and rows[0]["h"] == 1
    assert rows[0]["iso"] == "2026-05-13T01:30:00"
    assert rows[1]["iso"] == "2026-05-12T14:00:00.500000"
