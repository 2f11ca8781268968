"""Response handling on a made-up fetch log."""

import datetime as dt
import json

from aerolake.operators import ingest
from aerolake.schemas import FETCHES

D = dt.date(2026, 5, 12)
T = dt.datetime(2026, 5, 12, 10, 0)
OK_BODY = json.dumps({"latitude": 48.9, "longitude": 2, "elevation": 35.0, "city_name": "stale",
                      "current": {"time": "2026-05-12T10:00", "pm2_5": 8, "pm10": 14.5},
                      "hourly": {"pm10": [1, 2, 3]}})


def log(spark):
    # A made-up fetch log: a good payload, the same attempt logged twice, an HTML page
    # with status 200, a cut-short body, a 503 retried successfully, and a timeout.
    rows = [
        (1, "air_quality", 10, "Paris", D, T, 200, OK_BODY),
        (1, "air_quality", 10, "Paris", D, T, 200, OK_BODY),
        (2, "air_quality", 11, "Lagos", D, T, 200, "<html>maintenance</html>"),
        (3, "air_quality", 12, "Delhi", D, T, 200, OK_BODY[:40]),
        (4, "weather", 10, "Paris", D, T, 503, "<html>503</html>"),
        (5, "weather", 10, "Paris", D, T + dt.timedelta(minutes=5), 200, json.dumps(
            {"latitude": 48.9, "current_weather": {"time": "2026-05-12T10:00",
                                                   "temperature": 17, "windspeed": 3.5,
                                                   "winddirection": 270, "weathercode": 1}})),
        (6, "weather", 11, "Lagos", D, T, None, None),
    ]
    return spark.createDataFrame(rows, FETCHES)


def test_tag_payload_replaces_city_and_keeps_fields(spark):
    rows = {r["fetch_id"]: r["payload"] for r in ingest.tag_payload(log(spark)).collect()}
    assert set(rows) == {1, 2, 3, 5}
    p = json.loads(rows[1])
    assert p["city_name"] == "Paris" and p["hourly"]["pm10"] == [1, 2, 3]
    assert p["current"]["pm2_5"] == 8 and p["longitude"] == 2
    assert rows[2] is None and rows[3] is None


def test_parse_responses_types(spark):
    rows = {r["fetch_id"]: r for r in ingest.parse_responses(log(spark)).collect()}
    assert rows[1]["parsed"] and rows[1]["pm2_5"] == 8.0 and rows[1]["longitude"] == 2.0
    assert rows[5]["winddirection"] == 270 and rows[5]["temperature"] == 17.0
    assert rows[5]["reading_time"] == "2026-05-12T10:00"
    assert not rows[2]["parsed"] and rows[2]["latitude"] is None


def test_failures_and_recovery(spark):
    rows = {r["fetch_id"]: (r["reason"], r["recovered"])
            for r in ingest.fetch_failures(log(spark)).collect()}
    assert rows == {2: ("bad_body", False), 3: ("bad_body", False), 4: ("http_503", True),
                    6: ("no_response", False)}


def test_refetch_plan_lists_requests_without_payload(spark):
    rows = {(r["feed"], r["loc_id"]): (r["attempts"], r["last_status"])
            for r in ingest.refetch_plan(log(spark)).collect()}
    assert rows == {("air_quality", 11): (1, 200), ("air_quality", 12): (1, 200),
                    ("weather", 11): (1, None)}


def test_feed_health_counts_distinct_attempts(spark):
    rows = {r["feed"]: r for r in ingest.feed_health_daily(log(spark)).collect()}
    a = rows["air_quality"]
    assert (a["attempts"], a["ok"], a["bad_body"], a["points"], a["landed"]) == (3, 1, 2, 3, 1)
    w = rows["weather"]
    assert (w["http_errors"], w["no_response"], w["success_rate"]) == (1, 1, 0.5)
