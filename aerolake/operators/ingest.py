"""From the location list and the fetch log to tagged raw payloads and a failures table.

The fetch log holds one row per request attempt; an attempt can be logged
twice (same ``fetch_id``, identical row), so every count here is over distinct
fetch ids. A request is ``(feed, loc_id, ds)``; failed requests are usually
retried under a new fetch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.payload import field, parse_body, tag_city

REQUEST_KEY = ["feed", "loc_id", "ds"]
NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def location_requests(locations: DataFrame, feeds: DataFrame) -> DataFrame:
    """One request URL per monitoring point with coordinates and per feed.

    Coordinates are written as the shortest decimal text that reads back as
    the same double. The feed list is a fixed handful of services, so it is
    broadcast; the location list is never shuffled.
    """
    pts = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    url = F.concat(F.col("endpoint"), F.lit("?latitude="), F.col("lat").cast("string"),
                   F.lit("&longitude="), F.col("lon").cast("string"), F.lit("&"), F.col("params"))
    return pts.crossJoin(F.broadcast(feeds.select("feed", "endpoint", "params"))).select(
        "loc_id", "name", "feed", url.alias("url"))


def identified(responses: DataFrame) -> DataFrame:
    """Fetched responses as rows of the fetch log, ready to land: the run date and an id are added.

    The id is a hash of feed, point and time of arrival.
    """
    return (responses.withColumn("ds", F.to_date("fetched_at"))
            .withColumn("fetch_id", F.xxhash64("feed", "loc_id", "fetched_at")))


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """Attempts counted once: rows logged twice share a fetch id and are equal."""
    return fetches.dropDuplicates(["fetch_id"])


def keep_successful(responses: DataFrame) -> DataFrame:
    """Responses whose status is exactly 200; the body is not inspected."""
    return responses.where(F.col("status") == 200)


def with_payload(fetches: DataFrame) -> DataFrame:
    """Add ``_v``: the body as a VARIANT when the attempt returned a usable payload."""
    return fetches.withColumn("_v", F.when(F.col("status") == 200, parse_body("body")))


def ok_flag() -> Column:
    return F.col("_v").isNotNull()


def failure_reason(landed: Column) -> Column:
    """Why an attempt gave no payload; null if one landed."""
    status = F.col("status")
    return (F.when(status.isNull(), F.lit("no_response"))
            .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
            .when(~landed, F.lit("bad_body")))


def tag_payload(fetches: DataFrame) -> DataFrame:
    """Per distinct successful attempt: the body with ``city_name`` set to the requested name."""
    ok = keep_successful(distinct_fetches(fetches))
    return with_payload(ok).select("fetch_id", "feed", "ds",
                                   tag_city("_v", "name").alias("payload"))


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def typed_number(v: Column, path: str, dtype: str = "double") -> Column:
    """A JSON number as ``dtype``; absent, null or another JSON type gives null."""
    kind = _kind(v, path)
    is_number = kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")
    return F.when(is_number, field(v, path, dtype))


def typed_text(v: Column, path: str) -> Column:
    """A JSON string as text; absent, null or another JSON type gives null."""
    return F.when(_kind(v, path) == "STRING", field(v, path, "string"))


def payload_fields(v: Column, feed: Column) -> list[Column]:
    """The fields both feeds' readers use, with declared types."""
    is_air = feed == F.lit("air_quality")
    return [
        typed_number(v, "$.latitude").alias("latitude"),
        typed_number(v, "$.longitude").alias("longitude"),
        typed_number(v, "$.elevation").alias("elevation"),
        F.when(is_air, typed_text(v, "$.current.time"))
         .otherwise(typed_text(v, "$.current_weather.time")).alias("current_time"),
        typed_number(v, "$.current.pm2_5").alias("pm2_5"),
        typed_number(v, "$.current.pm10").alias("pm10"),
        typed_number(v, "$.current_weather.temperature").alias("temperature"),
        typed_number(v, "$.current_weather.windspeed").alias("windspeed"),
    ]


def parse_responses(fetches: DataFrame) -> DataFrame:
    """Per distinct successful attempt: its body read with the declared raw schema.

    ``parsed`` flags a whole JSON object; unparseable bodies stay as rows with
    every field null instead of failing the job.
    """
    ok = with_payload(keep_successful(distinct_fetches(fetches)))
    v, feed = F.col("_v"), F.col("feed")
    is_air = feed == F.lit("air_quality")
    return ok.select(
        "fetch_id", "feed", ok_flag().alias("parsed"),
        typed_number(v, "$.latitude").alias("latitude"),
        typed_number(v, "$.longitude").alias("longitude"),
        typed_number(v, "$.elevation").alias("elevation"),
        F.when(is_air, typed_text(v, "$.current.time"))
         .otherwise(typed_text(v, "$.current_weather.time")).alias("reading_time"),
        typed_number(v, "$.current.pm2_5").alias("pm2_5"),
        typed_number(v, "$.current.pm10").alias("pm10"),
        typed_number(v, "$.current_weather.temperature").alias("temperature"),
        typed_number(v, "$.current_weather.windspeed").alias("windspeed"),
        typed_number(v, "$.current_weather.winddirection", "int").alias("winddirection"),
        typed_number(v, "$.current_weather.weathercode", "int").alias("weathercode"),
    )


def tagged_attempts(fetches: DataFrame) -> DataFrame:
    """Logged attempts with `_ok` and the tagged `payload`, null without one, in place of the body."""
    return with_payload(fetches).withColumns({"_ok": ok_flag(), "payload": tag_city("_v", "name")}).drop("body", "_v")


def replayed(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """`tagged_attempts` of requests answered from a fetch log: each one's attempts in order, up to the first payload.

    ``requests`` have the run date ``ds``. One that the log doesn't know gets an attempt without an answer, and
    logged attempts of other requests are left out. Payloads are tagged with the name in the request.
    """
    logged = fetches.select(*REQUEST_KEY, "fetch_id", "fetched_at", "status", "body")
    attempts = tagged_attempts(requests.select(*REQUEST_KEY, "name").join(logged, REQUEST_KEY, "left").withColumn(
        "fetch_id", F.coalesce("fetch_id", F.xxhash64(*REQUEST_KEY))))
    earlier = Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    return attempts.withColumn("_done", F.coalesce(F.bool_or("_ok").over(earlier), F.lit(False))).where("not _done").drop("_done")


def by_request(attempts: DataFrame) -> DataFrame:
    """Distinct attempts clustered by request.

    One shuffle on the request key serves both the de-duplication by fetch id (a fetch id belongs to one request) and
    any per-request window after it.
    """
    return attempts.drop("payload").repartition(*REQUEST_KEY).dropDuplicates([*REQUEST_KEY, "fetch_id"])


def attempts_by_request(fetches: DataFrame) -> DataFrame:
    """`by_request` of a fetch log; bodies are parsed where they are read, so none is shuffled."""
    return by_request(with_payload(fetches).withColumn("_ok", ok_flag()).drop("body", "_v"))


def fetch_failures(fetches: DataFrame) -> DataFrame:
    """Attempts that gave no payload, with the reason and whether the request recovered."""
    return failures(attempts_by_request(fetches))


def failures(a: DataFrame) -> DataFrame:
    """`fetch_failures` of attempts that are already clustered by request."""
    recovered = F.max(F.col("_ok").cast("int")).over(Window.partitionBy(*REQUEST_KEY)) == 1
    return (a.withColumn("recovered", recovered)
            .where(~F.col("_ok"))
            .select("fetch_id", "feed", "loc_id", "name", "ds", "fetched_at", "status",
                    failure_reason(F.col("_ok")).alias("reason"), "recovered"))


def landed_payloads(attempts: DataFrame) -> DataFrame:
    """Distinct `tagged_attempts` with a payload: ``fetch_id, feed, ds, fetched_at, payload``."""
    return distinct_fetches(attempts.where("_ok")).select("fetch_id", "feed", "ds", "fetched_at", "payload")


def read_payloads(payloads: DataFrame) -> DataFrame:
    """Landed payload text to the fields both feeds' readers use."""
    v = F.try_parse_json(F.col("payload"))
    return payloads.select(
        "fetch_id", "feed", "ds",
        typed_text(v, "$.city_name").alias("city_name"),
        *payload_fields(v, F.col("feed")))


def refetch_plan(fetches: DataFrame) -> DataFrame:
    """Requests none of whose attempts landed a payload, with their last attempt."""
    a = attempts_by_request(fetches)
    last = F.max_by(F.struct("status", "name"), F.struct("fetched_at", "fetch_id"))
    g = a.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("_ok").cast("int")).alias("_any_ok"),
        last.alias("_last"))
    return g.where(F.col("_any_ok") == 0).select(
        "feed", "loc_id", "ds", F.col("_last.name").alias("name"), "attempts",
        F.col("_last.status").alias("last_status"))


def feed_health_daily(fetches: DataFrame) -> DataFrame:
    """Per feed and run date: attempts by outcome and the share of points that landed."""
    status, ok = F.col("status"), F.col("_ok")
    outcomes = {
        "attempts": F.lit(True),
        "ok": ok,
        "bad_body": (status == 200) & ~ok,
        "http_errors": status != 200,
        "no_response": status.isNull(),
    }
    points = attempts_by_request(fetches).groupBy(*REQUEST_KEY).agg(
        *[F.count_if(cond).alias(name) for name, cond in outcomes.items()])
    known = F.col("loc_id").isNotNull()
    g = points.groupBy("feed", "ds").agg(
        *[F.sum(name).alias(name) for name in outcomes],
        F.count_if(known).alias("points"), F.count_if(known & (F.col("ok") > 0)).alias("landed"))
    return g.withColumn("success_rate", F.col("landed") / F.col("points"))


def coverage_gaps(locations: DataFrame, fetches: DataFrame, first_day: str = "2026-05-12",
                  days: int = 180) -> DataFrame:
    """Per monitoring point with coordinates: on how many days of the span it landed air quality."""
    span_end = F.date_add(F.lit(first_day).cast("date"), days - 1)
    air = fetches.where((F.col("feed") == "air_quality") & (F.col("status") == 200)
                        & F.col("ds").between(F.lit(first_day).cast("date"), span_end))
    landed = (with_payload(air.select("loc_id", "ds", "status", "body")).where(ok_flag())
              .groupBy("loc_id")
              .agg(F.count_distinct("ds").alias("landed_days"),
                   F.min("ds").alias("first_landed"), F.max("ds").alias("last_landed")))
    pts = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "loc_id", "name")
    out = pts.join(landed, "loc_id", "left")
    landed_days = F.coalesce(F.col("landed_days"), F.lit(0)).cast("long")
    return out.select("loc_id", "name", landed_days.alias("landed_days"),
                      (F.lit(days) - landed_days).cast("long").alias("missing_days"),
                      "first_landed", "last_landed")
