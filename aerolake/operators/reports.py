"""Pollution, weather and correlation views over the formatted feeds.

Where a view counts readings, exact repeated raw rows count once: the raw
table is de-duplicated on every column before it is flattened, since rows
differing in any landed field are distinct landings. Every aggregate here is
algebraic or mergeable, so Spark combines partial results before the shuffle
and a city holding a large share of the rows never lands in one task whole.
Means come from exact sums, so no order of rows changes them or their ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.timeparse import (parse_reading_time, utc_day, utc_hour_of_day)
from aerolake.functions.values import all_usable, exact_mean, exact_sum, usable, usable_or_null
from aerolake.operators.flatten import distinct_payloads, flatten_air_quality, flatten_weather, normalize_utc

TOP_CITIES = 10
PERCENTILE_ACCURACY = 1000  # rank error 1/1000, well inside the promised 0.01


def distinct_readings(air_raw: DataFrame, by_point: bool = False) -> DataFrame:
    """Formatted air readings of distinct raw rows, those of a grid point together if ``by_point``."""
    return flatten_air_quality(distinct_payloads(air_raw, by_point))


def pollution_by_city(air_raw: DataFrame) -> DataFrame:
    """Per exact city: usable PM2.5 readings, their mean and max, and where the city lies."""
    r = distinct_readings(air_raw)
    ok = usable("value")
    return r.groupBy("city_name").agg(
        exact_mean(F.when(ok, F.col("latitude"))).alias("latitude"),
        exact_mean(F.when(ok, F.col("longitude"))).alias("longitude"),
        F.count(usable_or_null("value")).alias("n"),
        exact_mean("value").alias("pm25_mean"),
        F.max(usable_or_null("value")).alias("pm25_max"),
        exact_mean("pm10").alias("pm10_mean"),
    )


def daily_city_pollution(air_raw: DataFrame) -> DataFrame:
    """Per exact city and UTC reading day: count, mean and max PM2.5 and mean PM10."""
    r = distinct_readings(air_raw).where(F.col("timestamp_utc").isNotNull())
    return r.groupBy("city_name", utc_day("timestamp_utc").alias("reading_day")).agg(
        F.count(usable_or_null("value")).alias("n"),
        exact_mean("value").alias("pm25_mean"),
        F.max(usable_or_null("value")).alias("pm25_max"),
        exact_mean("pm10").alias("pm10_mean"),
    )


def pollution_trend_7d(air_raw: DataFrame) -> DataFrame:
    """Rolling seven-day mean PM2.5 per city; each reading weighs the same.

    Readings are first reduced to one row per city and day (sum and count),
    so the window sorts at most one row per day of the span per city.
    """
    r = distinct_readings(air_raw).where(F.col("timestamp_utc").isNotNull())
    daily = r.groupBy("city_name", utc_day("timestamp_utc").alias("reading_day")).agg(
        F.count(usable_or_null("value")).alias("_n"), exact_sum("value").alias("_s"))
    w = (Window.partitionBy("city_name").orderBy(F.unix_date("reading_day"))
         .rangeBetween(-6, 0))
    n7 = F.sum("_n").over(w)
    s7 = F.sum("_s").over(w)
    return daily.select("city_name", "reading_day", n7.cast("long").alias("n_7d"),
                        F.when(n7 > 0, s7 / n7).cast("double").alias("pm25_mean_7d"))


def top_polluted_cities_daily(air_raw: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    """Per UTC reading day, the ``k`` cities with the highest mean PM2.5.

    The ``row_number() <= k`` filter lets Spark keep only the top rows of
    each day inside every task before the shuffle.
    """
    d = daily_city_pollution(air_raw).where(F.col("n") >= 1)
    w = Window.partitionBy("reading_day").orderBy(F.col("pm25_mean").desc(),
                                                  F.col("city_name").asc())
    return (d.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("reading_day", F.col("position").cast("int"), "city_name", "pm25_mean",
                    "n"))


def pollution_by_location(air_raw: DataFrame) -> DataFrame:
    """Per exact city and returned grid point: usable readings, mean and max PM2.5."""
    r = distinct_readings(air_raw, by_point=True).where(F.col("latitude").isNotNull()
                                                        & F.col("longitude").isNotNull())
    g = r.groupBy("city_name", "latitude", "longitude").agg(
        F.count(usable_or_null("value")).alias("n"),
        exact_mean("value").alias("pm25_mean"),
        F.max(usable_or_null("value")).alias("pm25_max"))
    loc = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return g.select("city_name", "latitude", "longitude", loc.alias("location"), "n",
                    "pm25_mean", "pm25_max")


def diurnal_profile(air_raw: DataFrame) -> DataFrame:
    """Mean PM2.5 by UTC hour of day per city."""
    r = distinct_readings(air_raw, by_point=True).where(F.col("timestamp_utc").isNotNull())
    return r.groupBy("city_name", utc_hour_of_day("timestamp_utc").alias("utc_hour")).agg(
        F.count(usable_or_null("value")).alias("n"),
        exact_mean("value").alias("pm25_mean"))


def pm25_percentiles_approx(air_raw: DataFrame,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of usable PM2.5 per city.

    The quantile sketch is merged across tasks, so no city's readings are
    gathered in one place; the rank error is about ``1 / accuracy``.
    """
    r = distinct_readings(air_raw, by_point=True).where(usable("value"))
    g = r.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return g.select("city_name", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99"))


def distinct_points_approx(air_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing date: exact rows and an estimate of distinct reporting points.

    A point is ``(city_name, latitude, longitude)``; the HyperLogLog++ sketch
    (relative standard deviation ``rsd``) keeps memory fixed per date.
    """
    point = F.struct("city_name", "latitude", "longitude")
    return air_raw.groupBy("ds").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.approx_count_distinct(point, rsd).alias("points"))


def daily_city_weather(weather_raw: DataFrame) -> DataFrame:
    """Per exact city and UTC reading day: snapshots and mean weather."""
    w = distinct_payloads(weather_raw).select(
        "city_name", parse_reading_time(F.col("current_weather.time")).alias("_t"),
        F.col("current_weather.temperature").alias("temperature"),
        F.col("current_weather.windspeed").alias("windspeed"),
        F.col("current.precipitation").alias("precipitation"))
    w = w.where(F.col("_t").isNotNull())
    return w.groupBy("city_name", utc_day("_t").alias("reading_day")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean("temperature").alias("temperature_mean"),
        exact_mean("windspeed").alias("windspeed_mean"),
        exact_mean("precipitation").alias("precipitation_mean"))


def _nearest_countries(points: DataFrame, places: DataFrame) -> DataFrame:
    """The country of the place of the same name that lies nearest to each point (haversine; ties: lowest id)."""
    def half_sine(a, b):
        return F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)

    distance = half_sine("latitude", "lat") + F.cos(F.radians("latitude")) * F.cos(F.radians("lat")) * half_sine("longitude", "lon")
    return points.join(places, "city_name").groupBy("city_name", "latitude", "longitude").agg(
        F.min_by("country", F.struct(distance, "loc_id")).alias("nearest"))


def country_pollution_monthly(air_raw: DataFrame, locations: DataFrame) -> DataFrame:
    """PM2.5 by country and month with totals per country, per month and for the world.

    A reading belongs to the country of the nearest listed place of its city's name. Distances are only
    computed for names found in several countries, and once per grid point of the service.
    """
    point = ["city_name", "latitude", "longitude"]
    readings = distinct_readings(air_raw).where(F.col("timestamp_utc").isNotNull() & all_usable("latitude", "longitude", "value"))
    months = readings.groupBy(*point, F.trunc(utc_day("timestamp_utc"), "month").alias("month")).agg(
        F.count("*").alias("n"), exact_sum("value").alias("total"), F.max("value").alias("peak"))
    places = locations.where(all_usable("lat", "lon") & F.col("country").isNotNull()).withColumnRenamed("name", "city_name")
    names = places.groupBy("city_name").agg(F.min("country").alias("only"), F.max("country").alias("last"))
    points = air_raw.where(all_usable("latitude", "longitude")).select(*point).distinct()
    nearest = _nearest_countries(points.join(names.where("only != last"), "city_name", "left_semi"), places)
    placed = (months.join(names, "city_name", "left").join(nearest, point, "left")
              .withColumn("country", F.coalesce("nearest", "only")))
    levels = F.element_at(F.array(*map(F.lit, ["country_month", "country", "month", "world"])), F.grouping_id().cast("int") + 1)
    return placed.groupingSets([["country", "month"], ["country"], ["month"], []], "country", "month").agg(
        levels.alias("level"), F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).cast("double").alias("pm25_mean"),
        F.max("peak").alias("pm25_max")).select("level", "country", "month", "n", "pm25_mean", "pm25_max")


def weather_station_drift(weather_raw: DataFrame) -> DataFrame:
    """Days whose mean temperature leaves the city's mean of the 30 days before by over three deviations.

    Each earlier day with a temperature weighs the same, and at least ten are needed. Rounding to six decimals
    keeps the last bits of a sum from deciding.
    """
    days = daily_city_weather(weather_raw).where(F.col("temperature_mean").isNotNull())
    history = Window.partitionBy("city_name").orderBy(F.unix_date("reading_day")).rangeBetween(-30, -1)
    t = F.col("temperature_mean")
    told = days.select("city_name", "reading_day", "temperature_mean", F.count(t).over(history).alias("days_30d"),
                       F.avg(t).over(history).alias("mean_30d"), F.stddev_pop(t).over(history).alias("deviation_30d"))
    return told.where("days_30d >= 10 and round(abs(temperature_mean - mean_30d), 6) > round(3 * deviation_30d, 6)")


def pollution_episodes(air_raw: DataFrame, limit: float = 15.0) -> DataFrame:
    """Unbroken runs of days per city whose mean PM2.5 exceeds ``limit``, with their length and peak."""
    days = daily_city_pollution(air_raw).where(F.round("pm25_mean", 6) > limit)
    at = F.row_number().over(Window.partitionBy("city_name").orderBy("reading_day"))
    runs = days.withColumn("_run", F.unix_date("reading_day") - at)  # equal on consecutive days
    return runs.groupBy("city_name", "_run").agg(
        F.min("reading_day").alias("start_day"), F.max("reading_day").alias("end_day"),
        F.count("*").alias("days"), F.sum("n").alias("n"), F.max("pm25_mean").alias("pm25_peak")).drop("_run")


def city_day_features(air_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """One row per exact city and UTC reading day with both feeds: day-grain means."""
    a = distinct_readings(air_raw).where(F.col("timestamp_utc").isNotNull())
    a = a.groupBy("city_name", utc_day("timestamp_utc").alias("reading_day")).agg(
        F.count(F.lit(1)).alias("n_air"),
        exact_mean("value").alias("pm25_mean"),
        exact_mean("pm10").alias("pm10_mean"))
    w = normalize_utc(flatten_weather(distinct_payloads(weather_raw)))
    w = w.where(F.col("weather_time_utc").isNotNull())
    w = w.groupBy("city_name", utc_day("weather_time_utc").alias("reading_day")).agg(
        F.count(F.lit(1)).alias("n_weather"),
        exact_mean("temperature").alias("temperature_mean"),
        exact_mean("windspeed").alias("windspeed_mean"))
    return a.join(w, ["city_name", "reading_day"], "inner").select(
        "city_name", "reading_day", "n_air", "n_weather", "pm25_mean", "pm10_mean",
        "temperature_mean", "windspeed_mean")


def weather_correlation(joined: DataFrame) -> DataFrame:
    """Pearson r of PM2.5 and PM10 with temperature and wind speed, per city and overall.

    One aggregation gathers each city's moments of all four pairs. The overall
    row (its city is null) comes from those moments and reads no row again.
    """
    moments = []
    for pollutant, column in (("pm2_5", "value"), ("pm10", "pm10")):
        for factor in ("temperature", "windspeed"):
            both = all_usable(column, factor)
            x, y = F.when(both, F.col(column)), F.when(both, F.col(factor))
            moments.append(F.struct(
                F.lit(pollutant).alias("pollutant"), F.lit(factor).alias("factor"), F.count(x).alias("n"),
                F.coalesce(exact_mean(x), F.lit(0.0)).alias("mx"), F.coalesce(exact_mean(y), F.lit(0.0)).alias("my"),
                *[F.coalesce(m, F.lit(0.0)).alias(name) for name, m in (
                    ("xx", F.var_pop(x)), ("yy", F.var_pop(y)), ("xy", F.covar_pop(x, y)))]))
    cities = joined.groupBy("city_name").agg(F.array(*moments).alias("_m")).select("city_name", F.inline("_m"))

    def merged(a: str, b: str, spread: str) -> Column:
        """The second moment over all rows: within the cities and between their means."""
        n, first, second = F.col("n"), F.col(a), F.col(b)
        between = F.sum(n * first * second) - F.try_divide(F.sum(n * first) * F.sum(n * second), F.sum(n))
        return F.try_divide(F.sum(n * F.col(spread)) + between, F.sum(n))

    levels = F.grouping("city_name") == 1
    alone = [F.when(levels, merged(a, b, spread)).otherwise(F.first(spread)).alias(spread)
             for a, b, spread in (("mx", "mx", "xx"), ("my", "my", "yy"), ("mx", "my", "xy"))]
    g = cities.groupingSets(
        [["city_name", "pollutant", "factor"], ["pollutant", "factor"]], "city_name", "pollutant", "factor").agg(F.sum("n").alias("n"), *alone)
    r = F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))
    ok = (F.col("n") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return g.select("city_name", "pollutant", "factor", "n", r.alias("r"))


def pollution_weather_bins(city_time_joined: DataFrame, width: float = 5.0) -> DataFrame:
    """Mean PM2.5 by bands of wind speed and temperature over matched readings."""
    j = city_time_joined.where(all_usable("value", "temperature", "windspeed"))

    def band(c):
        return (F.floor(F.col(c) / width) * width).cast("double")

    return j.groupBy(band("windspeed").alias("wind_band"), band("temperature").alias("temp_band")) \
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("value").alias("pm25_mean"))
