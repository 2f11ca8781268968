"""Runnable jobs over a folder of landed tables, each ``(spark, root) -> DataFrame``.

``root`` holds ``air_raw``, ``weather_raw``, ``fetches``, ``locations`` and
``feeds`` as Parquet. Jobs that write layers or an index do so in a fresh
lake under the session's shared checkpoint folder and return what they read
back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import accuracy, forecast, ingest, model, quality, reports
from aerolake.operators.combine import (complete_cases, join_city_time, join_coordinates,
                                        join_feeds, trainable_count)
from aerolake.operators.flatten import (flatten_air_quality, flatten_passthrough,
                                        flatten_weather, normalize_utc, parse_timestamp_texts)
from aerolake.operators.publish import (conform_to_mapping, export_documents, geo_point,
                                        json_safe_values, to_document)
from aerolake.plans import daily
from aerolake.schemas import AIR_RAW, COMBINED, COMBINED_COLUMNS, FORMATTED_AIR, FORMATTED_WEATHER
from aerolake.session import pin_utc, scratch_path
from aerolake.sources import tables
from aerolake.sources.http import fetch_feed
from aerolake.sources.lake import Lake, scan_layer, write_date, write_dates
from aerolake.sources.search_index import FolderSearchIndex


def fresh_lake(spark: SparkSession) -> Lake:
    return Lake(scratch_path(spark, "lake"))


def fresh_index(spark: SparkSession) -> FolderSearchIndex:
    return FolderSearchIndex(scratch_path(spark, "index"))


def _air(spark, root):
    pin_utc(spark)
    return tables.air_raw(spark, root)


def _weather(spark, root):
    return tables.weather_raw(spark, root)


def joined(spark, root) -> DataFrame:
    return join_feeds(flatten_air_quality(_air(spark, root)),
                      flatten_weather(_weather(spark, root)))


def complete(spark, root) -> DataFrame:
    return complete_cases(joined(spark, root))


def combined_lake(spark, root) -> tuple[Lake, DataFrame]:
    """Format every date and combine and score it; the lake and its combined rows."""
    lake = fresh_lake(spark)
    daily.format_day(spark, lake, _air(spark, root), _weather(spark, root))
    out = daily.combine_and_predict(spark, lake)
    return lake, out


# --- flatten and parse -----------------------------------------------------------------------

def flatten_air_quality_job(spark, root):
    return flatten_air_quality(_air(spark, root))


def flatten_weather_job(spark, root):
    pin_utc(spark)
    return flatten_weather(_weather(spark, root))


def flatten_passthrough_job(spark, root):
    """Nested input is flattened; its own flat output passes through unchanged."""
    flat = flatten_passthrough(_air(spark, root))
    return flatten_passthrough(flat)


def parse_timestamp_job(spark, root):
    return parse_timestamp_texts(_air(spark, root))


def normalize_utc_job(spark, root):
    pin_utc(spark)
    return normalize_utc(flatten_weather(_weather(spark, root)))


def scan_layer_job(spark, root, ds="2026-06-15"):
    """One landing date of the raw air table, read through its ``ds`` partition."""
    pin_utc(spark)
    lake = fresh_lake(spark)
    dataset = lake.path("raw", "air_quality_table")
    write_dates(_air(spark, root), dataset)
    return scan_layer(spark, dataset, AIR_RAW, ds)


def write_parquet_layer_job(spark, root):
    """Write the formatted air table by date, rewrite one date as is and one with no rows."""
    lake = fresh_lake(spark)
    flat = flatten_air_quality(_air(spark, root))
    write_dates(flat, lake.formatted_air)
    layer = scan_layer(spark, lake.formatted_air, FORMATTED_AIR)
    write_date(flat.where(F.col("ds") == F.lit("2026-06-01").cast("date")),
               lake.formatted_air, "2026-06-01")
    write_date(flat.limit(0), lake.formatted_air, "2026-06-02")
    layer = scan_layer(spark, lake.formatted_air, FORMATTED_AIR)
    return layer.groupBy("ds").agg(F.count(F.lit(1)).alias("n_rows"))


# --- join and model inputs -------------------------------------------------------------------

def join_feeds_job(spark, root):
    return joined(spark, root)


def complete_cases_job(spark, root):
    return complete(spark, root)


def trainable_count_job(spark, root):
    return trainable_count(joined(spark, root))


def join_city_time_job(spark, root, grain="hour"):
    return join_city_time(flatten_air_quality(_air(spark, root)),
                          flatten_weather(_weather(spark, root)), grain)


def join_coordinates_job(spark, root, cell=0.5):
    return join_coordinates(_air(spark, root), _weather(spark, root), cell)


def assemble_features_job(spark, root):
    return model.assemble_features(complete(spark, root), as_array=True)


def geo_point_job(spark, root):
    return geo_point(joined(spark, root))


def json_safe_values_job(spark, root):
    return json_safe_values(complete(spark, root))


def to_document_job(spark, root):
    return to_document(joined(spark, root))


def conform_to_mapping_job(spark, root):
    return conform_to_mapping(to_document(joined(spark, root))).select(
        "ds", "document", "accepted", "reason")


# --- models ------------------------------------------------------------------------------------

def combine_and_predict_job(spark, root):
    return combined_lake(spark, root)[1]


def score_forest_job(spark, root):
    """Forest predictions of the dates that have complete rows."""
    _, out = combined_lake(spark, root)
    return complete_cases(out)


def fit_forest_job(spark, root):
    """Fit each date's forest on its complete rows; the saved model, one row per tree node."""
    lake, _ = combined_lake(spark, root)
    return daily.read_models(spark, lake)


def forest_feature_importance_job(spark, root):
    """Per date: how much of the squared error temperature and wind speed each removed."""
    from aerolake.operators.forest import feature_importance
    lake, _ = combined_lake(spark, root)
    return feature_importance(daily.read_models(spark, lake), ["ds"], list(model.FEATURES))


def estimate_unmeasured_job(spark, root):
    """PM2.5 estimates where a city's weather landed without a usable reading, from the saved forests."""
    lake, _ = combined_lake(spark, root)
    return model.estimate_unmeasured(
        scan_layer(spark, lake.formatted_air, FORMATTED_AIR),
        scan_layer(spark, lake.formatted_weather, FORMATTED_WEATHER), daily.read_models(spark, lake))


def forecast_next_day_job(spark, root, cutoff="2026-09-15"):
    """Each city's mean PM2.5 of the next day, by a model of the days before ``cutoff``."""
    lake = fresh_lake(spark)
    days = forecast.with_next_day(city_day_features_job(spark, root), daily_city_pollution_job(spark, root))
    staged, saved = lake.path("work", "forecast_inputs"), lake.path("models", "next_day")
    days.write.parquet(staged)
    days = spark.read.schema(days.schema).parquet(staged)
    later = F.col("forecast_day") >= F.lit(cutoff).cast("date")
    return forecast.forecast(days.where(later), saved if forecast.fit_forecast(days.where(~later), saved) else None)


def fallback_prediction_job(spark, root):
    j = joined(spark, root)
    counts = trainable_count(j).where(~F.col("fit")).select("ds")
    return model.fallback_prediction(j.join(counts, "ds", "left_semi")).select(*COMBINED_COLUMNS)


def score_linear_job(spark, root):
    return model.score_linear(complete(spark, root))


def linear_coefficients_job(spark, root):
    return model.linear_coefficients(complete(spark, root))


def score_pm10_job(spark, root):
    """PM10 from temperature, wind speed and precipitation, per date, with the 0.0 fallback."""
    pin_utc(spark)
    feats = ("temperature", "windspeed", "precipitation")
    inputs = ("pm10", *feats)
    j = join_feeds(flatten_air_quality(_air(spark, root)),
                   flatten_weather(_weather(spark, root), keep_precipitation=True),
                   extra=["precipitation"])
    lake = fresh_lake(spark)
    staged = lake.path("work", "pm10_joined")
    write_dates(j, staged)
    j = spark.read.parquet(staged)
    cols = [*COMBINED_COLUMNS, "precipitation"]
    counts = trainable_count(j, inputs).collect()
    fit_dates = [r["ds"] for r in counts if r["fit"]]
    fallback = [r["ds"] for r in counts if not r["fit"]]
    parts = []
    if fit_dates:
        rows = complete_cases(j.where(F.col("ds").isin(fit_dates)), inputs)
        scored, _ = model.forest_by_group(rows, ("ds",), "pm10", feats)
        parts.append(scored.select(*cols))
    if fallback:
        parts.append(model.fallback_prediction(j.where(F.col("ds").isin(fallback))).select(*cols))
    out_path = lake.path("combined", "pm10_prediction")
    if not parts:
        return spark.read.parquet(staged).limit(0).withColumn("prediction", F.lit(0.0)).select(*cols)
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    write_dates(out, out_path)
    return spark.read.parquet(out_path).select(*cols)


def forest_accuracy_job(spark, root):
    _, out = combined_lake(spark, root)
    return accuracy.forest_accuracy(complete_cases(out))


def forest_holdout_accuracy_job(spark, root, cutoff=accuracy.HOLDOUT_CUTOFF):
    return accuracy.forest_holdout_accuracy(complete(spark, root), cutoff)


def prediction_accuracy_job(spark, root):
    return accuracy.prediction_accuracy(model.score_linear(complete(spark, root)))


def compare_models_job(spark, root):
    _, out = combined_lake(spark, root)
    fitted = complete_cases(out)
    return accuracy.compare_models(fitted.drop("prediction"), fitted)


# --- daily jobs ----------------------------------------------------------------------------------

def format_day_job(spark, root):
    lake = fresh_lake(spark)
    return daily.format_day(spark, lake, _air(spark, root), _weather(spark, root))


def index_day_job(spark, root):
    lake, _ = combined_lake(spark, root)
    return daily.index_day(spark, lake, fresh_index(spark))


def run_day_job(spark, root):
    pin_utc(spark)
    lake = fresh_lake(spark)
    return daily.run_day(spark, lake, tables.fetches(spark, root), fresh_index(spark))


def fetch_to_index_job(spark, root):
    """Every logged run date from the location list to the index, with the fetch log answering for the services."""
    return daily.replay_to_index(spark, fresh_lake(spark), tables.locations(spark, root), tables.feeds(spark, root),
                                 tables.fetches(spark, root), fresh_index(spark))


def backfill_dates_job(spark, root):
    lake = fresh_lake(spark)
    return daily.backfill_dates(spark, lake, _air(spark, root), _weather(spark, root))


def load_search_index_job(spark, root):
    """Load every date's documents twice; per date: sent, rejected and held by the index."""
    lake, _ = combined_lake(spark, root)
    index = fresh_index(spark)
    docs = daily.index_day(spark, lake, index)
    daily.index_day(spark, lake, index)
    checked = conform_to_mapping(docs)
    per_ds = checked.groupBy("ds").agg(
        F.count_if("accepted").alias("sent"), F.count_if(~F.col("accepted")).alias("rejected"))
    held = index.counts(spark).withColumnRenamed("documents", "indexed")
    out = per_ds.join(held, "ds", "left")
    return out.select("ds", "sent", "rejected",
                      F.coalesce(F.col("indexed"), F.lit(0)).cast("long").alias("indexed"))


def sync_search_index_job(spark, root):
    """Withdraw the readings that fail validation and bring a loaded index in line; per date, what changed."""
    lake, _ = combined_lake(spark, root)
    index = fresh_index(spark)
    daily.index_day(spark, lake, index)
    air = _air(spark, root)
    dates = daily.input_dates(air, _weather(spark, root))
    clean = quality.quarantine_bad_readings(air).where("reason is null").drop("reason")
    daily.replace_dates(clean, lake.formatted_air, dates=dates)
    daily.combine_and_predict(spark, lake, dates=dates)
    return daily.sync_index(spark, lake, index, index.ids(spark))


def indexed_count_job(spark, root):
    lake, _ = combined_lake(spark, root)
    index = fresh_index(spark)
    daily.index_day(spark, lake, index)
    return index.counts(spark).agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"))


def export_documents_job(spark, root):
    """Write each date's documents as JSON Lines; per date, the lines read back."""
    lake, _ = combined_lake(spark, root)
    path = lake.path("export", "documents")
    export_documents(scan_layer(spark, lake.combined, COMBINED), path)
    back = spark.read.text(path)
    return back.groupBy(F.col("ds")).agg(F.count(F.lit(1)).alias("lines"))


# --- ingest ------------------------------------------------------------------------------------

def _fetches(spark, root):
    pin_utc(spark)
    return tables.fetches(spark, root)


def location_requests_job(spark, root):
    return ingest.location_requests(tables.locations(spark, root), tables.feeds(spark, root))


def _fetch(spark, root, feed):
    """Today's response for every listed point; points that can't be reached keep a row with the error."""
    pin_utc(spark)
    requests = location_requests_job(spark, root).where(F.col("feed") == feed)
    return ingest.identified(fetch_feed(requests, partitions=spark.sparkContext.defaultParallelism))


def fetch_air_quality_job(spark, root):
    return _fetch(spark, root, "air_quality")


def fetch_weather_job(spark, root):
    return _fetch(spark, root, "weather")


def ingest_day_job(spark, root, ds="2026-06-15"):
    """Fetch both feeds for every listed location and land them under the run date."""
    return daily.ingest_day(spark, fresh_lake(spark), tables.locations(spark, root), tables.feeds(spark, root), ds)


def keep_successful_job(spark, root):
    return ingest.keep_successful(_fetches(spark, root))


def tag_payload_job(spark, root):
    return ingest.tag_payload(_fetches(spark, root))


def parse_responses_job(spark, root):
    return ingest.parse_responses(_fetches(spark, root))


def fetch_failures_job(spark, root):
    return ingest.fetch_failures(_fetches(spark, root))


def land_raw_feeds_job(spark, root):
    return daily.land_raw_feeds(spark, fresh_lake(spark), _fetches(spark, root))


def write_raw_layer_job(spark, root):
    """Land every unit, then land one (feed, date) unit again; payloads per unit."""
    lake = fresh_lake(spark)
    log = _fetches(spark, root)
    daily.land_raw_feeds(spark, lake, log)
    first = log.where(F.col("status") == 200).agg(F.min("ds")).first()[0]
    if first is not None:
        daily.land_raw_feeds(spark, lake, log, first)
    return daily.read_raw(spark, lake).groupBy("feed", "ds").agg(
        F.count(F.lit(1)).alias("payloads"))


def refetch_plan_job(spark, root):
    return ingest.refetch_plan(_fetches(spark, root))


def feed_health_daily_job(spark, root):
    return ingest.feed_health_daily(_fetches(spark, root))


def coverage_gaps_job(spark, root):
    return ingest.coverage_gaps(tables.locations(spark, root), _fetches(spark, root))


# --- quality -----------------------------------------------------------------------------------

def dedupe_air_snapshots_job(spark, root):
    return quality.dedupe_air_snapshots(_air(spark, root))


def latest_reading_per_point_job(spark, root):
    return quality.latest_reading_per_point(_air(spark, root))


def late_arrivals_job(spark, root):
    return quality.late_arrivals(_air(spark, root), _weather(spark, root))


def field_completeness_job(spark, root):
    return quality.field_completeness(_air(spark, root), _weather(spark, root))


def quarantine_bad_readings_job(spark, root):
    """Split readings into clean and quarantined layers; all rows with their reason."""
    lake = fresh_lake(spark)
    checked = quality.quarantine_bad_readings(_air(spark, root))
    clean_path = lake.path("formatted", "air_quality_clean")
    quarantine_path = lake.path("quarantine", "air_quality")
    write_dates(checked.where(F.col("reason").isNull()).drop("reason"), clean_path)
    write_dates(checked.where(F.col("reason").isNotNull()), quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(quarantine_path)
    cols = ["ds", "city_name", "latitude", "longitude", "value", "pm10", "timestamp_utc",
            "reason"]
    return clean.select(*cols).unionByName(bad.select(*cols))


def city_name_conflicts_job(spark, root):
    return quality.city_name_conflicts(tables.locations(spark, root))


def name_variants_job(spark, root):
    return quality.name_variants(tables.locations(spark, root))


def merge_late_readings_job(spark, root):
    """Upsert the formatted readings date by date, in ascending order, into a keyed table."""
    from aerolake.operators.upsert import merge_dates
    lake = fresh_lake(spark)
    table = lake.path("readings", "air_quality_latest")
    write_dates(flatten_air_quality(_air(spark, root)), lake.formatted_air)
    return merge_dates(spark, scan_layer(spark, lake.formatted_air, FORMATTED_AIR), table)


# --- reports -----------------------------------------------------------------------------------

def pollution_by_city_job(spark, root):
    return reports.pollution_by_city(_air(spark, root))


def daily_city_pollution_job(spark, root):
    return reports.daily_city_pollution(_air(spark, root))


def pollution_trend_7d_job(spark, root):
    return reports.pollution_trend_7d(_air(spark, root))


def top_polluted_cities_daily_job(spark, root):
    return reports.top_polluted_cities_daily(_air(spark, root))


def pollution_by_location_job(spark, root):
    return reports.pollution_by_location(_air(spark, root))


def diurnal_profile_job(spark, root):
    return reports.diurnal_profile(_air(spark, root))


def pm25_percentiles_approx_job(spark, root):
    return reports.pm25_percentiles_approx(_air(spark, root))


def distinct_points_approx_job(spark, root):
    return reports.distinct_points_approx(_air(spark, root))


def country_pollution_monthly_job(spark, root):
    return reports.country_pollution_monthly(_air(spark, root), tables.locations(spark, root))


def weather_station_drift_job(spark, root):
    pin_utc(spark)
    return reports.weather_station_drift(_weather(spark, root))


def pollution_episodes_job(spark, root):
    return reports.pollution_episodes(_air(spark, root))


def daily_city_weather_job(spark, root):
    pin_utc(spark)
    return reports.daily_city_weather(_weather(spark, root))


def city_day_features_job(spark, root):
    return reports.city_day_features(_air(spark, root), _weather(spark, root))


def weather_correlation_job(spark, root):
    return reports.weather_correlation(joined(spark, root))


def pollution_weather_bins_job(spark, root):
    return reports.pollution_weather_bins(join_city_time_job(spark, root, "hour"))
