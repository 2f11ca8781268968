"""The daily jobs: land, format, combine and score, index, and their backfill.

Each job reads the layer the previous one wrote, never the responses again,
and replaces exactly the dates it processes. Called with ``ds=None`` a job
processes every date its input holds in one pass, which is how a backfill runs.
"""

from __future__ import annotations

import logging
import re
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators import ingest
from aerolake.operators.combine import complete_cases, join_feeds, trainable_count
from aerolake.operators.flatten import (AIR_NESTED, WEATHER_NESTED, flatten_air_quality,
                                        flatten_passthrough, flatten_weather)
from aerolake.operators.model import fallback_prediction, forest_by_group
from aerolake.operators.publish import distinct_rows, documents, mapping_reason
from aerolake.schemas import (AIR_RAW, COMBINED, COMBINED_COLUMNS, FORMATTED_AIR,
                              FORMATTED_WEATHER, JOINED, WEATHER_COLUMNS, WEATHER_RAW)
from aerolake.session import pin_utc, scratch_path
from aerolake.sources import fs, versions
from aerolake.sources.http import DEFAULT_TIMEOUT, fetch_feed
from aerolake.sources.json_arrays import read_json_arrays
from aerolake.sources.lake import (Lake, ds_text, partition_path, scan_layer, write_date,
                                   write_dates)
from aerolake.sources.search_index import SearchIndex, load_documents

RAW_PAYLOADS_SCHEMA = (T.StructType().add("fetch_id", T.LongType()).add("fetched_at", T.TimestampType()).add("payload", T.StringType())
                       .add("feed", T.StringType()).add("ds", T.DateType()))
FAILURES_SCHEMA = (T.StructType().add("fetch_id", T.LongType()).add("loc_id", T.LongType()).add("name", T.StringType())
                   .add("fetched_at", T.TimestampType()).add("status", T.IntegerType()).add("reason", T.StringType())
                   .add("recovered", T.BooleanType()).add("feed", T.StringType()).add("ds", T.DateType()))
MODEL_SCHEMA = T.StructType([
    T.StructField("ds", T.DateType()), T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()), T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("value", T.DoubleType()),
    T.StructField("gain", T.DoubleType())])
#: Dates that a backfill finishes and marks together.
DATES_PER_STEP = 60
LOGGER = logging.getLogger(__name__)


#: Hadoop path pattern of a file in a folder named by a date alone.
_DATED_FILE = r"/(\d{4}-\d{2}-\d{2})/[^/]+$"


def _on_date(df: DataFrame, ds) -> DataFrame:
    return df if ds is None else df.where(F.col("ds") == F.lit(ds_text(ds)).cast("date"))


# --- fetch and land ------------------------------------------------------------------------

def ingest_day(spark: SparkSession, lake: Lake, locations: DataFrame, feeds: DataFrame, ds,
               transport=None, timeout: float = DEFAULT_TIMEOUT, tries: int = 1) -> DataFrame:
    """Fetch both feeds for every listed location and land the answers under the run date.

    A request is sent again until a payload arrives, up to ``tries`` times; its last answer counts.
    The answers are written once before anything reads them, so no request is sent
    twice for a later step. Returns each request with its status, null if no
    answer came, and whether a payload landed.
    """
    pin_utc(spark)
    requests = ingest.location_requests(locations, feeds)
    answers = fetch_feed(requests, transport, timeout, partitions=spark.sparkContext.defaultParallelism, tries=tries)
    log = ingest.identified(answers).withColumn("ds", F.lit(ds_text(ds)).cast("date"))
    staged = scratch_path(spark, "answers")
    log.write.parquet(staged)
    log = spark.read.schema(log.schema).parquet(staged)
    land_raw_feeds(spark, lake, log, ds)
    return ingest.with_payload(log).select("loc_id", "name", "feed", "url", "ds", "status",
                                           ingest.ok_flag().alias("landed"))


# --- land ----------------------------------------------------------------------------------

def land_raw_feeds(spark: SparkSession, lake: Lake, fetches: DataFrame, ds=None) -> DataFrame:
    """Land each feed's usable payloads of a run date (or all dates) in the raw layer.

    Payloads keep every field of the response and carry the requested city
    name. Attempts without a payload go to the failures table. Each (feed,
    date) unit present is replaced; other units stay. Each response is parsed
    once; both tables are written from what that gave. Returns the fields the
    readers use, read back from the landed layer.
    """
    pin_utc(spark)
    _land(spark, lake, ingest.tagged_attempts(_on_date(fetches, ds)), ds)
    return ingest.read_payloads(read_raw(spark, lake, ds=ds))


def _land(spark: SparkSession, lake: Lake, attempts: DataFrame, ds=None) -> None:
    """Write tagged attempts to the raw layer and the failures table."""
    staged = scratch_path(spark, "attempts")
    attempts.write.parquet(staged)
    log = spark.read.schema(attempts.schema).parquet(staged)
    payloads = ingest.landed_payloads(log)
    _write_units(payloads.select("fetch_id", "fetched_at", "payload", "feed", "ds"), lake.raw,
                 ds, log)
    failures = ingest.failures(ingest.by_request(log)).select(
        "fetch_id", "loc_id", "name", "fetched_at", "status", "reason", "recovered", "feed", "ds")
    _write_units(failures, lake.failures, ds, log)


def _write_units(df: DataFrame, dataset: str, ds, log: DataFrame) -> None:
    """Replace every (feed, ds) unit of the log, also without rows; for one run date, both feeds."""
    units = ([("air_quality", ds), ("weather", ds)] if ds is not None
             else [tuple(r) for r in log.select("feed", "ds").distinct().collect()])
    versions.replace(df, dataset, ["feed", "ds"], [f"feed={feed}/ds={ds_text(day)}" for feed, day in units])


def read_raw(spark: SparkSession, lake: Lake, feed: str | None = None, ds=None) -> DataFrame:
    """The landed payload layer: ``fetch_id, fetched_at, payload, feed, ds``."""
    wanted = {f"feed={feed}"} if feed is not None else set()
    if ds is not None:
        wanted.add(f"ds={ds_text(ds)}")
    df = versions.read(spark, lake.raw, RAW_PAYLOADS_SCHEMA, lambda partition: wanted <= set(partition.split("/")))
    return _on_date(df if feed is None else df.where(F.col("feed") == feed), ds)


def read_failures(spark: SparkSession, lake: Lake) -> DataFrame:
    """The attempts that landed no payload."""
    return versions.read(spark, lake.failures, FAILURES_SCHEMA)


def raw_as_table(spark: SparkSession, lake: Lake, feed: str, ds=None) -> DataFrame:
    """Landed payloads of one feed read with that feed's declared raw schema."""
    schema = AIR_RAW if feed == "air_quality" else WEATHER_RAW
    body = [f for f in schema.fields if f.name != "ds"]
    payload_schema = T.StructType(body)
    p = read_raw(spark, lake, feed, ds).select(
        "ds", F.from_json("payload", payload_schema).alias("p"))
    return p.select("ds", *[F.col(f"p.{f.name}").alias(f.name) for f in body])


# --- format --------------------------------------------------------------------------------

def replace_dates(df: DataFrame, dataset: str, ds=None, dates=None, gathered: bool = False) -> None:
    """Replace one date, or every date of ``df``.

    Dates of ``dates`` that end up without rows are emptied, so stale
    rows of an earlier or interrupted run never survive. Rows that already lie
    together by date (``gathered``) aren't shuffled again.
    """
    if ds is not None:
        write_date(df, dataset, ds)
    else:
        write_dates(df, dataset, dates or (), gathered)


def format_day(spark: SparkSession, lake: Lake, air_raw: DataFrame, weather_raw: DataFrame,
               ds=None, dates=None) -> DataFrame:
    """Flatten both feeds of a date (or all dates) into the formatted layers.

    The nested column is checked before any row is read; flat input passes
    through. A run for one date replaces exactly that date in both tables,
    even with no rows. Returns the formatted air table of the processed dates.
    """
    pin_utc(spark)
    air = flatten_passthrough(_on_date(air_raw, ds), AIR_NESTED, None, flatten_air_quality)
    weather = flatten_passthrough(_on_date(weather_raw, ds), WEATHER_NESTED, WEATHER_COLUMNS,
                                  flatten_weather)
    if dates is not None:
        air = air.where(F.col("ds").isin(list(dates)))
        weather = weather.where(F.col("ds").isin(list(dates)))
    replace_dates(air, lake.formatted_air, ds, dates)
    replace_dates(weather, lake.formatted_weather, ds, dates)
    out = scan_layer(spark, lake.formatted_air, FORMATTED_AIR, ds)
    return out if dates is None else out.where(F.col("ds").isin(list(dates)))


# --- combine and predict -------------------------------------------------------------------

def combine_and_predict(spark: SparkSession, lake: Lake, ds=None, dates=None,
                        save_models: bool = True) -> DataFrame:
    """Join the formatted feeds per date, fit and score each date's forest, or fall back.

    The join is written once, partitioned by date, to the shared checkpoint
    folder, which cuts the lineage before the model passes. Every date with a
    complete row gets its own forest, fitted and scored in-sample on exactly
    those rows; all dates' forests grow together in one pass per tree level.
    Dates without a complete row keep all joined rows with prediction 0.0.
    The scored rows of all dates are written in one job that replaces exactly
    those dates (``ds`` alone, or every date of ``dates``); the per-date
    forests are saved beside them when ``save_models``.
    """
    pin_utc(spark)
    air = scan_layer(spark, lake.formatted_air, FORMATTED_AIR, ds)
    weather = scan_layer(spark, lake.formatted_weather, FORMATTED_WEATHER, ds)
    if dates is not None:
        air = air.where(F.col("ds").isin(list(dates)))
        weather = weather.where(F.col("ds").isin(list(dates)))
    joined_path = scratch_path(spark, "joined")
    write_dates(join_feeds(air, weather), joined_path)
    joined = scan_layer(spark, joined_path, JOINED, ds)
    counts = trainable_count(joined).collect()  # one small row per date
    fit_dates = sorted(r["ds"] for r in counts if r["fit"])
    fallback_dates = [r["ds"] for r in counts if not r["fit"]]

    parts = []
    if fit_dates:
        rows = complete_cases(joined.where(F.col("ds").isin(fit_dates)))
        scored, model = forest_by_group(rows)
        parts.append(scored.select(*COMBINED_COLUMNS))
        if save_models:
            replace_dates(model, lake.models, ds, dates or [r["ds"] for r in counts])
    elif save_models:
        replace_dates(spark.createDataFrame([], MODEL_SCHEMA), lake.models, ds, dates or fallback_dates)
    if fallback_dates:
        fb = fallback_prediction(joined.where(F.col("ds").isin(fallback_dates)))
        parts.append(fb.select(*COMBINED_COLUMNS))
    out = parts[0] if parts else spark.createDataFrame([], COMBINED)
    for p in parts[1:]:
        out = out.unionByName(p)
    replace_dates(out, lake.combined, ds, dates, gathered=True)
    fs.delete(spark, joined_path)
    result = scan_layer(spark, lake.combined, COMBINED, ds).select(*COMBINED_COLUMNS)
    return result if dates is None else result.where(F.col("ds").isin(list(dates)))


def read_models(spark: SparkSession, lake: Lake, ds=None) -> DataFrame:
    """The saved per-date forests: one row per tree node."""
    return scan_layer(spark, lake.models, MODEL_SCHEMA, ds)


# --- index ---------------------------------------------------------------------------------

def _staged_documents(spark: SparkSession, combined: DataFrame) -> DataFrame:
    """The documents of combined rows. Their rows are kept on disk, not their texts, which are larger and quickly made again."""
    staged, rows = scratch_path(spark, "document-rows"), distinct_rows(combined)
    rows = rows.withColumn("reason", mapping_reason(rows))
    rows.write.option("compression", "zstd").parquet(staged)
    return documents(spark.read.schema(rows.schema).parquet(staged))


def index_day(spark: SparkSession, lake: Lake, index: SearchIndex, ds=None) -> DataFrame:
    """Shape the scored rows of a date (or all dates) as documents and load them by id.

    Documents failing the index mapping are kept aside with their reason; the
    rest are sent in batches under their stable ids, so a reload replaces
    documents instead of adding them. Returns ``doc_id, ds, document``.
    """
    pin_utc(spark)
    combined = scan_layer(spark, lake.combined, COMBINED, ds)
    checked = _staged_documents(spark, combined)
    LOGGER.info("sent %s documents to the index", load_documents(index, checked))
    rejects = checked.where(~F.col("accepted")).select("doc_id", "document", "reason", "ds")
    dates = None if ds is not None else [r["ds"] for r in checked.select("ds").distinct().collect()]
    replace_dates(rejects, lake.path("index", "rejects"), ds, dates)
    return checked.select("doc_id", "ds", "document")


def sync_index(spark: SparkSession, lake: Lake, index: SearchIndex, held: DataFrame) -> DataFrame:
    """Make the index hold exactly the documents that the combined layer gives.

    ``held`` has the ``doc_id`` and ``ds`` of the documents sent before. Those that the combined rows no
    longer give are deleted, all others are sent with their current prediction. Per date:
    documents before and after, and how many were deleted and added.
    """
    pin_utc(spark)
    now = _staged_documents(spark, scan_layer(spark, lake.combined, COMBINED)).where("accepted")
    changes = (held.select("doc_id", F.col("ds").alias("_before")).distinct()
               .join(now.select("doc_id", F.col("ds").alias("_after")), "doc_id", "full")
               .select(F.when(F.col("_after").isNull(), F.col("doc_id")).alias("doc_id"), F.coalesce("_after", "_before").alias("ds"),
                       F.col("_before").isNotNull().alias("before"), F.col("_after").isNotNull().alias("after")))
    staged = scratch_path(spark, "index-changes")
    changes.write.parquet(staged)
    changes = spark.read.schema(changes.schema).parquet(staged)
    gone = changes.where("not after").select("doc_id", "ds", F.lit(None).cast("string").alias("document"), F.lit(True).alias("accepted"))
    load_documents(index, now.drop("reason").unionByName(gone))
    return changes.groupBy("ds").agg(
        F.count_if("before").alias("docs_before"), F.count_if(F.expr("before and not after")).alias("deleted"),
        F.count_if(F.expr("after and not before")).alias("added"), F.count_if("after").alias("docs_after"))


# --- the whole day -------------------------------------------------------------------------

def run_day(spark: SparkSession, lake: Lake, fetches: DataFrame, index: SearchIndex,
            ds=None) -> DataFrame:
    """One run date (or every date of the log) from recorded responses to the index.

    Land, format, combine and index in order, each step reading what the
    previous one wrote. Returns the combined rows.
    """
    land_raw_feeds(spark, lake, fetches, ds)
    return _landed_to_index(spark, lake, index, ds)


def _landed_to_index(spark: SparkSession, lake: Lake, index: SearchIndex, ds=None) -> DataFrame:
    format_day(spark, lake, raw_as_table(spark, lake, "air_quality", ds),
               raw_as_table(spark, lake, "weather", ds), ds)
    combined = combine_and_predict(spark, lake, ds)
    index_day(spark, lake, index, ds)
    return combined


def fetch_to_index(spark: SparkSession, lake: Lake, locations: DataFrame, feeds: DataFrame, index: SearchIndex, ds,
                   transport=None, timeout: float = DEFAULT_TIMEOUT, tries: int = 3) -> DataFrame:
    """The run of one date in one call: ask both services about every listed location, and go on to the index.

    A request is sent up to ``tries`` times until a payload arrives. One that gets none is listed among the
    failures and stops no other. Returns the combined rows. Running a date again replaces its layers and documents.
    """
    ingest_day(spark, lake, locations, feeds, ds, transport, timeout, tries)
    return _landed_to_index(spark, lake, index, ds)


def replay_to_index(spark: SparkSession, lake: Lake, locations: DataFrame, feeds: DataFrame, fetches: DataFrame,
                    index: SearchIndex, ds=None) -> DataFrame:
    """`fetch_to_index` with a recorded fetch log in place of the services, for one run date or all that it holds.

    It shows what a run over the present location list would have given: requests are those of ``locations``,
    and each one's answers are what the log holds for it, in order of arrival.
    """
    pin_utc(spark)
    log = _on_date(fetches, ds)
    days = [r["ds"] for r in log.select("ds").distinct().collect()] if ds is None else [ds_text(ds)]
    requests = ingest.location_requests(locations, feeds).withColumn(
        "ds", F.explode(F.array(*[F.lit(str(d)).cast("date") for d in days]).cast("array<date>")))
    _land(spark, lake, ingest.replayed(requests, log), ds)
    return _landed_to_index(spark, lake, index, ds)


# --- backfill ------------------------------------------------------------------------------

def marker_path(lake: Lake, run: str, ds) -> str:
    return f"{partition_path(f'{lake.markers}/run={run}', ds)}/_COMPLETE"


def completed_dates(spark: SparkSession, lake: Lake, run: str, dates) -> set:
    return {d for d in dates if fs.exists(spark, marker_path(lake, run, d))}


def input_dates(air_raw: DataFrame, weather_raw: DataFrame) -> list:
    """Distinct landing dates of either feed (one small row per date)."""
    ds = air_raw.select("ds").union(weather_raw.select("ds")).distinct()
    return sorted(r["ds"] for r in ds.collect())


def backfill_dates(spark: SparkSession, lake: Lake, air_raw: DataFrame, weather_raw: DataFrame,
                   run: str | None = None, on_date_done: Callable | None = None) -> DataFrame:
    """Reprocess every landed date from the raw tables: format, then combine and score.

    Each date is formatted and scored on its own data only, so the result
    equals running the daily job date by date. All dates are formatted in one pass over
    the raw tables. They are then scored in groups, and each gets a completion marker of this run once its combined rows
    are in place. Called again with the name of a stopped ``run``, it skips marked
    dates and rewrites every other date entirely, so a half-written date is never
    doubled; without a name every date is processed anew. Never calls the services.
    """
    pin_utc(spark)
    dates = input_dates(air_raw, weather_raw)
    run = run or uuid.uuid4().hex
    done = completed_dates(spark, lake, run, dates)
    todo = [d for d in dates if d not in done]
    if todo:
        format_day(spark, lake, air_raw, weather_raw, dates=todo)
    for at in range(0, len(todo), DATES_PER_STEP):
        group = todo[at:at + DATES_PER_STEP]
        combine_and_predict(spark, lake, dates=group)
        for d in group:
            fs.touch(spark, marker_path(lake, run, d))
            if on_date_done:
                on_date_done(d)
    return scan_layer(spark, lake.combined, COMBINED).where(
        F.col("ds").isin(dates)).select(*COMBINED_COLUMNS)


def layer_counts(spark: SparkSession, lake: Lake, dates) -> DataFrame:
    """Per date: rows in the formatted air, formatted weather and combined layers."""
    def counted(path, schema, name):
        return scan_layer(spark, path, schema).groupBy("ds").agg(F.count(F.lit(1)).alias(name))

    d = spark.createDataFrame([(x,) for x in dates], "ds DATE")
    out = d
    for path, schema, name in ((lake.formatted_air, FORMATTED_AIR, "air_rows"),
                               (lake.formatted_weather, FORMATTED_WEATHER, "weather_rows"),
                               (lake.combined, COMBINED, "combined_rows")):
        out = out.join(counted(path, schema, name), "ds", "left")
    return out.select("ds", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ("air_rows", "weather_rows", "combined_rows")])


# --- older lakes ---------------------------------------------------------------------------

def _dated_folders(spark: SparkSession, dataset: str) -> list[str]:
    return [f"{dataset.rstrip('/')}/{name}" for name in fs.list_dirs(spark, dataset)
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name)]


def _folder_date(path):
    return F.regexp_extract(path, _DATED_FILE, 1).cast("date").alias("ds")


def adopt_lake(spark: SparkSession, lake: Lake, raw: dict[str, str], combined: str) -> DataFrame:
    """Take over the dates of a lake that keeps them in folders named by the date alone.

    ``raw`` names the folder of each feed, whose dates hold files with one JSON array of payloads, which may be
    large; ``combined`` holds scored rows as Parquet. Payloads land with all their fields and can be formatted like
    those fetched here. The old lake is only read. Returns the readings of the payloads taken over.
    """
    pin_utc(spark)
    for feed, dataset in raw.items():
        if folders := _dated_folders(spark, dataset):
            # Payloads stay as written, unless they may hold the bare words NaN or Infinity, which aren't JSON.
            # These are read in an array, since only there the reader takes such words for numbers.
            read = F.to_json(F.from_json(F.concat(F.lit("["), "element", F.lit("]")), "array<variant>")[0])
            payload = F.when(F.rlike("element", F.lit("NaN|INF|Infinity|'")), read).otherwise(F.col("element"))
            payloads = read_json_arrays(spark, folders).select(
                F.lit(None).cast("bigint").alias("fetch_id"), F.lit(None).cast("timestamp").alias("fetched_at"),
                payload.alias("payload"), F.lit(feed).alias("feed"), _folder_date("file"))
            versions.replace(payloads, lake.raw, ["feed", "ds"], gathered=True)
    if folders := _dated_folders(spark, combined):
        body = T.StructType([f for f in COMBINED.fields if f.name != "ds"])
        write_dates(spark.read.schema(body).parquet(*folders).select(_folder_date("_metadata.file_path"), *body.names), lake.combined)
    air, weather = (raw_as_table(spark, lake, feed) for feed in ("air_quality", "weather"))
    place = ["ds", "city_name", "latitude", "longitude"]
    return air.select(
        F.lit("air_quality").alias("feed"), *place, F.col("current.time").alias("reading_time"), "current.pm2_5", "current.pm10",
    ).unionByName(weather.select(
        F.lit("weather").alias("feed"), *place, F.col("current_weather.time").alias("reading_time"),
        "current_weather.temperature", "current_weather.windspeed", "current.precipitation"), allowMissingColumns=True)
