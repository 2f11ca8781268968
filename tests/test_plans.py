"""Physical plans: filters and column pruning reach the scan, dates prune folders."""

import re

from pyspark.sql import functions as F
from aerolake.operators.flatten import flatten_air_quality
from aerolake.operators.reports import top_polluted_cities_daily
from aerolake.plans import jobs
from aerolake.schemas import AIR_RAW, FORMATTED_AIR
from aerolake.sources import tables
from aerolake.sources.lake import scan_layer, write_dates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_reads_only_needed_columns(spark, sf001):
    plan = _plan(flatten_air_quality(tables.air_raw(spark, sf001)))
    assert "ReadSchema" in plan
    assert "generationtime_ms" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_date_scan_prunes_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "air")
    write_dates(tables.air_raw(spark, sf001), path)
    df = scan_layer(spark, path, AIR_RAW, "2026-06-15")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(ds" in plan and "2026-06-15" in plan
    assert df.count() == tables.air_raw(spark, sf001).where("ds = DATE'2026-06-15'").count()


def test_top_k_limits_rows_per_task_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(top_polluted_cities_daily(tables.air_raw(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_layer_schema_is_declared(spark, tmp_path):
    df = scan_layer(spark, str(tmp_path / "missing"), FORMATTED_AIR)
    assert df.count() == 0 and [f.name for f in df.schema.fields][0] == "ds"


def test_fetch_log_reports_shuffle_no_bodies(spark, sf001):
    for job in (jobs.fetch_failures_job, jobs.refetch_plan_job, jobs.feed_health_daily_job):
        plan = _plan(job(spark, sf001))
        below = plan[plan.rindex("Exchange"):]
        above = plan[:plan.rindex("Exchange")]
        assert re.search(r"\bbody#", below) and not re.search(r"\bbody#", above)
