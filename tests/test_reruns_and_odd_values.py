"""Reruns change nothing, and odd values are counted right."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators import advisories as A
from tripmart.operators.mart import hour_key, hour_start
from tripmart.plans.advisories import pages
from tripmart.plans.profiling import approx_distincts, profile
from tripmart.plans.refresh import refresh_once
from tripmart.plans.reports import _trips_with_borough, advisory_day_demand
from tripmart.plans.trips import trip_window
from tripmart.session import new_work_dir
from tripmart.sources.lineage import with_lineage
from tripmart.streaming.jobs import latest_version


def _rows(df):
    return sorted(map(str, df.collect()))


def test_scheduled_refresh_can_be_rerun(spark, sf001):
    landed, work = pages(spark, sf001), new_work_dir(spark, "rerun-test")
    dates = sorted({r[0] for r in landed.select(A.scrape_date(F.col("file_name"))).collect()} - {None})[:2]
    for run, scrape in enumerate(dates, 1):
        refresh_once(spark, landed, scrape, work, run, dt.datetime(2026, 6, run))
    before = [_rows(latest_version(spark, f"{work}/{t}")) for t in ("raw", "history")]
    refresh_once(spark, landed, dates[1], work, 2, dt.datetime(2026, 7, 1))
    assert [_rows(latest_version(spark, f"{work}/{t}")) for t in ("raw", "history")] == before
    # A run that failed before its checks were written is done again from the older versions.
    other = new_work_dir(spark, "failed-run-test")
    refresh_once(spark, landed, dates[0], other, 1, dt.datetime(2026, 6, 1))
    latest_version(spark, f"{other}/raw").write.parquet(f"{other}/raw/v=2")
    refresh_once(spark, landed, dates[1], other, 2, dt.datetime(2026, 6, 2))
    assert [_rows(latest_version(spark, f"{other}/{t}")) for t in ("raw", "history")] == before


def test_day_demand_counts_trips_of_zones_without_borough(spark, odd):
    start, end = trip_window(spark, odd)
    trips = _trips_with_borough(spark, odd).where(
        (F.to_date("pickup_datetime") >= F.lit(start)) & (F.to_date("pickup_datetime") < F.lit(end)))
    expected = {r.borough: r["count"] for r in trips.groupBy("borough").count().collect()}
    got = advisory_day_demand(spark, odd).groupBy("borough").agg(F.sum("trips").alias("n")).collect()
    assert None in expected and {r.borough: r.n for r in got} == expected


def test_negative_zero_is_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (-0.0,), (1.5,), (None,)], "x double")
    row = profile({"t": df}).first()
    assert (row.distinct_count, row.most_common_value, row.min_value, row.null_count) == (2, "0.0", "0.0", 1)
    assert approx_distincts(df).first().approx_distinct == 2


def test_times_do_not_depend_on_the_session_zone(spark):
    # 02:10 on this day does not exist in New York.
    df = spark.sql("select timestamp_ntz'2026-03-08 02:10:00' t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(hour_key(F.col("t")).alias("k"), hour_start(F.col("t")).alias("h")).first()
        stamp = with_lineage(df, "s", dt.datetime(2026, 6, 1, 12)).select(F.unix_timestamp("ingested_at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.k, row.h) == (2026030802, dt.datetime(2026, 3, 8, 2))
    assert stamp == dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp()
