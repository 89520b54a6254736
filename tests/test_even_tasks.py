"""Trip jobs shuffle once and give each task as many rows, however large their input is."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.operators import clean as C
from tripmart.operators import loads as L
from tripmart.operators import mart as M
from tripmart.plans import profiling, reports, trips
from tripmart.session import new_work_dir
from tripmart.sources import sinks
from tripmart.sources.sinks import OPEN_FILES, Warehouse, unsorted_writes
from tripmart.sources.tables import TRIP_NATURAL_KEY
from tripmart.streaming import jobs as streams


def shuffles(df):
    """Shuffles in the plan of ``df``."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_new_rows_are_found_in_even_tasks(spark):
    held = spark.createDataFrame([(1, None, 0.0), (1, None, 0.0), (2, 5, 1.0)], "a int, b int, c double")
    batch = spark.createDataFrame([(1, None, -0.0, "x"), (2, None, 1.0, "y"), (2, None, 1.0, "y"), (2, 5, 2.0, None)],
                                  "a int, b int, c double, d string")
    new = L.insert_new(held, batch, ["a", "b", "c"], (3, ["a", "b"]))
    assert sorted(map(str, new.collect())) == sorted(map(str, batch.collect()[1:]))
    assert shuffles(new) == 1 and new.rdd.getNumPartitions() == 3


def test_partitioned_writes_need_no_sort(spark):
    rows = spark.range(100).select("id", (F.col("id") % (OPEN_FILES + 3)).alias("part"))
    warehouse, name = Warehouse(spark, new_work_dir(spark, "unsorted")), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with unsorted_writes(spark):
        assert int(spark.conf.get(name)) >= OPEN_FILES
    warehouse.append(rows, "raw", "t", partition_by=["part"])
    assert spark.conf.get(name) == before
    assert Counter(map(tuple, warehouse.read("raw", "t").collect())) == Counter(map(tuple, rows.collect()))


def test_corrections_shuffle_once(spark):
    held, batch = (spark.createDataFrame(rows, "k int, v int") for rows in ([(1, 1), (1, 1), (None, 2)], [(None, 3), (4, 4)]))
    result = L.apply_corrections(held, batch, ["k"])
    assert {tuple(r) for r in result.collect()} == {(1, 1, 1, "untouched"), (None, 3, 1, "corrected"), (4, 4, 1, "new")}
    assert shuffles(result) == 1


def test_appended_files_stay_small(spark, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 30)
    warehouse = Warehouse(spark, new_work_dir(spark, "files"))
    warehouse.append(spark.range(0, 200, 1, 1).select("id", (F.col("id") % 2).alias("part")), "raw", "t", partition_by=["part"])
    files = warehouse.read("raw", "t").groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 200 and max(f["count"] for f in files) <= 30


def test_duplicates_shuffle_once(spark, sf001):
    assert shuffles(profiling.duplicate_trip_groups(spark, sf001)) == 1


def test_builds_are_compared_in_even_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 500)
    landed = trips.landed_trips(spark, sf001).count()
    assert trips.clean_vs_strict_compare(spark, sf001).rdd.getNumPartitions() == 2 * (1 + landed // 500)


def test_stream_keeps_one_row_per_key_in_even_tasks(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(streams, "tasks_for", lambda rows: seen.append(7) or 7)
    kept = streams.trip_stream_ingest(spark, sf001)
    assert seen and kept.count() == trips.landed_trips(spark, sf001).select(*TRIP_NATURAL_KEY).distinct().count()


def test_trips_are_counted_without_sorting(spark, sf001):
    def sorted_groups(df):
        return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "SortAggregate" in line]

    assert not any("pickup_datetime" in line for line in sorted_groups(reports.advisory_impact(spark, sf001)))
    numbers = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert len(sorted_groups(profiling.column_figures(numbers, "t"))) <= 2  # only the last step, of a row per frequency


def test_cents_and_minutes_equal_decimal_rounding(spark):
    amounts = [None, 0.0, -0.0, 0.07, 1.005, 2.675, -3.335, 12.3, -0.001, 1e14 + 0.015625, 1e17, 1e300, float("inf"), float("nan")]
    rows = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert [str(r[0]) for r in rows.select(C.cents(F.col("a"))).collect()] == [str(r[0]) for r in rows.select(F.round("a", 2)).collect()]
    start = C.ntz("2026-03-01 00:00:00")
    trips = spark.range(60, 86401).select(
        "id", start.alias("lpep_pickup_datetime"), (start + F.make_dt_interval(secs=F.col("id"))).alias("lpep_dropoff_datetime"),
        *[F.lit(1).alias(c) for c in ("PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "total_amount")])
    fact = M.fact_trip(trips, keep=("id",))
    assert fact.count() == 86341 and fact.filter(F.col("trip_duration_min") != F.round(F.col("id") / 60.0, 2)).isEmpty()
