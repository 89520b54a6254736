"""Trip cleaning laws, loads, zone standardisation and quality grading."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators import clean as C
from tripmart.plans import checks, trips, zones


def test_kept_plus_excluded_is_the_input(spark, odd):
    raw = trips.landed_trips(spark, odd)
    kept = trips.trip_clean(spark, odd).count()
    removed = trips.excluded_trip_rows(spark, odd).count()
    assert kept + removed == raw.count()


def test_strict_rows_are_clean_rows(spark, sf001):
    diff = trips.clean_vs_strict_compare(spark, sf001)
    assert diff.filter(F.col("side") == "strict_only").count() == 0


def test_fact_duration_bounds(spark):
    rows = [(dt.datetime(2026, 3, 1, 0, 0), dt.datetime(2026, 3, 1, 0, 0, s)) for s in (59,)] + [
        (dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s)) for s in (60, 86400, 86401)]
    df = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz")
    df = df.select("*", *[F.lit(None).cast("double").alias(c) for c in
                          ("trip_distance", "fare_amount", "total_amount")],
                   *[F.lit(1).alias(c) for c in ("PULocationID", "DOLocationID", "passenger_count")])
    from tripmart.operators.mart import fact_trip
    assert sorted(r.trip_duration_min for r in fact_trip(df).collect()) == [1.0, 1440.0]


def test_zone_standardisation(spark):
    landed = spark.createDataFrame(
        [(" 114 ", "manhattan", " soho ", "yellow zone"), ("1", "ewr ", "Newark", "EWR"),
         ("265", "N/A", "N/A", None), ("n/a", None, "Pending", None), ("201", "Queens", "co-harbor city", "Boro Zone")],
        "LocationID string, Borough string, Zone string, service_zone string")
    got = {r.zone: (r.location_id, r.borough, r.service_zone) for r in C.clean_zones(landed).collect()}
    assert got["SoHo"] == (114, "Manhattan", "Yellow Zone")
    assert got["Newark"] == (1, "EWR", "EWR")
    assert got["N/a"] == (265, "N/a", None)
    assert got["Pending"] == (None, None, None)
    assert "Co-harbor City" in got


def test_zone_load_keeps_one_row_per_id(spark, sf01):
    landed = zones.zone_load(spark, sf01)
    assert landed.count() == landed.select("LocationID").distinct().count()


def test_report_has_69_rules(spark, sf001):
    report = checks.clean_quality_report(spark, sf001).collect()
    assert len(report) == 69
    assert {r.status for r in report} <= {"PASS", "WARN", "FAIL"}
    counters = checks.quality_counters(spark, sf001).first()
    assert counters.pass_checks + counters.warn_checks + counters.fail_checks == counters.total_checks == 69


def test_exact_fences_are_input_values(spark, sf001):
    exact = checks.trip_distance_fences(spark, sf001, rel_error=0).first()
    values = {r[0] for r in trips.trip_clean(spark, sf001).select("trip_distance").distinct().collect()}
    assert exact.q1 in values and exact.q3 in values
