"""Business reports and quality rules on a few rows whose results are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.operators import joins as J
from tripmart.operators import reports as R
from tripmart.plans.checks import trip_rules, weather_rules


@pytest.fixture(scope="module")
def fact(spark):
    rows = [("Queens", "Bronx", "Astoria", 2.0, 10.0, 1, 10.0, 8.0, 8, False, 0.0, 0.0, 10.0),
            ("Queens", "Bronx", "Astoria", 4.0, 20.5, None, 20.0, 16.0, 8, False, 0.0, 1.5, 5.0),
            ("Queens", "Queens", "Corona", None, -5.0, 2, 31.0, -6.0, 23, True, 0.2, 0.1, -1.0),
            (None, "Queens", None, 1.0, None, 0, 5.5, None, 8, False, None, None, None)]
    return spark.createDataFrame(rows, "pickup_borough string, dropoff_borough string, pickup_zone string, "
                                 "trip_distance double, total_amount double, passenger_count int, trip_duration_min double, "
                                 "fare_amount double, dim_pickup_hour int, is_weekend boolean, snowfall double, "
                                 "precipitation double, temperature_2m double")


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_borough_flows(fact):
    assert _tuples(R.borough_flows(fact)) == [
        ("Queens", "Bronx", 2, 6.0, 30.5), (None, "Queens", 1, 1.0, None), ("Queens", "Queens", 1, None, -5.0)]


def test_pickup_zones_and_their_ranks(fact):
    zones = R.top_pickup_zones(fact)
    assert _tuples(zones) == [
        ("Queens", "Astoria", 2, 3.0, 30.5), (None, None, 1, 1.0, None), ("Queens", "Corona", 1, None, -5.0)]
    assert [r[:3] for r in _tuples(R.top10_pickup_zones(zones))] == [
        (1, "Queens", "Astoria"), (2, "Queens", "Corona"), (3, None, None)]


def test_temporal_patterns(fact):
    assert _tuples(R.temporal_patterns(fact)) == [(8, False, 3, 1, 11.83, 12.0), (23, True, 1, 2, 31.0, -6.0)]


def test_weather_impact(fact):
    assert _tuples(R.weather_impact(fact)) == [
        ("Clear/Dry", 10.0, 2, 1.5, 7.75), ("Rain/Precipitation", 5.0, 1, 4.0, 20.0), ("Snow", -1.0, 1, None, 31.0)]


def test_headline_figures(fact):
    assert _tuples(R.kpi_summary(fact)) == [(4, 3, 25.5, 6.0, 2.33, 16.63, 3.64)]


def test_latest_advisory_of_a_trip(spark):
    day = dt.date(2026, 3, 1)
    advisories = spark.createDataFrame(
        [("a", "Queens", "construction", day, day + dt.timedelta(2)),
         ("b", " queens ", "event", day + dt.timedelta(1), day + dt.timedelta(1)),
         ("c", "Queens", "construction", day + dt.timedelta(1), day + dt.timedelta(4)),
         ("open", "Queens", "construction", day, None)],
        "advisory_id string, borough string, advisory_type string, effective_from date, effective_to date")
    trips = spark.createDataFrame(
        [(1, "Queens", dt.datetime(2026, 3, 1, 12)), (2, "Queens", dt.datetime(2026, 3, 2)),
         (3, "Queens", dt.datetime(2026, 3, 2, 10)), (4, "Queens", dt.datetime(2026, 3, 6)),
         (5, None, dt.datetime(2026, 3, 2))], "trip int, borough string, pickup_datetime timestamp_ntz")
    days = J.advisory_days(advisories, day, dt.date(2026, 3, 31))
    latest = J.with_latest_advisory(trips, J.latest_per_day(days))
    # An advisory that ends on a day covers only its first instant.
    assert {r.trip: r.advisory_id for r in latest.collect()} == {1: "a", 2: "b", 3: "c", 4: None, 5: None}
    # Trips meet all advisories of a day in one row, not one by one.
    lists = J.active_by_day(days).collect()
    assert len({(r.borough_key, r.day, r.at_midnight) for r in lists}) == len(lists) and max(len(r.active) for r in lists) == 3
    pairs = J.interval_matches(trips, days).select("trip", "advisory_id").collect()
    assert sorted(map(tuple, pairs)) == [(1, "a"), (2, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "c")]


def _failing(spark, schema, good, changes, rules):
    """Positions of the rules that each changed row fails."""
    rows = [tuple((good | change).values()) for change in changes]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"row int, {schema}").coalesce(1)
    hits = F.array(*[F.coalesce(r.fails, F.lit(False)) for r in rules])
    return [{i for i, hit in enumerate(r.hits) if hit} for r in df.select("row", hits.alias("hits")).orderBy("row").collect()]


def test_each_trip_rule(spark):
    schema = ("VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, "
              "DOLocationID int, RatecodeID bigint, payment_type bigint, trip_type bigint, passenger_count bigint, "
              "trip_distance double, fare_amount double, total_amount double, tip_amount double, ehail_fee double, "
              "trip_duration_min double")
    names = [c.split()[0] for c in schema.split(", ")]
    good = dict(zip(names, (1, dt.datetime(2026, 3, 10, 10), dt.datetime(2026, 3, 10, 10, 20), 10, 20, 1, 1, 1, 1,
                            3.0, 10.0, 12.0, 1.0, 0.0, 20.0), strict=True))
    late, early = dt.datetime(2026, 6, 1), dt.datetime(2009, 1, 1)
    cases = [
        ({}, set()), (dict.fromkeys(names), {0, 1, 2, 3, 4, 5}),
        ({"lpep_pickup_datetime": None}, {0}), ({"lpep_dropoff_datetime": None}, {1}), ({"PULocationID": None}, {2}),
        ({"DOLocationID": None}, {3}), ({"total_amount": None}, {4}), ({"ehail_fee": None}, {5}),
        ({"VendorID": 6, "RatecodeID": None}, {6, 9}), ({"PULocationID": 264}, {7}), ({"DOLocationID": 0}, {8}),
        ({"VendorID": 5}, {9}), ({"RatecodeID": 7}, {10}), ({"payment_type": 0}, {11}), ({"trip_type": 3}, {12}),
        ({"passenger_count": 0}, {13}), ({"lpep_pickup_datetime": late, "lpep_dropoff_datetime": late}, {14}),
        ({"lpep_pickup_datetime": early}, {14, 15}), ({"lpep_dropoff_datetime": dt.datetime(2026, 3, 10, 9)}, {16}),
        ({"trip_duration_min": 0.0}, {17}), ({"trip_duration_min": 0.0, "trip_distance": 0.0}, {18}),
        ({"trip_duration_min": 181.0}, {19}), ({"fare_amount": -1.0}, {20}), ({"total_amount": -1.0}, {21}),
        ({"tip_amount": -1.0}, {22}), ({"trip_distance": 101.0}, {23, 24}), ({"trip_distance": 11.0}, {24})]
    rules = trip_rules(dt.date(2026, 3, 1), dt.date(2026, 6, 1), (0.0, 10.0))
    assert _failing(spark, schema, good, [c for c, _ in cases], rules) == [fails for _, fails in cases]
    without = trip_rules(dt.date(2026, 3, 1), dt.date(2026, 6, 1), (None, None))
    assert len(without) == len(rules) == 25
    assert _failing(spark, schema, good, [{"trip_distance": 11.0}], without) == [set()]


def test_each_weather_rule(spark):
    schema = ("elevation double, latitude double, longitude double, observation_time timestamp_ntz, precipitation double, "
              "rain double, snowfall double, temperature_2m double, timezone string, weather_code bigint, wind_speed_10m double")
    names = [c.split()[0] for c in schema.split(", ")]
    now = dt.datetime(2026, 3, 10)
    good = dict(zip(names, (10.0, 40.78, -73.97, now, 0.0, 0.0, 0.0, 5.0, "America/New_York", 3, 9.0), strict=True))
    cases = [({}, set()), (dict.fromkeys(names), set(range(11))), ({"elevation": 9001.0}, {0}), ({"latitude": 41.1}, {1}),
             ({"longitude": -73.5}, {2}), ({"observation_time": dt.datetime(2031, 1, 1)}, {11}), ({"precipitation": -0.1}, {12}),
             ({"rain": -0.1}, {13}), ({"snowfall": -0.1}, {14}), ({"temperature_2m": -999.0}, {15}),
             ({"wind_speed_10m": 612.0}, {16}), ({"timezone": "GMT"}, {17}), ({"weather_code": 4}, {18})]
    rules = weather_rules(F.lit(now).cast("timestamp_ntz"))
    assert _failing(spark, schema, good, [c for c, _ in cases], rules) == [fails for _, fails in cases]
