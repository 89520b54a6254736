"""Demand monitoring jobs over the trip fact, and what a re-published trip batch changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import clean as C
from tripmart.operators import demand as D
from tripmart.operators import mart as M
from tripmart.operators import reports as R
from tripmart.operators.loads import insert_new, null_safe_match
from tripmart.plans.advisories import dim_advisory_build
from tripmart.plans.reports import with_borough
from tripmart.plans.trips import fact_trip_build, landed_trips, trip_clean, trip_window
from tripmart.plans.weather import dim_weather_build
from tripmart.plans.zones import dim_zone_build
from tripmart.sources.sinks import stored
from tripmart.sources.tables import REISSUES, TRIP_INPUT_COLUMNS, TRIP_NATURAL_KEY, read_table


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs are busy at once: peak of simultaneous trips and minutes driven per pickup borough and hour."""
    zones = stored(dim_zone_build(spark, data_dir), "zones")
    return D.trips_under_way(with_borough(fact_trip_build(spark, data_dir), zones))


def zone_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone hours whose pickups depart strongly from the same hour of the four weeks before.

    Judged from the fifth week of the trip window on; the first four serve only as past.
    """
    start, end = trip_window(spark, data_dir)
    return D.demand_alerts(fact_trip_build(spark, data_dir), start + dt.timedelta(weeks=4), end)


def advisory_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road advisory, pickups and trip duration in its borough while active and on the same weekdays before."""
    start, end = trip_window(spark, data_dir)
    zones = stored(dim_zone_build(spark, data_dir), "zones")
    return D.before_and_during(with_borough(fact_trip_build(spark, data_dir), zones), dim_advisory_build(spark, data_dir),
                               zones, start, end - dt.timedelta(days=1))


def weather_demand_effect(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 3, 1),
                          end: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """What snow and rain do to demand: pickups per borough against dry hours of the same weekday and hour of day."""
    zones = stored(dim_zone_build(spark, data_dir), "zones")
    day = F.col("observation_date")
    hours = dim_weather_build(spark, data_dir).filter((day >= F.lit(start)) & (day < F.lit(end))).select(
        "date_hour_key", "observation_date", "observation_hour",
        R.weather_condition(F.col("snowfall"), F.col("precipitation")).alias("weather_condition"))
    return D.weather_effect(with_borough(fact_trip_build(spark, data_dir), zones), stored(hours, "weather-hours"))


# What makes two deliveries of a trip the same ride, whatever their fare.
RIDE = ["VendorID", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"]


def reissue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which daily borough figures a re-published trip batch changes once it is merged, and by how much.

    The merge only inserts, so the new figures are the old ones plus those of the inserted
    trips: the landed trips are aggregated once, and only the batch is cleaned again. A
    correction of a trip already counted is inserted beside it; ``corrected_trips`` tells
    how many of the gained trips are such second versions.
    """
    start, end = trip_window(spark, data_dir)
    zones = stored(dim_zone_build(spark, data_dir), "zones")
    batch = stored(read_table(spark, data_dir, REISSUES).select(*TRIP_INPUT_COLUMNS), "reissues")
    landed, keys = landed_trips(spark, data_dir), batch.select(*TRIP_NATURAL_KEY).distinct()
    # Looking for the batch's few keys in the landed trips spares those a shuffle.
    held = landed.join(keys, null_safe_match(landed, keys, TRIP_NATURAL_KEY), "left_semi")
    inserted = C.clean_trips(insert_new(held, batch, TRIP_NATURAL_KEY), start, end)
    gained = stored(with_borough(M.fact_trip(inserted, keep=("VendorID",)), zones), "gained-trips")

    counted = with_borough(M.fact_trip(trip_clean(spark, data_dir), keep=("VendorID",)), zones)
    rides = gained.select(*RIDE).distinct()
    known = counted.join(rides, null_safe_match(counted, rides, RIDE), "left_semi").select(*RIDE, F.lit(1).alias("known")).distinct()
    marked = gained.join(known, null_safe_match(gained, known, RIDE), "left").select(gained["*"], "known")

    def figures(trips: DataFrame, gained: bool, corrected) -> DataFrame:
        return trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "borough").agg(
            F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"), corrected.alias("corrected")).withColumn("gained", F.lit(gained))

    both = figures(counted, False, F.lit(0).cast("long")).unionByName(figures(marked, True, F.count("known")))
    old = ~F.col("gained")
    return (both.groupBy("pickup_date", "borough").agg(
        F.coalesce(F.sum(F.when(old, F.col("n"))), F.lit(0)).alias("trips_before"), F.sum("n").alias("trips_after"),
        R.r2(F.sum(F.when(old, F.col("revenue")))).alias("revenue_before"), R.r2(F.sum("revenue")).alias("revenue_after"),
        F.sum("corrected").alias("corrected_trips"))
        .filter("trips_after > trips_before"))
