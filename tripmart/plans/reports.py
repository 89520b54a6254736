"""Business reports over the star schema.

Dimensions are stored before they meet the fact (:func:`tripmart.sources.sinks.stored`), so
the planner knows their bytes: small ones are broadcast and the fact is not shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import joins as J
from tripmart.operators import reports as R
from tripmart.plans.advisories import dim_advisory_build
from tripmart.plans.trips import dim_date_build, fact_trip_build, trip_window
from tripmart.plans.weather import dim_weather_build
from tripmart.plans.zones import dim_zone_build
from tripmart.sources.sinks import stored


def zoned(fact: DataFrame, zones: DataFrame, dropoff: bool = False) -> DataFrame:
    """Fact trips with borough and zone of their pickup, and of their dropoff if asked; unknown zones drop out."""
    out = J.with_zone(fact, zones, "pu_location_id", "pickup")
    return J.with_zone(out, zones, "do_location_id", "dropoff") if dropoff else out


def _zoned(spark: SparkSession, data_dir: str, dropoff: bool = False) -> DataFrame:
    return zoned(fact_trip_build(spark, data_dir), stored(dim_zone_build(spark, data_dir), "zones"), dropoff)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.borough_flows(_zoned(spark, data_dir, dropoff=True))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_pickup_zones(_zoned(spark, data_dir))


def top10_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top10_pickup_zones(top_pickup_zones(spark, data_dir))


def at_hour(fact: DataFrame, hours: DataFrame) -> DataFrame:
    """Fact trips with the row of their pickup hour in a date or weather dimension; unmatched hours drop out."""
    return fact.join(hours, fact["pickup_date_hour_key"] == hours["date_hour_key"], "inner")


def date_hours(dates: DataFrame) -> DataFrame:
    """What the reports need of the date dimension, under names that the fact does not have."""
    return dates.select("date_hour_key", F.col("pickup_hour").alias("dim_pickup_hour"), "is_weekend")


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = stored(date_hours(dim_date_build(spark, data_dir)), "date-hours")
    return R.temporal_patterns(at_hour(fact_trip_build(spark, data_dir), dates))


def _with_weather(spark: SparkSession, data_dir: str, fact: DataFrame) -> DataFrame:
    return at_hour(fact, stored(dim_weather_build(spark, data_dir), "weather-hours"))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weather_impact(_with_weather(spark, data_dir, fact_trip_build(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_summary(fact_trip_build(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_kpis(fact_trip_build(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_pair_flows(fact_trip_build(spark, data_dir))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_hour_demand(fact_trip_build(spark, data_dir), dim_zone_build(spark, data_dir))


def daily_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_borough_revenue(_zoned(spark, data_dir))


def duration_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duration_distance_fit(_zoned(spark, data_dir))


# ------------------------------------------------------------- advisories x trips

def with_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact trips with the borough of their pickup zone; trips of unknown zones drop out."""
    return zoned(fact, zones).withColumnRenamed("pickup_borough", "borough").drop("pickup_zone")


def _trips_with_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_borough(fact_trip_build(spark, data_dir), stored(dim_zone_build(spark, data_dir), "zones"))


def _advisory_days(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = trip_window(spark, data_dir)
    return J.advisory_days(dim_advisory_build(spark, data_dir), start, end - dt.timedelta(days=1))


def trip_advisory_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (fact trip, active advisory of its pickup borough) pair; unmatched trips have none."""
    m = J.interval_matches(_trips_with_borough(spark, data_dir), _advisory_days(spark, data_dir))
    return m.select("pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime",
                    "total_amount", "borough", "advisory_id", "advisory_type", "effective_from",
                    "effective_to")


def trip_latest_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact trip with a known pickup zone and its latest-starting active advisory."""
    return latest_advisories(_trips_with_borough(spark, data_dir), _advisory_days(spark, data_dir))


def latest_advisories(trips: DataFrame, advisory_days: DataFrame) -> DataFrame:
    """``trips`` (with borough) and the latest-starting advisory active at each pickup."""
    t = J.with_latest_advisory(trips, J.latest_per_day(advisory_days))
    return t.select("pu_location_id", "do_location_id", "pickup_date_hour_key", "pickup_datetime",
                    "dropoff_datetime", "pickup_hour", "dropoff_hour", "passenger_count",
                    "trip_distance", "trip_duration_min", "fare_amount", "total_amount", "borough",
                    "advisory_id", "advisory_type", "effective_from")


def advisory_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_by_type(fact_trip_build(spark, data_dir), stored(dim_zone_build(spark, data_dir), "zones"),
                          _advisory_days(spark, data_dir))


def impact_by_type(fact: DataFrame, zones: DataFrame, advisory_days: DataFrame) -> DataFrame:
    """Trips, duration and fare per pickup borough and type of the latest-starting advisory active at pickup.

    Trips sharing both zones and both times count once, with the smallest fare. They share
    a borough and an advisory, so they are collapsed before these are looked up: only
    numbers and times are shuffled, and grouped without sorting.
    """
    collapsed = fact.groupBy("pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime").agg(
        F.first("trip_duration_min").alias("trip_duration_min"), F.min("total_amount").alias("total_amount"))
    located = with_borough(collapsed, zones.dropDuplicates(["location_id"]))
    return (
        J.with_latest_advisory(located, J.latest_per_day(advisory_days))
        .groupBy("borough", F.coalesce("advisory_type", F.lit("None")).alias("advisory_type"))
        .agg(F.count(F.lit(1)).alias("total_trips"),
             R.r2(F.avg("trip_duration_min")).alias("avg_duration_minutes"),
             R.r2(F.avg("total_amount")).alias("avg_total_fare"))
        .orderBy("borough", F.col("total_trips").desc())
    )


def advisory_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily trips and duration per borough on days with and without an advisory.

    Days run from the least to the greatest fact pickup date inside the trip
    window. A borough's advisory days are counted from the advisory calendar;
    the other days are the rest of the span, so no borough-by-day grid is built.
    """
    start, end = trip_window(spark, data_dir)
    trips = _trips_with_borough(spark, data_dir).withColumn("d", F.to_date("pickup_datetime"))
    in_span = trips.filter((F.col("d") >= F.lit(start)) & (F.col("d") < F.lit(end)))
    fact = fact_trip_build(spark, data_dir)
    bounds = J.fact_date_bounds(fact.filter((F.col("pickup_datetime") >= F.lit(start)) & (F.col("pickup_datetime") < F.lit(end))))
    if bounds is None:
        return spark.createDataFrame([], "borough string, advisory_day boolean, days bigint, trips bigint, "
                                         "avg_daily_trips double, avg_duration_minutes double")
    lo, hi = bounds
    span_days = (hi - lo).days + 1
    adv = (J.advisory_days(dim_advisory_build(spark, data_dir), lo, hi)
           .select("borough_key", F.col("day").alias("d")).distinct())
    adv = stored(adv, "advisory-days")
    adv_b = adv.withColumn("advisory_day", F.lit(True))
    per_day = (in_span.withColumn("borough_key", J.borough_key(F.col("borough")))
               .join(adv_b, ["borough_key", "d"], "left")
               .withColumn("advisory_day", F.coalesce("advisory_day", F.lit(False))))
    sums = per_day.groupBy("borough", "advisory_day").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_min").alias("_dur"))
    adv_days = adv.groupBy("borough_key").agg(F.count(F.lit(1)).alias("_adv"))
    boroughs = (in_span.select("borough").distinct()
                .withColumn("borough_key", J.borough_key(F.col("borough")))
                .join(adv_days, "borough_key", "left")
                .withColumn("_adv", F.coalesce("_adv", F.lit(0))))
    day_rows = boroughs.select("borough", F.inline(F.array(
        F.struct(F.lit(True).alias("advisory_day"), F.col("_adv").cast("bigint").alias("days")),
        F.struct(F.lit(False).alias("advisory_day"), (F.lit(span_days) - F.col("_adv")).cast("bigint").alias("days")),
    ))).filter(F.col("days") > 0)
    sums = sums.withColumnsRenamed({"borough": "_borough", "advisory_day": "_day"})
    same = F.col("borough").eqNullSafe(F.col("_borough")) & (F.col("advisory_day") == F.col("_day"))
    out = day_rows.join(sums, same, "left")
    trips_n = F.coalesce(F.col("trips"), F.lit(0)).cast("bigint")
    return out.select(
        "borough", "advisory_day", "days", trips_n.alias("trips"),
        R.r2(trips_n / F.col("days")).alias("avg_daily_trips"),
        R.r2(F.col("_dur")).alias("avg_duration_minutes"),
    ).orderBy("borough", "advisory_day")
