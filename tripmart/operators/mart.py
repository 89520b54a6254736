"""The star schema: trip fact and the date, weather, zone and advisory dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.clean import duration_seconds

# The city reference point whose weather hours the trip reports join to.
CITY_LATITUDE = 40.78
CITY_LONGITUDE = -73.97


def hour_key(ts: Column) -> Column:
    """Integer ``yyyyMMddHH`` of a wall-clock time."""
    return (F.year(ts) * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100 + F.hour(ts)).cast("int")


def hour_start(ts: Column) -> Column:
    """The full hour of a wall-clock time, without passing through the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def fact_trip(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean trips with both times and a duration of 1 to 1440 minutes (unrounded).

    ``keep`` names further columns of ``clean`` to carry through, such as the monthly file.
    """
    secs = duration_seconds()
    hundredths = F.rint(secs * F.lit(5.0) / 3)  # of a minute; whole seconds never fall halfway between two
    pickup, dropoff = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    kept = clean.filter(pickup.isNotNull() & dropoff.isNotNull() & secs.between(60, 86400))
    cols = [
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        hour_key(pickup).alias("pickup_date_hour_key"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.hour(pickup).alias("pickup_hour"),
        F.hour(dropoff).alias("dropoff_hour"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance"),
        (hundredths / 100).alias("trip_duration_min"),
        F.col("fare_amount"),
        F.col("total_amount"),
    ]
    return kept.select(*cols, *keep)


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per pickup hour observed among clean trips."""
    hours = (
        clean.filter(F.col("lpep_pickup_datetime").isNotNull())
        .select(hour_start(F.col("lpep_pickup_datetime")).alias("h"))
        .distinct()
    )
    h = F.col("h")
    return hours.select(
        hour_key(h).alias("date_hour_key"),
        F.to_date(h).alias("full_date"),
        F.hour(h).alias("pickup_hour"),
        F.year(h).alias("year"),
        F.month(h).alias("month"),
        F.dayofmonth(h).alias("day"),
        F.date_format(h, "EEEE").alias("day_of_week"),
        F.dayofweek(h).isin(1, 7).alias("is_weekend"),
    )


def dim_weather(upserted: DataFrame, latitude: float = CITY_LATITUDE,
                longitude: float = CITY_LONGITUDE) -> DataFrame:
    """Hourly weather at one point from the upserted readings (one row per hour)."""
    t = F.col("observation_time")
    return upserted.filter((F.col("latitude") == latitude) & (F.col("longitude") == longitude)).select(
        hour_key(t).alias("date_hour_key"),
        F.to_date(t).alias("observation_date"),
        F.hour(t).alias("observation_hour"),
        "temperature_2m", "precipitation", "rain", "snowfall",
        F.col("weather_code").cast("int").alias("weather_code"),
        "wind_speed_10m",
    )


def dim_zone(zones: DataFrame) -> DataFrame:
    """Standardised zones with a parsed id, placeholders included."""
    return zones.filter(F.col("location_id").isNotNull()).select(
        "location_id", "borough", "zone", "service_zone"
    )


def dim_advisory(history: DataFrame) -> DataFrame:
    """Every advisory of the history; missing effective dates fall back to the week bounds."""
    return history.filter(F.col("closure_bk").isNotNull()).select(
        F.col("closure_bk").alias("advisory_id"),
        "section_id",
        F.col("entry_type").alias("advisory_type"),
        F.col("advisory_text").alias("description"),
        "borough", "location_name", "street_name", "from_street", "to_street",
        F.coalesce("effective_from", "advisory_week_start").alias("effective_from"),
        F.coalesce("effective_to", "advisory_week_end").alias("effective_to"),
    )
