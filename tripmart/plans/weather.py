"""Weather jobs: flattening payloads, cleaning, upserting and the weather dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import clean as C
from tripmart.operators import mart as M
from tripmart.operators import weather as W
from tripmart.sources.lineage import WEATHER_SOURCE, with_lineage
from tripmart.sources.sinks import stored
from tripmart.sources.tables import WEATHER, read_table

LOAD_COLUMNS = [
    "fetch_id", "fetched_at", "observation_time", "temperature_2m", "precipitation", "rain",
    "snowfall", "weather_code", "wind_speed_10m", "latitude", "longitude", "timezone", "elevation",
]


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER)


def readings(spark: SparkSession, data_dir: str, keep_position: bool = False) -> DataFrame:
    """One row per payload row and hour position, nothing dropped or corrected."""
    return W.flatten_hourly(payloads(spark, data_dir), keep_position)


def weather_load(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The raw weather table: flattened readings with location fields and lineage."""
    return with_lineage(readings(spark, data_dir).select(*LOAD_COLUMNS), WEATHER_SOURCE, now)


def weather_short_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads whose measure arrays are shorter than their time array."""
    return W.short_payloads(payloads(spark, data_dir))


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_weather(readings(spark, data_dir))


def weather_upsert(spark: SparkSession, data_dir: str, high_water: bool = False) -> DataFrame:
    """One row per point and hour; latest fetch wins, or insert-only past a high-water mark."""
    unique_fetches = payloads(spark, data_dir).dropDuplicates(["fetch_id"])
    rows = W.flatten_hourly(unique_fetches, keep_position=True)
    return W.upsert_high_water(rows) if high_water else W.upsert_latest(rows)


def weather_upsert_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches merged in arrival order, each adding only readings later than everything already held."""
    return weather_upsert(spark, data_dir, high_water=True)


# The area around the city in which points may stand in for the reference point.
LATITUDES, LONGITUDES = (40.4, 41.0), (-74.3, -73.6)


def weather_complete_hours(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 3, 1),
                           end: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Weather for every hour of the span, gaps of the city reference point filled, so that no trip loses its weather."""
    near = weather_upsert(spark, data_dir).filter(F.col("latitude").between(*LATITUDES) & F.col("longitude").between(*LONGITUDES))
    return W.complete_hours(near, start, end, M.CITY_LATITUDE, M.CITY_LONGITUDE)


def dim_weather_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_weather(weather_upsert(spark, data_dir))


def weather_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.duplicate_hours(readings(spark, data_dir))


def weather_hour_gaps(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Hours of the trip span with no reading at the reference point, or a NULL measure.

    The span defaults to the valid window of the loaded trip files.
    """
    if start is None or end is None:
        from tripmart.plans.trips import trip_window
        start, end = trip_window(spark, data_dir)
    hours = spark.range(1).select(F.explode(F.sequence(
        C.ntz(start), C.ntz(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    dim = stored(dim_weather_build(spark, data_dir), "weather-hours")
    joined = hours.join(dim, M.hour_key(F.col("hour_start")) == dim["date_hour_key"], "left")
    reason = (F.when(F.col("date_hour_key").isNull(), F.lit("missing"))
              .when(F.col("temperature_2m").isNull() | F.col("precipitation").isNull(), F.lit("null_value")))
    return joined.select("hour_start", reason.alias("reason")).filter(F.col("reason").isNotNull()).orderBy("hour_start")
