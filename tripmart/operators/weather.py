"""Hourly weather payloads: flattening, latest-wins upsert and duplicate audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import trim_ws
from tripmart.operators.clean import ntz
from tripmart.operators.loads import latest_per_key
from tripmart.sources.tables import WEATHER_MEASURES

EARTH_RADIUS = 6_371_000  # metres
READING_KEY = ["latitude", "longitude", "observation_time"]


def flatten_hourly(payloads: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per payload row and position of ``hourly.time``.

    Measures are read by position; a NULL element or a short array gives NULL.
    Runs on executors as ``posexplode`` plus ``try_element_at``; nothing is
    zipped on the driver.
    """
    h = F.col("hourly")
    exploded = payloads.select(
        "fetch_id", "fetched_at", "latitude", "longitude", "timezone", "elevation", "hourly",
        F.posexplode(h["time"]).alias("_pos", "_time"),
    )
    idx = F.col("_pos") + 1
    cols = [
        "fetch_id", "fetched_at",
        F.col("_time").try_cast("timestamp_ntz").alias("observation_time"),
        *[F.try_element_at(h[m], idx).alias(m) for m in WEATHER_MEASURES],
        "latitude", "longitude", "timezone", "elevation",
    ]
    if keep_position:
        cols.append(F.col("_pos").alias("position"))
    return exploded.select(*cols)


def short_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with a measure array shorter than their time array."""
    h = F.col("hourly")
    n = F.size(h["time"])
    short = [F.when(F.size(h[m]) < n, F.lit(m)) for m in WEATHER_MEASURES]
    return payloads.select(
        "fetch_id", n.alias("hours"),
        F.array_compact(F.array(*short)).alias("short_measures"),
    ).filter(F.size("short_measures") > 0)


def _upsert_rows(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("observation_time").isNotNull()).select(
        *READING_KEY,
        *[F.col(m).cast("int").alias(m) if m == "weather_code" else F.col(m) for m in WEATHER_MEASURES],
        trim_ws(F.col("timezone")).alias("timezone"),
        "elevation", "fetch_id", "fetched_at", "position",
    )


UPSERT_COLUMNS = READING_KEY + WEATHER_MEASURES + ["timezone", "elevation", "fetch_id"]


def upsert_latest(readings: DataFrame) -> DataFrame:
    """Merge fetches in arrival order (fetched_at, fetch_id): the last reading per key wins.

    Equivalent to replaying every fetch as an update-or-insert, since the last
    writer of a key is its greatest (fetched_at, fetch_id, array position).
    Replaying a fetch that is already merged changes nothing.
    """
    rows = _upsert_rows(readings)
    return latest_per_key(rows, READING_KEY, ["fetched_at", "fetch_id", "position"]).select(*UPSERT_COLUMNS)


def upsert_high_water(readings: DataFrame) -> DataFrame:
    """Insert-only by a high-water mark: a fetch adds only readings later than every
    observation time held before it; nothing is updated.

    The mark before a fetch equals the greatest observation time of all earlier
    fetches (whatever they added, the mark ends at their maximum), so it is a
    running maximum over the fetch order. That window runs over one row per
    fetch, which is small next to the readings.
    """
    rows = _upsert_rows(readings)
    per_fetch = rows.groupBy("fetch_id", "fetched_at").agg(F.max("observation_time").alias("_fetch_max"))
    order = Window.orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_fetch.withColumn("_mark", F.max("_fetch_max").over(order)).select("fetch_id", "fetched_at", "_mark")
    admitted = rows.join(marks, ["fetch_id", "fetched_at"]).filter(
        F.col("_mark").isNull() | (F.col("observation_time") > F.col("_mark")))
    return latest_per_key(admitted.drop("_mark"), READING_KEY, ["fetched_at", "fetch_id", "position"]).select(
        *UPSERT_COLUMNS)


def duplicate_hours(readings: DataFrame) -> DataFrame:
    """Point-hours read more than once, with fetch and value-set counts."""
    values = F.struct(*[F.col(m) for m in WEATHER_MEASURES])
    return (
        readings.filter(F.col("observation_time").isNotNull())
        .groupBy(*READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("fetch_id").alias("fetches"),
            F.count_distinct(values).alias("variants"),
        )
        .filter(F.col("readings") > 1)
    )


def complete_hours(held: DataFrame, start: dt.datetime, end: dt.datetime, latitude: float, longitude: float) -> DataFrame:
    """One reading for every hour from ``start`` until before ``end``: of the reference point, or the next best.

    ``held`` has one reading per point and time. An hour without a usable reading at the
    reference point takes that of the nearest other point (distance in whole metres, then
    the smaller latitude and longitude), else the reading that the last filled hour used.
    ``filled_from`` is reference, neighbour, earlier or none. The choice is one aggregate per
    hour; only the hours themselves, one row each, are put in order.
    """
    usable = F.col("temperature_2m").between(-90, 60) & (F.col("precipitation") >= 0)
    here = (F.col("latitude") == latitude) & (F.col("longitude") == longitude)
    lat, lon, lat0, lon0 = F.radians("latitude"), F.radians("longitude"), F.radians(F.lit(latitude)), F.radians(F.lit(longitude))
    chord = F.pow(F.sin((lat - lat0) / 2), 2) + F.cos(lat) * F.cos(lat0) * F.pow(F.sin((lon - lon0) / 2), 2)
    metres = F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))
    reading = F.struct(*WEATHER_MEASURES, F.when(here, "reference").otherwise("neighbour").alias("filled_from"),
                       F.col("latitude").alias("source_latitude"), F.col("longitude").alias("source_longitude"),
                       F.col("observation_time").alias("source_time"))
    best = held.filter(usable).groupBy("observation_time").agg(
        F.min_by(reading, F.struct(~here, metres, "latitude", "longitude")).alias("own"))
    hour = F.expr("INTERVAL 1 HOUR")
    hours = held.sparkSession.range(1).select(F.explode(F.sequence(ntz(start), ntz(end) - hour, hour)).alias("hour_start"))
    so_far = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = hours.join(best, hours["hour_start"] == best["observation_time"], "left").withColumn(
        "used", F.last("own", ignorenulls=True).over(so_far))
    source = (F.when(F.col("own").isNotNull(), F.col("own.filled_from")).when(F.col("used").isNotNull(), "earlier").otherwise("none"))
    return filled.select("hour_start", *[F.col("used")[m].alias(m) for m in WEATHER_MEASURES], source.alias("filled_from"),
                         "used.source_latitude", "used.source_longitude", "used.source_time")
