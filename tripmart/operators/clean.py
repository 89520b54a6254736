"""Cleaning and conforming of trips, weather readings and zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import trim_ws
from tripmart.sources.tables import (
    TRIP_CODE_COLUMNS,
    TRIP_COLUMNS,
    TRIP_MONEY_COLUMNS,
    WEATHER_MEASURES,
)

MAX_DISTANCE = 100000.0
FILE_MONTH = r"(\d{4}-\d{2})"


def ntz(value: dt.date | dt.datetime | str) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of the session zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def file_month(col: Column) -> Column:
    """``yyyy-MM`` of a monthly file name such as ``green_tripdata_2026-03.parquet``."""
    return F.regexp_extract(col, FILE_MONTH, 1)


def file_months(trips: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One row per monthly file of ``trips``: its name and its ``month``, which is read off once per file, not per trip."""
    return trips.select(file_col).distinct().withColumn("month", file_month(F.col(file_col)))


def valid_window(trips: DataFrame, file_col: str = "source_file") -> tuple[dt.date, dt.date]:
    """[first day of the earliest loaded month, first day after the latest).

    Taken from the monthly file names rather than the trip times, so a missing
    middle month lies inside the window. Only the months reach the driver.
    """
    months = sorted(r["month"] for r in file_months(trips, file_col).collect() if r["month"])
    if not months:
        raise ValueError("no monthly trip input: cannot derive the valid window")
    lo, hi = (dt.date.fromisoformat(f"{month}-01") for month in (months[0], months[-1]))
    hi = dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
    return lo, hi


def duration_seconds(start: str = "lpep_pickup_datetime", end: str = "lpep_dropoff_datetime") -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``."""
    return F.unix_timestamp(F.col(end)) - F.unix_timestamp(F.col(start))


def exclusion_tests(start: dt.date, end: dt.date) -> dict[str, Column]:
    """The three hard exclusion tests; each may be NULL when its inputs are."""
    pickup = F.col("lpep_pickup_datetime")
    return {
        "outside_window": (pickup < ntz(start)) | (pickup >= ntz(end)),
        "dropoff_before_pickup": F.col("lpep_dropoff_datetime") < pickup,
        "distance_over_limit": F.col("trip_distance") > F.lit(MAX_DISTANCE),
    }


def is_excluded(start: dt.date, end: dt.date) -> Column:
    """True when some test is true; a NULL test never excludes a row."""
    tests = list(exclusion_tests(start, end).values())
    return F.coalesce(tests[0] | tests[1] | tests[2], F.lit(False))


def exclude_invalid(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows that pass the hard exclusions: a map-only filter, no shuffle."""
    return trips.filter(~is_excluded(start, end))


def excluded_rows(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The complement of :func:`exclude_invalid`, with multiplicity."""
    return trips.filter(is_excluded(start, end))


def cents(amount: Column) -> Column:
    """``round(amount, 2)``, which is slow as it goes through decimal text, only for amounts that are not in whole cents."""
    return F.when(F.rint(amount * 100) / 100 == amount, amount + F.lit(0.0)).otherwise(F.round(amount, 2))


def conformed_trip_columns() -> dict[str, Column]:
    """Integer codes, cents-rounded money and distance, and the duration in minutes."""
    cols = {c: F.col(c).cast("int") for c in TRIP_CODE_COLUMNS}
    cols.update({c: cents(F.col(c)) for c in ["trip_distance"] + TRIP_MONEY_COLUMNS})
    cols["store_and_fwd_flag"] = F.col("store_and_fwd_flag").cast("string")
    cols["trip_duration_min"] = (
        duration_seconds().cast("decimal(20,0)") / F.lit(60)
    ).cast("decimal(10,2)")
    return cols


def conform_trips(trips: DataFrame, keep: list[str]) -> DataFrame:
    """Conformed trip columns followed by the pass-through columns ``keep``."""
    conformed = conformed_trip_columns()
    cols = [conformed.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS]
    if "source_file" in keep:
        cols.append(F.col("source_file"))
    cols.append(conformed["trip_duration_min"].alias("trip_duration_min"))
    cols += [F.col(c) for c in keep if c != "source_file"]
    return trips.select(*cols)


def clean_trips(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Hard exclusions (NULL tests keep the row), then conformed types.

    Columns: the 21 trip columns, ``source_file``, ``trip_duration_min`` and the
    lineage columns of the raw table.
    """
    lineage = [c for c in ("source_system", "ingested_at", "batch_id") if c in raw.columns]
    return conform_trips(exclude_invalid(raw, start, end), ["source_file"] + lineage)


def stage_trips_strict(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Strict staging: keep a row only when all four tests are known to pass."""
    pickup = F.col("lpep_pickup_datetime")
    good = (
        (pickup >= ntz(start)) & (pickup < ntz(end))
        & (F.col("lpep_dropoff_datetime") >= pickup)
        & (F.col("trip_distance") <= F.lit(MAX_DISTANCE))
    )
    return conform_trips(trips.filter(F.coalesce(good, F.lit(False))), [])


def trip_flags(clean: DataFrame) -> DataFrame:
    """Six anomaly flags, each a non-NULL boolean; no row is removed."""
    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    dur = F.col("trip_duration_min")
    dist = F.col("trip_distance")
    return clean.withColumns({
        "flag_vendor6_incomplete": flag((F.col("VendorID") == 6) & F.col("RatecodeID").isNull()),
        "flag_zero_duration_nonzero_distance": flag((dur == 0) & (dist > 0)),
        "flag_no_real_dropoff": flag((dur == 0) & (dist == 0) & (F.col("fare_amount") > 0)),
        "flag_negative_fare": flag((F.col("fare_amount") < 0) | (F.col("total_amount") < 0)),
        "flag_negative_tip": flag(F.col("tip_amount") < 0),
        "flag_zero_passengers": flag(F.col("passenger_count") == 0),
    })


# ---------------------------------------------------------------- weather

WEATHER_CLEAN_COLUMNS = [
    "observation_time", "temperature_2m", "precipitation", "rain", "snowfall",
    "weather_code", "wind_speed_10m", "latitude", "longitude", "timezone", "elevation",
]


def clean_weather(readings: DataFrame) -> DataFrame:
    """Eleven columns, trimmed zone name, integer code, known time, no exact repeats."""
    return (
        readings.filter(F.col("observation_time").isNotNull())
        .select(
            "observation_time",
            *[F.col(m).cast("int").alias(m) if m == "weather_code" else F.col(m) for m in WEATHER_MEASURES],
            "latitude", "longitude",
            trim_ws(F.col("timezone")).alias("timezone"),
            "elevation",
        )
        .distinct()
    )


# ---------------------------------------------------------------- zones

# Zone names whose official spelling is not title case, keyed by upper-cased text.
ZONE_SPELLINGS = {
    "SOHO": "SoHo",
    "LAGUARDIA AIRPORT": "LaGuardia Airport",
    "JFK AIRPORT": "JFK Airport",
    "DUMBO/VINEGAR HILL": "DUMBO/Vinegar Hill",
}


def standard_name(col: Column, spellings: dict[str, str] | None = None) -> Column:
    """Trimmed, title-cased text; ``EWR`` and the fixed spellings win over title case."""
    t = trim_ws(col)
    up = F.upper(t)
    out = F.when(col.isNull(), F.lit(None).cast("string")).when(up == "EWR", F.lit("EWR"))
    for key, value in (spellings or {}).items():
        out = out.when(up == key, F.lit(value))
    return out.otherwise(F.initcap(t))


def zone_id(col: Column) -> Column:
    """Trimmed id text as int; NULL when it is not an integer."""
    return trim_ws(col).try_cast("int")


def clean_zones(landed: DataFrame) -> DataFrame:
    """Standardised zones, one row per landed row; unparsable ids become NULL."""
    return landed.select(
        zone_id(F.col("LocationID")).alias("location_id"),
        standard_name(F.col("Borough")).alias("borough"),
        standard_name(F.col("Zone"), ZONE_SPELLINGS).alias("zone"),
        standard_name(F.col("service_zone")).alias("service_zone"),
    )


def usable_zone(landed: DataFrame) -> Column:
    """An integer id and a non-blank borough and zone."""
    def blank(c: Column) -> Column:
        return c.isNull() | (trim_ws(c) == "")
    return zone_id(F.col("LocationID")).isNotNull() & ~blank(F.col("Borough")) & ~blank(F.col("Zone"))


def dedup_zones(landed: DataFrame) -> DataFrame:
    """One row per LocationID text: the smallest Zone (binary, NULL last), then Borough, then service zone."""
    w = Window.partitionBy("LocationID").orderBy(
        F.col("Zone").asc_nulls_last(), F.col("Borough").asc_nulls_last(),
        F.col("service_zone").asc_nulls_last(),
    )
    return landed.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
