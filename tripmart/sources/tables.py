"""Landed source tables and their column sets.

Every job takes the folder holding the landed Parquet tables as an argument and
reads through :func:`read_table`, so Catalyst sees the scan and can push filters
and column pruning into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Trip record columns as delivered, in file order.
TRIP_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge", "cbd_congestion_fee",
]
TRIP_INPUT_COLUMNS = TRIP_COLUMNS + ["source_file"]

# Integer code columns, and the money columns rounded to cents by cleaning.
TRIP_CODE_COLUMNS = [
    "VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
    "payment_type", "trip_type",
]
TRIP_MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "cbd_congestion_fee",
]

# The natural key of a trip, used for replay-safe loading (NULL equals NULL).
TRIP_NATURAL_KEY = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
    "DOLocationID", "trip_distance", "fare_amount",
]

# What makes two deliveries of a trip the same ride, whatever their fare or distance.
RIDE_KEY = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"]

LINEAGE_COLUMNS = ["source_system", "ingested_at", "batch_id"]

WEATHER_MEASURES = [
    "temperature_2m", "precipitation", "rain", "snowfall", "weather_code", "wind_speed_10m",
]

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

TRIPS = "green_trips"
REISSUES = "trip_reissues"
WEATHER = "weather_payloads"
ZONES = "zone_lookup"
PAGES = "advisory_pages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
