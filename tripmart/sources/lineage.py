"""Lineage columns and load guards shared by every landing job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Source labels written into ``source_system``.
TRIP_SOURCE = "green_taxi_trip_files"
WEATHER_SOURCE = "hourly_weather_api"
ZONE_SOURCE = "taxi_zone_lookup"
ADVISORY_SOURCE = "weekly_traffic_advisory_pages"


class LoadError(RuntimeError):
    """A guard stopped a load before anything was written."""


def batch_id_of(now: dt.datetime) -> str:
    """Run identifier: the run start as ``yyyyMMdd_HHmmss``."""
    return now.strftime("%Y%m%d_%H%M%S")


def run_clock(now: dt.datetime | None = None) -> dt.datetime:
    """The run's clock; an argument so reruns and tests are reproducible."""
    return now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def instant(now: dt.datetime) -> Column:
    """The run's clock (UTC) as a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.lit(int(now.replace(tzinfo=dt.timezone.utc).timestamp())))


def with_lineage(df: DataFrame, source_system: str, now: dt.datetime | None = None,
                 batch_id: str | None = None) -> DataFrame:
    """Append ``source_system``, ``ingested_at`` and ``batch_id``."""
    now = run_clock(now)
    return df.withColumns({
        "source_system": F.lit(source_system),
        "ingested_at": instant(now),
        "batch_id": F.lit(batch_id or batch_id_of(now)),
    })


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Stop when a required column is missing; extra columns pass."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise LoadError(f"{what}: missing required columns {missing}")


def require_rows(df: DataFrame, what: str) -> None:
    """Stop on an empty input; ``isEmpty`` reads at most one row."""
    if df.isEmpty():
        raise LoadError(f"{what}: no rows to load")
