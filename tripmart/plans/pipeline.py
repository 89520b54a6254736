"""The warehouse build: every table published under one folder, each from the tables below it.

Only the raw tables and the source profile read the landed files. Each later table is
made from tables already published, so nothing is cleaned or parsed twice, and a reader
of a table sees exactly what the next layer was built from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import advisories as A
from tripmart.operators import clean as C
from tripmart.operators import joins as J
from tripmart.operators import mart as M
from tripmart.operators import reports as R
from tripmart.operators import weather as W
from tripmart.plans import checks, loads, profiling, reports, weather, zones
from tripmart.plans.advisories import snapshot_and_quarantine
from tripmart.session import new_work_dir
from tripmart.sources.lineage import ADVISORY_SOURCE, WEATHER_SOURCE, batch_id_of, instant, run_clock, with_lineage
from tripmart.sources.sinks import Warehouse

RAW = ["trip_month_load", "weather_load", "zone_load", "advisory_snapshot_load"]


def publish_raw(spark: SparkSession, data_dir: str, warehouse: Warehouse, now: dt.datetime) -> None:
    """Lands all sources; trips are inserted once, the other tables are replaced.

    Weather readings keep their position in the fetch, which decides between two of the same
    time. Advisory pages without entries are set aside whole under ``quarantine``.
    """
    loads.load_months(spark, data_dir, warehouse, loads.landed_months(spark, data_dir), now).collect()
    readings = weather.readings(spark, data_dir, keep_position=True).select(*weather.LOAD_COLUMNS, "position")
    warehouse.publish(with_lineage(readings, WEATHER_SOURCE, now), "raw", "weather_load")
    warehouse.publish(zones.zone_load(spark, data_dir, now), "raw", "zone_load")
    snapshot, empty = snapshot_and_quarantine(spark, data_dir, now)
    warehouse.publish(snapshot, "raw", "advisory_snapshot_load")
    warehouse.publish(empty, "quarantine", "advisory_pages")


def report_tables(warehouse: Warehouse, fact: Callable[[], DataFrame], start: dt.date, end: dt.date) -> dict[str, Callable[[], DataFrame]]:
    """How each report is made from the fact and the published dimensions; ``start`` and ``end`` bound the pickups."""
    def mart(name: str) -> DataFrame:
        return warehouse.read("mart", name)

    def active_advisories() -> DataFrame:
        return J.advisory_days(mart("dim_advisory_build"), start, end - dt.timedelta(days=1))

    return {
        "borough_flows": lambda: R.borough_flows(reports.zoned(fact(), mart("dim_zone_build"), dropoff=True)),
        "top_pickup_zones": lambda: R.top_pickup_zones(reports.zoned(fact(), mart("dim_zone_build"))),
        "temporal_patterns": lambda: R.temporal_patterns(reports.at_hour(fact(), reports.date_hours(mart("dim_date_build")))),
        "weather_impact": lambda: R.weather_impact(reports.at_hour(fact(), mart("dim_weather_build"))),
        "advisory_impact": lambda: reports.impact_by_type(fact(), mart("dim_zone_build"), active_advisories()),
        "kpi_summary": lambda: R.kpi_summary(fact()),
    }


def later_layers(warehouse: Warehouse, now: dt.datetime) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """How each table above the raw layer is made from published ones, in the order to build them."""
    def table(layer: str) -> Callable[[str], DataFrame]:
        return lambda name: warehouse.read(layer, name)

    raw, clean, mart, checked = map(table, ("raw", "clean", "mart", "validation"))
    start, end = C.valid_window(loads.raw_trip_table(warehouse))

    def fact() -> DataFrame:
        return mart("fact_trip_build")

    return {
        "clean": {
            "trip_clean": lambda: C.clean_trips(loads.raw_trip_table(warehouse), start, end),
            "weather_clean": lambda: C.clean_weather(raw("weather_load")),
            "zone_clean": lambda: C.clean_zones(raw("zone_load")),
            "advisory_history": lambda: A.fold_history(raw("advisory_snapshot_load"), ADVISORY_SOURCE, instant(now), batch_id_of(now)),
        },
        "mart": {
            "fact_trip_build": lambda: M.fact_trip(clean("trip_clean")),
            "dim_date_build": lambda: M.dim_date(clean("trip_clean")),
            "dim_weather_build": lambda: M.dim_weather(W.upsert_latest(raw("weather_load"))),
            "dim_zone_build": lambda: M.dim_zone(clean("zone_clean")),
            "dim_advisory_build": lambda: M.dim_advisory(clean("advisory_history")),
        },
        "report": report_tables(warehouse, fact, start, end),
        "validation": {
            "trip_quality_checks": lambda: checks.trip_checks(clean("trip_clean"), start, end),
            "weather_quality_checks": lambda: checks.weather_checks(clean("weather_clean")),
            "zone_quality_checks": lambda: checks.zone_checks(clean("zone_clean")),
            "advisory_quality_checks": lambda: checks.advisory_checks(
                raw("advisory_snapshot_load"), clean("advisory_history"), F.current_date()),
            "clean_quality_report": lambda: checks.stacked_suites([checked(f"{suite}_quality_checks") for suite in (
                "trip", "weather", "zone", "advisory")]),
            "mart_quality_checks": lambda: checks.mart_checks(clean("trip_clean"), fact(), *[
                mart(f"dim_{name}_build") for name in ("date", "weather", "zone", "advisory")]),
        },
    }


def build_warehouse(spark: SparkSession, data_dir: str, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Publishes all layers under ``root`` and returns layer, table_name and row_count of each table, as published.

    A second build over the same input leaves every table as it was, lineage aside.
    """
    warehouse, now = Warehouse(spark, root), run_clock(now)
    publish_raw(spark, data_dir, warehouse, now)
    warehouse.publish(profiling.source_profile(spark, data_dir), "validation", "source_profile")
    layers = later_layers(warehouse, now)
    for layer, tables in layers.items():
        for name, made in tables.items():
            warehouse.publish(made(), layer, name)
    published = [("raw", name) for name in RAW] + [("validation", "source_profile")]
    published += [(layer, name) for layer, tables in layers.items() for name in tables]
    counts = [warehouse.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count") for layer, name in published]
    return reduce(DataFrame.unionByName, counts)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the whole warehouse in a new folder and reports what was published."""
    return build_warehouse(spark, data_dir, new_work_dir(spark, "warehouse"))
