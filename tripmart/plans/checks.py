"""Data-quality suites of the four sources and the star schema, and their report.

The rules are data (column label, dimension, failing condition, policy) and
the engine is :func:`tripmart.operators.quality.run_checks`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import quality as Q
from tripmart.operators.clean import ntz
from tripmart.operators.quality import ALLOW3, PCT, PLACEHOLDER, STRICT, WARN, Rule
from tripmart.plans import advisories as PA
from tripmart.plans import trips as PT
from tripmart.plans import weather as PW
from tripmart.plans import zones as PZ
from tripmart.sources.sinks import stored

# Accepted code values of the trip records.
VENDOR_IDS = [1, 2, 7]
RATECODE_IDS = [1, 2, 3, 4, 5, 6, 99]
PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]
TRIP_TYPES = [1, 2]

# WMO weather interpretation codes the weather source may report.
WMO_CODES = [0, 1, 2, 3, 45, 48, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 71, 73, 75, 77,
             80, 81, 82, 85, 86, 95, 96, 99]

BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR"]
SERVICE_ZONES = ["Yellow Zone", "Boro Zone", "Airports", "EWR"]
PLACEHOLDERS = ["Unknown", "N/A", "N/a"]
ADVISORY_BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "Crossings"]
MIN_LATEST_LOCATIONS = 20


# ------------------------------------------------------------------ trips

def distance_fences(trips: DataFrame, rel_error: float = 1e-4) -> DataFrame:
    """q1, q3, iqr and the outlier fences of trip distance.

    ``rel_error`` bounds the rank error of the quantile sketch as a fraction of
    the row count; 0 gives exact quantiles (the smallest value with at least p
    of the values at or below it).
    """
    d = F.col("trip_distance")
    pts = trips.filter(d.isNotNull())
    if rel_error == 0:
        qs = pts.agg(F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY trip_distance)").alias("q1"),
                     F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY trip_distance)").alias("q3"))
    else:
        acc = int(round(1.0 / rel_error))
        q = F.percentile_approx(d, [0.25, 0.75], acc)
        qs = pts.agg(q.alias("_q")).select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        F.col("q1").cast("double").alias("q1"), F.col("q3").cast("double").alias("q3"),
        iqr.cast("double").alias("iqr"),
        F.greatest(F.lit(0.0), F.col("q1") - 1.5 * iqr).cast("double").alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).cast("double").alias("upper_fence"),
    )


def trip_rules(start: dt.date, end: dt.date, fences: tuple[float | None, float | None]) -> list[Rule]:
    c = F.col
    pickup, dropoff = c("lpep_pickup_datetime"), c("lpep_dropoff_datetime")
    dur, dist = c("trip_duration_min"), c("trip_distance")
    low, high = (F.lit(f).cast("double") for f in fences)

    def not_in(col: Column, values: list[int]) -> Column:
        return ~col.isin(*values)

    return [
        Rule("lpep_pickup_datetime", "Completeness", pickup.isNull(), STRICT),
        Rule("lpep_dropoff_datetime", "Completeness", dropoff.isNull(), STRICT),
        Rule("PULocationID", "Completeness", c("PULocationID").isNull(), STRICT),
        Rule("DOLocationID", "Completeness", c("DOLocationID").isNull(), STRICT),
        Rule("total_amount", "Completeness", c("total_amount").isNull(), STRICT),
        Rule("ehail_fee", "Completeness", c("ehail_fee").isNull(), WARN),
        Rule("VendorID_6_Metadata", "Completeness", (c("VendorID") == 6) & c("RatecodeID").isNull(), WARN),
        Rule("PULocationID", "Validity", ~c("PULocationID").between(1, 263), WARN),
        Rule("DOLocationID", "Validity", ~c("DOLocationID").between(1, 263), WARN),
        Rule("VendorID", "Validity", not_in(c("VendorID"), VENDOR_IDS), WARN),
        Rule("RatecodeID", "Validity", not_in(c("RatecodeID"), RATECODE_IDS), STRICT),
        Rule("payment_type", "Validity", not_in(c("payment_type"), PAYMENT_TYPES), STRICT),
        Rule("trip_type", "Validity", not_in(c("trip_type"), TRIP_TYPES), STRICT),
        Rule("passenger_count", "Validity", ~(c("passenger_count") > 0), WARN),
        Rule("lpep_pickup_datetime", "Timeliness", ~((pickup >= ntz(start)) & (pickup < ntz(end))), STRICT),
        Rule("lpep_pickup_datetime", "Timeliness", ~(pickup >= ntz(start)), WARN),
        Rule("lpep_dropoff_datetime", "Consistency", ~(dropoff >= pickup), STRICT),
        Rule("trip_duration_min", "Consistency", (dur == 0) & (dist > 0), WARN),
        Rule("trip_duration_min", "Consistency", (dur == 0) & (dist == 0) & (c("fare_amount") > 0), WARN),
        Rule("trip_duration_min", "Consistency", ~(dur <= 180), WARN),
        Rule("fare_amount", "Accuracy", ~(c("fare_amount") >= 0), WARN),
        Rule("total_amount", "Accuracy", ~(c("total_amount") >= 0), WARN),
        Rule("tip_amount", "Accuracy", ~(c("tip_amount") >= 0), WARN),
        Rule("trip_distance", "Accuracy", ~(dist <= 100), WARN),
        Rule("trip_distance", "Accuracy", ~((dist >= low) & (dist <= high)), WARN),
    ]


def _fence_values(clean: DataFrame) -> tuple[float | None, float | None]:
    """Lower and upper fence; both None without any distance, which then no row fails."""
    row = distance_fences(clean).first()
    return row["lower_fence"], row["upper_fence"]


def trip_checks(clean: DataFrame, start: dt.date, end: dt.date, by: list[str] | None = None) -> DataFrame:
    """26 rules over clean trips; only the uniqueness rule shuffles, two hashes a row. The fences come from all trips."""
    rules = trip_rules(start, end, _fence_values(clean))
    return Q.run_checks(clean, rules, unique=("ALL_COLUMNS", "Uniqueness", STRICT), by=by)


def trip_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_checks(PT.trip_clean(spark, data_dir), *PT.trip_window(spark, data_dir))


def trip_checks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip rules per monthly file."""
    return trip_checks(PT.trip_clean(spark, data_dir), *PT.trip_window(spark, data_dir), by=["source_file"])


def trip_distance_fences(spark: SparkSession, data_dir: str, rel_error: float = 1e-4) -> DataFrame:
    return distance_fences(PT.trip_clean(spark, data_dir), rel_error)


# ------------------------------------------------------------------ weather

def weather_rules(now: Column) -> list[Rule]:
    c = F.col
    rules = [
        Rule("elevation", "Validity", F.coalesce(~c("elevation").between(-500, 9000), F.lit(True)), PCT),
        Rule("latitude", "Accuracy", F.coalesce(~c("latitude").between(40.4, 41.0), F.lit(True)), PCT),
        Rule("longitude", "Accuracy", F.coalesce(~c("longitude").between(-74.3, -73.6), F.lit(True)), PCT),
    ]
    for col in ["observation_time", "precipitation", "rain", "snowfall", "temperature_2m",
                "timezone", "weather_code", "wind_speed_10m"]:
        rules.append(Rule(col, "Completeness", c(col).isNull(), PCT))
    rules += [
        Rule("observation_time", "Timeliness", c("observation_time") > now, PCT),
        Rule("precipitation", "Accuracy", c("precipitation") < 0, PCT),
        Rule("rain", "Accuracy", c("rain") < 0, PCT),
        Rule("snowfall", "Accuracy", c("snowfall") < 0, PCT),
        Rule("temperature_2m", "Validity", ~c("temperature_2m").between(-90, 60), PCT),
        Rule("wind_speed_10m", "Validity", ~c("wind_speed_10m").between(0, 500), PCT),
        Rule("timezone", "Consistency", c("timezone") != "America/New_York", PCT),
        Rule("weather_code", "Validity", ~c("weather_code").isin(*WMO_CODES), PCT),
    ]
    return rules


def weather_checks(clean: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """20 rules over clean readings, graded by failure percentage."""
    now_col = ntz(now) if now else F.localtimestamp()
    rows = Q.run_checks(clean, weather_rules(now_col))
    key = ["latitude", "longitude", "observation_time"]
    groups = clean.groupBy(*key).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count_if(F.col("_c") > 1).alias("_f"), F.sum("_c").alias("_n"))
    unique = Q.aggregate_rule(groups.select("_f", F.coalesce("_n", F.lit(0)).alias("_n")),
                              "latitude, longitude, observation_time", "Uniqueness", "_f", "_n", PCT)
    return rows.unionByName(unique)


def weather_quality_checks(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return weather_checks(PW.weather_clean(spark, data_dir), now)


# ------------------------------------------------------------------ zones

def zone_checks(clean: DataFrame) -> DataFrame:
    """13 rules over standardised zones (strict, placeholder and allowance grading)."""
    c = F.col
    placeholder_ids = c("location_id").isin(264, 265)
    rules = [
        Rule("location_id", "Completeness", c("location_id").isNull(), STRICT),
        Rule("location_id", "Validity", c("location_id").isNull(), STRICT),
        Rule("location_id", "Accuracy", ~c("location_id").between(1, 265), STRICT),
        Rule("borough", "Completeness", c("borough").isNull() & ~placeholder_ids, STRICT),
        Rule("zone", "Completeness", c("zone").isNull() & ~placeholder_ids, STRICT),
        Rule("service_zone", "Completeness", c("service_zone").isNull() & ~placeholder_ids, STRICT),
        Rule("borough", "Validity", c("borough").isin(*PLACEHOLDERS), PLACEHOLDER),
        Rule("zone", "Validity", c("zone").isin(*PLACEHOLDERS), PLACEHOLDER),
        Rule("service_zone", "Validity", c("service_zone").isin(*PLACEHOLDERS), PLACEHOLDER),
        Rule("borough", "Validity", ~c("borough").isin(*BOROUGHS, *PLACEHOLDERS), STRICT),
        Rule("service_zone", "Validity", ~c("service_zone").isin(*SERVICE_ZONES, *PLACEHOLDERS), STRICT),
    ]
    rows = Q.run_checks(clean, rules)
    counts = clean.agg(
        F.count(F.lit(1)).alias("_n"),
        (F.count(F.lit(1)) - F.count_distinct("location_id")).alias("_id_dup"),
        (F.count("zone") - F.count_distinct("zone")).alias("_zone_dup"),
    )
    id_unique = Q.aggregate_rule(counts, "location_id", "Uniqueness", "_id_dup", "_n", STRICT)
    zone_unique = Q.aggregate_rule(counts, "zone", "Uniqueness", "_zone_dup", "_n", ALLOW3)
    return rows.unionByName(id_unique).unionByName(zone_unique)


def zone_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_checks(PZ.zone_clean(spark, data_dir))


# ------------------------------------------------------------------ advisories

def advisory_checks(raw: DataFrame, history: DataFrame, today: Column) -> DataFrame:
    """10 rules across the raw snapshots and the history."""
    latest_date = raw.agg(F.max("scrape_date")).first()[0]
    scrape_dates = raw.agg(F.count_distinct("scrape_date")).first()[0]
    latest = raw.filter(F.col("scrape_date") == F.lit(latest_date)) if latest_date else raw.limit(0)
    latest_keys = latest.select(PA.A.closure_key().alias("closure_bk")).distinct()
    r_latest = latest.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("location_name").alias("locs"))
    r_raw = raw.agg(F.count(F.lit(1)).alias("n"),
                    (F.count(F.lit(1)) - F.count_distinct("advisory_sk")).alias("dup"),
                    F.count_if(F.col("scrape_date") > today).alias("future"))
    held = history.select(F.col("closure_bk").alias("_held")).distinct()
    r_keys = latest_keys.join(held, latest_keys["closure_bk"] == held["_held"], "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_held").isNull()).alias("miss"))
    valid_borough = F.col("borough").isin(*ADVISORY_BOROUGHS)
    h = history.agg(
        F.count(F.lit(1)).alias("n"),
        (F.count(F.lit(1)) - F.count_distinct("closure_bk")).alias("dup"),
        F.count_if(F.col("closure_bk").isNull()).alias("nulls"),
        F.count_if(F.col("effective_from") > F.col("effective_to")).alias("reversed"),
        F.count_if(~F.coalesce(valid_borough, F.lit(False))).alias("bad_borough"),
        F.count_if(F.col("times_seen") > F.lit(scrape_dates)).alias("over_seen"),
    )
    parts = [
        Q.aggregate_rule(r_latest.select(F.when(F.col("n") == 0, 1).otherwise(0).alias("f"), "n"),
                         "ALL_COLUMNS (raw, latest scrape)", "Completeness", "f", "n", STRICT),
        Q.aggregate_rule(r_latest.select(F.when(F.col("locs") <= MIN_LATEST_LOCATIONS, 1).otherwise(0).alias("f"),
                                         "locs"),
                         "location_name (raw)", "Validity", "f", "locs", PCT),
        Q.aggregate_rule(r_raw, "advisory_sk (raw)", "Uniqueness", "dup", "n", STRICT),
        Q.aggregate_rule(r_raw, "scrape_date (raw)", "Timeliness", "future", "n", STRICT),
        Q.aggregate_rule(r_keys, "closure_bk", "Accuracy", "miss", "n", STRICT),
        Q.aggregate_rule(h, "closure_bk", "Uniqueness", "dup", "n", STRICT),
        Q.aggregate_rule(h, "closure_bk", "Completeness", "nulls", "n", STRICT),
        Q.aggregate_rule(h, "effective_from, effective_to", "Validity", "reversed", "n", PCT),
        Q.aggregate_rule(h, "borough", "Validity", "bad_borough", "n", PCT),
        Q.aggregate_rule(h, "times_seen", "Consistency", "over_seen", "n", STRICT),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def advisory_quality_checks(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    raw, history = PA.snapshot_and_history(spark, data_dir)
    return advisory_checks(raw, history, F.lit(today) if today else F.current_date())


# ------------------------------------------------------------------ report

DATASETS = ["Green Taxi", "Weather", "Taxi Zones", "Traffic Advisory"]


def stacked_suites(suites: list[DataFrame]) -> DataFrame:
    """The results of the trip, weather, zone and advisory suites, labelled by dataset (69 rows)."""
    return reduce(DataFrame.unionByName, [Q.labelled(suite, name) for suite, name in zip(suites, DATASETS, strict=True)])


def clean_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    suites = [trip_quality_checks, weather_quality_checks, zone_quality_checks, advisory_quality_checks]
    return stacked_suites([suite(spark, data_dir) for suite in suites])


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.counters(clean_quality_report(spark, data_dir))


def quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.breakdown(clean_quality_report(spark, data_dir))


def quality_issues(spark: SparkSession, data_dir: str, datasets: list[str] | None = None,
                   statuses: tuple[str, ...] = ("FAIL", "WARN")) -> DataFrame:
    return Q.issues(clean_quality_report(spark, data_dir), datasets, statuses)


# ------------------------------------------------------------------ staging tests

def staging_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending staged rows of the eight staging tests, one row per (test, row)."""
    staged = PT.trip_stage_strict(spark, data_dir)
    c = F.col
    tests = [
        ("not_null_lpep_pickup_datetime", "error", c("lpep_pickup_datetime").isNull()),
        ("not_null_lpep_dropoff_datetime", "error", c("lpep_dropoff_datetime").isNull()),
        ("not_null_PULocationID", "error", c("PULocationID").isNull()),
        ("not_null_DOLocationID", "error", c("DOLocationID").isNull()),
        ("not_null_total_amount", "error", c("total_amount").isNull()),
        ("accepted_values_RatecodeID", "error", ~c("RatecodeID").isin(*RATECODE_IDS)),
        ("accepted_values_VendorID", "warn", ~c("VendorID").isin(*VENDOR_IDS)),
        ("assert_dropoff_after_pickup", "error", c("lpep_dropoff_datetime") < c("lpep_pickup_datetime")),
    ]
    failing = F.array(*[F.when(F.coalesce(cond, F.lit(False)),
                               F.struct(F.lit(name).alias("test"), F.lit(sev).alias("severity")))
                        for name, sev, cond in tests])
    return (staged.select(F.explode(F.array_compact(failing)).alias("_t"), "*")
            .select("_t.test", "_t.severity", *PT.STRICT_COLUMNS))


# ------------------------------------------------------------------ mart

def mart_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_checks(PT.trip_clean(spark, data_dir), PT.fact_trip_build(spark, data_dir), PT.dim_date_build(spark, data_dir),
                       PW.dim_weather_build(spark, data_dir), PZ.dim_zone_build(spark, data_dir), PA.dim_advisory_build(spark, data_dir))


def mart_checks(clean: DataFrame, fact: DataFrame, dates: DataFrame, weather: DataFrame, zones: DataFrame,
                advisories: DataFrame) -> DataFrame:
    """Unique dimension keys, resolvable fact keys and reconciliation with the clean trips."""
    dims = {
        "date_hour_key": (dates, "date_hour_key"),
        "dim_weather.date_hour_key": (weather, "date_hour_key"),
        "dim_zone.location_id": (zones, "location_id"),
        "dim_advisory.advisory_id": (advisories, "advisory_id"),
    }
    parts = []
    for label, (dim, key) in dims.items():
        counts = dim.agg(F.count(F.lit(1)).alias("n"),
                         (F.count(F.lit(1)) - F.count_distinct(key)).alias("dup"))
        parts.append(Q.aggregate_rule(counts, label, "Uniqueness", "dup", "n", STRICT))

    date_keys = dims["date_hour_key"][0].select(F.col("date_hour_key").alias("_dk")).distinct()
    weather_keys = dims["dim_weather.date_hour_key"][0].select(F.col("date_hour_key").alias("_wk")).distinct()
    zone_keys = dims["dim_zone.location_id"][0].select(F.col("location_id").alias("_zk")).distinct()
    f = (fact.join(stored(date_keys, "date-keys"), fact["pickup_date_hour_key"] == F.col("_dk"), "left")
         .join(stored(weather_keys, "weather-keys"), fact["pickup_date_hour_key"] == F.col("_wk"), "left"))
    zk = stored(zone_keys, "zone-keys")
    f = (f.join(zk.withColumnRenamed("_zk", "_pz"), f["pu_location_id"] == F.col("_pz"), "left")
         .join(zk.withColumnRenamed("_zk", "_dz"), f["do_location_id"] == F.col("_dz"), "left"))
    fc = f.agg(F.count(F.lit(1)).alias("n"),
               F.count_if(F.col("_dk").isNull()).alias("no_date"),
               F.count_if(F.col("_pz").isNull()).alias("no_pu"),
               F.count_if(F.col("_dz").isNull()).alias("no_do"),
               F.count_if(F.col("_wk").isNull()).alias("no_weather"))
    parts += [
        Q.aggregate_rule(fc, "pickup_date_hour_key", "Consistency", "no_date", "n", STRICT),
        Q.aggregate_rule(fc, "pu_location_id", "Consistency", "no_pu", "n", WARN),
        Q.aggregate_rule(fc, "do_location_id", "Consistency", "no_do", "n", WARN),
        Q.aggregate_rule(fc, "pickup_date_hour_key", "Completeness", "no_weather", "n", WARN),
    ]
    both = fact.select(F.lit(1).alias("_f"), F.lit(0).alias("_c")).unionByName(
        clean.select(F.lit(0).alias("_f"), F.lit(1).alias("_c")))
    recon = both.agg(F.sum("_f").alias("nf"), F.sum("_c").alias("nc")).select(
        F.when(F.col("nf") > F.col("nc"), 1).otherwise(0).alias("f"), F.lit(1).alias("n"))
    parts.append(Q.aggregate_rule(recon, "ALL_ROWS", "Accuracy", "f", "n", STRICT))
    return reduce(lambda a, b: a.unionByName(b), parts)
