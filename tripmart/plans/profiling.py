"""Profiling and audit jobs: column profiles, sketches, duplicates and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripmart.operators import clean as C
from tripmart.operators import reports as R
from tripmart.operators.drift import column_drift
from tripmart.operators.loads import tasks_for
from tripmart.plans import reports as PR
from tripmart.plans import trips as PT
from tripmart.plans import weather as PW
from tripmart.plans import zones as PZ
from tripmart.plans.loads import landed_months
from tripmart.sources.sinks import stored
from tripmart.sources.tables import RIDE_KEY, TRIP_COLUMNS, TRIP_NATURAL_KEY, TRIPS, ZONES, read_table


def _as_text(df: DataFrame, column: str, value: Column) -> Column:
    """A value of ``column`` as text; -0.0 is 0.0."""
    fraction = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return (value + F.lit(0.0) if fraction else value).cast("string")


def column_figures(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: rows, non-NULL rows, distinct values, and least, greatest and most common value as text.

    Columns of one type are counted together, in their own type and order: each task combines
    equal values before the shuffle, and only the three values reported become text. Values of
    a column that occur equally often are then reduced to their least and greatest.
    """
    by_type: dict[str, list[str]] = {}
    for c in df.columns:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    return reduce(DataFrame.unionByName, [_figures_of(df, columns) for columns in by_type.values()]).withColumn(
        "table_name", F.lit(table))


def _figures_of(df: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`column_figures` of columns that share a type."""
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in enumerate(columns)])))
    counts = cells.groupBy("i", "v").agg(F.count(F.lit(1)).alias("cnt"))
    as_frequent = counts.groupBy("i", "cnt").agg(
        F.count(F.lit(1)).alias("groups"), F.count("v").alias("values"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    most_first = F.when(F.col("values") > 0, F.struct(-F.col("cnt"), F.col("lo")))
    figures = as_frequent.groupBy("i").agg(
        F.sum(F.col("cnt") * F.col("groups")).alias("total_rows"),
        F.sum(F.col("cnt") * F.col("values")).alias("non_null"),
        F.sum("values").alias("distinct_count"),
        F.min("lo").alias("min_value"), F.max("hi").alias("max_value"), F.min_by("lo", most_first).alias("most_common_value"))
    return figures.select(
        F.array(*map(F.lit, columns))[F.col("i")].alias("column_name"), "total_rows", "non_null", "distinct_count",
        *[_as_text(df, columns[0], F.col(v)).alias(v) for v in ("min_value", "max_value", "most_common_value")])


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): type, rows, NULLs, exact distincts, min, max and most common value."""
    spark = next(iter(tables.values())).sparkSession
    types = spark.createDataFrame(
        [(t, c, df.schema[c].dataType.simpleString(), i) for t, df in tables.items()
         for i, c in enumerate(df.columns)],
        "table_name string, column_name string, data_type string, ordinal int")
    per_col = reduce(DataFrame.unionByName, [column_figures(df, t) for t, df in tables.items()])
    out = types.join(per_col, ["table_name", "column_name"], "left")
    total = F.coalesce(F.col("total_rows"), F.lit(0))
    nulls = total - F.coalesce(F.col("non_null"), F.lit(0))
    distinct = F.coalesce(F.col("distinct_count"), F.lit(0))

    def pct(x: Column) -> Column:
        return F.round(F.when(total > 0, x.cast("double") * 100.0 / total), 2)

    return out.select(
        "table_name", "column_name", "data_type", total.cast("bigint").alias("total_rows"),
        nulls.cast("bigint").alias("null_count"), pct(nulls).alias("null_percentage"),
        distinct.cast("bigint").alias("distinct_count"), pct(distinct).alias("distinct_percentage"),
        "min_value", "max_value", "most_common_value",
    ).orderBy("table_name", "ordinal")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the landed trips, zones and flattened weather readings."""
    return profile({
        TRIPS: read_table(spark, data_dir, TRIPS),
        ZONES: read_table(spark, data_dir, ZONES),
        "weather": PW.readings(spark, data_dir),
    })


def approx_distincts(df: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Approximate distinct counts of every column in one pass, by theta sketches.

    A sketch keeps the 2^log2_entries smallest hashes: columns with fewer distinct
    values are counted exactly, the standard error of others is 2^(-log2_entries / 2).
    """
    def distinct(c: str) -> Column:
        value = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, log2_entries)), F.lit(0)).cast("bigint")

    counted = df.agg(F.count(F.lit(1)).alias("_rows"), *[distinct(c).alias(c) for c in df.columns])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct"), F.col("_rows").alias("exact_rows"))
        for c in df.columns])))


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distincts(read_table(spark, data_dir, TRIPS))


def fare_quantiles_by_borough(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of fare per pickup borough (rank error <= n / accuracy)."""
    zoned = PR._zoned(spark, data_dir).filter(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (zoned.groupBy(F.col("pickup_borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("borough", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
            .orderBy("borough"))


def heavy_pickup_zones_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all fact trips.

    Zone ids form a small key space, so counts combine per task into at most
    one row per zone before the shuffle; the counts are exact.
    """
    per_zone = PT.fact_trip_build(spark, data_dir).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("approx_trips"))
    total = per_zone.agg(F.sum("approx_trips")).first()[0] or 0
    return (per_zone.filter(F.col("approx_trips") >= F.lit(share * total))
            .select("pu_location_id", "approx_trips",
                    (F.col("approx_trips") / F.lit(float(total))).alias("share"))
            .orderBy(F.col("approx_trips").desc()))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys delivered more than once, with row and distinct-version counts."""
    landed = PT.landed_trips(spark, data_dir)
    versions = landed.repartition(tasks_for(landed), *RIDE_KEY).groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*TRIP_NATURAL_KEY)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed, kept by cleaning and kept in the fact, per monthly file, in one scan."""
    start, end = PT.trip_window(spark, data_dir)
    raw = PT.landed_trips(spark, data_dir)
    kept = ~C.is_excluded(start, end)
    secs = C.duration_seconds()
    in_fact = (kept & F.col("lpep_pickup_datetime").isNotNull() & F.col("lpep_dropoff_datetime").isNotNull()
               & F.coalesce(secs.between(60, 86400), F.lit(False)))
    counts = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(in_fact).alias("fact_rows"),
    )
    return counts.select(
        "source_file", "raw_rows", "clean_rows", "fact_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("excluded_rows"),
        (F.col("clean_rows") - F.col("fact_rows")).alias("fact_dropped"),
    ).orderBy("source_file")


def unresolved_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips whose pickup or dropoff id is a placeholder or not a known zone."""
    fact = PT.fact_trip_build(spark, data_dir)
    roles = fact.select(F.inline(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
    ))).groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = PZ.dim_zone_build(spark, data_dir).select(
        F.col("location_id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    joined = roles.join(known, roles["location_id"] == known["_id"], "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("not_in_zones"))
              .when(F.col("location_id").isin(264, 265), F.lit("placeholder")))
    return (joined.select("role", "location_id", reason.alias("reason"), "trips")
            .filter(F.col("reason").isNotNull()).orderBy("role", "location_id"))


def borough_weather_advisory_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and duration by pickup borough, weather condition and active advisory type."""
    trips = PR.trip_latest_advisory(spark, data_dir)
    weather = stored(PW.dim_weather_build(spark, data_dir).select(
        "date_hour_key", "snowfall", "precipitation"), "weather-hours")
    joined = trips.join(weather, trips["pickup_date_hour_key"] == weather["date_hour_key"], "inner")
    return (joined.groupBy("borough",
                           R.weather_condition(F.col("snowfall"), F.col("precipitation")).alias("weather_condition"),
                           F.coalesce("advisory_type", F.lit("None")).alias("advisory_type"))
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 R.r2(F.avg("trip_duration_min")).alias("avg_duration_minutes"))
            .orderBy("borough", "weather_condition", "advisory_type"))


def trip_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly trip file against the one before, by vendor and column: a broken feed shows before it reaches the reports."""
    columns = [c for c in TRIP_COLUMNS if c not in ("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime")]
    trips = PT.landed_trips(spark, data_dir).withColumn("month", C.file_month(F.col("source_file")))
    return column_drift(trips, "VendorID", columns, landed_months(spark, data_dir))
