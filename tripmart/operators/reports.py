"""Business reports over the trip fact.

Every report is one aggregate with map-side partial aggregation, so a hot key
(the busiest pickup zone holds about a tenth of all trips) is combined inside
each task before the shuffle. Sums and means are rounded to cents after
aggregating; NULLs are ignored and a sum over only NULLs stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def r2(c: Column) -> Column:
    return F.round(c, 2)


def borough_flows(fact_zoned: DataFrame) -> DataFrame:
    """Trips, distance and revenue per (pickup borough, dropoff borough), busiest first."""
    return (
        fact_zoned.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            r2(F.sum("trip_distance")).alias("total_distance_miles"),
            r2(F.sum("total_amount")).alias("total_revenue"),
        )
        .orderBy(F.col("total_trips").desc(), "pickup_borough", "dropoff_borough")
    )


def top_pickup_zones(fact_zoned: DataFrame) -> DataFrame:
    """Demand per pickup zone name within its borough (same-named ids merge)."""
    return (
        fact_zoned.groupBy("pickup_borough", "pickup_zone")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            r2(F.avg("trip_distance")).alias("avg_trip_distance_miles"),
            r2(F.sum("total_amount")).alias("total_revenue"),
        )
        .orderBy(F.col("total_trips").desc(), "pickup_borough", "pickup_zone")
    )


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    A global top-k: each task keeps its best ``n`` and one task merges them.
    """
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(w).cast("int"))


def top10_pickup_zones(zones_report: DataFrame) -> DataFrame:
    order = [F.col("total_trips").desc(), F.col("pickup_borough").asc_nulls_last(),
             F.col("pickup_zone").asc_nulls_last()]
    return top_n(zones_report, 10, order).select(
        "rank", "pickup_borough", "pickup_zone", "total_trips", "avg_trip_distance_miles", "total_revenue")


def temporal_patterns(fact_dated: DataFrame) -> DataFrame:
    """Trips, passengers, duration and fare per (pickup hour, weekend flag)."""
    return (
        fact_dated.groupBy(F.col("dim_pickup_hour").alias("pickup_hour"), "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("passenger_count").cast("bigint").alias("total_passengers"),
            r2(F.avg("trip_duration_min")).alias("avg_duration_minutes"),
            r2(F.avg("fare_amount")).alias("avg_fare_amount"),
        )
        .orderBy("is_weekend", "pickup_hour")
    )


def weather_condition(snowfall: Column, precipitation: Column) -> Column:
    return (F.when(snowfall > 0, "Snow").when(precipitation > 0, "Rain/Precipitation")
            .otherwise("Clear/Dry"))


def weather_impact(fact_weather: DataFrame) -> DataFrame:
    """Demand, distance and duration per weather condition at the pickup hour."""
    return (
        fact_weather.groupBy(weather_condition(F.col("snowfall"), F.col("precipitation")).alias("weather_condition"))
        .agg(
            F.round(F.avg("temperature_2m"), 1).alias("avg_temperature_c"),
            F.count(F.lit(1)).alias("total_trips"),
            r2(F.avg("trip_distance")).alias("avg_distance_miles"),
            r2(F.avg("trip_duration_min")).alias("avg_duration_minutes"),
        )
        .orderBy(F.col("total_trips").desc(), "weather_condition")
    )


def kpi_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        r2(F.sum("total_amount")).alias("total_revenue_usd"),
        r2(F.avg("fare_amount")).alias("avg_fare_usd"),
        r2(F.avg("trip_distance")).alias("avg_distance_miles"),
        r2(F.avg("trip_duration_min")).alias("avg_duration_minutes"),
        r2(F.try_divide(F.sum("total_amount"), F.nullif(F.sum("trip_distance"), F.lit(0.0)))).alias("revenue_per_mile"),
    ]


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row of headline figures."""
    return fact.agg(*kpi_columns())


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """The headline figures per pickup month."""
    return (
        fact.groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("month"))
        .agg(*kpi_columns())
        .orderBy("month")
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix by zone id, placeholders included."""
    return (
        fact.groupBy("pu_location_id", "do_location_id")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            r2(F.avg("trip_duration_min")).alias("avg_duration_minutes"),
            r2(F.avg("trip_distance")).alias("avg_distance_miles"),
            r2(F.sum("total_amount")).alias("total_revenue"),
        )
        .orderBy(F.col("total_trips").desc(), "pu_location_id", "do_location_id")
    )


def zone_hour_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per (zone, hour); aggregated first, then named (left join on ids)."""
    demand = fact.groupBy("pu_location_id", "pickup_date_hour_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        r2(F.sum("total_amount")).alias("revenue"),
    )
    names = zones.select(F.col("location_id").alias("pu_location_id"), "borough", "zone")
    return demand.join(names, "pu_location_id", "left").select(
        "pu_location_id", "pickup_date_hour_key", "borough", "zone", "trips", "passengers", "revenue")


def daily_borough_revenue(fact_zoned: DataFrame) -> DataFrame:
    return (
        fact_zoned.groupBy(F.to_date("pickup_datetime").alias("pickup_date"),
                           F.col("pickup_borough").alias("borough"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            r2(F.sum("total_amount")).alias("revenue"),
            r2(F.avg("fare_amount")).alias("avg_fare"),
        )
        .orderBy("pickup_date", "borough")
    )


def duration_distance_fit(fact_zoned: DataFrame) -> DataFrame:
    """Least-squares line of duration on distance per pickup borough.

    Computed from the moments of each group (one aggregate): slope is the
    covariance over the variance of distance, and r2 = 1 - SSE / SST.
    """
    x, y = F.col("trip_distance"), F.col("trip_duration_min")
    pts = fact_zoned.filter((x > 0) & (x <= 100) & y.isNotNull())
    m = pts.groupBy(F.col("pickup_borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("sxy"),
        F.var_samp(x).alias("sxx"),
        F.var_samp(y).alias("syy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.col("sxy") / F.col("sxx")
    # SSE = (n-1) * (syy - sxy^2 / sxx); SST = (n-1) * syy
    r2_col = F.when(F.col("syy") > 0,
                    1 - (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / F.col("syy"))
    return (
        m.filter((F.col("n") >= 2) & (F.col("sxx") > 0))
        .select("borough", "n", slope.alias("slope"),
                (F.col("my") - slope * F.col("mx")).alias("intercept"), r2_col.alias("r2"))
        .orderBy("borough")
    )
