"""Demand over time: trips under way at once, alerts against past weeks, and periods compared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import trim_ws
from tripmart.operators.clean import ntz
from tripmart.operators.mart import hour_start


def _micros(start: Column, end: Column) -> Column:
    """Microseconds between two wall-clock times, without passing through the session's time zone."""
    def fraction(t: Column) -> Column:
        return (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long") % 1_000_000

    return (F.unix_timestamp(end) - F.unix_timestamp(start)) * 1_000_000 + fraction(end) - fraction(start)


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Peak number of simultaneous trips and minutes driven per borough and clock hour.

    ``trips`` has borough, pickup_datetime and dropoff_datetime; a trip runs from its
    pickup, included, to its dropoff, excluded. Every trip becomes a start, an end and the
    time driven in each hour it touches. These are added up per instant before anything is
    ordered, so a busy borough costs as many rows as it has instants, not trips. Running
    sums then go over the instants of one hour, and over the hours of one borough.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    an_hour = F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(hour_start(start), hour_start(end), an_hour)
    zero = F.lit(0).cast("long")

    def event(at: Column, change: int, driven: Column = zero) -> Column:
        return F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"), driven.alias("driven"))

    driven = F.transform(hours, lambda h: event(h, 0, F.greatest(zero, _micros(F.greatest(h, start), F.least(h + an_hour, end)))))
    events = (trips.filter(end > start)
              .select("borough", F.inline(F.concat(driven, F.array(event(start, 1), event(end, -1)))))
              .groupBy("borough", "at").agg(F.sum("change").alias("change"), F.sum("driven").alias("driven"))
              .withColumn("hour_start", hour_start(F.col("at"))))
    instants = Window.partitionBy("borough", "hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    per_hour = events.withColumn("running", F.sum("change").over(instants)).groupBy("borough", "hour_start").agg(
        F.max("running").alias("top"), F.sum("change").alias("change"), F.sum("driven").alias("driven"))
    earlier = Window.partitionBy("borough").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), zero)
    return (per_hour.withColumn("peak_trips", carried + F.col("top")).filter(F.col("driven") > 0)
            .select("borough", "hour_start", "peak_trips", (F.col("driven") / 60e6).alias("busy_minutes")))


def demand_alerts(fact: DataFrame, start: dt.datetime, end: dt.datetime, weeks: int = 4,
                  least_difference: int = 5, factor: int = 2) -> DataFrame:
    """Zone hours from ``start`` until before ``end`` whose pickups depart from the same hour of the ``weeks`` before.

    Each hour's count is also sent to the same hour of the following weeks, so silent hours
    with a busy past are found without a grid of all zones and hours.
    """
    counts = (fact.filter(F.col("pu_location_id").isNotNull())
              .groupBy("pu_location_id", hour_start(F.col("pickup_datetime")).alias("h")).agg(F.count(F.lit(1)).alias("n")))
    later = [F.struct((F.col("h") + F.expr(f"INTERVAL {7 * w} DAY")).alias("hour_start"),
                      F.when(F.lit(w == 0), F.col("n")).otherwise(0).alias("now"),
                      F.when(F.lit(w > 0), F.col("n")).otherwise(0).alias("past")) for w in range(weeks + 1)]
    both = (counts.select("pu_location_id", F.inline(F.array(*later)))
            .filter((F.col("hour_start") >= ntz(start)) & (F.col("hour_start") < ntz(end)))
            .groupBy("pu_location_id", "hour_start").agg(F.sum("now").alias("trips"), (F.sum("past") / weeks).alias("expected")))
    trips, expected = F.col("trips"), F.col("expected")
    departs = (F.abs(trips - expected) >= least_difference) & (F.greatest(trips, expected) >= factor * F.least(trips, expected))
    return both.filter(departs).withColumn("kind", F.when(trips > expected, "surge").otherwise("slump"))


def before_and_during(trips: DataFrame, advisories: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pickups and mean duration in an advisory's borough while it is active and on the same weekdays just before.

    ``trips`` has borough, pickup_datetime and trip_duration_min. Daily totals are summed up
    over the calendar once; every period is then the difference of two of those sums, however
    long it is and however many advisories overlap. Only advisories whose two periods lie
    from ``first`` to ``last`` and whose borough some zone has are compared.
    """
    def key(borough: Column) -> Column:
        return F.lower(trim_ws(borough))

    daily = (trips.groupBy(key(F.col("borough")).alias("place"), F.to_date("pickup_datetime").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("trip_duration_min").cast("decimal(20,2)")).alias("minutes"),
                  F.count("trip_duration_min").alias("timed")))
    # One row per borough and day, from the day before the first.
    calendar = zones.select(key(F.col("borough")).alias("place")).filter("place is not null").distinct().select(
        "place", F.explode(F.sequence(F.date_sub(F.lit(first), 1), F.lit(last))).alias("day"))
    so_far = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = calendar.join(daily.filter(F.col("day").between(F.lit(first), F.lit(last))), ["place", "day"], "left").select(
        "place", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("n", "minutes", "timed")])

    start, end = F.col("effective_from"), F.col("effective_to")
    shift = 7 * (F.floor(F.datediff(end, start) / 7) + 1).cast("int")
    judged = advisories.filter((start <= end) & (F.date_sub(start, shift) >= F.lit(first)) & (end <= F.lit(last)))
    bounds = F.array(*[F.struct(day.alias("day"), F.lit(during).alias("during"), F.lit(sign).alias("sign"))
                       for day, during, sign in ((end, True, 1), (F.date_sub(start, 1), True, -1),
                                                 (F.date_sub(end, shift), False, 1), (F.date_sub(start, shift + 1), False, -1))])
    asked = judged.select("advisory_id", "borough", "effective_from", "effective_to", key(F.col("borough")).alias("place"), F.inline(bounds))

    def total(column: str, during: bool) -> Column:
        return F.sum(F.when(F.col("during") == during, F.col("sign") * F.col(column)).otherwise(0))

    def mean(during: bool) -> Column:
        return F.try_divide(total("minutes", during).cast("double"), total("timed", during).cast("double"))

    return asked.join(sums, ["place", "day"]).groupBy("advisory_id", "borough", "effective_from", "effective_to").agg(
        total("n", False).alias("trips_before"), total("n", True).alias("trips_during"),
        mean(False).alias("avg_duration_before"), mean(True).alias("avg_duration_during"))


def weather_effect(trips: DataFrame, hours: DataFrame, dry: str = "Clear/Dry",
                   wet: tuple[str, ...] = ("Rain/Precipitation", "Snow")) -> DataFrame:
    """Pickups per borough and weather condition, against dry hours of the same weekday and hour of day.

    ``trips`` has borough and pickup_date_hour_key; ``hours`` has one row per hour to judge:
    date_hour_key, observation_date, observation_hour and weather_condition. Hours without a
    pickup count as 0, yet none is written out: all hours of one weekday, hour of day and
    condition expect the same, so it is enough to know how many there are of each. Hours
    without any dry one to compare with are left out.
    """
    slot, conditions = ["weekday", "observation_hour"], [dry, *wet]
    condition, zero = F.col("weather_condition"), F.lit(0).cast("long")
    dated = hours.withColumn("weekday", F.dayofweek("observation_date"))
    slots = dated.groupBy(*slot).agg(F.array(*[F.count_if(condition == c) for c in conditions]).alias("n")).filter(F.col("n")[0] > 0)
    totals = slots.select(F.inline(F.array(*[F.struct(F.lit(c).alias("weather_condition"), F.col("n")[i].alias("hours"))
                                             for i, c in enumerate(conditions)]))).groupBy("weather_condition").agg(F.sum("hours").alias("hours"))

    picked = (trips.join(dated, trips["pickup_date_hour_key"] == dated["date_hour_key"])
              .groupBy("borough", *slot, "weather_condition").agg(F.count(F.lit(1)).alias("trips")))
    # Each count adds to its own condition; one of dry hours also to what every condition of the slot expects.
    adds = [F.struct(F.lit(c).alias("weather_condition"),
                     F.when((condition == c) & F.col("n").isNotNull(), F.col("trips")).otherwise(zero).alias("trips"),
                     F.when((condition == dry) & F.col("n").isNotNull(), F.col("trips") * F.col("n")[i] / F.col("n")[0]).otherwise(0.0).alias("expected"))
            for i, c in enumerate(conditions)]
    return (picked.join(slots, slot, "left").select("borough", F.inline(F.array(*adds)))
            .groupBy("borough", "weather_condition").agg(F.sum("trips").alias("trips"), F.sum("expected").alias("expected_trips"))
            .join(totals.filter("hours > 0"), "weather_condition")
            .select("borough", "weather_condition", "hours", "trips", "expected_trips",
                    F.try_divide("trips", "expected_trips").alias("demand_ratio")))
