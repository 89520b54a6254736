"""Joins: zone lookups and the advisory interval join.

Small sides are stored first (:func:`tripmart.sources.sinks.stored`), so the planner
knows their bytes and broadcasts them only below its threshold. Beyond it the join
shuffles, and adaptive execution splits hot (borough, day) keys of the trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import trim_ws
from tripmart.sources.sinks import stored


def with_zone(fact: DataFrame, zones: DataFrame, id_col: str, prefix: str,
              how: str = "inner") -> DataFrame:
    """Attach ``{prefix}_borough`` and ``{prefix}_zone`` of the zone whose id is ``id_col``."""
    z = zones.select(
        F.col("location_id").alias(f"_{prefix}_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )
    return fact.join(z, fact[id_col] == z[f"_{prefix}_id"], how).drop(f"_{prefix}_id")


def borough_key(col: Column) -> Column:
    """Borough text as compared between zones and advisories."""
    return F.lower(trim_ws(col))


def fact_date_bounds(fact: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Least and greatest pickup date of the fact (two scalars to the driver)."""
    row = fact.agg(F.min(F.to_date("pickup_datetime")).alias("lo"),
                   F.max(F.to_date("pickup_datetime")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def advisory_days(advisories: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per advisory and calendar day it covers, clipped to [lo, hi].

    ``ends`` marks the advisory's last day, on which only a pickup at exactly
    00:00:00 lies inside the range (the end date is read as midnight). Reversed
    and open ranges cover no day.
    """
    start = F.greatest(F.col("effective_from"), F.lit(lo))
    stop = F.least(F.col("effective_to"), F.lit(hi))
    return (
        advisories.filter(F.col("effective_from").isNotNull() & F.col("effective_to").isNotNull()
                          & (F.col("effective_from") <= F.col("effective_to")))
        .filter(start <= stop)
        .select(
            borough_key(F.col("borough")).alias("borough_key"),
            F.explode(F.sequence(start, stop)).alias("day"),
            "advisory_id", "advisory_type", "effective_from", "effective_to",
        )
        .withColumn("ends", F.col("day") == F.col("effective_to"))
    )


def at_midnight(ts: Column) -> Column:
    return ts == F.to_date(ts).cast("timestamp_ntz")


def active_by_day(days: DataFrame) -> DataFrame:
    """All advisories that a pickup can meet, as one list per (borough, day, pickup-at-midnight).

    A pickup at midnight matches every advisory covering the day; any other
    pickup only those not ending that day.
    """
    advisory = F.struct("advisory_id", "advisory_type", "effective_from", "effective_to")
    return by_midnight(days).groupBy("borough_key", "day", "at_midnight").agg(F.collect_list(advisory).alias("active"))


def interval_matches(trips: DataFrame, days: DataFrame) -> DataFrame:
    """Every (trip, advisory) pair with equal borough keys and the pickup inside the range.

    Each trip meets one list of advisories, which is unfolded last, so what is
    computed for a trip is not computed again for each of its pairs. The lists
    are broadcast when they are small.
    """
    lists = stored(active_by_day(days), "active-advisories")
    return trips.join(lists, _same_day(trips, lists)).select(*[trips[c] for c in trips.columns], F.inline("active"))


def by_midnight(days: DataFrame) -> DataFrame:
    """The advisory days that a pickup at midnight meets, and those that any other pickup meets."""
    return days.withColumn("at_midnight", F.lit(True)).unionByName(
        days.filter(~F.col("ends")).withColumn("at_midnight", F.lit(False)))


def _same_day(trips: DataFrame, by_day: DataFrame) -> Column:
    """Equal borough and day, and the pickup at midnight or not."""
    pickup = trips["pickup_datetime"]
    return ((borough_key(trips["borough"]) == by_day["borough_key"]) & (F.to_date(pickup) == by_day["day"])
            & (at_midnight(pickup) == by_day["at_midnight"]))


def latest_per_day(days: DataFrame) -> DataFrame:
    """The winning advisory per (borough, day, pickup-at-midnight).

    A pickup at midnight matches every advisory covering the day; any other
    pickup only those not ending that day. The winner has the latest
    ``effective_from``, then the smallest ``advisory_id``. At most
    2 x boroughs x days rows, so the result is dimension-sized.
    """
    latest_first = F.struct(-F.unix_date("effective_from"), F.col("advisory_id"))
    winner = F.min_by(F.struct("advisory_id", "advisory_type", "effective_from"), latest_first)
    return by_midnight(days).groupBy("borough_key", "day", "at_midnight").agg(winner.alias("_w")).select(
        "borough_key", "day", "at_midnight", "_w.*")


def with_latest_advisory(trips: DataFrame, winners: DataFrame) -> DataFrame:
    """Each trip row with its latest-starting active advisory (NULLs when none)."""
    t = trips.withColumns({
        "_bk": borough_key(F.col("borough")),
        "_day": F.to_date("pickup_datetime"),
        "_mid": at_midnight(F.col("pickup_datetime")),
    })
    w = stored(winners, "latest-advisories")
    cond = (t["_bk"] == w["borough_key"]) & (t["_day"] == w["day"]) & (t["_mid"] == w["at_midnight"])
    return t.join(w, cond, "left").drop("_bk", "_day", "_mid", "borough_key", "day", "at_midnight")
