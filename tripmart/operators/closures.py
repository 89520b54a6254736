"""The closure calendar: on which days the advisories announce work or events on a street segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import trim_ws
from tripmart.operators.advisories import section_borough


def unbroken_periods(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of days (``closed_from`` to ``closed_to``) merged per key where they overlap or adjoin.

    Spans that start on the same day are reduced to the longest first, so a key is ordered
    by its distinct first days however often it was announced. Reversed spans hold no day.
    """
    start, end = F.col("closed_from"), F.col("closed_to")
    longest = spans.filter(start <= end).groupBy(*keys, "closed_from").agg(F.max("closed_to").alias("closed_to"))
    order = Window.partitionBy(*keys).orderBy("closed_from")
    reached = F.max("closed_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = longest.withColumn("opens", F.coalesce(start > F.date_add(reached, 1), F.lit(True)).cast("int"))
    runs = opens.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "run").agg(F.min("closed_from").alias("closed_from"), F.max("closed_to").alias("closed_to")).drop("run")


def _plain(street: Column) -> Column:
    return F.lower(trim_ws(F.regexp_replace(street, r"(?U)\s+", " ")))


def closure_periods(entries: DataFrame) -> DataFrame:
    """One row per street segment and unbroken run of days for which advisories announce it.

    A segment is closed on the days that the dated entries of its place (page, section and
    location) name, or in the page's advisory week if the place has no dated entry. The days
    of a place are merged before its segments meet them, and those of a segment over all pages.
    """
    place = ["page_id", "section_id", "location_name"]
    first, last = F.col("date_first_mentioned"), F.col("date_last_mentioned")
    dated = unbroken_periods(entries.filter(first.isNotNull()).select(*place, first.alias("closed_from"), last.alias("closed_to")), place)
    segment = ["borough", "street_name", "from_street", "to_street"]
    # The week counts only where no entry of the place has a date, not even a reversed pair.
    weeks = entries.groupBy(*place).agg(F.count(first).alias("n_dated"), F.min("advisory_week_start").alias("closed_from"),
                                        F.min("advisory_week_end").alias("closed_to")).filter("n_dated = 0").drop("n_dated")
    segments = entries.filter(F.col("from_street").isNotNull()).select(
        *place, section_borough(F.col("section_name")).alias("borough"), *[_plain(F.col(c)).alias(c) for c in segment[1:]]).distinct()
    return unbroken_periods(segments.join(dated.unionByName(weeks), place), segment)
