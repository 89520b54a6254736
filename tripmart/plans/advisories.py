"""Advisory jobs: parsing landed pages, the raw snapshot table and the sighting history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import advisories as A
from tripmart.operators import mart as M
from tripmart.operators.closures import closure_periods
from tripmart.sources.lineage import ADVISORY_SOURCE, batch_id_of, instant, run_clock, with_lineage
from tripmart.sources.sinks import stored
from tripmart.sources.tables import PAGES, read_table


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGES)


def advisory_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every advisory entry of every landed page, with its place on the page."""
    p = pages(spark, data_dir)
    return A.page_entries(p, stored(A.page_blocks(p), "advisory-blocks"))


def advisory_page_week(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pages(spark, data_dir)
    return A.page_weeks(p, A.page_blocks(p))


def advisory_date_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.date_mentions(A.page_blocks(pages(spark, data_dir)))


def advisory_segment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.segment_split(A.page_blocks(pages(spark, data_dir)))


def advisory_parse_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page yields; pages without entries are also put aside, whole, in a table of their own."""
    p = pages(spark, data_dir)
    blocks = stored(A.page_blocks(p), "advisory-blocks")
    found = stored(A.parse_yield(p, blocks, A.page_entries(p, blocks)), "advisory-yield")
    stored(A.empty_pages(p, found), "advisory-quarantine")
    return found


def advisory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages that yield no entries, kept whole for a look at what changed."""
    return A.empty_pages(pages(spark, data_dir), advisory_parse_yield(spark, data_dir))


def advisory_snapshot_load(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The raw advisory table after loading every scrape in date order, insert-only on ``advisory_sk``.

    Each key carries its scrape date, so loading dates in order and skipping
    held keys leaves exactly one row per key: the entry from the smallest page
    id, first on its page. Pages that yield no entries contribute nothing.
    """
    raw = A.keyed_snapshot(advisory_extract(spark, data_dir)).select(*A.RAW_COLUMNS)
    return with_lineage(raw, ADVISORY_SOURCE, now)


def snapshot_and_quarantine(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The raw advisory table, and the landed pages that yield no entries, from one parse of all pages."""
    p = pages(spark, data_dir)
    blocks = stored(A.page_blocks(p), "advisory-blocks")
    entries = A.page_entries(p, blocks)
    raw = with_lineage(A.keyed_snapshot(entries).select(*A.RAW_COLUMNS), ADVISORY_SOURCE, now)
    return raw, A.empty_pages(p, A.parse_yield(p, blocks, entries))


def snapshot_and_history(spark: SparkSession, data_dir: str,
                         now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The raw advisory table, stored once, and the sighting history folded from it."""
    now = run_clock(now)
    raw = stored(advisory_snapshot_load(spark, data_dir, now), "advisory-snapshot")
    return raw, A.fold_history(raw, ADVISORY_SOURCE, instant(now), batch_id_of(now))


def advisory_history(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The sighting history after folding every scrape date in ascending order."""
    return snapshot_and_history(spark, data_dir, now)[1]


def dim_advisory_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_advisory(advisory_history(spark, data_dir))


def advisory_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = advisory_snapshot_load(spark, data_dir)
    return raw.groupBy("scrape_date").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("advisory_sk").alias("distinct_keys"),
        F.count_distinct("location_name").alias("locations"),
    ).orderBy("scrape_date")


def advisory_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    h = advisory_history(spark, data_dir)
    return h.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("is_current")).alias("rows_current"),
        F.count_distinct("first_seen_scrape").alias("scrapes_held"),
    )


def advisory_idempotency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, h = snapshot_and_history(spark, data_dir)
    by_date = raw.groupBy("scrape_date").agg(
        F.count(F.lit(1)).alias("rows_held"), F.count_distinct("advisory_sk").alias("distinct_keys")
    ).select(F.lit("raw_by_scrape_date").alias("measure"),
             F.date_format("scrape_date", "yyyy-MM-dd").alias("grouping"), "rows_held", "distinct_keys")
    by_seen = h.groupBy("times_seen").agg(
        F.count(F.lit(1)).alias("rows_held"), F.count_distinct("closure_bk").alias("distinct_keys")
    ).select(F.lit("history_by_times_seen").alias("measure"),
             F.col("times_seen").cast("string").alias("grouping"), "rows_held", "distinct_keys")
    return by_date.unionByName(by_seen).orderBy("measure", "grouping")


def advisory_freshness(spark: SparkSession, data_dir: str, today: dt.date | None = None) -> DataFrame:
    """Days since the latest scrape (above 1 means lost scrapes) and the publisher's latest week."""
    today_col = F.lit(today) if today else F.current_date()
    raw, h = snapshot_and_history(spark, data_dir)
    null_date = F.lit(None).cast("date")
    both = raw.select(F.col("scrape_date").alias("s"), null_date.alias("w")).unionByName(
        h.select(null_date.alias("s"), F.col("advisory_week_start").alias("w")))
    latest = both.agg(F.max("s").alias("latest_scrape_date"), F.max("w").alias("latest_week_start"))
    days = F.datediff(today_col, F.col("latest_scrape_date"))
    return latest.select(
        "latest_scrape_date", days.cast("int").alias("days_behind"), (days > 1).alias("data_loss"),
        "latest_week_start")


def advisory_as_of(spark: SparkSession, data_dir: str, when: dt.date | None = None) -> DataFrame:
    """History rows on the page at ``when``; by default the latest scrape date (the current rows)."""
    h = advisory_history(spark, data_dir)
    if when is None:
        return h.filter(F.col("is_current"))
    return A.as_of(h, when)


def advisory_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn(snapshot_and_history(spark, data_dir)[0]).orderBy("source_url", "scrape_date")


def advisory_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.lifespans(snapshot_and_history(spark, data_dir)[0])


def advisory_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """A versioned advisory history: one row per unbroken period on a feed's page."""
    return A.validity_periods(stored(advisory_snapshot_load(spark, data_dir), "advisory-snapshot"))


def advisory_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisories whose text was edited, linked to their earlier wording."""
    return A.revisions(stored(advisory_snapshot_load(spark, data_dir), "advisory-snapshot"))


def street_closure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closure calendar: per street segment, the unbroken periods for which work or events are announced."""
    return closure_periods(stored(advisory_extract(spark, data_dir).drop(*A.ORDER_COLUMNS), "advisory-entries"))
