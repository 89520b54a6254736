"""The scheduled advisory job: one run per scrape date, raw then history then checks.

Each run lands the pages of its scrape date, inserts their unseen keys into the
raw table, merges and closes the history for that date only, and writes the
advisory checks. Every table is written as a new version folder, so each run
reads the previous state from storage (the lineage stays one run deep). A run
reads only versions older than its own and writes its checks last: a failed run
can simply be run again, and a finished one is left as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import advisories as A
from tripmart.operators.loads import insert_new
from tripmart.plans.advisories import pages as landed_pages
from tripmart.plans.checks import advisory_checks
from tripmart.session import new_work_dir
from tripmart.sources.lineage import ADVISORY_SOURCE, LoadError, batch_id_of, instant, run_clock, with_lineage
from tripmart.streaming.jobs import complete_versions, latest_version


def refresh_once(spark: SparkSession, pages: DataFrame, scrape: dt.date, work: str, run: int,
                 now: dt.datetime | None = None, today: dt.date | None = None) -> None:
    """One scheduled run for the pages of ``scrape``; nothing happens if ``run`` is already complete."""
    if run in complete_versions(spark, f"{work}/validation", "v"):
        return
    now = run_clock(now)
    todays = pages.filter(A.scrape_date(F.col("file_name")) == F.lit(scrape))
    entries = A.page_entries(todays)
    if entries.isEmpty():
        raise LoadError(f"pages of {scrape} yield no advisory entries; nothing written")
    snapshot = with_lineage(A.keyed_snapshot(entries).select(*A.RAW_COLUMNS), ADVISORY_SOURCE, now)
    held_raw = latest_version(spark, f"{work}/raw", before=run)
    new_rows = insert_new(held_raw.select("advisory_sk") if held_raw is not None else None, snapshot,
                          ["advisory_sk"])
    raw = new_rows if held_raw is None else held_raw.unionByName(new_rows)
    raw.write.mode("overwrite").parquet(f"{work}/raw/v={run}")
    raw = spark.read.parquet(f"{work}/raw/v={run}")

    held_history = latest_version(spark, f"{work}/history", before=run)
    todays_raw = raw.filter(F.col("scrape_date") == F.lit(scrape))
    history = A.merge_sightings(held_history, todays_raw, scrape, ADVISORY_SOURCE, instant(now), batch_id_of(now))
    history.write.mode("overwrite").parquet(f"{work}/history/v={run}")
    history = spark.read.parquet(f"{work}/history/v={run}")

    checks = advisory_checks(raw, history, F.lit(today) if today else F.current_date())
    checks.write.mode("overwrite").parquet(f"{work}/validation/v={run}")


def advisory_scheduled_refresh(spark: SparkSession, data_dir: str, work: str | None = None,
                               skip: set[dt.date] | None = None) -> DataFrame:
    """Run the scheduled job once per scrape date in ascending order; return the final history.

    ``skip`` leaves runs out, as a paused schedule would: their sightings are lost.
    """
    work = work or new_work_dir(spark, "advisory-schedule")
    pages = landed_pages(spark, data_dir)
    dates = sorted(r[0] for r in pages.select(A.scrape_date(F.col("file_name"))).distinct().collect()
                   if r[0] is not None)
    run = 0
    for scrape in dates:
        if skip and scrape in skip:
            continue
        run += 1
        try:
            refresh_once(spark, pages, scrape, work, run)
        except LoadError:
            run -= 1
    return latest_version(spark, f"{work}/history").select(*A.HISTORY_COLUMNS)
