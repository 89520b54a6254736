"""Zone jobs: landing the lookup file, standardising it and the zone dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import clean as C
from tripmart.operators import mart as M
from tripmart.sources.lineage import ZONE_SOURCE, require_columns, require_rows, with_lineage
from tripmart.sources.lookup import read_lookup
from tripmart.sources.tables import ZONE_COLUMNS, ZONES, read_table


def zone_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup from the one CSV, JSON or Parquet file that has landed in ``folder``, as text."""
    return read_lookup(spark, folder, ZONE_COLUMNS)


def zone_load(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The landed lookup: required columns, one row per LocationID text, lineage.

    Stops before writing when the file is empty or a required column is missing.
    """
    landed = read_table(spark, data_dir, ZONES)
    require_columns(landed, ZONE_COLUMNS, "zone lookup")
    require_rows(landed, "zone lookup")
    extra = [c for c in landed.columns if c not in ZONE_COLUMNS]
    return with_lineage(C.dedup_zones(landed.select(*ZONE_COLUMNS, *extra)), ZONE_SOURCE, now)


def zone_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, rows kept and repeated ids dropped by the zone landing."""
    landed = read_table(spark, data_dir, ZONES)
    return landed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("LocationID").alias("rows_kept"),
    ).withColumn("duplicates_dropped", F.col("rows_read") - F.col("rows_kept"))


def zone_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_zones(zone_load(spark, data_dir))


def zone_exclude_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised zones without unusable ids or blank borough or zone."""
    landed = zone_load(spark, data_dir)
    return C.clean_zones(landed.filter(C.usable_zone(landed)))


def zone_exclusion_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excluded rows, count parity and id uniqueness of :func:`zone_exclude_bad` (reported, not raised)."""
    landed = zone_load(spark, data_dir)
    kept = zone_exclude_bad(spark, data_dir)
    flagged = landed.select((~C.usable_zone(landed)).alias("_out"), F.lit(None).cast("int").alias("location_id"),
                            F.lit(False).alias("_kept")).unionByName(
        kept.select(F.lit(False).alias("_out"), "location_id", F.lit(True).alias("_kept")))
    stats = flagged.agg(F.count_if("_out").alias("excluded_rows"), F.count_if("_kept").alias("kept_rows"),
                        F.count_distinct("location_id").alias("distinct_ids"))
    return stats.select(
        "excluded_rows", "kept_rows", "distinct_ids",
        (F.col("kept_rows") == F.col("distinct_ids")).alias("count_parity"),
        (F.col("kept_rows") == F.col("distinct_ids")).alias("ids_unique"),
    )


def dim_zone_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_zone(zone_clean(spark, data_dir))
