"""Trip jobs: cleaning, strict staging, exclusions, flags and the fact.

Every job takes the folder of landed tables (``data_dir``). The raw trip table
is the landed monthly files plus lineage: loading every month into an empty
raw table inserts every row (see :mod:`tripmart.plans.loads`), so the cleaning
jobs read the landed rows directly and stay one scan deep.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import clean as C
from tripmart.operators import mart as M
from tripmart.operators.loads import tasks_for
from tripmart.sources.lineage import TRIP_SOURCE, with_lineage
from tripmart.sources.tables import RIDE_KEY, TRIP_COLUMNS, TRIP_INPUT_COLUMNS, TRIPS, read_table, table_path

STRICT_COLUMNS = TRIP_COLUMNS + ["trip_duration_min"]


def landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS).select(*TRIP_INPUT_COLUMNS)


def raw_trips(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The raw trip table: every landed row, repeats kept, with lineage."""
    return with_lineage(landed_trips(spark, data_dir), TRIP_SOURCE, now)


_WINDOWS: dict[tuple, tuple[dt.date, dt.date]] = {}


def trip_window(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    """Valid pickup window from the loaded monthly files.

    Remembered per landed table as it stands, so the jobs of one run derive it once.
    """
    key = (table_path(data_dir, TRIPS), *_state(spark, table_path(data_dir, TRIPS)))
    if key not in _WINDOWS:
        _WINDOWS[key] = C.valid_window(landed_trips(spark, data_dir))
    return _WINDOWS[key]


def _state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Time of the last change, bytes and files: not every store updates a folder's time with its files."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(p)
    return fs.getFileStatus(p).getModificationTime(), content.getLength(), content.getFileCount()


def trip_clean(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Clean trips: hard exclusions (NULL tests keep the row), conformed types, duration."""
    start, end = trip_window(spark, data_dir)
    return C.clean_trips(raw_trips(spark, data_dir, now), start, end)


def trip_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the exclusions, and per reason (a row may count under several)."""
    start, end = trip_window(spark, data_dir)
    tests = C.exclusion_tests(start, end)
    excluded = C.is_excluded(start, end)
    return landed_trips(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~excluded).alias("rows_after"),
        F.count_if(excluded).alias("rows_excluded"),
        *[F.count_if(F.coalesce(t, F.lit(False))).alias(name) for name, t in tests.items()],
    )


def excluded_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows the exclusions remove, unchanged and with multiplicity."""
    start, end = trip_window(spark, data_dir)
    return C.excluded_rows(landed_trips(spark, data_dir), start, end)


def trip_stage_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict staging: only rows known to pass all four tests, 22 typed columns."""
    start, end = trip_window(spark, data_dir)
    return C.stage_trips_strict(landed_trips(spark, data_dir), start, end)


def compare_builds(left: DataFrame, right: DataFrame, cols: list[str],
                   left_label: str, right_label: str, spread: tuple[int, list[str]] | None = None) -> DataFrame:
    """Rows in one build but not the other, with how many more times they occur.

    Signed counts are summed per distinct row in one aggregate (NULL equals
    NULL in grouping), so no join over all columns is needed. With ``spread``, a number
    of tasks and some of the columns, rows are shuffled by these before they are grouped.
    """
    both = left.select(*cols, F.lit(1).alias("_s")).unionByName(right.select(*cols, F.lit(-1).alias("_s")))
    if spread:
        both = both.repartition(spread[0], *spread[1])
    diff = both.groupBy(*cols).agg(F.sum("_s").alias("_d")).filter(F.col("_d") != 0)
    return diff.select(
        F.when(F.col("_d") > 0, F.lit(left_label)).otherwise(F.lit(right_label)).alias("side"),
        *cols, F.abs(F.col("_d")).cast("bigint").alias("n"),
    )


def clean_vs_strict_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = trip_clean(spark, data_dir).select(*STRICT_COLUMNS)
    strict = trip_stage_strict(spark, data_dir)
    return compare_builds(clean, strict, STRICT_COLUMNS, "clean_only", "strict_only",
                          (2 * tasks_for(landed_trips(spark, data_dir)), RIDE_KEY))


def trip_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.trip_flags(trip_clean(spark, data_dir))


def fact_trip_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact: clean trips of 1 to 1440 minutes keyed to their pickup hour."""
    return M.fact_trip(trip_clean(spark, data_dir))


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pickup hour observed among clean trips."""
    return M.dim_date(trip_clean(spark, data_dir))
