"""Structured Streaming variants of the loads and the advisory history.

Each job reads its source with ``readStream``, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` in a way that makes a
replayed micro-batch harmless:

* trip ingest writes each batch into its own ``batch=<id>`` folder with
  overwrite, after removing keys already held by earlier batches, so a batch
  that is re-run after a failure replaces its own output and nothing else.
  Batches are kept by pickup date, and only the dates of new rows are read;
* the hourly borough counts keep their (bounded) groups in the state store and
  rewrite the whole small result table each batch;
* the weather upsert and the advisory history are order-independent folds
  (latest fetch wins; history from first and last sightings), recomputed for
  the keys a batch touches and written as a new version folder.

:func:`run_to_end` drains what is available and stops; a later call with the
same folders resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators import advisories as A
from tripmart.operators import clean as C
from tripmart.operators import weather as W
from tripmart.operators.loads import insert_new, tasks_for
from tripmart.operators.mart import hour_start
from tripmart.sources.lineage import (
    ADVISORY_SOURCE, TRIP_SOURCE, batch_id_of, instant, run_clock, with_lineage,
)
from tripmart.sources.sinks import stored
from tripmart.sources.tables import (
    LINEAGE_COLUMNS, PAGES, RIDE_KEY, TRIP_INPUT_COLUMNS, TRIP_NATURAL_KEY, TRIPS, WEATHER, table_path,
)


PICKUP_DATE = "pickup_date"
INGESTED_SCHEMA = ("VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                   "store_and_fwd_flag string, RatecodeID bigint, PULocationID int, DOLocationID int, "
                   "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
                   "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
                   "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double, "
                   "cbd_congestion_fee double, source_file string, source_system string, ingested_at timestamp, "
                   "batch_id string")


def complete_versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix + "="):
            ok = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if ok:
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest complete ``v=<n>`` version of a table folder, if any.

    A job that writes version ``before`` passes it, so that a rerun never reads what it replaces.
    """
    versions = [v for v in complete_versions(spark, folder, "v") if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{folder}/v={versions[-1]}")


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one landed table, whether it is a single file or a folder of part files."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", file.getName()).parquet(data_dir)


def run_to_end(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ------------------------------------------------------------------ trips

def ingest_trips(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep one row per trip natural key in ``target``; restart-safe through ``checkpoint``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = [b for b in complete_versions(spark, target, "batch") if b != batch_id]
        day = F.to_date("lpep_pickup_datetime").alias(PICKUP_DATE)
        tasks = tasks_for(batch)
        rows = batch.select(*TRIP_INPUT_COLUMNS, day).repartition(tasks, *RIDE_KEY).dropDuplicates(TRIP_NATURAL_KEY)
        if done:
            dates = [r[0] for r in batch.select(day).distinct().collect()]  # one per calendar day
            touched = F.col(PICKUP_DATE).isin([d for d in dates if d]) | (F.col(PICKUP_DATE).isNull() & F.lit(None in dates))
            held = _ingested(spark, target, done).filter(touched).select(*TRIP_NATURAL_KEY)
            rows = insert_new(held, rows, TRIP_NATURAL_KEY, (tasks + tasks_for(held), RIDE_KEY))
        now = run_clock()
        out = with_lineage(rows, TRIP_SOURCE, now, batch_id_of(now))
        out.hint("rebalance", PICKUP_DATE).write.mode("overwrite").partitionBy(PICKUP_DATE).parquet(f"{target}/batch={batch_id}")

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()


def _ingested(spark: SparkSession, target: str, batches: list[int]) -> DataFrame:
    """The named batches of the trip table; a filter on the pickup date reads only its folders."""
    schema = f"{INGESTED_SCHEMA}, {PICKUP_DATE} date"
    return spark.read.schema(schema).option("basePath", target).parquet(*[f"{target}/batch={b}" for b in batches])


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    batches = complete_versions(spark, target, "batch")
    if not batches:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return _ingested(spark, target, batches).select(*TRIP_INPUT_COLUMNS, *LINEAGE_COLUMNS)



def hourly_borough_counts(stream: DataFrame, zones: DataFrame, start: dt.date, end: dt.date,
                          target: str, checkpoint: str) -> StreamingQuery:
    """Trips and revenue per (pickup borough, pickup hour), late rows included.

    The groups are bounded (boroughs x hours), so the state store holds them
    all without a watermark and every batch rewrites the small result.
    """
    secs = C.duration_seconds()
    pickup, dropoff = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    kept = (stream.filter(~C.is_excluded(start, end))
            .filter(pickup.isNotNull() & dropoff.isNotNull() & secs.between(60, 86400)))
    z = zones.select(F.col("location_id").alias("_id"), F.col("borough").alias("pickup_borough"))
    joined = kept.join(z, kept["PULocationID"] == z["_id"], "inner")
    counts = joined.groupBy("pickup_borough", hour_start(pickup).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.round("total_amount", 2)).alias("revenue_sum"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/v={batch_id}")

    return (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).start())


def read_hourly(spark: SparkSession, target: str) -> DataFrame:
    df = latest_version(spark, target)
    if df is None:
        return spark.createDataFrame([], "pickup_borough string, hour_start timestamp_ntz, trips bigint, revenue double")
    return df.select("pickup_borough", "hour_start", "trips", F.round("revenue_sum", 2).alias("revenue"))


# ------------------------------------------------------------------ weather

def upsert_weather(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Latest reading per (point, hour), whatever order the fetches arrive in.

    Each batch's readings are merged with the held rows of the hours it
    touches; the winner is the greatest (fetched_at, fetch_id, position), so a
    late or replayed fetch lands where a full replay in order would put it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = W._upsert_rows(W.flatten_hourly(batch.dropDuplicates(["fetch_id"]), keep_position=True))
        held = latest_version(spark, target, before=batch_id)
        merged = fresh if held is None else held.unionByName(fresh)
        latest = W.latest_per_key(merged, W.READING_KEY, ["fetched_at", "fetch_id", "position"])
        latest.write.mode("overwrite").parquet(f"{target}/v={batch_id}")

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()


def read_weather(spark: SparkSession, target: str) -> DataFrame:
    df = latest_version(spark, target)
    return df.select(*W.UPSERT_COLUMNS) if df is not None else None


# ------------------------------------------------------------------ advisories

def history_from_pages(stream: DataFrame, landing: str, raw_target: str, history_target: str,
                       checkpoint: str) -> StreamingQuery:
    """Land pages, parse and key them, insert new keys, and refresh the history.

    The history is the closed-form fold of all raw snapshots, so a page that
    lands late or twice gives the history of an in-order merge.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{landing}/batch={batch_id}")
        pages = spark.read.parquet(f"{landing}/batch={batch_id}")
        now = run_clock()
        fresh = with_lineage(A.keyed_snapshot(A.page_entries(pages)).select(*A.RAW_COLUMNS),
                             ADVISORY_SOURCE, now)
        done = [b for b in complete_versions(spark, raw_target, "batch") if b != batch_id]
        if done:
            held = spark.read.parquet(*[f"{raw_target}/batch={b}" for b in done]).select("advisory_sk")
            fresh = insert_new(held, fresh, ["advisory_sk"])
        fresh.write.mode("overwrite").parquet(f"{raw_target}/batch={batch_id}")
        raw = spark.read.parquet(*[f"{raw_target}/batch={b}" for b in complete_versions(spark, raw_target, "batch")])
        if raw.isEmpty():
            return
        ingested = instant(now)
        A.fold_history(raw, ADVISORY_SOURCE, ingested, batch_id_of(now)).write.mode("overwrite").parquet(
            f"{history_target}/v={batch_id}")

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()


# ------------------------------------------------------------------ entry points

def trip_stream_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the trip files into a one-row-per-key raw table and return it."""
    from tripmart.session import new_work_dir
    work = work or new_work_dir(spark, "trip-stream")
    run_to_end(ingest_trips(table_stream(spark, data_dir, TRIPS), f"{work}/table", f"{work}/checkpoint"))
    return read_ingested(spark, f"{work}/table")


def trip_stream_hourly_borough(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    from tripmart.plans.trips import trip_window
    from tripmart.plans.zones import dim_zone_build
    from tripmart.session import new_work_dir
    work = work or new_work_dir(spark, "trip-hourly-stream")
    start, end = trip_window(spark, data_dir)
    zones = stored(dim_zone_build(spark, data_dir), "zones")
    run_to_end(hourly_borough_counts(table_stream(spark, data_dir, TRIPS), zones, start, end,
                                     f"{work}/table", f"{work}/checkpoint"))
    return read_hourly(spark, f"{work}/table")


def weather_stream_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    from tripmart.session import new_work_dir
    work = work or new_work_dir(spark, "weather-stream")
    run_to_end(upsert_weather(table_stream(spark, data_dir, WEATHER), f"{work}/table", f"{work}/checkpoint"))
    return read_weather(spark, f"{work}/table")


def advisory_page_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    from tripmart.session import new_work_dir
    work = work or new_work_dir(spark, "advisory-stream")
    run_to_end(history_from_pages(table_stream(spark, data_dir, PAGES), f"{work}/pages", f"{work}/raw",
                                  f"{work}/history", f"{work}/checkpoint"))
    return latest_version(spark, f"{work}/history").select(*A.HISTORY_COLUMNS)


__all__ = [
    "ingest_trips", "hourly_borough_counts", "upsert_weather", "history_from_pages", "run_to_end",
    "trip_stream_ingest", "trip_stream_hourly_borough", "weather_stream_upsert", "advisory_page_stream",
]
