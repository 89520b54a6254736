"""Streams equal their batch jobs for single files, folders and files that land one after another."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tripmart.plans import advisories, weather
from tripmart.session import new_work_dir
from tripmart.sources.tables import TRIP_NATURAL_KEY
from tripmart.streaming import jobs


@pytest.fixture(scope="module")
def in_folders(spark, sf001, tmp_path_factory):
    """The landed tables as folders of several part files."""
    root = tmp_path_factory.mktemp("folders")
    for table in ("green_trips", "weather_payloads", "advisory_pages", "zone_lookup"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize("as_folder", [False, True])
def test_trip_ingest_holds_every_key_once(spark, sf001, in_folders, as_folder):
    keys = spark.read.parquet(f"{sf001}/green_trips.parquet").select(*TRIP_NATURAL_KEY).distinct()
    got = jobs.trip_stream_ingest(spark, in_folders if as_folder else sf001)
    assert got.count() == keys.count()
    assert got.select(*TRIP_NATURAL_KEY).exceptAll(keys).isEmpty()


def test_trip_ingest_restarts_with_files_out_of_order(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/green_trips.parquet")
    files = sorted((r[0] for r in trips.select("source_file").distinct().collect()), reverse=True)
    landing, work = tmp_path / "green_trips.parquet", new_work_dir(spark, "test-stream")
    landing.mkdir()
    for i, name in enumerate([*files, files[0]]):
        trips.filter(F.col("source_file") == name).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        shutil.copy(next((tmp_path / f"part{i}").glob("*.parquet")), landing / f"{i}.parquet")
        stream = jobs.table_stream(spark, str(tmp_path), "green_trips")
        jobs.run_to_end(jobs.ingest_trips(stream, f"{work}/table", f"{work}/checkpoint"))
    out = jobs.read_ingested(spark, f"{work}/table")
    keys = trips.select(*TRIP_NATURAL_KEY).distinct().count()
    assert out.count() == out.select(*TRIP_NATURAL_KEY).distinct().count() == keys
    later = jobs._ingested(spark, f"{work}/table", [1, 2]).filter(F.col(jobs.PICKUP_DATE) == "2026-03-10")
    assert "PartitionFilters: [isnotnull(pickup_date" in later._jdf.queryExecution().toString()


def test_streams_of_folders_equal_their_batch_jobs(spark, sf001, in_folders):
    ok, why = same_rows(jobs.weather_stream_upsert(spark, in_folders).collect(), weather.weather_upsert(spark, sf001).collect())
    assert ok, why
    lineage = ("ingested_at", "batch_id", "source_system")
    streamed, batch = (df.drop(*lineage).collect() for df in (
        jobs.advisory_page_stream(spark, in_folders), advisories.advisory_history(spark, sf001)))
    ok, why = same_rows(streamed, batch)
    assert ok, why
    ok, why = same_rows(jobs.trip_stream_hourly_borough(spark, in_folders).collect(),
                        jobs.trip_stream_hourly_borough(spark, sf001).collect(), digits=2)
    assert ok, why
    assert not jobs.trip_stream_hourly_borough(spark, in_folders).isEmpty()
