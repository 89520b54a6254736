"""Writing layers of the warehouse as Parquet folders.

A warehouse is a root folder with one sub-folder per layer (``raw``, ``clean``,
``mart``, ``validation``, ``reports``) and one Parquet dataset per table. Full
refreshes overwrite; insert-only loads append. Nothing here deletes a path it
did not create in the same call: an overwrite replaces only the named table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint storage and read back.

    For results that one job uses several times or joins to a large table. They are
    computed once, a lost executor costs only its own tasks, and the planner knows
    their size in bytes: it broadcasts them up to ``spark.sql.autoBroadcastJoinThreshold``
    and shuffles beyond.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Partitions of a table that one task writes side by side; only rows of further ones are sorted first.
OPEN_FILES = 6


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, a task that writes to few partitions of a table needs no sort, hence no memory for all its rows."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), OPEN_FILES)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Rows of one file of a table that grows by appends, so that later loads can read it in small tasks.
ROWS_PER_FILE = 500_000


@contextmanager
def spread_reads(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Within it, a table's files are dealt to about ``tasks`` tasks or more.

    A shuffle into more than 200 parts (``spark.shuffle.sort.bypassMergeThreshold``) holds
    all rows of a reading task in memory, so tasks must not grow with the table.
    """
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(max(tasks, int(before or spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class Warehouse:
    """Table locations under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        fs = p.getFileSystem(conf)
        return fs.exists(p) and fs.listStatus(p) is not None and any(
            not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p)
        )

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def publish(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> str:
        """Full refresh of a table: data and schema are replaced."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        target = self.path(layer, name)
        writer.parquet(target)
        return target

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: list[str] | None = None) -> str:
        """Add rows to a table, creating it on first use."""
        writer = df.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        target = self.path(layer, name)
        with unsorted_writes(self.spark):
            writer.parquet(target)
        return target

    def replace_part(self, df: DataFrame, layer: str, name: str, column: str, value: str) -> str:
        """Write the rows of a table whose partition ``column`` is ``value``; its other partitions stay as they are."""
        target = f"{self.path(layer, name)}/{column}={value}"
        df.write.mode("overwrite").parquet(target)
        return target
