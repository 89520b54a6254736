"""Reading a lookup table from the one data file of a folder, whatever its format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.lineage import LoadError, require_columns, require_rows

FORMATS = ("csv", "json", "parquet")


def data_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path and format of each file in ``folder`` whose name ends in .csv, .json or .parquet, in any letter case."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [s.getPath() for s in fs.listStatus(path) if s.isFile()] if fs.exists(path) else []
    endings = {f.toString(): f.getName().lower().rpartition(".")[2] for f in files if "." in f.getName()}
    return {name: ending for name, ending in endings.items() if ending in FORMATS}


def read_lookup(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of the single data file in ``folder``, as text exactly as delivered.

    A CSV file has a header line, and quotes around what holds a comma, a quote or a line
    break; nothing between two commas is NULL, ``""`` is empty text. A JSON file has one
    object per line. Files with other endings are ignored. No data file or several, no rows
    or a missing column stop the load.
    """
    files = data_files(spark, folder)
    if len(files) != 1:
        raise LoadError(f"{folder}: expected one data file, found {sorted(files)}")
    (path, ending), = files.items()
    if ending == "csv":
        rows = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("emptyValue", "").option("nullValue", "\0")  # any text that no file has, to tell NULL from ""
                .option("lineSep", "\n").option("maxCharsPerColumn", -1).option("enforceSchema", False).csv(path))
    elif ending == "json":
        rows = spark.read.option("primitivesAsString", True).json(path)
    else:
        rows = spark.read.parquet(path)
    require_columns(rows, columns, path)
    require_rows(rows, path)
    return rows.select(*[F.col(c).cast("string").alias(c) for c in columns])
