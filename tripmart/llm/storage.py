"""Written intermediate tables and settings shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read files instead of recomputing their input, and a lost
    executor costs only its own tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame, *leave_out: str) -> Column:
    """The input row as one struct column ``row``, which no result column can clash with."""
    return F.struct(*[df[c] for c in df.columns if c not in leave_out]).alias("row")


def partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which a deployment sizes to its input."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
