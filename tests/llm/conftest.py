import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Builds a documents table from (doc_id, text) pairs, with columns whose names clash with results."""
    names = {"doc_id": LongType(), "text": StringType(), "lang": StringType(), "score": StringType(), "spans": StringType()}
    schema = StructType([StructField(n, t) for n, t in names.items()])
    return lambda rows: spark.createDataFrame([(d, t, "en", "s", "x") for d, t in rows], schema)
