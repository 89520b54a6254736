"""Connected components of large graphs held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest reachable node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest it knows. Each step is a
    minimum per node and a join, so no node's neighbours meet in one task, and the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, before = written(edges, "links"), None
    while True:
        count = edges.agg(F.count("*").alias("n"), F.sum("v").alias("s"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
        if count == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = count
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = edges.unionByName(edges.select(F.col("v").alias("u"), "v")).groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = written(smaller.select("e.u", "e.v").where("u > v").distinct(), "links")
