"""Replay-safe loads: insert-only merges on a natural key, and latest-wins upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Key equality where NULL equals NULL (``<=>``); still a hash/sort-merge equi-join."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


# Rows of a trip table that one task sorts or groups: about 100 MB in memory.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks sort or group ``rows``, so that each handles as much however many there are."""
    return 1 + rows.count() // ROWS_PER_TASK


def insert_new(target: DataFrame | None, batch: DataFrame, keys: list[str], spread: tuple[int, list[str]] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not held by ``target`` (NULL equals NULL).

    The batch is not deduplicated against itself, so a first load into an empty
    target inserts every row, repeats included. Held keys and new rows are shuffled
    once, by ``spread`` if given: a number of tasks and some of the keys.
    """
    if target is None:
        return batch
    both = batch.withColumn("_held", F.lit(False)).unionByName(
        target.select(*keys, F.lit(True).alias("_held")), allowMissingColumns=True)
    if spread:
        both = both.repartition(spread[0], *spread[1])
    known = both.withColumn("_known", F.max("_held").over(Window.partitionBy(*keys)))
    return known.filter(~F.col("_known")).select(*batch.columns)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (an aggregate, not a sort).

    ``max_by`` runs as a partial aggregate in every task, so a hot key is
    reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return packed.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row least in ``order``."""
    others = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return packed.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def apply_corrections(held: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``held`` after a later delivery ``batch``, whose rows replace all held rows of the same ``keys`` (NULL equals NULL).

    Equal rows are kept once; differing rows of one key within the delivery that counts all
    stay. Adds ``versions``, the rows of the key in the result, and ``status``: untouched
    (only held), new (only in the batch), confirmed (both have the same distinct rows) or
    corrected. All rows are shuffled once, by ``keys``.
    """
    columns = held.columns
    both = held.withColumn("_batch", F.lit(False)).unionByName(batch.select(*columns).withColumn("_batch", F.lit(True)))
    both = (both.repartition(tasks_for(both), *keys).groupBy(*columns)
            .agg(F.bool_or(~F.col("_batch")).alias("_old"), F.bool_or("_batch").alias("_new")))
    same_key = Window.partitionBy(*keys)
    counted = both.withColumns({
        "_held": F.count_if("_old").over(same_key), "_delivered": F.count_if("_new").over(same_key),
        "_shared": F.count_if(F.col("_old") & F.col("_new")).over(same_key)})
    n_old, n_new, n_both = F.col("_held"), F.col("_delivered"), F.col("_shared")
    status = (F.when(n_new == 0, "untouched").when(n_old == 0, "new")
              .when((n_both == n_old) & (n_both == n_new), "confirmed").otherwise("corrected"))
    return counted.filter(F.col("_new") | (n_new == 0)).select(
        *columns, F.when(n_new == 0, n_old).otherwise(n_new).alias("versions"), status.alias("status"))
