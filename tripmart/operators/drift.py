"""How the columns of one delivery are distributed compared with the delivery before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(df: DataFrame, name: str) -> Column:
    """A value of any column as one comparable type: numbers by size, NaN last, text by code point."""
    kind = dict(df.dtypes)[name]
    held = "text" if kind == "string" else "fraction" if kind in ("double", "float") else "whole"
    fields = {"fraction": "double", "whole": "long", "text": "string"}
    value = F.struct(*[(F.col(name) if f == held else F.lit(None)).cast(t).alias(f) for f, t in fields.items()])
    return F.when(F.col(name).isNotNull(), value)


def column_drift(rows: DataFrame, group: str, columns: list[str], periods: list[str]) -> DataFrame:
    """Each period of ``rows`` against the one before, per ``group`` and column.

    ``rows`` has a column ``month`` with one of the ascending ``periods``. ``shift`` is the
    greatest difference between the two shares of non-NULL values at or below any value
    (the Kolmogorov-Smirnov distance); it is NULL where either side has no value. Rows are
    reduced to counts per distinct value before anything is ordered.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _ordered(rows, c).alias("value")) for c in columns])
    counted = rows.select("month", group, F.inline(cells)).groupBy("month", group, "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    # A period is the later side of its own comparison and the earlier side of the next one.
    following = F.create_map(*[F.lit(m) for pair in zip(periods, periods[1:], strict=False) for m in pair]).cast("map<string,string>")
    none = F.lit(0).cast("long")
    sides = [F.struct(F.col("month").alias("compared"), F.col("n").alias("now"), none.alias("before")),
             F.struct(F.try_element_at(following, F.col("month")).alias("compared"), none.alias("now"), F.col("n").alias("before"))]
    of = ["compared", group, "column_name"]
    values = (counted.select(group, "column_name", "value", F.inline(F.array(*sides)))
              .filter(F.col("compared").isin(*periods[1:]))
              .groupBy(*of, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))

    present = F.col("value").isNotNull()
    whole = Window.partitionBy(*of)
    so_far = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(side: str) -> Column:
        known = F.when(present, F.col(side)).otherwise(0)
        return F.try_divide(F.sum(known).over(so_far), F.sum(known).over(whole))

    def nulls(side: str) -> Column:
        return F.try_divide(F.sum(F.when(present, 0).otherwise(F.col(side))), F.sum(side))

    return (values.withColumn("apart", F.abs(share("now") - share("before")))
            .groupBy(*of).agg(F.sum("before").alias("rows_before"), F.sum("now").alias("rows_now"),
                              nulls("before").alias("null_share_before"), nulls("now").alias("null_share_now"),
                              F.max("apart").alias("shift"))
            .withColumnRenamed("compared", "month"))
