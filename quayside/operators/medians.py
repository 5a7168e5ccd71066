"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Share of the values on either side of the middle that are looked at closely, and the sketch's accuracy.
# The sketch errs by one part in ACCURACY, so the median always lies within the band.
BAND, ACCURACY = 0.001, 10_000


def medians(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group, the median of each column as a double: the mean of the middle two values if their number is even.

    Spark's own exact median keeps all values of a group in one task.  Here a
    sketch first finds two bounds close to the middle.  Values below them are
    only counted, those above left out, and few distinct values in between
    remain to be ranked.  Nulls are ignored; null keys form a group.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(F.struct(*by).alias("key"), F.inline(cells)).where("value is not null")
    bounds = values.groupBy("key", "column").agg(
        F.count("*").alias("n"), F.percentile_approx("value", [0.5 - BAND, 0.5 + BAND], ACCURACY).alias("near")
    )
    # A null stands for all values below the band and sorts first.
    close = values.join(bounds, ["key", "column"]).where(F.col("value") <= F.col("near")[1]).withColumn(
        "value", F.when(F.col("value") >= F.col("near")[0], F.col("value"))
    )
    counted = close.groupBy("key", "column", "n", "value").agg(F.count("*").alias("count"))
    upto = F.sum("count").over(Window.partitionBy("key", "column").orderBy("value"))
    ranked = counted.withColumn("last", upto).withColumn("first", F.col("last") - F.col("count") + 1)

    def at(rank: str) -> F.Column:
        return F.max(F.when(F.expr(rank).between(F.col("first"), F.col("last")), F.col("value")))

    middle = ranked.groupBy("key", "column").agg(((at("(n + 1) div 2") + at("n div 2 + 1")) / 2).alias("median"))
    return middle.groupBy("key").agg(
        *[F.max(F.when(F.col("column") == c, F.col("median"))).alias(c) for c in columns]
    ).select("key.*", *columns)
