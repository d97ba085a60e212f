"""The row before or after each row of an ordered history, however long the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame, keys: list[str], order: str, block: Column, fields: list[str], name: str, after: bool = False
) -> DataFrame:
    """Adds ``name``: the ``fields`` of the previous row of the same keys, or of the next one.

    Rows of equal ``keys`` form a history in ascending ``order``, which holds no value
    twice. ``block`` cuts histories into stretches: an expression of ``order`` that never
    falls as it rises, such as the day of a time. Each stretch is ordered in a task of its
    own, so even a history with most of all rows spreads over many tasks. Rows at a seam
    get their neighbour from the nearest stretch that has one, of which only the outermost
    row is looked at. A row without a neighbour gets null.
    """
    direction = F.desc if after else F.asc
    outermost = F.min_by if after else F.max_by
    picked = F.struct(*fields)
    blocked = df.withColumn("_block", block)
    seams = blocked.groupBy(*keys, "_block").agg(outermost(picked, F.col(order)).alias("_edge"))
    along = Window.partitionBy(*keys).orderBy(direction("_block"))
    seams = seams.select(*keys, "_block", F.lag("_edge").over(along).alias("_edge"))
    within = Window.partitionBy(*keys, "_block").orderBy(direction(order))
    placed = blocked.withColumns({"_near": F.lag(picked).over(within), "_first": F.row_number().over(within) == 1})
    joined = placed.join(seams, [*keys, "_block"])
    return joined.withColumn(name, F.when(F.col("_first"), F.col("_edge")).otherwise(F.col("_near"))).select(*df.columns, name)


def with_latest(df: DataFrame, keys: list[str], order: str, block: Column, value: str, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` of the rows of the same keys up to and including each one.

    Nulls are passed over. Histories are cut into stretches by ``block`` as in
    ``with_neighbour``, and of earlier stretches only their greatest value is looked at.
    """
    blocked = df.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    seams = blocked.groupBy(*keys, "_block").agg(F.max(value).alias("_most"))
    seams = seams.select(*keys, "_block", F.max("_most").over(earlier).alias("_most"))
    within = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = blocked.withColumn("_here", F.max(value).over(within)).join(seams, [*keys, "_block"])
    return joined.withColumn(name, F.greatest("_here", "_most")).select(*df.columns, name)
