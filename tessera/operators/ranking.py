"""Numbering distinct values in order without funnelling them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import checked_broadcast
from tessera.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, col: str, name: str, bucket: Column | None = None) -> DataFrame:
    """Adds ``name``: the zero-based rank of ``col`` among its distinct values.

    Values are grouped into ordered buckets, ranked inside their bucket, and
    each bucket is offset by the number of distinct values in all earlier
    buckets, so only one row per bucket is ever gathered. ``bucket`` is an
    expression of ``col`` that preserves its order (for times, the day). Without
    it the distinct values are range-partitioned. Only distinct values are ranked,
    and they are checkpointed, so each keeps its bucket even if a stage is
    recomputed. The ranks are joined back, which leaves out rows without a value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = df.select(col).distinct()
    if bucket is None:
        keys, bucket = keys.repartitionByRange(col), F.spark_partition_id()
    keys = keys.withColumn("_part", bucket).checkpoint()
    local = keys.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    sizes = keys.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    index = _offset(local, sizes, name).select(col, name)
    return df.join(index, col)


def with_total_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows with a smaller ``order``.

    ``order`` holds no value twice. Rows are dealt out in ranges of ``order`` and summed up
    inside each range; only one total for each range is gathered to shift them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    shifts = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = summed.join(checked_broadcast(shifts), "_part")
    return joined.withColumn(name, F.col("_within") + F.col("_shift")).select(*df.columns, name)


def _offset(ranked: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """Adds ``name`` = ``_local`` plus the sizes of all earlier ``_part`` buckets."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    joined = ranked.join(checked_broadcast(starts), "_part")
    return joined.withColumn(name, (F.col("_local") + F.col("_start")).cast("long")).drop("_local", "_start")
