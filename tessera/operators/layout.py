"""Physical layout: spreading rows, profiling partitions and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partition_count(df: DataFrame, default: int | None = None) -> int | None:
    """Partitions of ``df`` as planned, or ``default`` where the session cannot say."""
    try:
        # A repartitioned table states its partitions in the plan, so no shuffle has to run.
        planned = df._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()
        return planned or df.rdd.getNumPartitions()
    except Exception:
        return default


def spread_totals(spread_df: DataFrame, col: str = "value", n: int | None = None) -> DataFrame:
    """partitions, lines and distinct_lines of a spread data set, to confirm nothing was lost.

    partitions is read from the planned data set; ``n`` is used only where the
    session cannot report it.
    """
    n = _partition_count(spread_df, n)
    return spread_df.agg(
        F.lit(n).cast("int").alias("partitions"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.col(col)).alias("distinct_lines"),
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition of ``df`` as planned: partition, rows, partitions.

    Empty partitions hold no row to count, so they do not appear; partitions
    gives the total partition count.
    """
    n = _partition_count(df)
    return (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("partitions", F.lit(n).cast("int"))
    )
