"""Sharding by the longest-processing-time rule.

Groups of rows that must stay together are placed from the largest to the
smallest, each on the shard with the least load so far, which a heap finds. Only
groups large enough to matter are placed one by one. The many small ones are first
dealt by hash into a fixed number of bundles, so the heap handles a bounded number
of items however many groups there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir
from tessera.sources.files import read_table

# Small groups share this many bundles per shard, each about 1/2048 of its load.
BUNDLES_PER_SHARD = 2048


def least_loaded(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """The shard of each item when the largest go first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda pair: (-pair[1], pair[0])):
        load, shard = heap[0]
        placed[item] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, group_col: str, size_col: str, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's gapless position in its shard.

    Rows with equal ``group_col`` (a string; nulls form one group) get the same
    shard, and the shards' totals of ``size_col`` come out nearly equal unless one
    group alone is larger than a shard's share. No rows give no rows.

    A group of at least 1/n of the total is an item of its own, with n the number
    of bundles, so there are at most 2 n items; these are placed on the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    fixed = rows.select(
        F.struct("*").alias("_row"),
        F.coalesce(F.col(group_col), F.lit("")).alias("_group"),
        F.col(size_col).alias("_size"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()
    fixed = fixed.withColumn("_block", F.spark_partition_id())
    bundles = shards * BUNDLES_PER_SHARD
    total = fixed.agg(F.sum("_size")).first()[0] or 0
    groups = fixed.groupBy("_group").agg(F.sum("_size").alias("_size"))
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("_group"), F.lit(bundles)))
    items = groups.select(
        "_group", "_size", F.when(F.col("_size") * bundles >= total, F.col("_group")).otherwise(bundle).alias("_item")
    ).checkpoint()
    sizes = {r["_item"]: r["_size"] for r in items.groupBy("_item").agg(F.sum("_size").alias("_size")).collect()}
    placed = rows.sparkSession.createDataFrame(list(least_loaded(sizes, shards).items()), "_item string, shard int")
    by_group = items.join(F.broadcast(placed), "_item").select("_group", "shard")
    located = fixed.join(by_group, "_group").select("_row", "_id", "_block", "shard")

    # Number the rows inside each input block of a shard, then add what earlier blocks hold.
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = located.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("shard", "_block").orderBy("_id")
    kept = [F.col("_row").getField(c).alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return (
        located.withColumn("_at", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "_block"])
        .select(*kept, "shard", (F.col("_start") + F.col("_at")).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard; equal texts stay together and bytes are even."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"),
    )
    return assign_shards(docs, "digest", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
