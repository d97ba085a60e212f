"""Words on the rise in a stream of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60


def trending_words(counts: DataFrame, minutes: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` words that gained most, for every minute: window_end, rnk, word, count, previous.

    ``counts`` has a word's ``count`` in the minute from ``batch_start``. ``count`` of the
    result covers the ``minutes`` before ``window_end``, and ``previous`` those before
    them. Words that did not gain are left out; ties go to the smaller word.

    Each minute's count is added to the windows that it belongs to, so nothing but sums
    is shuffled, and a frequent word is as cheap as a rare one.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(2 * minutes))).alias("ahead")
    spread = counts.where("word <> ''").select("batch_start", "word", "count", ahead)
    end = F.timestamp_seconds(F.unix_seconds("batch_start") + F.col("ahead") * MINUTE).alias("window_end")
    recent = F.col("ahead") <= minutes
    sums = spread.groupBy(end, "word").agg(
        F.sum(F.when(recent, F.col("count")).otherwise(0)).alias("count"),
        F.sum(F.when(recent, 0).otherwise(F.col("count"))).alias("previous"),
    )
    order = Window.partitionBy("window_end").orderBy((F.col("count") - F.col("previous")).desc(), F.asc("word"))
    ranked = sums.where("count > previous").withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k)
    return ranked.select("window_end", "rnk", "word", "count", "previous")
