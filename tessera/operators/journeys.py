"""The pages that users visit before they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import utf8_text
from tessera.operators.neighbours import with_latest, with_neighbour

VISIT_GAP_SECONDS = 1800
PURCHASE = "buy"


def page_views(messages: DataFrame) -> DataFrame:
    """The views in messages of the form ``event page``: user (bytes), at, event and page.

    ``at`` orders the views of a user by timestamp, partition and offset. Left out are
    messages without key, value or page, and those that a producer sent twice: their key
    and value equal those at the offset before.
    """
    text = utf8_text("value")
    views = messages.select(
        "topic", "partition", "offset", F.col("key").alias("user"), F.struct("timestamp", "partition", "offset").alias("at"),
        F.split_part(text, F.lit(" "), F.lit(1)).alias("event"), F.split_part(text, F.lit(" "), F.lit(2)).alias("page"),
        _payload().alias("payload"),
    ).where("user IS NOT NULL AND page <> ''")
    # Of the messages before, only a digest is shuffled.
    before = messages.select("topic", "partition", (F.col("offset") + 1).alias("offset"), _payload().alias("payload"))
    return views.join(before, ["topic", "partition", "offset", "payload"], "left_anti").select("user", "at", "event", "page")


def _payload():
    """A digest of key and value; null if either is."""
    return F.sha2(F.concat(F.sha2("key", 256), F.sha2("value", 256)), 256)


def purchase_paths(views: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """How often each sequence of pages led to a purchase: path, purchases.

    A view at least ``gap`` seconds after the user's previous one starts a new visit. The
    path of a purchase holds the pages of its visit after the purchase before it, joined
    by spaces, and ends with its own page.

    Histories are cut by day, so that a user with a great part of all views is spread
    over many tasks. Only views that lead to a purchase are gathered, path by path.
    """
    day = F.date_trunc("day", F.col("at.timestamp"))
    viewed = with_neighbour(views, ["user"], "at", day, ["at", "event"], "_before")
    paused = F.unix_micros("at.timestamp") - F.unix_micros("_before.at.timestamp") >= gap * 1_000_000
    opens = F.col("_before").isNull() | paused | (F.col("_before.event") == PURCHASE)
    placed = with_latest(viewed.withColumn("_opens", F.when(opens, F.col("at"))), ["user"], "at", day, "_opens", "start")
    bought = placed.where(F.col("event") == PURCHASE).select("user", "start")
    steps = placed.join(bought, ["user", "start"], "left_semi").groupBy("user", "start").agg(
        F.array_sort(F.collect_list(F.struct("at", "page"))).alias("steps")
    )
    path = F.array_join(F.transform("steps", lambda step: step["page"]), " ").alias("path")
    return steps.groupBy(path).agg(F.count(F.lit(1)).alias("purchases"))
