"""Who clicks on what: visits of single users, and ads that share their users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import checked_broadcast

SESSION_GAP_MS = 1_800_000
DAY_MS = 86_400_000
# Ads of one user that meet in one task; a user with more is split into such groups.
GROUP_ADS = 256


def click_sessions(clicks: DataFrame, gap: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each user: user_id, session_start, session_end, clicks and distinct ads.

    ``clicks`` has user_id, ad_id and ts_ms. A click less than ``gap`` milliseconds after
    the user's previous one belongs to the same visit.

    All clicks of a user within one epoch-aligned interval of length ``gap`` belong
    together, so they are counted by user, interval and ad first. Only one row for each
    interval is then put in order to find the gaps, which keeps the history of even the
    most active user short.
    """
    if gap <= 0:
        raise ValueError("gap must be positive")
    counted = clicks.groupBy("user_id", interval_number(gap).alias("_interval"), "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last")
    )
    spans = counted.groupBy("user_id", "_interval").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    history = Window.partitionBy("user_id").orderBy("_interval")
    before = F.lag("last").over(history)
    # Times may lie at both ends of the 64-bit range, where their difference has no room.
    apart = before.isNull() | (F.col("first").cast("decimal(20,0)") - before >= gap)
    spans = spans.withColumn("_opens", F.when(apart, F.col("first")))
    started = F.max("_opens").over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    visits = spans.select("user_id", "_interval", started.alias("session_start"))
    return counted.join(visits, ["user_id", "_interval"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("clicks").alias("clicks"), F.count_distinct("ad_id").alias("ads")
    )


def interval_number(gap: int) -> Column:
    """The number of the epoch-aligned interval of ``gap`` milliseconds that holds ts_ms, rounded down."""
    whole = F.call_function("div", F.col("ts_ms"), F.lit(gap).cast("long"))
    return whole - F.when((F.col("ts_ms") < 0) & (F.col("ts_ms") % gap != 0), 1).otherwise(0)


def related_ads(clicks: DataFrame, k: int = 3) -> DataFrame:
    """For each ad the ``k`` ads whose users overlap most: ad_id, rnk, related_ad, common_users, similarity.

    Similarity is the number of users of both ads divided by the number of users of
    either. Equal similarities are ordered by ad id. ``clicks`` has user_id and ad_id;
    repeated clicks count once.

    Ads meet through the users they share. The ads of a very active user are dealt into
    groups, and every two groups meet on their own, so such a user's pairs are spread
    over many tasks. Pairs are counted within each task before they are shuffled.
    """
    seen = clicks.select("user_id", "ad_id").distinct()
    users = seen.groupBy("ad_id").agg(F.count(F.lit(1)).alias("users"))
    active = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / GROUP_ADS).alias("groups")).filter("groups > 1")
    dealt = seen.join(checked_broadcast(active), "user_id", "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
    own = F.pmod(F.xxhash64("ad_id"), F.col("groups"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    one = dealt.select("user_id", own.alias("g"), every.alias("h"), "ad_id")
    other = dealt.select("user_id", every.alias("g"), own.alias("h"), F.col("ad_id").alias("related_ad"))
    pairs = one.join(other, ["user_id", "g", "h"]).filter("ad_id < related_ad")
    common = pairs.groupBy("ad_id", "related_ad").agg(F.count(F.lit(1)).alias("common_users"))
    both_ways = F.array(
        F.struct("ad_id", "related_ad"), F.struct(F.col("related_ad").alias("ad_id"), F.col("ad_id").alias("related_ad"))
    )
    common = common.select("common_users", F.explode(both_ways).alias("pair")).select("pair.*", "common_users")
    sized = common.join(users, "ad_id").join(users.withColumnsRenamed({"ad_id": "related_ad", "users": "others"}), "related_ad")
    either = F.col("users") + F.col("others") - F.col("common_users")
    # Decimals tell apart fractions that the same double would stand for.
    exact = F.col("common_users").cast("decimal(18,0)") / either.cast("decimal(18,0)")
    order = Window.partitionBy("ad_id").orderBy(exact.desc(), F.asc("related_ad"))
    ranked = sized.withColumn("similarity", F.col("common_users") / either).withColumn("rnk", F.row_number().over(order))
    return ranked.filter(F.col("rnk") <= k).select("ad_id", "rnk", "related_ad", "common_users", "similarity")


def audience_growth(clicks: DataFrame) -> DataFrame:
    """How each ad's audience grows: ad_id, day, clicks, users, new_users and reach.

    ``day`` counts UTC days since 1970-01-01. A user is new on the first day they click on
    the ad, and ``reach`` is the number of users up to and including the day. ``clicks``
    has user_id, ad_id and ts_ms. Clicks are first counted by ad, user and day, so the
    clicks of a popular ad are spread by its users.
    """
    daily = clicks.groupBy("ad_id", "user_id", interval_number(DAY_MS).alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    first = F.min("day").over(Window.partitionBy("ad_id", "user_id"))
    days = daily.withColumn("_new", F.col("day") == first).groupBy("ad_id", "day").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"), F.count_if("_new").alias("new_users")
    )
    so_far = Window.partitionBy("ad_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("reach", F.sum("new_users").over(so_far))
