"""Ad click logs: one space-separated line per click.

Fields by zero-based position: 0 time in epoch milliseconds, 1 province,
2 city, 3 user id, 4 ad id. Ids stay exact text, so ``sp_7`` and ``SP_7``
differ and ids containing underscores survive. A line with fewer than five
tokens cannot be parsed: it is set aside, or fails the job in strict mode.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.functions import nth_of_trimmed, parse_signed_long, token_count

MIN_FIELDS = 5
FIELD_NAMES = ("ts_ms", "province", "city", "user_id", "ad_id")


def _staged(lines: DataFrame, strict: bool) -> DataFrame:
    """Each line's trailing-space-trimmed text ``t`` and token count ``n``."""
    n = token_count(F.col("value"), " ")
    if strict:
        message = F.concat(F.lit("short click log line, fewer than five fields: "), F.col("value"))
        n = F.when(n < MIN_FIELDS, F.raise_error(message).cast("int")).otherwise(n)
    return lines.select(F.rtrim(F.col("value"), F.lit(" ")).alias("t"), n.alias("n"))


def click_fields(lines: DataFrame, strict: bool = False, report: Observation | None = None) -> DataFrame:
    """Parse lines into ts_ms (bigint, null if not an integer) and four text fields.

    Short lines are dropped; with ``strict`` the first one fails the job. When
    ``report`` is given it receives ``lines`` and ``short_lines`` counted in the
    same pass over the input. Fields are cut out of the line directly instead
    of splitting it into an array.
    """
    staged = _staged(lines, strict)
    if report is not None:
        staged = staged.observe(
            report,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("n") < MIN_FIELDS).alias("short_lines"),
        )
    t = F.col("t")
    return staged.where(F.col("n") >= MIN_FIELDS).select(
        parse_signed_long(nth_of_trimmed(t, 0)).alias("ts_ms"),
        *[nth_of_trimmed(t, i).alias(name) for i, name in enumerate(FIELD_NAMES) if i > 0],
    )


def _judged(staged: DataFrame) -> DataFrame:
    """Adds the five fields of each line and ``_click``, whether all of them are there."""
    fields = {name: nth_of_trimmed(F.col("t"), i) for i, name in enumerate(FIELD_NAMES)}
    parsed = staged.withColumns(fields | {"ts_ms": parse_signed_long(fields["ts_ms"])})
    filled = [F.col(name) != "" for name in FIELD_NAMES[1:]]
    is_click = (F.col("n") >= MIN_FIELDS) & F.col("ts_ms").isNotNull() & reduce(and_, filled)
    return parsed.withColumn("_click", F.coalesce(is_click, F.lit(False)))


def clicks_and_rejects(lines: DataFrame) -> DataFrame:
    """Every line, either as a click (see ``whole_clicks``) or ``rejected`` with its text as ``value``."""
    trimmed = F.rtrim(F.col("value"), F.lit(" ")).alias("t")
    judged = _judged(lines.select("value", trimmed, token_count(F.col("value"), " ").alias("n")))
    ok = F.col("_click")
    fields = [F.when(ok, F.col(name)).alias(name) for name in FIELD_NAMES]
    return judged.select(*fields, F.when(~ok, F.col("value")).alias("value"), (~ok).alias("rejected"))


def whole_clicks(lines: DataFrame, report: Observation | None = None) -> DataFrame:
    """Clicks with all five fields: ts_ms (bigint), province, city, user_id and ad_id.

    A line counts if none of its first five tokens is empty and the first is an integer
    of 64 bits; in other lines fields are missing or shifted. ``report``, if given,
    receives the numbers of ``clicks`` and ``left_out`` lines from the same pass.
    """
    parsed = _judged(_staged(lines, strict=False))
    if report is not None:
        parsed = parsed.observe(report, F.count_if("_click").alias("clicks"), F.count_if(~F.col("_click")).alias("left_out"))
    return parsed.where("_click").select(*FIELD_NAMES)


def named_fields(lines: DataFrame) -> DataFrame:
    """The five fields of every line with at least five tokens, all as exact text."""
    t = F.col("t")
    return _staged(lines, strict=False).where(F.col("n") >= MIN_FIELDS).select(
        *[nth_of_trimmed(t, i).alias(name) for i, name in enumerate(FIELD_NAMES)]
    )


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than five tokens: value as stored and its token count."""
    return lines.select("value", token_count(F.col("value"), " ").alias("tokens")).where(F.col("tokens") < MIN_FIELDS)


def pair_counts(fields: DataFrame) -> DataFrame:
    """Clicks per (province, ad_id); combined map-side before the shuffle."""
    return fields.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def top_ads(counts: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` ads of each province by clicks descending, then ad_id.

    ``row_number`` keeps exactly ``k`` even on ties. Spark evaluates the limit
    on both sides of the shuffle, so each task sends at most ``k`` rows per
    province however skewed the provinces are.
    """
    order = Window.partitionBy("province").orderBy(F.desc("clicks"), F.asc("ad_id"))
    return (
        counts.withColumn("rnk", F.row_number().over(order))
        .where(F.col("rnk") <= k)
        .select("province", F.col("rnk").cast("int").alias("rnk"), "ad_id", "clicks")
    )


def top_ads_lists(top: DataFrame) -> DataFrame:
    """One row per province with its ranked ads as an ordered list of (ad_id, clicks).

    Collects only the already-limited rows, so each list holds at most k entries.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rnk", "ad_id", "clicks")))
    return top.groupBy("province").agg(
        F.transform(ranked, lambda e: F.struct(e["ad_id"].alias("ad_id"), e["clicks"].alias("clicks"))).alias(
            "top_ads"
        )
    )


def province_totals(counts: DataFrame) -> DataFrame:
    """Clicks and distinct ads per province, from the pair counts."""
    return counts.groupBy("province").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("ads")
    )


def counts_to_cells(counts: DataFrame, version: int, family: str = "ads") -> DataFrame:
    """Pair counts as cells: province row, one ``family:ad_id`` cell holding the count."""
    if version <= 0:
        raise ValueError("version must be a positive integer")
    return counts.select(
        F.col("province").alias("row_key"),
        F.lit(family).alias("family"),
        F.col("ad_id").alias("qualifier"),
        F.col("clicks").cast("string").alias("value"),
        F.lit(version).cast("long").alias("version"),
    )


HOUR_MS = 3_600_000
# Timestamps hold microseconds in 64 bits; times beyond this many milliseconds do not fit.
MOST_MS = 9_000_000_000_000_000


def _with_hour(fields: DataFrame) -> DataFrame:
    """Rows whose time is an integer that a timestamp can hold, with ``hour``: the UTC hour of ts_ms."""
    hour = F.timestamp_millis(F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR_MS)))
    return fields.where(F.col("ts_ms").between(-MOST_MS, MOST_MS)).withColumn("hour", hour)


def hourly_top_ads(fields: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` ads of each province in each UTC hour: hour, province, rnk, ad_id, clicks.

    Same order as ``top_ads`` (clicks descending, then ad_id); lines whose time
    is not an integer are left out. The group limit runs before the shuffle.
    """
    counts = _with_hour(fields).groupBy("hour", "province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    order = Window.partitionBy("hour", "province").orderBy(F.desc("clicks"), F.asc("ad_id"))
    return (
        counts.withColumn("rnk", F.row_number().over(order))
        .where(F.col("rnk") <= k)
        .select("hour", "province", F.col("rnk").cast("int").alias("rnk"), "ad_id", "clicks")
    )


def hourly_clicks(fields: DataFrame) -> DataFrame:
    """Clicks per province and UTC hour of ts_ms: hour, province, clicks, ads.

    Lines whose time is not an integer are left out. ``ads`` counts distinct ad
    ids in the hour. Pairs are counted first, so hot ads combine map-side.
    """
    pairs = _with_hour(fields).groupBy("hour", "province", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("hour", "province").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("ads"))
