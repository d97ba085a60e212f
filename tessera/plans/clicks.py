"""Click log jobs: pair counts, per-province top ads, parsing and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import nth_of_trimmed, parse_signed_long, token_count
from tessera.operators import audiences, billing, clicks
from tessera.operators.aggregates import Concentration, register_aggregate
from tessera.operators.cells import current_cells
from tessera.plans.sql import SPACE_TOKENS
from tessera.session import work_dir
from tessera.sinks.cells import append_cells, read_cells
from tessera.sinks.requests import FolderReceiver, Receiver, send_requests
from tessera.sources.files import read_table

TABLE = "ad_click_lines"

AD_REGIONAL_CONCENTRATION_REPORT = """
WITH counts AS (
  SELECT ad_id, province, count(*) AS clicks FROM ad_clicks GROUP BY ad_id, province
), totals AS (
  SELECT ad_id, sum(clicks) AS clicks, count(*) AS provinces FROM counts GROUP BY ad_id
), spread AS (
  SELECT ad_id, concentration(clicks) AS concentration FROM counts GROUP BY ad_id
)
SELECT ad_id, clicks, provinces, concentration FROM totals JOIN spread USING (ad_id)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE).select("value")


def rank_ads(lines: DataFrame, k: int = 3, strict: bool = False, report: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Top ``k`` ads per province, with an observation of lines and short lines left out."""
    report = report or Observation()
    fields = clicks.click_fields(lines, strict=strict, report=report)
    return clicks.top_ads(clicks.pair_counts(fields), k), report


def top_ads_per_province(spark: SparkSession, tables_dir: str, report: Observation | None = None) -> DataFrame:
    """Top three ads by clicks in each province: province, rnk, ad_id, clicks.

    After the first action on the result, ``report.get`` holds the number of ``lines``
    and of ``short_lines``, which were left out.
    """
    return rank_ads(_lines(spark, tables_dir), report=report)[0]


def top_ads_per_province_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three ads, failing the job at the first line with fewer than five tokens."""
    return rank_ads(_lines(spark, tables_dir), strict=True)[0]


def ranked_ads_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per province with its top three ads as an ordered list."""
    return clicks.top_ads_lists(top_ads_per_province(spark, tables_dir))


def ad_clicks_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks for every (province, ad_id) pair."""
    return clicks.pair_counts(clicks.click_fields(_lines(spark, tables_dir)))


def province_click_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct ads per province."""
    return clicks.province_totals(ad_clicks_per_province(spark, tables_dir))


def hourly_province_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct ads per province and UTC hour: hour, province, clicks, ads."""
    return clicks.hourly_clicks(clicks.click_fields(_lines(spark, tables_dir)))


def hourly_top_ads_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three ads per province within each UTC hour: hour, province, rnk, ad_id, clicks."""
    return clicks.hourly_top_ads(clicks.click_fields(_lines(spark, tables_dir)), 3)


def user_click_sessions(
    spark: SparkSession, tables_dir: str, gap: int = audiences.SESSION_GAP_MS, report: Observation | None = None
) -> DataFrame:
    """Visits of each user: user_id, session_start, session_end, clicks, ads.

    A pause of at least ``gap`` milliseconds ends a visit. After the first action on the
    result, ``report.get`` holds the numbers of ``clicks`` and of ``left_out`` lines.
    """
    return audiences.click_sessions(clicks.whole_clicks(_lines(spark, tables_dir), report or Observation()), gap)


def ad_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each ad's audience grows from day to day: ad_id, day, clicks, users, new_users, reach."""
    return audiences.audience_growth(clicks.whole_clicks(_lines(spark, tables_dir)))


def ad_billing(spark: SparkSession, tables_dir: str, pause: int = audiences.DAY_MS, out: str | None = None) -> DataFrame:
    """Daily bill per ad: ad_id, day, clicks and billable, the clicks less quick repeats.

    A repeated click of a user on an ad costs nothing within ``pause`` milliseconds of the
    last billable one. The log is parsed once, into a table at ``out`` (by default in the
    working folder) whose folder ``rejected=true`` keeps the unreadable lines.
    """
    out = out or work_dir(spark, "ad_billing")
    parsed = clicks.clicks_and_rejects(_lines(spark, tables_dir))
    parsed.write.partitionBy("rejected").parquet(out)
    return billing.daily_bill(spark.read.schema(parsed.schema).parquet(out).where("NOT rejected"), pause)


def related_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ad the three with the most similar users: ad_id, rnk, related_ad, common_users, similarity."""
    return audiences.related_ads(clicks.whole_clicks(_lines(spark, tables_dir)))


def ad_regional_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each ad's clicks concentrate on few provinces: ad_id, clicks, provinces, concentration.

    The report is plain SQL over the view ``ad_clicks``; ``concentration`` is an aggregate
    of this library, registered under that name.
    """
    clicks.named_fields(_lines(spark, tables_dir)).createOrReplaceTempView("ad_clicks")
    register_aggregate(spark, "concentration", Concentration())
    return spark.sql(AD_REGIONAL_CONCENTRATION_REPORT)


def click_export(spark: SparkSession, tables_dir: str, b: int = 1000, receiver: Receiver | None = None) -> DataFrame:
    """The click log as a receiver holds it after delivery in requests of at most ``b`` clicks.

    ``receiver`` is any ``Receiver``; the default one keeps the requests as files. Returns
    what a receiver that can be read holds: request_id, position and the five fields.
    """
    receiver = receiver or FolderReceiver(work_dir(spark, "click_export"))
    rows = clicks.named_fields(_lines(spark, tables_dir))
    send_requests(rows, receiver, b)
    return receiver.read(spark, rows.schema)


def click_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with fewer than five tokens: value, tokens."""
    return clicks.short_lines(_lines(spark, tables_dir))


def write_parsed_log(lines: DataFrame, out: str) -> None:
    """Parse once and write both outputs: ``kind=fields`` rows and ``kind=rejects`` lines.

    One pass over the input produces both folders of a single table.
    """
    tok = lines.select("value", F.rtrim(F.col("value"), F.lit(" ")).alias("t"), token_count(F.col("value")).alias("n"))
    ok = F.col("n") >= clicks.MIN_FIELDS
    t = F.col("t")
    parsed = tok.select(
        F.when(ok, F.lit("fields")).otherwise(F.lit("rejects")).alias("kind"),
        F.when(ok, parse_signed_long(nth_of_trimmed(t, 0))).alias("ts_ms"),
        *[F.when(ok, nth_of_trimmed(t, i)).alias(n) for i, n in enumerate(clicks.FIELD_NAMES) if i > 0],
        F.when(~ok, F.col("value")).alias("value"),
        F.when(~ok, F.col("n")).alias("tokens"),
    )
    parsed.write.partitionBy("kind").parquet(out)


PARSED_SCHEMA = T.StructType(
    [T.StructField("ts_ms", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in clicks.FIELD_NAMES[1:]]
    + [T.StructField("value", T.StringType()), T.StructField("tokens", T.IntegerType()), T.StructField("kind", T.StringType())]
)


def click_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines (ts_ms, province, city, user_id, ad_id), written as a table and read back.

    Short lines go to the ``kind=rejects`` folder of the same table.
    """
    out = work_dir(spark, "click_log_fields")
    write_parsed_log(_lines(spark, tables_dir), out)
    table = spark.read.schema(PARSED_SCHEMA).parquet(out)
    return table.where(F.col("kind") == "fields").select(*clicks.FIELD_NAMES)


def ad_clicks_to_cells(spark: SparkSession, tables_dir: str, version: int = 1, store: str | None = None) -> DataFrame:
    """Pair counts as cells (province row, ``ads:<ad_id>`` = count), appended to a cell store.

    ``store`` is the path of an existing store, by default a new one. Returns its current
    ``ads`` cells: of several runs, the one with the highest version counts.
    """
    store = store or work_dir(spark, "ad_clicks_to_cells")
    append_cells(clicks.counts_to_cells(ad_clicks_per_province(spark, tables_dir), version), store)
    return current_cells(read_cells(spark, store, ["ads"]))


_COUNTS = f"""
WITH t AS (SELECT {SPACE_TOKENS} AS tok FROM ad_click_lines)
SELECT tok[2] AS province, tok[5] AS ad_id, CAST(count(*) AS BIGINT) AS clicks
FROM t WHERE len(tok) >= 5 GROUP BY ALL
"""

AD_CLICKS_PER_PROVINCE_SQL = _COUNTS

TOP_ADS_PER_PROVINCE_SQL = f"""
WITH c AS ({_COUNTS})
SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rnk,
       ad_id, clicks
FROM c QUALIFY rnk <= 3
"""

RANKED_ADS_PER_PROVINCE_SQL = f"""
WITH r AS ({TOP_ADS_PER_PROVINCE_SQL})
SELECT province, list({{'ad_id': ad_id, 'clicks': clicks}} ORDER BY rnk) AS top_ads FROM r GROUP BY province
"""

PROVINCE_CLICK_TOTALS_SQL = f"""
WITH c AS ({_COUNTS})
SELECT province, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS ads FROM c GROUP BY province
"""

CLICK_LOG_FIELDS_SQL = f"""
WITH t AS (SELECT {SPACE_TOKENS} AS tok FROM ad_click_lines)
SELECT CASE WHEN regexp_full_match(tok[1], '-?[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS ts_ms,
       tok[2] AS province, tok[3] AS city, tok[4] AS user_id, tok[5] AS ad_id
FROM t WHERE len(tok) >= 5
"""

CLICK_LOG_REJECTS_SQL = f"""
SELECT value, CAST(len({SPACE_TOKENS}) AS INTEGER) AS tokens FROM ad_click_lines
WHERE len({SPACE_TOKENS}) < 5
"""

AD_CLICKS_TO_CELLS_SQL = f"""
WITH c AS ({_COUNTS})
SELECT province AS row_key, 'ads' AS family, ad_id AS qualifier, CAST(clicks AS VARCHAR) AS value,
       CAST(1 AS BIGINT) AS version
FROM c
"""

HOURLY_PROVINCE_CLICKS_SQL = f"""
WITH f AS ({CLICK_LOG_FIELDS_SQL})
SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour, province,
       CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT ad_id) AS BIGINT) AS ads
FROM f WHERE ts_ms IS NOT NULL GROUP BY ALL
"""

HOURLY_TOP_ADS_PER_PROVINCE_SQL = f"""
WITH f AS ({CLICK_LOG_FIELDS_SQL}),
c AS (SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour, province, ad_id, CAST(count(*) AS BIGINT) AS clicks
      FROM f WHERE ts_ms IS NOT NULL GROUP BY ALL)
SELECT hour, province,
       CAST(row_number() OVER (PARTITION BY hour, province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rnk,
       ad_id, clicks
FROM c QUALIFY rnk <= 3
"""

_CLICKS = f"""
SELECT TRY_CAST(tok[1] AS BIGINT) AS ts_ms, tok[4] AS user_id, tok[5] AS ad_id
FROM (SELECT {SPACE_TOKENS} AS tok FROM ad_click_lines)
WHERE len(tok) >= 5 AND tok[2] <> '' AND tok[3] <> '' AND tok[4] <> '' AND tok[5] <> ''
  AND regexp_full_match(tok[1], '-?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
"""

USER_CLICK_SESSIONS_SQL = f"""
WITH c AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS before FROM ({_CLICKS})),
v AS (SELECT *, sum(CASE WHEN before IS NULL OR ts_ms - before >= 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts_ms) AS visit FROM c)
SELECT user_id, min(ts_ms) AS session_start, max(ts_ms) AS session_end, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT ad_id) AS BIGINT) AS ads
FROM v GROUP BY user_id, visit
"""

RELATED_ADS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, ad_id FROM ({_CLICKS})),
n AS (SELECT ad_id, count(*) AS users FROM s GROUP BY ad_id),
p AS (SELECT a.ad_id, b.ad_id AS related_ad, count(*) AS common_users
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.ad_id <> b.ad_id GROUP BY ALL)
SELECT p.ad_id, CAST(row_number() OVER (PARTITION BY p.ad_id ORDER BY
         common_users / CAST(x.users + y.users - common_users AS DOUBLE) DESC, related_ad) AS INTEGER) AS rnk,
       related_ad, CAST(common_users AS BIGINT) AS common_users,
       common_users / CAST(x.users + y.users - common_users AS DOUBLE) AS similarity
FROM p JOIN n x ON p.ad_id = x.ad_id JOIN n y ON related_ad = y.ad_id QUALIFY rnk <= 3
"""

AD_REGIONAL_CONCENTRATION_SQL = f"""
WITH c AS ({_COUNTS}), t AS (SELECT ad_id, sum(clicks) AS total FROM c GROUP BY ad_id)
SELECT c.ad_id, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS provinces,
       sum((clicks / CAST(total AS DOUBLE)) ** 2) AS concentration
FROM c JOIN t ON c.ad_id = t.ad_id GROUP BY c.ad_id
"""

AD_REACH_SQL = f"""
WITH c AS (SELECT *, (ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000) // 86400000 AS day FROM ({_CLICKS})),
f AS (SELECT ad_id, user_id, min(day) AS day FROM c GROUP BY ad_id, user_id),
n AS (SELECT ad_id, day, count(*) AS new_users FROM f GROUP BY ad_id, day),
d AS (SELECT ad_id, day, count(*) AS clicks, count(DISTINCT user_id) AS users FROM c GROUP BY ad_id, day)
SELECT ad_id, day, CAST(clicks AS BIGINT) AS clicks, CAST(users AS BIGINT) AS users,
       CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
       CAST(sum(coalesce(new_users, 0)) OVER (PARTITION BY ad_id ORDER BY day) AS BIGINT) AS reach
FROM d LEFT JOIN n USING (ad_id, day)
"""

AD_BILLING_SQL = f"""
WITH RECURSIVE c AS (SELECT ad_id, user_id, ts_ms FROM ({_CLICKS})),
b AS (
  SELECT ad_id, user_id, min(ts_ms) AS ts_ms FROM c GROUP BY ad_id, user_id
  UNION ALL
  SELECT b.ad_id, b.user_id, min(c.ts_ms) FROM b JOIN c
    ON c.ad_id = b.ad_id AND c.user_id = b.user_id AND c.ts_ms >= b.ts_ms + 86400000 GROUP BY b.ad_id, b.user_id, b.ts_ms
),
n AS (SELECT ad_id, CAST(floor(ts_ms / 86400000) AS BIGINT) AS day, count(*) AS billable FROM b GROUP BY ALL)
SELECT ad_id, day, clicks, coalesce(billable, 0) AS billable
FROM (SELECT ad_id, CAST(floor(ts_ms / 86400000) AS BIGINT) AS day, count(*) AS clicks FROM c GROUP BY ALL)
LEFT JOIN n USING (ad_id, day)
"""
