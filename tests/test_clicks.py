"""Click log parsing and per-province top ads on small hand-built logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import clicks
from tessera.plans.clicks import rank_ads, write_parsed_log


def log(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "value string")


def line(province, ad, ts="1772409600000", city="1517", user="7"):
    return f"{ts} {province} {city} {user} {ad}"


@pytest.fixture()
def sample(spark):
    # A made-up click log: three provinces, tied ads, one short line.
    rows = [line("p1", "a")] * 3 + [line("p1", ad) for ad in ("9", "10", "b") for _ in range(2)]
    rows += [line("p2", "a"), line("p_3", "x_y"), "1772409600000 p9 1517 7"]
    return log(spark, rows)


def test_top_three_with_ties_broken_by_ad_text(sample):
    top, report = rank_ads(sample)
    rows = {(r.province, r.rnk): (r.ad_id, r.clicks) for r in top.collect()}
    assert rows == {
        ("p1", 1): ("a", 3),
        ("p1", 2): ("10", 2),
        ("p1", 3): ("9", 2),
        ("p2", 1): ("a", 1),
        ("p_3", 1): ("x_y", 1),
    }
    assert report.get == {"lines": 12, "short_lines": 1}


def test_strict_mode_fails_on_short_line(sample):
    top, _ = rank_ads(sample, strict=True)
    with pytest.raises(Exception, match="short click log line"):
        top.collect()


def test_strict_mode_equals_default_without_short_lines(spark):
    rows = log(spark, [line("p1", "a"), line("p1", "b"), line("p1", "a")])
    assert sorted(rank_ads(rows, strict=True)[0].collect()) == sorted(rank_ads(rows)[0].collect())


def test_shifted_fields_and_case(spark):
    rows = log(spark, [" 1 p a b c", "1  p a b c", "1 p c u SP_7", "1 p c u sp_7 extra", "1\tp\tc\tu\ta"])
    fields = clicks.click_fields(rows).collect()
    assert [(f.ts_ms, f.province, f.ad_id) for f in fields] == [
        (None, "1", "b"),
        (1, "", "b"),
        (1, "p", "SP_7"),
        (1, "p", "sp_7"),
    ]
    assert [r.tokens for r in clicks.short_lines(rows).collect()] == [1]


def test_ts_ms_validation(spark):
    rows = log(spark, [line("p", "a", ts=t) for t in ("-5", "+5", "007", "99999999999999999999", "1e3")])
    assert [r.ts_ms for r in clicks.click_fields(rows).collect()] == [-5, None, 7, None, None]


def test_ranked_lists_follow_rank(sample):
    lists = clicks.top_ads_lists(rank_ads(sample)[0]).where(F.col("province") == "p1").first()
    assert [(e.ad_id, e.clicks) for e in lists.top_ads] == [("a", 3), ("10", 2), ("9", 2)]


def test_result_ignores_partitioning(spark, sample):
    once = sorted(rank_ads(sample)[0].collect())
    assert sorted(rank_ads(sample.repartition(7))[0].collect()) == once
    assert sorted(rank_ads(sample.coalesce(1))[0].collect()) == once


def test_parsed_log_splits_rows_and_rejects_in_one_table(spark, sample, scratch_dir):
    out = f"{scratch_dir}/parsed"
    write_parsed_log(sample, out)
    table = spark.read.parquet(out)
    assert table.where("kind = 'fields'").count() == 11
    rejects = table.where("kind = 'rejects'").select("value", "tokens").collect()
    assert [(r.value, r.tokens) for r in rejects] == [("1772409600000 p9 1517 7", 4)]


def test_counts_to_cells_needs_positive_version(spark, sample):
    counts = clicks.pair_counts(clicks.click_fields(sample))
    with pytest.raises(ValueError):
        clicks.counts_to_cells(counts, 0)
    cell = clicks.counts_to_cells(counts, 3).where("row_key = 'p1' AND qualifier = 'a'").first()
    assert (cell.family, cell.value, cell.version) == ("ads", "3", 3)


def test_hourly_clicks(spark):
    rows = log(spark, [line("p", "a", ts="3600000"), line("p", "b", ts="7199999"), line("p", "a", ts="7200000"), line("p", "a", ts="x")])
    got = sorted((r.hour.hour, r.clicks, r.ads) for r in clicks.hourly_clicks(clicks.click_fields(rows)).collect())
    assert got == [(1, 2, 2), (2, 1, 1)]


def test_hourly_top_ads(spark):
    rows = log(spark, [line("p", a, ts=t) for a, t in [("a", "10"), ("b", "20"), ("b", "30"), ("c", "3600000"), ("a", "x")]])
    got = sorted((r.hour.hour, r.province, r.rnk, r.ad_id, r.clicks) for r in clicks.hourly_top_ads(clicks.click_fields(rows), 3).collect())
    assert got == [(0, "p", 1, "b", 2), (0, "p", 2, "a", 1), (1, "p", 1, "c", 1)]
