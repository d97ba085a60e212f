"""Visits, related ads, regional concentration and side totals of the click log.

All click lines are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import Observation

from tessera.operators import audiences, clicks
from tessera.operators.aggregates import Concentration, aggregate_by, register_aggregate
from tessera.plans import clicks as click_jobs
from tessera.plans import validation as validation_jobs

FIELDS = "user_id string, ad_id string, ts_ms long"


def made_up_clicks() -> list[tuple]:
    """Some users, one of whom clicked on most ads, with repeats and ties."""
    dice = random.Random(11)
    rows = [(f"u{dice.randint(0, 30)}", f"a{dice.randint(0, 50)}", dice.randint(-400, 3000)) for _ in range(900)]
    rows += [("bot", f"a{i % 90}", dice.randint(-400, 9000)) for i in range(600)]
    return rows + rows[:50] + [("edge", "a1", -(2**63)), ("edge", "a2", 2**63 - 1)]


def expected_visits(rows, gap) -> Counter:
    out = Counter()
    history = defaultdict(list)
    for user, ad, at in rows:
        history[user].append((at, ad))
    for user, own in history.items():
        visits = []
        for at, ad in sorted(own):
            if not visits or at - visits[-1][-1][0] >= gap:
                visits.append([])
            visits[-1].append((at, ad))
        out.update((user, v[0][0], v[-1][0], len(v), len({ad for _, ad in v})) for v in visits)
    return out


@pytest.mark.parametrize("gap", [1, 7, 100, 1000])
def test_visits_end_at_gaps(spark, gap):
    table = spark.createDataFrame(made_up_clicks(), FIELDS).repartition(5)
    found = audiences.click_sessions(table, gap).select("user_id", "session_start", "session_end", "clicks", "ads")
    assert Counter(map(tuple, found.collect())) == expected_visits(made_up_clicks(), gap)


@pytest.mark.parametrize("group_ads", [256, 7])
def test_related_ads_equal_a_comparison_of_all_pairs(spark, monkeypatch, group_ads):
    monkeypatch.setattr(audiences, "GROUP_ADS", group_ads)  # 7 splits the active users
    users = defaultdict(set)
    for user, ad, _ in made_up_clicks():
        users[ad].add(user)
    expected = set()
    for ad, own in users.items():
        similar = [(-Fraction(len(own & u), len(own | u)), other, len(own & u)) for other, u in users.items() if other != ad and own & u]
        expected |= {(ad, rank, other, common, float(-s)) for rank, (s, other, common) in enumerate(sorted(similar)[:3], 1)}
    found = audiences.related_ads(spark.createDataFrame(made_up_clicks(), FIELDS))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_whole_clicks_need_five_filled_fields(spark):
    lines = ["5 p c u a", "-5 p c u a more", "5 p c u a  ", " 5 p c u a", "5 p  u a", "x p c u a", "5 p c u", "", "9223372036854775808 p c u a"]
    report = Observation()
    found = clicks.whole_clicks(spark.createDataFrame([(x,) for x in lines], "value string"), report).collect()
    assert sorted(tuple(r) for r in found) == [(-5, "p", "c", "u", "a")] + [(5, "p", "c", "u", "a")] * 2
    assert report.get == {"clicks": 3, "left_out": 6}


def test_side_totals_are_readable_after_the_job(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/ad_click_lines.parquet")
    report = Observation()
    visits = click_jobs.user_click_sessions(spark, sf001, report=report).collect()
    assert report.get["clicks"] == sum(r.clicks for r in visits)
    assert sum(report.get.values()) == lines.count()
    report = Observation()
    click_jobs.top_ads_per_province(spark, sf001, report=report).collect()
    assert report.get == {"lines": lines.count(), "short_lines": click_jobs.click_log_rejects(spark, sf001).count()}
    report = Observation()
    people = validation_jobs.observed_sum(spark, sf001, report=report).collect()
    assert report.get == {"age_total": sum(r.age for r in people if r.age is not None)}


def test_concentration_merges_from_any_split(spark):
    measure = Concentration()
    dice = random.Random(3)
    counts = [dice.randint(0, 10**15) for _ in range(40)]
    whole = measure.finish(measure.reduce(pd.Series(counts)))
    for _ in range(20):
        cuts = sorted(dice.sample(range(41), 5))
        parts = [measure.reduce(pd.Series(counts[a:b], dtype="int64")) for a, b in zip([0, *cuts], [*cuts, 40])]
        dice.shuffle(parts)
        merged = parts[0]
        for part in parts[1:]:
            merged = measure.merge(merged, part)
        assert measure.finish(merged) == whole
    assert measure.finish(measure.reduce(pd.Series([3, 1]))) == 0.625


def test_own_aggregates_in_sql_and_from_partial_results(spark):
    rows = [(k, c) for k in ("a", "b", None) for c in (3, 1, None)] + [("c", None), ("d", 0)]
    table = spark.createDataFrame(rows, "k string, c long").repartition(4)
    table.createOrReplaceTempView("counts_to_concentrate")
    register_aggregate(spark, "concentration", Concentration())
    found = spark.sql("SELECT k, concentration(c) FROM counts_to_concentrate GROUP BY k").collect()
    assert {tuple(r) for r in found} == {("a", 0.625), ("b", 0.625), (None, 0.625), ("c", None), ("d", None)}
    found = aggregate_by(table, ["k"], "c", Concentration(), "value").collect()
    assert {tuple(r) for r in found} == {("a", 0.625), ("b", 0.625), (None, 0.625), ("d", None)}
