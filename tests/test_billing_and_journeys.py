"""Billing, purchase paths and trending words against plain-Python answers.

All clicks, messages and words are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators import billing, trends
from tessera.plans import clicks as click_jobs


def expected_billable(rows, pause) -> Counter:
    out, last = Counter(), {}
    for user, ad, at in sorted(rows, key=lambda r: r[2]):
        if (user, ad) not in last or at - last[user, ad] >= pause:
            last[user, ad] = at
            out[user, ad, at] += 1
    return out


@pytest.mark.parametrize("pause", [1, 10, 300, 10**18])
@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_clicks_are_billable_after_a_pause(spark, pause, batch_rows):
    dice = random.Random(5)
    rows = [(f"u{dice.randint(0, 9)}", f"a{dice.randint(0, 3)}", dice.randint(-500, 2000)) for _ in range(500)]
    rows += [("bot", "a1", t) for t in range(0, 4000, 7)] + [("edge", "a", -(2**63)), ("edge", "a", 0), ("edge", "a", 2**63 - 1)]
    table = spark.createDataFrame(rows + rows[:80], "user_id string, ad_id string, ts_ms long").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)  # 3 cuts most histories
    try:
        found = Counter(map(tuple, billing.billable_clicks(table, pause).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected_billable(rows, pause)


def test_unreadable_lines_are_kept_apart(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/log"
    bill = click_jobs.ad_billing(spark, sf001, out=out).agg(F.sum("clicks")).first()[0]
    log = spark.read.parquet(out)
    rejects = log.where("rejected = 'true'")
    assert bill + rejects.count() == spark.read.parquet(f"{sf001}/ad_click_lines.parquet").count()
    assert rejects.where("value IS NULL OR ad_id IS NOT NULL").isEmpty() and not rejects.isEmpty()


def expected_paths(rows, gap) -> Counter:
    payloads = {(part, off): (key, value) for key, value, _, part, off, _, _ in rows}
    history = defaultdict(list)
    for key, value, _, part, off, at, _ in rows:
        words = (value or b"").decode("utf-8", "replace").split(" ")
        if key is None or value is None or len(words) < 2 or not words[1] or payloads.get((part, off - 1)) == (key, value):
            continue
        history[key].append((at, part, off, words[0], words[1]))
    paths = Counter()
    for own in history.values():
        pages, before = [], None
        for at, _, _, event, page in sorted(own):
            if before is not None and at - before >= timedelta(seconds=gap):
                pages = []
            pages.append(page)
            if event == "buy":
                paths[" ".join(pages)] += 1
                pages = []
            before = at
    return paths


def test_trending_words_compare_two_windows(spark):
    start, dice = datetime(2026, 3, 4, 23, 30), random.Random(2)
    counts = Counter((dice.randint(0, 50), dice.choice(["a", "b", "c", "d", ""])) for _ in range(90))
    rows = [(start + timedelta(minutes=m), word, n) for (m, word), n in counts.items()]
    table = spark.createDataFrame(rows, "batch_start timestamp, word string, count long")
    expected = set()
    for end in range(0, 90):
        gains = []
        for word in "abcd":
            now = sum(counts[m, word] for m in range(end - 3, end))
            before = sum(counts[m, word] for m in range(end - 6, end - 3))
            if now > before:
                gains.append((before - now, word, now, before))
        for rank, (_, word, now, before) in enumerate(sorted(gains)[:2], 1):
            expected.add((start + timedelta(minutes=end), rank, word, now, before))
    assert {tuple(r) for r in trends.trending_words(table, minutes=3, k=2).collect()} == expected
