"""Laws the jobs promise, checked on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import cells, clicks, messages, text

FAST = settings(max_examples=12, deadline=None)

words = st.text(alphabet="ab _\tA", max_size=6)
click_lines = st.builds(
    lambda p, a, gap: f"1{gap}{p} c u {a}", st.sampled_from(["p", "q", "p_1"]), st.sampled_from(["1", "10", "9", "x", "X"]),
    st.sampled_from([" ", "  "]),
)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


@FAST
@given(st.lists(st.one_of(click_lines, words), min_size=1, max_size=40), st.integers(1, 6))
def test_top_ads_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    base = sorted_rows(clicks.top_ads(clicks.pair_counts(clicks.click_fields(df))))
    again = sorted_rows(clicks.top_ads(clicks.pair_counts(clicks.click_fields(df.repartition(parts)))))
    assert base == again
    counted = clicks.pair_counts(clicks.click_fields(df)).agg(F.sum("clicks")).first()[0] or 0
    assert counted == clicks.click_fields(df).count()


cell_writes = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "K1"]), st.sampled_from(["info", "meta"]), st.sampled_from(["count", "name"]),
              st.sampled_from(["", "1", "2", "b"]), st.integers(1, 4)),
    min_size=1, max_size=30,
)
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version long"


@FAST
@given(cell_writes, st.integers(1, 5))
def test_upsert_is_idempotent_and_order_free(spark, rows, split):
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    once = sorted_rows(cells.current_cells(df))
    twice = sorted_rows(cells.current_cells(df.unionByName(df)))
    shuffled = spark.createDataFrame(list(reversed(rows)), CELL_SCHEMA).repartition(split)
    assert once == twice == sorted_rows(cells.current_cells(shuffled))
    batches = [spark.createDataFrame(rows[i::split], CELL_SCHEMA) for i in range(split) if rows[i::split]]
    state = cells.current_cells(batches[0])
    for b in batches[1:]:
        state = cells.merge_cells(state, b)
    assert sorted_rows(state) == once


progress_rows = st.lists(
    st.tuples(st.sampled_from(["g", "h"]), st.integers(0, 1), st.integers(0, 3), st.integers(0, 6),
              st.integers(0, 30), st.integers(0, 10), st.integers(0, 4)),
    min_size=1, max_size=25,
)


@FAST
@given(progress_rows)
def test_audit_matches_brute_force(spark, rows):
    t0 = dt.datetime(2026, 3, 2)
    full = [(g, "s", p, b, f, f + span, t0 + dt.timedelta(days=day, seconds=b)) for g, p, b, day, f, span, _ in rows]
    full += [full[i] for i in range(0, len(full), 3)]
    df = spark.createDataFrame(
        full, "group_id string, topic string, partition int, batch_id long, from_offset long, until_offset long, committed_at timestamp"
    )
    got = {(r.group_id, r.partition): (r.ranges, r.empty_ranges, r.breaks, r.first_offset, r.position) for r in messages.audit_progress(df).collect()}
    expected = {}
    for key in {(r[0], r[2]) for r in full}:
        mine = sorted({r for r in full if (r[0], r[2]) == key}, key=lambda r: (r[6], r[3], r[4], r[5]))
        breaks = sum(1 for a, b in zip(mine, mine[1:]) if b[4] != a[5])
        expected[key] = (len(mine), sum(1 for r in mine if r[4] == r[5]), breaks, mine[0][4], max(r[5] for r in mine))
    assert got == expected
