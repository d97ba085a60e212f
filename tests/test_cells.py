"""Cell upserts and scans on the four-writer example and its edges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators import cells
from tessera.sinks.cells import append_cells, read_cells

PREFIXES = ["spark_", "spark_batch", "spark_tablePut", "spark_part"]


def writers(spark, version=1):
    rows = [(f"{p}{i}", "info", "count", str(i), version) for p in PREFIXES for i in range(1, 11)]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")


def test_full_scan_after_repeated_writes(spark, scratch_dir):
    for _ in range(3):
        append_cells(writers(spark), scratch_dir, max_records_per_file=4)
    current = cells.current_cells(read_cells(spark, scratch_dir))
    assert current.count() == 40


def test_range_scan_is_half_open_and_byte_ordered(spark):
    df = writers(spark).unionByName(
        spark.createDataFrame(
            [("spark_part~", "info", "count", "x", 1), ("spark_partö", "info", "count", "y", 1)],
            "row_key string, family string, qualifier string, value string, version long",
        )
    )
    keys = [r.row_key for r in cells.scan_column(df, cells.in_key_range("spark_part", "spark_part|"), "info", "count", "count").orderBy("row_key").collect()]
    assert keys == [f"spark_part{i}" for i in (1, 10, 2, 3, 4, 5, 6, 7, 8, 9)]
    prefix = cells.scan_column(df, cells.with_key_prefix("spark_part"), "info", "count", "count")
    assert prefix.count() == 12


def test_newest_version_wins_per_cell(spark):
    rows = [
        ("k", "info", "count", "1", 1),
        ("k", "info", "count", "2", 2),
        ("k", "info", "name", "n", 1),
        ("k", "info", "count", "0", 1),
        ("j", "info", "count", "a", 5),
        ("j", "info", "count", "b", 5),
    ]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")
    got = {(r.row_key, r.qualifier): (r.value, r.version) for r in cells.current_cells(df).collect()}
    assert got == {("k", "count"): ("2", 2), ("k", "name"): ("n", 1), ("j", "count"): ("b", 5)}


def test_merge_equals_upsert_for_any_cutoff(spark):
    rows = [("k%d" % (i % 7), "info", "q%d" % (i % 3), str(i % 5), i % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")
    whole = sorted(cells.current_cells(df).collect())
    for cutoff in (0, 4, 10):
        base = cells.current_cells(df.where(F.col("version") <= cutoff))
        merged = cells.merge_cells(base, df.where(F.col("version") > cutoff))
        assert sorted(merged.collect()) == whole


def test_rows_without_family_and_absent_cells(spark):
    rows = [("a", "meta", "segment", "x", 1), ("b", "info", "name", "", 1)]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")
    full = {r.row_key: r["count"] for r in cells.cells_to_columns(df, {"count": ("info", "count")}).collect()}
    assert full == {"a": None, "b": None}
    family = cells.scan_column(df, F.lit(True), "info", "count", "count").collect()
    assert [r.row_key for r in family] == ["b"]
    wide = cells.cells_to_columns(df, {"info_name": ("info", "name")}).where("row_key = 'b'").first()
    assert wide.info_name == ""


def test_key_ranges_layout(spark, scratch_dir):
    append_cells(writers(spark), scratch_dir, key_ranges=5)
    files = spark.read.parquet(scratch_dir).select(F.input_file_name().alias("f")).distinct().count()
    assert files == 5
    assert cells.current_cells(read_cells(spark, scratch_dir)).count() == 40


def test_records_to_cells_skip_nulls(spark):
    people = spark.createDataFrame([(1, "A", None, "f"), (1, "A", None, "f"), (2, None, 30, None)], "person_id long, name string, age int, gender string")
    got = sorted(tuple(r) for r in cells.records_to_cells(people, "person_id", "person_", ["name", "age", "gender"]).collect())
    assert got == [("person_1", "info", "gender", "f"), ("person_1", "info", "name", "A"), ("person_2", "info", "age", "30")]


def test_scan_report_format(spark):
    scan = spark.createDataFrame([("meter_part7", "12"), ("meter_part8", None)], "row_key string, count string")
    assert [r.value for r in cells.scan_report(scan).collect()] == ["rowKey:meter_part7,count:12", "rowKey:meter_part8,count:null"]


def test_version_conflicts_only_at_newest_version(spark):
    rows = [
        ("k", "info", "count", "1", 2),
        ("k", "info", "count", "2", 2),
        ("k", "info", "count", "2", 2),
        ("j", "info", "count", "a", 1),
        ("j", "info", "count", "b", 1),
        ("j", "info", "count", "c", 3),
    ]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")
    got = [(r.row_key, r.version, r["values"], r.value) for r in cells.version_conflicts(df).collect()]
    assert got == [("k", 2, 2, "2")]


def test_batched_delivery_bounds_requests(spark, scratch_dir):
    import os
    import uuid

    from tessera.operators.custom import deliver_in_batches

    target = scratch_dir

    def send(batch):
        # Each request lands as one file, so the test can count and size them.
        with open(os.path.join(target, uuid.uuid4().hex), "w") as out:
            out.write("\n".join(r[0] for r in batch))

    deliver_in_batches(writers(spark).select("row_key").repartition(2), send, 7)
    sizes = [len(open(os.path.join(target, f)).read().split("\n")) for f in os.listdir(target)]
    assert sum(sizes) == 40 and max(sizes) <= 7


def test_partition_profile_accounts_for_every_row(spark, sf001):
    from tessera.operators.layout import partition_profile

    df = spark.read.parquet(f"{sf001}/cell_puts.parquet").repartition(5)
    rows = partition_profile(df).collect()
    assert sum(r.rows for r in rows) == df.count()
    assert {r.partitions for r in rows} == {5}
    assert all(0 <= r.partition < 5 for r in rows)


def test_history_is_the_same_however_it_is_cut(spark):
    # Writes made up for the test: one cell takes most of them, values return after others.
    dice = random.Random(6)
    writes = [(dice.choice(["hot", "hot", "hot", "k1", "k2"]), "info", "q", dice.choice(["", "a", "b"]), dice.randint(-20, 300)) for _ in range(900)]
    newest = {}
    for row, _, _, value, version in writes:
        newest[row, version] = max(value, newest.get((row, version), value))
    expected = []
    for row in {r for r, _ in newest}:
        history = sorted((version, value) for (r, version), value in newest.items() if r == row)
        starts = [history[0]] + [b for a, b in zip(history, history[1:]) if a[1] != b[1]]
        ends = [version for version, _ in starts[1:]] + [None]
        expected += [(row, "info", "q", value, version, end) for (version, value), end in zip(starts, ends)]
    table = spark.createDataFrame(writes, "row_key string, family string, qualifier string, value string, version long")
    for stretch in (1, 7, 100, 10**6):
        found = cells.cell_history(table.repartition(3), stretch)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    current = {(r.row_key, r.value) for r in cells.current_cells(table).collect()}
    assert current == {(row, value) for row, _, _, value, _, end in expected if end is None}


def test_a_second_run_on_one_store_leaves_one_current_value_per_cell(spark, sf001, scratch_dir):
    from tessera.plans import clicks

    store = f"{scratch_dir}/store"
    first = clicks.ad_clicks_to_cells(spark, sf001, version=1, store=store).count()
    again = clicks.ad_clicks_to_cells(spark, sf001, version=2, store=store)
    assert again.count() == first == again.where("version = 2").count()


def test_regions_follow_each_other_and_share_the_writes(spark):
    # Writes made up for the test; one key takes many of them.
    dice = random.Random(1)
    keys = ["busy"] * 150 + [f"k{dice.randint(0, 200):03d}ö"[: dice.randint(2, 5)] for _ in range(400)]
    table = spark.createDataFrame([(k,) for k in keys], "row_key string").repartition(3)
    for size in (1, 20, 1000):
        regions = sorted(cells.plan_regions(table, size).collect(), key=lambda r: r.start_key.encode())
        assert [r.stop_key for r in regions] == [r.start_key for r in regions[1:]] + [None]
        for r in regions:
            own = sorted((k for k in keys if r.start_key <= k and (r.stop_key is None or k < r.stop_key)), key=str.encode)
            assert (r.writes, r.row_keys) == (len(own), len(set(own)))
            assert len(own) - own.count(own[-1]) < size
