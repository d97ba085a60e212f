"""Physical plans: filters reach the scan, top-k limits before the shuffle, Python only where asked."""

from __future__ import annotations

from tessera.operators import cells
from tessera.plans import clicks, text
from tessera.sinks.cells import append_cells, read_cells


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_both_sides_of_shuffle(spark, sf001):
    plan = plan_of(clicks.top_ads_per_province(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_word_count_combines_before_shuffle(spark, sf001):
    plan = plan_of(text.word_count(spark, sf001))
    assert "partial_count" in plan and "Python" not in plan


def test_key_range_reaches_parquet_reader(spark, sf001):
    writes = spark.read.parquet(f"{sf001}/cell_puts.parquet")
    plan = plan_of(cells.scan_column(writes, cells.in_key_range("meter_part", "meter_part|"), "info", "count", "count"))
    assert "GreaterThanOrEqual(row_key,meter_part)" in plan
    assert "LessThan(row_key,meter_part|)" in plan
    assert "EqualTo(family,info)" in plan


def test_prefix_reaches_parquet_reader(spark, sf001):
    writes = spark.read.parquet(f"{sf001}/cell_puts.parquet")
    plan = plan_of(cells.scan_column(writes, cells.with_key_prefix("meter_part"), "info", "count", "count"))
    assert "StringStartsWith(row_key,meter_part)" in plan


def test_family_scan_prunes_store_folders(spark, sf001, scratch_dir):
    append_cells(spark.read.parquet(f"{sf001}/cell_puts.parquet"), scratch_dir)
    plan = plan_of(cells.family_cells(read_cells(spark, scratch_dir), "meta"))
    assert "PartitionFilters: [isnotnull(family" in plan and "(family#" in plan and "= meta)" in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    plan = plan_of(clicks.ad_clicks_per_province(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_resume_broadcasts_positions_without_shuffling_messages(spark, sf001):
    from tessera.plans.streams import stream_resume

    plan = plan_of(stream_resume(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
