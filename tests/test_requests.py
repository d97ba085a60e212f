"""Delivery in bounded requests: sizes, retried tasks and failed jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import clicks
from tessera.sinks.requests import FolderReceiver, requests_of, send_requests
from tests.compare import spark_rows

NUMBERS = T.StructType([T.StructField("id", T.LongType())])


def test_requests_are_full_but_for_the_last():
    batches = [pa.RecordBatch.from_pydict({"x": list(range(n))}) for n in (0, 3, 7, 1, 0, 12)]
    for size in (1, 4, 5, 23, 100):
        sizes = [len(r) for r in requests_of(iter(batches), size)]
        assert sum(sizes) == 23 and all(s == size for s in sizes[:-1]) and 0 < sizes[-1] <= size


def test_every_row_arrives_once_in_bounded_requests(spark, scratch_dir):
    receiver = FolderReceiver(f"{scratch_dir}/held")
    for start in (0, 1000):
        send_requests(spark.range(start, start + 1000, numPartitions=7), receiver, 64)
    rows = receiver.read(spark, NUMBERS)
    assert sorted(r.id for r in rows.collect()) == list(range(2000))
    sizes = rows.groupBy("request_id").agg(F.count("*").alias("n"), F.min("position"), F.max("position")).collect()
    assert all(1 == first and last == n <= 64 for _, n, first, last in sizes)


def test_a_failed_job_leaves_nothing(spark, scratch_dir):
    receiver = FolderReceiver(f"{scratch_dir}/held")
    broken = spark.range(0, 100, numPartitions=4).select(
        F.when(F.col("id") == 99, F.raise_error(F.lit("broken on purpose")).cast("long")).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        send_requests(broken, receiver, 10)
    assert receiver.read(spark, NUMBERS).count() == 0


def test_repeated_attempts_of_a_task_count_once(spark, scratch_dir):
    receiver = FolderReceiver(f"{scratch_dir}/held")
    send_requests(spark.range(10), receiver, 3)
    # An attempt whose result was lost: its delivery is complete but never accepted.
    lost = receiver.open("lost", pa.schema([("id", pa.int64())]))
    lost.send(pa.table({"id": [1, 2, 3]}))
    lost.close()
    assert os.path.exists(f"{receiver.folder}/deliveries/lost.parquet")
    assert sorted(r.id for r in receiver.read(spark, NUMBERS).collect()) == list(range(10))


def test_click_export_is_the_same_for_every_size(spark, sf001):
    exports = [clicks.click_export(spark, sf001, b).drop("request_id", "position") for b in (1000, 37)]
    assert exports[0].columns == ["ts_ms", "province", "city", "user_id", "ad_id"]
    kept = clicks.ad_clicks_per_province(spark, sf001).agg(F.sum("clicks")).first()[0]
    rows = [spark_rows(e) for e in exports]
    assert rows[0] == rows[1] and sum(rows[0].values()) == kept
