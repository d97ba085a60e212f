"""Option building for the socket and Kafka ends, and the console preview."""

from __future__ import annotations

import json
import time

import pytest
from tessera.streaming.jobs import start_console_preview


def test_console_preview_prints_batches(spark):
    stream = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    query = start_console_preview(stream.selectExpr("value"), num_rows=3, trigger={"processingTime": "1 second"}, mode="append")
    try:
        deadline = time.time() + 60
        while not query.recentProgress and time.time() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert query.exception() is None
    assert query.recentProgress
