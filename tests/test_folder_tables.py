"""Streamed jobs read a table stored as a folder of part files in full."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, spark_rows
from tessera.plans import streams


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for table in ("socket_lines", "topic_messages", "consumer_offsets"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).repartition(3).write.parquet(
            os.path.join(root, f"{table}.parquet")
        )
    return root


@pytest.mark.parametrize(
    "job",
    [
        streams.socket_word_count,
        streams.topic_word_count,
        streams.stream_count_and_relay,
        streams.relay_to_table,
        streams.resumed_word_count,
    ],
)
def test_same_rows_from_one_file_and_from_a_folder(spark, sf001, folder_tables, job):
    expected = spark_rows(job(spark, sf001))
    assert expected
    assert_same(spark_rows(job(spark, folder_tables)), expected, job.__name__)
