"""Topic messages and consumer progress: ranges, resume, lag and audits."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators import messages as msg
from tessera.operators.ranking import dense_index

PROGRESS_SCHEMA = "group_id string, topic string, partition int, batch_id long, from_offset long, until_offset long, committed_at timestamp"


def progress_df(spark, rows):
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def test_dense_index_is_gapless(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 3, 9, 100, 5, -1] * 3], "v long").repartition(4)
    got = {r.v: r.i for r in dense_index(df, "v", "i").collect()}
    assert got == {-1: 0, 3: 1, 5: 2, 9: 3, 100: 4}
    by_tens = {r.v: r.i for r in dense_index(df, "v", "i", bucket=F.floor(F.col("v") / 10)).collect()}
    assert by_tens == got


def test_previous_in_order_across_blocks(spark):
    import random

    rows = [("g", i // 7, i, random.Random(i).randint(0, 50)) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, blk int, pos int, v int")
    for source in (df, df.repartition(5)):
        got = {r.pos: r.prev for r in msg.previous_in_order(source, ["k"], ["pos"], "v", "blk", "prev").collect()}
        expected = {pos: (rows[pos - 1][3] if pos else None) for pos in range(40)}
        assert got == expected
