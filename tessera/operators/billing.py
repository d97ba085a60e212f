"""What advertisers pay for: clicks less the quick repeats of the same user."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.audiences import DAY_MS, interval_number


def first_after_pauses(starts: np.ndarray, times: np.ndarray, pause: int) -> np.ndarray:
    """Marks the first time of each history and then every first one ``pause`` after the last marked one.

    ``starts`` is true where a history begins; the times of each ascend.
    """
    marked = starts.copy()
    first = np.flatnonzero(starts)
    end = np.append(first[1:], len(times))
    # As unsigned numbers, times at both ends of the 64-bit range differ correctly.
    long = times[end - 1].view(np.uint64) - times[first].view(np.uint64) >= np.uint64(pause)
    for at, last in zip(first[long].tolist(), (end[long] - 1).tolist()):
        while (due := int(times[at]) + pause) <= int(times[last]):
            at += int(np.searchsorted(times[at : last + 1], due))
            marked[at] = True
    return marked


def billable_clicks(clicks: DataFrame, pause: int = DAY_MS) -> DataFrame:
    """The clicks to pay for: user_id, ad_id and ts_ms.

    A user's first click on an ad is billable, and so is each later one that comes at
    least ``pause`` milliseconds after that user's last billable click on the ad. Clicks
    that are not billable do not prolong the pause.

    Spark sorts the clicks by user and ad, on disk if need be. Each task then reads them
    once and carries only the last billable click from batch to batch, so the history of
    a very active user takes no more memory than others.
    """
    if pause <= 0:
        raise ValueError("pause must be positive")
    history = ["user_id", "ad_id"]
    placed = clicks.select(*history, "ts_ms").repartition(*history).sortWithinPartitions(*history, "ts_ms")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            starts = np.ones(len(rows), dtype=bool)
            same = [pc.equal(rows[c].slice(1), rows[c].slice(0, len(rows) - 1)) for c in history]
            starts[1:] = ~pc.and_(*same).to_numpy()
            marked = first_after_pauses(starts, rows["ts_ms"].to_numpy(), pause)
            newest = int(np.flatnonzero(marked)[-1])
            marked[0] &= last is None  # the row carried over is already out
            last = pa.RecordBatch.from_arrays([c.slice(newest, 1).combine_chunks() for c in rows.columns], schema=batch.schema)
            yield from rows.filter(pa.array(marked)).to_batches()

    return placed.mapInArrow(run, placed.schema)


def daily_bill(clicks: DataFrame, pause: int = DAY_MS) -> DataFrame:
    """Clicks and billable clicks of each ad and UTC day: ad_id, day, clicks, billable.

    ``day`` counts days since 1970-01-01. ``clicks`` has user_id, ad_id and ts_ms.
    """
    day = interval_number(DAY_MS).alias("day")
    total = clicks.groupBy("ad_id", day).agg(F.count(F.lit(1)).alias("clicks"))
    billed = billable_clicks(clicks, pause).groupBy("ad_id", day).agg(F.count(F.lit(1)).alias("billable"))
    return total.join(billed, ["ad_id", "day"], "left").select(
        "ad_id", "day", "clicks", F.coalesce("billable", F.lit(0)).cast("long").alias("billable")
    )
