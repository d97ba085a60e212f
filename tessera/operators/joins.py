"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast sides here are narrow (positions per topic partition, bucket
# offsets): 100,000 such rows stay within a few megabytes.
DEFAULT_BROADCAST_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unmarked, and Spark joins it by shuffle (or broadcasts it at run
    time if adaptive execution measures it small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
