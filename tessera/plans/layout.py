"""Layout jobs: spreading a log over partitions and checking nothing was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import layout
from tessera.sources.files import read_table

CLICK_LOG = "ad_click_lines"


def repartition_totals(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """The click log spread round-robin over ``n`` partitions: partitions, lines, distinct_lines.

    Round-robin keeps partitions even however often one line repeats.
    """
    spread = read_table(spark, tables_dir, CLICK_LOG).select("value").repartition(n)
    return layout.spread_totals(spread, n=n)


REPARTITION_TOTALS_SQL = """
SELECT 200 AS partitions, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT value) AS BIGINT) AS distinct_lines
FROM ad_click_lines
"""
