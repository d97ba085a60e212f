"""Text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_lines(counts: DataFrame, key: str = "word", count: str = "count") -> DataFrame:
    """``(key,count)`` text lines, the classic pair format."""
    return counts.select(F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``value`` column as text lines ending in line feeds into a new folder."""
    lines.write.option("lineSep", "\n").text(path)


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back, cutting lines at line feeds only."""
    return spark.read.option("lineSep", "\n").text(path)
