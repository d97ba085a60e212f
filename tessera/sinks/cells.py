"""The cell store: an append-only Parquet log of cell writes, split by family.

Writes are appended with their version and resolved on read (newest version
wins), so resending a batch never changes what readers see. Family folders let
a family scan read only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("family", T.StringType()),
    ]
)


def append_cells(
    cells: DataFrame,
    store: str,
    max_records_per_file: int | None = None,
    key_ranges: int | None = None,
) -> None:
    """Append cell writes (row_key, family, qualifier, value, version) to ``store``.

    ``max_records_per_file`` caps how many writes go in one request (file).
    ``key_ranges`` lays the writes out in that many row-key ranges, each sorted
    by family and row key, so Parquet statistics let range scans skip row groups. The
    range bounds also split on family, qualifier and version, so one hot row key
    can spread over several ranges instead of landing in a single task.
    """
    named = F.when(F.col("family") == "", F.raise_error(F.lit("a cell's family must not be empty"))).otherwise(F.col("family"))
    out = cells.select("row_key", "qualifier", "value", "version", named.alias("family"))
    if key_ranges:
        out = out.repartitionByRange(key_ranges, "row_key", "family", "qualifier", "version")
        out = out.sortWithinPartitions("family", "row_key")
    writer = out.write.mode("append").partitionBy("family")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(store)


def read_cells(spark: SparkSession, store: str, families: list[str] | None = None) -> DataFrame:
    """Every write in ``store``; ``families`` prunes to those family folders."""
    df = spark.read.schema(CELL_SCHEMA).parquet(store)
    if families is not None:
        df = df.where(F.col("family").isin(families))
    return df.select("row_key", "family", "qualifier", "value", "version")
