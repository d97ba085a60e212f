"""Batch readers for the tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Lines as a one-column ``value string`` DataFrame.

    ``fmt="text"`` reads text files, cutting lines at line feeds only, so a
    carriage return stays part of its line. ``fmt="parquet"`` reads a table that
    already holds one line per row in a ``value`` column.
    """
    if fmt == "text":
        return spark.read.option("lineSep", "\n").text(path)
    if fmt == "parquet":
        return spark.read.parquet(path).select("value")
    raise ValueError(f"unknown line format {fmt!r}")
