"""Exact deduplication by radix partitioning of whole texts.

Texts are split into groups by their leading bytes, then each group by the bytes
that follow, and so on. A group needs no further look once it holds a single text
or all its texts have ended: the latter are equal, byte by byte, so no digest
decides what is a copy. The byte runs grow from level to level, so even texts that
agree over megabytes take a few levels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import sparing
from tessera.session import work_dir
from tessera.sources.files import read_table

FIRST_BYTES = 256
GROWTH = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other letters left alone; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def equal_text_groups(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    result: Callable[[Column], Column] = lambda doc: doc,
) -> DataFrame:
    """Groups of rows whose texts are equal when A-Z are lower-cased.

    Returns one row per input row: ``doc`` is ``result`` applied to a struct of the
    row's columns, ``keep_id`` the largest id of its group, ``group_size`` the rows
    in the group and ``kept`` true for exactly one row of each group, one with the
    largest id (among rows that share this id, any one). A null text counts as
    empty. A null id ranks below all others.

    Counts are combined before each shuffle and the rows of a large group are
    joined to a single row, which adaptive execution splits over many tasks.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "equal-texts")
    left = docs.select(
        F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row"), F.lit(0).cast("long").alias("_group")
    )
    closed = []
    start, width = 0, FIRST_BYTES
    while True:
        text = F.col("_doc").getField(text_col)
        keyed = left.select(
            "*",
            F.substring(fold_case(text).cast("binary"), start + 1, width).alias("_bytes"),
            (F.coalesce(F.octet_length(text), F.lit(0)) <= start + width).alias("_ended"),
            F.col("_doc").getField(id_col).alias("_id"),
        )
        order = F.coalesce(F.col("_id"), F.lit(-(2**63)))
        groups = (
            keyed.groupBy("_group", "_bytes", "_ended")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("_id").alias("_top"), F.max_by("_row", order).alias("_top_row"))
            .filter("_n > 1")
        )
        alone, is_open = F.col("_n").isNull(), F.col("_n").isNotNull() & ~F.col("_ended")
        level = keyed.join(groups, ["_group", "_bytes", "_ended"], "left").select(
            is_open.alias("_open"),
            F.when(is_open, F.col("_doc")).alias("_doc"),
            "_row",
            F.col("_top_row").alias("_group"),
            F.when(~is_open, result(F.col("_doc"))).alias("doc"),
            F.when(alone, F.col("_id")).otherwise(F.col("_top")).alias("keep_id"),
            F.coalesce("_n", F.lit(1)).alias("group_size"),
            (alone | (F.col("_row") == F.col("_top_row"))).alias("kept"),
        )
        path = f"{folder}/from-{start}"
        with sparing(spark):
            level.write.partitionBy("_open").parquet(path)
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in level.schema])
        written = spark.read.schema(schema).parquet(path)
        closed.append(written.filter("NOT _open").select("doc", "keep_id", "group_size", "kept"))
        left = written.filter("_open").select("_doc", "_row", "_group")
        if left.isEmpty():
            break
        start, width = start + width, width * GROWTH
    groups = closed[0]
    for level in closed[1:]:
        groups = groups.unionAll(level)
    return groups


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    return equal_text_groups(docs, text_col, id_col).filter("kept").select("doc.*")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = equal_text_groups(
        docs,
        result=lambda doc: F.struct(
            doc["doc_id"].alias("doc_id"), F.sha2(fold_case(doc["text"]), 256).alias("text_sha256")
        ),
    )
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")


DUPLICATE_DOCUMENTS_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM d
"""
