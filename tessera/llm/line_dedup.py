"""Deleting repeated passages: runs of lines that occurred before.

The corpus is seen as one sequence of line ids. Its suffixes are sorted by their first
line, then by their first two, four, eight lines, each time from the ranks of the halves
(prefix doubling), so that suffixes with the same rank form an interval of the suffix
array with a common prefix of that length. Two overlapping power-of-two prefixes then
tell whether runs of any length are equal. Every run of lines with enough words is
looked up this way; its first occurrence stays, later copies are deleted.

Only lines that occur more than once take part, and of these only suffixes whose prefix
still repeats go on to the next length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.mixing import count_words
from tessera.llm.tables import numbered_rows, written
from tessera.operators.ranking import dense_index
from tessera.sources.files import read_table

MIN_RUN_WORDS = 50


def _ranked(suffixes: DataFrame, key: Column) -> DataFrame:
    """``suffixes`` whose ``key`` occurs more than once, with the key's ``rank`` in sorted order."""
    keyed = suffixes.select("row", "pos", key.alias("_key"))
    repeated = keyed.groupBy("_key").count().filter("count > 1").select("_key")
    ranks = dense_index(repeated, "_key", "rank")
    return keyed.join(ranks, "_key").select("row", "pos", "rank")


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(row, pos, length) of the shortest runs with ``min_words`` words from each line on, and up to each line.

    Together they cover every longer run. Word counts are added up along each text, and
    a sorted pass finds where the sum is large enough, in time linear in the lines.
    """
    along = Window.partitionBy("row").orderBy("pos")
    summed = lines.withColumn("past", F.sum("words").over(along)).withColumn("before", F.col("past") - F.col("words"))
    starts = summed.select("row", F.col("before").alias("at"), F.col("pos").alias("line"), F.lit(None).cast("int").alias("pos"))
    ends = summed.select("row", F.col("past").alias("at"), (F.col("pos") + 1).alias("line"), F.lit(None).cast("int").alias("pos"))
    asked = F.lit(None).cast("int").alias("line")
    after = summed.select("row", (F.col("before") + min_words).alias("at"), asked, "pos")
    until = summed.select("row", (F.col("past") - min_words).alias("at"), asked, (F.col("pos") + 1).alias("pos"))
    nearest = F.last("line", ignorenulls=True)
    # Among equal sums, lines come before the questions, and the line closest to the question last.
    down = Window.partitionBy("row").orderBy(F.desc("at"), F.desc_nulls_last("line"))
    forward = ends.unionAll(after).withColumn("stop", nearest.over(down)).filter("pos IS NOT NULL AND stop IS NOT NULL")
    up = Window.partitionBy("row").orderBy("at", F.asc_nulls_last("line"))
    backward = starts.unionAll(until).withColumn("begin", nearest.over(up)).filter("pos IS NOT NULL AND begin IS NOT NULL")
    runs = forward.select("row", "pos", (F.col("stop") - F.col("pos")).alias("length"))
    up_to = backward.select("row", F.col("begin").alias("pos"), (F.col("pos") - F.col("begin")).alias("length"))
    return runs.unionAll(up_to).distinct()


def repeated_lines(texts: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """(row, line_no) of all lines inside later copies of runs with at least ``min_words`` words.

    ``texts`` holds ``row``, a number that orders the texts, and ``text``. Lines without
    words neither interrupt a run nor belong to it.
    """
    numbered = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(i.alias("line_no"), x.alias("line")))
    filled = F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))
    lines = written(
        texts.select("row", F.posexplode(filled).alias("pos", "line")).select(
            "row", "pos", "line.line_no",
            F.struct(F.xxhash64("line.line").alias("h"), F.xxhash64(F.lit(1), "line.line").alias("g")).alias("id"),
            count_words(F.col("line.line")).cast("long").alias("words"),
        ),
        "lines",
    )
    ranked = written(_ranked(lines, F.col("id")), "suffix-ranks")
    # A run can only repeat if it begins with a repeated line.
    runs = written(_runs(lines, min_words), "line-runs").join(ranked.select("row", "pos"), ["row", "pos"], "left_semi")
    longest = runs.agg(F.max("length")).first()[0] or 0
    levels, half = [ranked.withColumn("level", F.lit(1))], 1
    while 2 * half <= longest:
        second = ranked.select("row", (F.col("pos") - half).alias("pos"), F.col("rank").alias("next"))
        pairs = ranked.join(second, ["row", "pos"])
        ranked, half = written(_ranked(pairs, F.struct("rank", "next")), "suffix-ranks"), 2 * half
        levels.append(ranked.withColumn("level", F.lit(half)))
    ranks = levels[0]
    for level in levels[1:]:
        ranks = ranks.unionAll(level)
    power = F.pow(F.lit(2), F.floor(F.log2("length"))).cast("int")
    last = ranks.select("row", F.col("pos").alias("tail"), F.col("rank").alias("tail_rank"), "level")
    named = (
        runs.withColumn("level", power)
        .withColumn("tail", F.col("pos") + F.col("length") - F.col("level"))
        .join(ranks, ["row", "pos", "level"])
        .join(last, ["row", "tail", "level"])
        .select("row", "pos", "length", "rank", "tail_rank")
    )
    named = written(named, "named-runs")
    place = F.struct("row", "pos")
    first = named.groupBy("length", "rank", "tail_rank").agg(F.min(place).alias("first"))
    later = named.join(first, ["length", "rank", "tail_rank"]).filter(place > F.col("first"))
    covered = F.explode(F.sequence(F.col("pos"), F.col("pos") + F.col("length") - 1))
    return later.select("row", covered.alias("pos")).distinct().join(lines, ["row", "pos"]).select("row", "line_no")


def delete_repeated_lines(
    docs: DataFrame, text_col: str = "text", min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Every row of ``docs`` with later copies of repeated passages deleted from its text.

    Returns ``doc``, a struct of the row's columns with the new text, and the numbers of
    lines before (``n_lines``) and ``n_deleted``. The first copy in the order of the input
    stays. Where copies overlap, as in a line repeated over and over, one period stays.
    A null text stays null and has no lines.
    """
    rows = numbered_rows(docs)
    text = F.col("doc").getField(text_col)
    found = repeated_lines(rows.select("row", text.alias("text")), min_words)
    deleted = found.groupBy("row").agg(F.collect_list("line_no").alias("deleted"))
    lines = F.split(text, "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("deleted"))
    shorter = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return rows.join(deleted, "row", "left").select(
        F.when(F.col("deleted").isNull(), F.col("doc")).otherwise(F.col("doc").withField(text_col, shorter)).alias("doc"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("deleted"), F.lit(0)).cast("long").alias("n_deleted"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document already has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs).select("doc.doc_id", "doc.text", "n_lines", "n_deleted")
