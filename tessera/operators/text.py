"""Text corpora: single-space tokens, word counts, search and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import join_chars, split_single


def tokens(lines: DataFrame, sep: str = " ", col: str = "value") -> DataFrame:
    """One row per token of every line: ``token``."""
    return lines.select(F.explode(split_single(F.col(col), sep)).alias("token"))


def positioned_tokens(lines: DataFrame, sep: str = " ", col: str = "value") -> DataFrame:
    """One row per token with its zero-based position in the line: ``pos, token``."""
    return lines.select(F.posexplode(split_single(F.col(col), sep)).alias("pos", "token")).select(
        F.col("pos").cast("int").alias("pos"), "token"
    )


def word_counts(lines: DataFrame, col: str = "value", keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every distinct token (``word, count``), per ``keys`` if given.

    Partial counts are combined inside each task before the shuffle, so even
    very frequent words move as one row per task.
    """
    exploded = lines.select(*keys, F.explode(split_single(F.col(col), " ")).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty words: ``rnk, word, count``.

    The ordered limit runs as a per-task top-k merged once, so only k rows per
    task reach the final step; numbering the k survivors is then trivial.
    """
    top = counts.where(F.col("word") != "").orderBy(F.desc("count"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("rnk"), "word", "count")


def containing(lines: DataFrame, query: str, col: str = "value") -> DataFrame:
    """Lines holding ``query`` as a literal, case-sensitive substring."""
    return lines.where(F.col(col).contains(F.lit(query)))


def corpus_stats(lines: DataFrame, query: str = "h") -> DataFrame:
    """One row: lines, tokens, distinct_tokens and lines matching ``query``.

    One shuffle by token: each line contributes its line and match flags on its
    first token (or on a null token when it has none), so line counts and token
    counts come out of the same aggregation without a join.
    """
    exploded = lines.select(
        F.col("value").contains(F.lit(query)).alias("hit"),
        F.posexplode_outer(split_single(F.col("value"), " ")).alias("pos", "word"),
    )
    first = F.coalesce(F.col("pos") == 0, F.col("pos").isNull())
    per_word = exploded.groupBy("word").agg(
        F.count("pos").alias("n"),
        F.count_if(first).alias("l"),
        F.count_if(first & F.col("hit")).alias("m"),
    )
    return per_word.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tokens"),
        F.count_if(F.col("n") > 0).alias("distinct_tokens"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("matching_lines"),
    )


def split_and_join(lines: DataFrame, sep: str = "_", joiner: str = ",") -> DataFrame:
    """Each line's ``sep`` pieces joined with ``joiner``: ``value``."""
    return lines.select(F.array_join(split_single(F.col("value"), sep), joiner).alias("value"))


def piece_chars(lines: DataFrame, sep: str = "_", joiner: str = ",") -> DataFrame:
    """For every ``sep`` piece, its characters joined with ``joiner``: ``value``."""
    pieces = lines.select(F.explode(split_single(F.col("value"), sep)).alias("piece"))
    return pieces.select(join_chars(F.col("piece"), joiner).alias("value"))


# Scripts told apart, by the name of their Unicode script property.
SCRIPTS = {"Latin": "Latin", "Cyrillic": "Cyrillic", "Greek": "Greek", "Han": "Chinese"}


def script_of(word: Column) -> Column:
    """The script of the first letter that belongs to one of ``SCRIPTS``, or Other."""
    any_script = "[" + "".join(rf"\p{{Is{name}}}" for name in SCRIPTS) + "]"
    letter = F.regexp_extract(word, any_script, 0)
    script = F.lit("Other")
    for name, shown in SCRIPTS.items():
        script = F.when(letter.rlike(rf"\p{{Is{name}}}"), shown).otherwise(script)
    return script
