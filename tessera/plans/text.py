"""Text jobs: word counts, search, splitting and corpus summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import custom, text
from tessera.plans.sql import SPACE_TOKENS, UNDERSCORE_PIECES
from tessera.session import work_dir
from tessera.sinks.text import pair_lines, read_lines_back, write_lines
from tessera.sources.files import read_lines, read_table

CORPUS = "text_lines"
CLICK_LOG = "ad_click_lines"
DEFAULT_QUERY = "h"


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CORPUS).select("value")


def _click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLICK_LOG).select("value")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every single-space token of the corpus: word, count."""
    return text.word_counts(_corpus(spark, tables_dir))


def run_word_count(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> None:
    """Count the words of the lines at ``input_path`` and write them to ``output_path``."""
    counts = text.word_counts(read_lines(spark, input_path, fmt))
    counts.write.parquet(output_path)


def word_count_per_language_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts by script (Latin, Cyrillic, Greek, Chinese or Other): script, word, count."""
    return word_count(spark, tables_dir).select(text.script_of(F.col("word")).alias("script"), "word", "count")


def word_count_text_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as ``(word,count)`` text lines and read back: value."""
    out = work_dir(spark, "word_count_text_output")
    write_lines(pair_lines(word_count(spark, tables_dir)), out)
    return read_lines_back(spark, out)


def split_and_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click log line's underscore pieces joined with commas: value."""
    return text.split_and_join(_click_log(spark, tables_dir), "_", ",")


def underscore_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per underscore piece of every click log line: token."""
    return text.tokens(_click_log(spark, tables_dir), "_")


def char_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every underscore piece, its characters joined with commas: value."""
    return text.piece_chars(_click_log(spark, tables_dir), "_", ",")


def substring_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Corpus lines containing ``query`` literally, case-sensitive: value."""
    return text.containing(_corpus(spark, tables_dir), query)


def custom_predicate(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """The substring search as a user predicate object carrying its query: value."""
    return custom.filter_with(_corpus(spark, tables_dir), custom.Contains(query))


def custom_generator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user generator turning each line into (pos, token) rows, on whole Arrow batches."""
    return custom.generate_batches_with(_corpus(spark, tables_dir), custom.arrow_single_space_tokens, "pos int, token string")


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent non-empty words: rnk, word, count."""
    return text.top_words(word_count(spark, tables_dir), k)


def text_corpus_stats(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """One row: lines, tokens, distinct_tokens, matching_lines."""
    return text.corpus_stats(_corpus(spark, tables_dir), query)


WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({SPACE_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_TEXT_OUTPUT_SQL = f"""
SELECT unnest(string_split('(' || word || ',' || CAST(count AS VARCHAR) || ')', chr(10))) AS value
FROM ({WORD_COUNT_SQL})
"""

SPLIT_AND_JOIN_SQL = f"SELECT array_to_string({UNDERSCORE_PIECES}, ',') AS value FROM ad_click_lines"

UNDERSCORE_TOKENS_SQL = f"SELECT unnest({UNDERSCORE_PIECES}) AS token FROM ad_click_lines"

CHAR_JOIN_SQL = f"""
SELECT array_to_string(list_transform(range(1, length(piece) + 1), lambda i: substring(piece, i, 1)), ',') AS value
FROM (SELECT unnest({UNDERSCORE_PIECES}) AS piece FROM ad_click_lines)
"""

SUBSTRING_SEARCH_SQL = "SELECT value FROM text_lines WHERE contains(value, 'h')"

CUSTOM_PREDICATE_SQL = SUBSTRING_SEARCH_SQL

CUSTOM_GENERATOR_SQL = f"""
WITH t AS (SELECT {SPACE_TOKENS} AS tok FROM text_lines)
SELECT CAST(unnest(range(0, len(tok))) AS INTEGER) AS pos, unnest(tok) AS token FROM t
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rnk, word, count
FROM ({WORD_COUNT_SQL}) WHERE word <> '' ORDER BY count DESC, word LIMIT 10
"""

TEXT_CORPUS_STATS_SQL = f"""
WITH t AS (SELECT value, {SPACE_TOKENS} AS tok FROM text_lines)
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(len(tok)), 0) AS BIGINT) AS tokens,
       (SELECT CAST(count(DISTINCT w) AS BIGINT) FROM (SELECT unnest(tok) AS w FROM t)) AS distinct_tokens,
       CAST(count(*) FILTER (WHERE contains(value, 'h')) AS BIGINT) AS matching_lines
FROM t
"""

WORD_COUNT_PER_LANGUAGE_SCRIPT_SQL = rf"""
WITH w AS (SELECT *, regexp_extract(word, '[\p{{Latin}}\p{{Cyrillic}}\p{{Greek}}\p{{Han}}]') AS letter FROM ({WORD_COUNT_SQL}))
SELECT CASE WHEN regexp_matches(letter, '\p{{Latin}}') THEN 'Latin' WHEN regexp_matches(letter, '\p{{Cyrillic}}') THEN 'Cyrillic'
            WHEN regexp_matches(letter, '\p{{Greek}}') THEN 'Greek' WHEN regexp_matches(letter, '\p{{Han}}') THEN 'Chinese'
            ELSE 'Other' END AS script, word, count
FROM w
"""
