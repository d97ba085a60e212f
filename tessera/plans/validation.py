"""Validation jobs over text records: integer checks, rejects and side totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import validation
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sources.files import read_table

TOKENS = "number_tokens"
PEOPLE = "person_records"


def valid_sum_and_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: valid_count, valid_sum, reject_count, rejects (sorted distinct)."""
    return validation.valid_sum_and_rejects(read_table(spark, tables_dir, TOKENS))


def token_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected values with their occurrences, written as a table and read back."""
    out = work_dir(spark, "token_rejects")
    validation.reject_counts(read_table(spark, tables_dir, TOKENS)).write.parquet(out)
    return spark.read.parquet(out)


def checkpointed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per distinct value, materialized in the checkpoint folder: value, count."""
    ensure_checkpoint_dir(spark)
    counts = validation.value_counts(read_table(spark, tables_dir, TOKENS))
    # A reliable checkpoint: later use reads the written copy, not the source.
    return counts.checkpoint(eager=True)


def observe_age_total(records: DataFrame, total: Observation | None = None) -> tuple[DataFrame, Observation]:
    """The records unchanged, with ``age_total`` gathered from the same pass.

    The observation is filled in when an action runs over the returned rows.
    """
    total = total or Observation()
    return records.observe(total, F.sum("age").alias("age_total")), total


def observed_sum(spark: SparkSession, tables_dir: str, report: Observation | None = None) -> DataFrame:
    """Every person record unchanged; the side total of ages is observed on the way.

    After the first action on the result, ``report.get["age_total"]`` holds the total.
    """
    return observe_age_total(read_table(spark, tables_dir, PEOPLE), report)[0]


_VALID = """
WITH t AS (SELECT value, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS n
           FROM number_tokens)
"""

VALID_SUM_AND_REJECTS_SQL = _VALID + """
SELECT CAST(count(n) AS BIGINT) AS valid_count, CAST(sum(n) AS BIGINT) AS valid_sum,
       CAST(count(*) - count(n) AS BIGINT) AS reject_count,
       coalesce(list_sort(list(DISTINCT value) FILTER (WHERE n IS NULL AND value IS NOT NULL)), []) AS rejects
FROM t
"""

TOKEN_REJECTS_SQL = _VALID + """
SELECT value, CAST(count(*) AS BIGINT) AS occurrences FROM t WHERE n IS NULL GROUP BY value
"""

CHECKPOINTED_COUNTS_SQL = "SELECT value, CAST(count(*) AS BIGINT) AS count FROM number_tokens GROUP BY value"

OBSERVED_SUM_SQL = "SELECT person_id, name, age, gender FROM person_records"
