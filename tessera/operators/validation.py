"""Validating text records as 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import parse_signed_long


LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def exact_long_sum(total: Column) -> Column:
    """A wide (decimal) sum as a 64-bit integer, failing the job when it does not fit.

    Partial sums are accumulated as decimals, so the answer depends only on
    the exact total, never on the order the partial sums meet in.
    """
    fits = total.between(F.lit(LONG_MIN).cast("decimal(20,0)"), F.lit(LONG_MAX).cast("decimal(20,0)"))
    return (
        F.when(total.isNull(), F.lit(None).cast("long"))
        .when(fits, total.cast("long"))
        .otherwise(F.raise_error(F.lit("integer sum overflows the signed 64-bit range")).cast("long"))
    )


def valid_sum_and_rejects(records: DataFrame, col: str = "value") -> DataFrame:
    """One pass: count and sum of the valid integers, count and sorted set of rejects.

    Nulls are rejected but not listed. The sum is exact: a total outside the
    64-bit range fails the job rather than wrapping. The reject set is one
    value; use ``reject_counts`` when it may be large.
    """
    number = parse_signed_long(F.col(col))
    ok = number.isNotNull()
    totals = records.agg(
        F.count_if(ok).alias("valid_count"),
        F.sum(number.cast("decimal(20,0)")).alias("exact_sum"),
        F.count_if(~ok).alias("reject_count"),
        F.array_sort(F.collect_set(F.when(~ok, F.col(col)))).alias("rejects"),
    )
    return totals.select("valid_count", exact_long_sum(F.col("exact_sum")).alias("valid_sum"), "reject_count", "rejects")


def reject_counts(records: DataFrame, col: str = "value") -> DataFrame:
    """One row per distinct rejected value (null included): value, occurrences."""
    rejected = records.where(parse_signed_long(F.col(col)).isNull())
    return rejected.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))


def value_counts(records: DataFrame, col: str = "value") -> DataFrame:
    """One row per distinct value (null included): value, count."""
    return records.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
