"""Integer validation, reject sets and side totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import validation
from tessera.plans.validation import observe_age_total


def tokens(spark, values, partitions=2):
    """Text records for the tests, spread over ``partitions``."""
    return spark.createDataFrame([(v,) for v in values], "value string").repartition(partitions)


def test_sum_and_rejects_in_one_pass(spark):
    df = tokens(spark, ["1", "2a", "3", "4b", "5", "6", "7cd", "8", "9"])
    row = validation.valid_sum_and_rejects(df).first()
    assert (row.valid_count, row.valid_sum, row.reject_count, row.rejects) == (6, 32, 3, ["2a", "4b", "7cd"])


def test_edges(spark):
    accept = ["-3", "007", "99999999999", "-0"]
    reject = ["+4", " 5", "6\n", "", "٣", "9" * 20, None, "+4"]
    row = validation.valid_sum_and_rejects(tokens(spark, accept + reject)).first()
    assert row.valid_count == 4
    assert row.valid_sum == -3 + 7 + 99999999999
    assert row.reject_count == len(reject)
    assert row.rejects == sorted({"+4", " 5", "6\n", "", "٣", "9" * 20})


def test_no_valid_value_gives_null_sum(spark):
    row = validation.valid_sum_and_rejects(tokens(spark, ["x", None])).first()
    assert (row.valid_count, row.valid_sum, row.reject_count, row.rejects) == (0, None, 2, ["x"])


def test_overflowing_sum_fails(spark):
    big = str(2**63 - 1)
    with pytest.raises(Exception, match="(?i)overflow"):
        validation.valid_sum_and_rejects(tokens(spark, [big, big])).collect()
    with pytest.raises(Exception, match="(?i)overflow"):
        validation.valid_sum_and_rejects(tokens(spark, [str(-(2**63)), "-1"])).collect()


def test_sum_is_exact_whatever_the_partial_order(spark):
    half = str(2**62)
    values = [half, half, "-" + half, half, "-" + half, "-" + half, "5"]
    for parts in (1, 3, 7):
        row = validation.valid_sum_and_rejects(tokens(spark, values, parts)).first()
        assert row.valid_sum == 5
    edge = validation.valid_sum_and_rejects(tokens(spark, [str(2**63 - 1), "0"])).first()
    assert edge.valid_sum == 2**63 - 1


def test_reject_counts_keep_null_and_exact_text(spark):
    df = tokens(spark, ["a", "a ", "a", None, None, "5"])
    got = {(r.value, r.occurrences) for r in validation.reject_counts(df).collect()}
    assert got == {("a", 2), ("a ", 1), (None, 2)}


def test_side_total_from_same_pass(spark):
    people = spark.createDataFrame([(i, None if i == 3 else i) for i in range(1, 6)], "person_id long, age int")
    rows, total = observe_age_total(people)
    assert rows.count() == 5
    assert total.get["age_total"] == 1 + 2 + 4 + 5


def test_value_counts_sum_to_rows(spark):
    df = tokens(spark, ["1", "1", None, "2"])
    counts = validation.value_counts(df)
    assert counts.agg(F.sum("count")).first()[0] == 4
