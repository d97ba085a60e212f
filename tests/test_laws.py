"""Laws that tie the jobs to each other, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.text import word_counts
from tessera.plans import clicks, streams, text, validation
from tessera.sources.files import read_table


def test_fields_and_rejects_cover_every_line_once(spark, sf001):
    total = read_table(spark, sf001, "ad_click_lines").count()
    fields = clicks.click_log_fields(spark, sf001).count()
    rejects = clicks.click_log_rejects(spark, sf001).count()
    assert fields + rejects == total
    clicked = clicks.ad_clicks_per_province(spark, sf001).agg(F.sum("clicks")).first()[0]
    assert clicked == fields


def test_word_counts_add_up_to_the_corpus_summary(spark, sf001):
    stats = text.text_corpus_stats(spark, sf001).first()
    counts = text.word_count(spark, sf001)
    assert counts.agg(F.sum("count")).first()[0] == stats.tokens
    assert counts.count() == stats.distinct_tokens
    assert text.substring_search(spark, sf001).count() == stats.matching_lines


def test_generator_groups_back_to_word_count(spark, sf001):
    regrouped = text.custom_generator(spark, sf001).groupBy("token").count()
    expected = {r.word: r["count"] for r in text.word_count(spark, sf001).collect()}
    assert {r.token: r["count"] for r in regrouped.collect()} == expected


def test_socket_batches_add_up_to_all_lines(spark, sf001):
    per_batch = streams.socket_word_count(spark, sf001).groupBy("word").agg(F.sum("count").alias("n"))
    overall = word_counts(read_table(spark, sf001, "socket_lines").select("value"))
    assert {r.word: r.n for r in per_batch.collect()} == {r.word: r["count"] for r in overall.collect()}


def test_valid_and_rejected_cover_every_record(spark, sf001):
    row = validation.valid_sum_and_rejects(spark, sf001).first()
    assert row.valid_count + row.reject_count == read_table(spark, sf001, "number_tokens").count()
    rejected = validation.token_rejects(spark, sf001)
    assert rejected.agg(F.sum("occurrences")).first()[0] == row.reject_count
