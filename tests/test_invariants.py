"""Laws that tie the jobs together, checked at sf0.01."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.functions.tokens import token_count
from tallyline.operators import counts
from tallyline.operators.tokenize import explode_tokens
from tallyline.plans import text_lines


def test_last_running_total_is_the_overall_count(spark, sf001):
    totals = text_lines.running_word_totals(spark, sf001)
    last = totals.where(F.col("ts") == totals.select(F.max("ts")).scalar())
    timed = explode_tokens(text_lines.lines(spark, sf001).where(F.col("ts").isNotNull()), "line")
    overall = counts.word_counts(timed)
    assert last.select("word", "count").exceptAll(overall).count() == 0
    assert overall.exceptAll(last.select("word", "count")).count() == 0


def test_changes_are_rows_of_the_filled_totals(spark, sf001):
    changes = text_lines.running_word_total_changes(spark, sf001)
    filled = text_lines.running_word_totals(spark, sf001)
    assert changes.exceptAll(filled).count() == 0


def test_sliding_sum_is_twice_the_timed_tokens(spark, sf001):
    sliding = text_lines.sliding_window_word_counts(spark, sf001).select(F.sum("count")).first()[0]
    timed = text_lines.lines(spark, sf001).where(F.col("ts").isNotNull())
    tokens = timed.select(F.sum(token_count("line"))).first()[0]
    assert sliding == 2 * tokens


def test_kept_plus_blocked_is_all(spark, sf001):
    kept = text_lines.blocklist_token_filter(spark, sf001).count()
    hits = text_lines.blocklist_hit_counts(spark, sf001).select(F.sum("hits")).first()[0]
    assert kept + hits == text_lines.line_tokens(spark, sf001).count()


def test_interval_counts_sum_to_timed_tokens(spark, sf001):
    interval = text_lines.interval_word_counts(spark, sf001).select(F.sum("count")).first()[0]
    timed = text_lines.lines(spark, sf001).where(F.col("ts").isNotNull())
    assert interval == timed.select(F.sum(token_count("line"))).first()[0]
