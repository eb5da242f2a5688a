"""Physical plans: pruning, broadcast joins, group limits and no Python in built-in jobs."""

from __future__ import annotations

import pytest

from tallyline.plans import kafka, text_lines, wordcount


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILT_IN = [
    text_lines.overall_word_counts, text_lines.interval_word_counts, text_lines.sliding_window_word_counts,
    text_lines.running_word_totals, text_lines.blocklist_token_filter, text_lines.top_words_per_day,
    text_lines.relanded_file_detection, kafka.kafka_interval_word_counts, kafka.rate_limited_backlog_batches,
    kafka.ledger_vs_records_reconciliation, kafka.producer_retry_duplicates, wordcount.wordcount_daily_rollup,
]


@pytest.mark.parametrize("job", BUILT_IN, ids=[j.__name__ for j in BUILT_IN])
def test_no_python_in_built_in_jobs(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_word_counts_read_one_column_and_aggregate_partially(spark, sf0001):
    df = text_lines.overall_word_counts(spark, sf0001)
    text = df._jdf.queryExecution().toString()
    assert "struct<line:string>" in text
    assert "partial_count" in plan_of(df)


def test_blocklist_is_a_broadcast_anti_join(spark, sf0001):
    plan = plan_of(text_lines.blocklist_token_filter(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_resume_points_are_broadcast(spark, sf0001):
    plan = plan_of(kafka.kafka_resume_records(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_of(text_lines.top_words_per_day(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_normaliser_runs_after_aggregation(spark, sf0001):
    plan = plan_of(text_lines.normalized_word_counts(spark, sf0001))
    python_at = plan.index("ArrowEvalPython")
    assert plan.index("HashAggregate", python_at) > python_at
    assert "partial_count" in plan[python_at:]


def test_sliding_payload_counts_take_more_tasks_for_more_records(spark, sf0001, monkeypatch):
    records = kafka.kafka_records(spark, sf0001).count()
    for per_task in (records // 4, records // 40):
        monkeypatch.setattr(kafka, "RECORDS_PER_TASK", per_task)
        plan = plan_of(kafka.kafka_sliding_window_counts(spark, sf0001))
        assert plan.count("Exchange") == plan.count(f", {1 + records // per_task}), REPARTITION_BY_NUM") == 2
