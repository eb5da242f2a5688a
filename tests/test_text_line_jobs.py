"""Jobs over landed lines against their DuckDB statements, at sf0.01 and on the odd rows."""

from __future__ import annotations

import os

import pytest

from tallyline.plans import text_lines as jobs
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck_for

CASES = [
    (jobs.line_tokens, jobs.LINE_TOKENS_SQL),
    (jobs.overall_word_counts, jobs.OVERALL_WORD_COUNTS_SQL),
    (jobs.interval_word_counts, jobs.INTERVAL_WORD_COUNTS_SQL),
    (jobs.sliding_window_word_counts, jobs.SLIDING_WINDOW_WORD_COUNTS_SQL),
    (jobs.running_word_totals, jobs.RUNNING_WORD_TOTALS_SQL),
    (jobs.running_word_total_changes, jobs.RUNNING_WORD_TOTAL_CHANGES_SQL),
    (jobs.blocklist_token_filter, jobs.BLOCKLIST_TOKEN_FILTER_SQL),
    (jobs.lookup_left_join_tokens, jobs.LOOKUP_LEFT_JOIN_TOKENS_SQL),
    (jobs.blocklist_interval_counts, jobs.BLOCKLIST_INTERVAL_COUNTS_SQL),
    (jobs.blocklist_hit_counts, jobs.BLOCKLIST_HIT_COUNTS_SQL),
    (jobs.word_count_preview, jobs.WORD_COUNT_PREVIEW_SQL),
    (jobs.top_words_per_day, jobs.TOP_WORDS_PER_DAY_SQL),
    (jobs.word_first_last_seen, jobs.WORD_FIRST_LAST_SEEN_SQL),
    (jobs.oversized_token_report, jobs.OVERSIZED_TOKEN_REPORT_SQL),
    (jobs.approx_heavy_hitters_per_day, jobs.APPROX_HEAVY_HITTERS_PER_DAY_SQL),
    (jobs.trending_words, jobs.TRENDING_WORDS_SQL),
    (jobs.new_vocabulary, jobs.NEW_VOCABULARY_SQL),
    (jobs.late_count_restatement, jobs.LATE_COUNT_RESTATEMENT_SQL),
    (jobs.expiring_word_totals, jobs.EXPIRING_WORD_TOTALS_SQL),
    (jobs.file_ingest_audit, jobs.FILE_INGEST_AUDIT_SQL),
    (jobs.late_lines, jobs.LATE_LINES_SQL),
    (jobs.relanded_file_detection, jobs.RELANDED_FILE_DETECTION_SQL),
    (jobs.deduplicated_word_counts, jobs.DEDUPLICATED_WORD_COUNTS_SQL),
    (jobs.saved_state_resumed_totals, jobs.SAVED_STATE_RESUMED_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = os.path.join(data_root(), folder)
    df = job(spark, root)
    names, expected = duck_rows(duck_for(root), sql)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, job.__name__)
