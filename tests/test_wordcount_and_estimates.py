"""Results-table jobs against DuckDB; normalised and estimated counts against Python."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from tallyline.functions.tokens import UNICODE_WHITE_SPACE
from tallyline.plans import text_lines, wordcount
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck_for

SQL_CASES = [
    (wordcount.wordcount_dedup, wordcount.WORDCOUNT_DEDUP_SQL),
    (wordcount.wordcount_daily_rollup, wordcount.WORDCOUNT_DAILY_ROLLUP_SQL),
    (wordcount.wordcount_retry_report, wordcount.WORDCOUNT_RETRY_REPORT_SQL),
    (wordcount.wordcount_upsert_interval_counts, wordcount.WORDCOUNT_UPSERT_INTERVAL_COUNTS_SQL),
    (wordcount.new_interval_rows, wordcount.NEW_INTERVAL_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = os.path.join(data_root(), folder)
    df = job(spark, root)
    names, expected = duck_rows(duck_for(root), sql)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, job.__name__)


def _raw_counts(root):
    con = duck_for(root)
    rows = con.execute(f"SELECT unnest({text_lines.DUCKDB_TOKENS}) FROM text_lines").fetchall()
    return Counter(w for (w,) in rows)


def _normal(word):
    out = unicodedata.normalize("NFC", word).lower().strip(UNICODE_WHITE_SPACE)
    return out or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalized_counts_and_variants(spark, folder):
    root = os.path.join(data_root(), folder)
    raw = _raw_counts(root)
    merged, variants = Counter(), defaultdict(set)
    for word, n in raw.items():
        norm = _normal(word)
        if norm is not None:
            merged[norm] += n
            variants[norm].add(word)
    assert_same_rows(spark_rows(text_lines.normalized_word_counts(spark, root)),
                     list(merged.items()), "normalized")
    expected = [(w, len(v), merged[w]) for w, v in variants.items() if len(v) >= 2]
    assert_same_rows(spark_rows(text_lines.word_case_variants(spark, root)), expected, "variants")


def test_normalizer_edge_cases():
    from tallyline.functions.tokens import normalize_word_value

    # Made-up spellings: decomposed accent, upper case, tab and no-break space edges.
    assert normalize_word_value("Café") == "café"
    assert normalize_word_value("\t Café ") == "café"
    assert normalize_word_value("a b") == "a b"
    assert normalize_word_value(" \t ") is None
    assert normalize_word_value("\x1cA") == "\x1ca"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_meet_their_bounds(spark, folder):
    root = os.path.join(data_root(), folder)
    con = duck_for(root)
    rows = con.execute(
        "SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, "
        f"unnest({text_lines.DUCKDB_TOKENS}) AS word FROM text_lines WHERE ts IS NOT NULL"
    ).fetchall()
    per_day = defaultdict(Counter)
    for day, word in rows:
        per_day[day.isoformat()][word] += 1
    est = dict(spark_rows(text_lines.approx_distinct_words_per_day(spark, root)))
    assert set(est) == set(per_day)
    for day, words in per_day.items():
        assert abs(est[day] - len(words)) <= 0.05 * len(words)
    hitters = {(d, w): c for d, w, c in spark_rows(text_lines.approx_heavy_hitters_per_day(spark, root))}
    for day, words in per_day.items():
        total = sum(words.values())
        for word, n in words.items():
            if n >= 0.01 * total:
                assert (day, word) in hitters
            if n < 0.009 * total:
                assert (day, word) not in hitters
            if (day, word) in hitters:
                assert abs(hitters[(day, word)] - n) <= 0.001 * total
