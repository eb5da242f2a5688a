"""The daily report over both feeds against a plain count, and its rerun."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tallyline.functions.tokens import normalize_word_value
from tallyline.plans.reports import daily_word_report
from tallyline.plans.text_lines import RELANDED_FILE_DETECTION_SQL
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_report_counts_both_feeds_once(spark, tmp_path, folder):
    root = os.path.join(data_root(), folder)
    con = duck_for(root)
    landed = con.execute(
        f"SELECT strftime(ts, '%Y-%m-%d'), line FROM text_lines WHERE ts IS NOT NULL "
        f"AND file_name NOT IN (SELECT file_name FROM ({RELANDED_FILE_DETECTION_SQL}))"
    ).fetchall()
    sent = con.execute(
        "SELECT strftime(timestamp, '%Y-%m-%d'), value FROM "
        '(SELECT DISTINCT topic, partition, "offset", timestamp, value FROM kafka_records) WHERE value IS NOT NULL'
    ).fetchall()
    listed = {normalize_word_value(w) for w, in con.execute("SELECT word FROM blocklist").fetchall()}
    counts = [Counter(), Counter()]
    for counter, rows in zip(counts, (landed, [(d, bytes(v).decode("utf-8", "replace")) for d, v in sent])):
        for day, line in rows:
            for token in line.split(","):
                word = normalize_word_value(token)
                if word and word not in listed:
                    counter[day, word] += 1
    expected = [(*key, counts[0][key], counts[1][key]) for key in counts[0].keys() | counts[1].keys()]
    out = str(tmp_path / "report")
    for _ in range(2):
        assert_same_rows(spark_rows(daily_word_report(spark, root, out)), expected, "daily report")
