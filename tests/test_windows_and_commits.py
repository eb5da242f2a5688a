"""Windows built from panes, moved state, and counts saved together with their offsets."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tallyline.operators.counts import expiring_totals, pane_window_counts, sliding_counts
from tallyline.operators.records import RECORD_SCHEMA
from tallyline.operators.tokenize import explode_tokens
from tallyline.plans import kafka
from tallyline.streaming import jobs
from tests.test_streams import _land

TIME = dt.datetime(2026, 3, 2, 1)


@pytest.mark.parametrize("length, slide", [(2, 2), (4, 2), (200, 2)])
def test_pane_windows_equal_sliding_windows(spark, length, slide):
    rng = random.Random(length)
    rows = [(rng.choice("aab"), TIME + dt.timedelta(seconds=rng.choice([0.5, 1, 60, 900]) * rng.randint(0, 30))) for _ in range(300)]
    tokens = spark.createDataFrame(rows + [("a", None)], "word string, ts timestamp")
    got = sorted(map(tuple, pane_window_counts(tokens, "ts", length, slide).collect()))
    assert got == sorted(map(tuple, sliding_counts(tokens, "ts", length, slide).collect()))


@pytest.mark.parametrize("length", [2, 3])
def test_arrival_windows_hold_the_last_files_across_a_restart(spark, tmp_path, length):
    files = ["a,b", "a", "c,c", "", "b"]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "job")
    _land(landing, [[(1, 1, line)] for line in files[:2]])
    jobs.arrival_window_word_counts(spark, landing, work, length)
    _land(landing, [[(1, 1, line)] for line in files[2:]])
    got = {(r.batch_id, r.word): r["count"] for r in jobs.arrival_window_word_counts(spark, landing, work, length).collect()}
    expected = {}
    for at in range(len(files)):
        for word, n in Counter(w for line in files[max(0, at - length + 1) : at + 1] for w in line.split(",")).items():
            expected[at, word] = n
    assert got == expected


def test_idle_words_lose_their_total_and_leave_the_state(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "job")
    files = [[(1, 1, "a,b"), (2, 3, "a")], [(1, 8, "a"), (2, 9, "b")], [(1, 30, "end")]]
    _land(landing, files)
    got = jobs.expired_word_totals(spark, landing, work, max_idle_seconds=5, delay="1 second", state_partitions=2)
    tokens = explode_tokens(spark.read.schema("ts timestamp, line string").json(landing), "line", keep=("ts",))
    expected = expiring_totals(tokens, "ts", 5_000_000).where("word != 'end'").select(got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() == 3  # a's pause of exactly 5 seconds keeps its total
    left = spark.read.format("statestore").load(f"{work}/checkpoint")
    assert left.count() == 1


def test_totals_continue_after_their_state_moves(spark, tmp_path):
    _land(str(tmp_path / "earlier"), [[(1, 1, "a,b")], [(1, 1, "a")]])
    _land(str(tmp_path / "later"), [[(1, 1, "a,c")]])
    rows = jobs.rescaled_word_totals(spark, str(tmp_path / "earlier"), str(tmp_path / "later"), str(tmp_path / "job"), 2, 5)
    assert sorted(map(tuple, rows.collect())) == [("a", 2, 3), ("b", 1, 1), ("c", 0, 1)]


def test_partition_commits_continue_from_saved_ranges(spark, tmp_path):
    """Made-up records: one partition with gaps and a copy, one shorter, one that appears later."""

    def land(rows):
        records = spark.createDataFrame([(None, v, "t", p, o, TIME, 0) for v, p, o in rows], RECORD_SCHEMA)
        records.write.mode("append").parquet(str(tmp_path / "kafka_records.parquet"))

    land([(b"x,y", 0, o) for o in [*range(10, 110, 2), 10]] + [(None, 1, o) for o in range(30)])
    out = str(tmp_path / "out")
    first = [(0, 0, 10, 59, 25, 50), (0, 1, 0, 25, 25, 0), (1, 0, 59, 109, 25, 50), (1, 1, 25, 30, 5, 0)]

    def commits():
        rows = kafka.kafka_partition_commits(spark, str(tmp_path), out).drop("topic").collect()
        return sorted(map(tuple, rows))

    assert commits() == first
    assert commits() == first
    land([(b"z", 2, 7), (b"z,z", 1, 30)])
    assert commits() == first + [(2, 0, 109, 109, 0, 0), (2, 1, 30, 31, 1, 2), (2, 2, 7, 8, 1, 1)]
