"""Stream jobs on four small landed files: per-batch output, totals, state, windows and restart."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from tallyline.streaming import jobs

# Four landed files (times in seconds after 2024-01-01 00:00:00 UTC); the third is empty.
BATCHES = [
    [(1, 0.5, "a,b,a"), (2, 0.5, "c")],
    [(1, 2.5, "b,!,?,b")],
    [],
    [(1, 6.5, "a")],
]


def _land(folder: str, files, first_mtime: int = 1_700_000_000) -> None:
    os.makedirs(folder, exist_ok=True)
    existing = len(os.listdir(folder))
    for i, lines in enumerate(files):
        path = os.path.join(folder, f"{existing + i:04d}.json")
        with open(path, "w", encoding="utf-8") as out:
            for line_no, seconds, line in lines:
                ts = f"2024-01-01T00:00:{int(seconds):02d}.{int(round(seconds % 1 * 1e6)):06d}Z"
                out.write(json.dumps({"line_no": line_no, "ts": ts, "line": line}) + "\n")
        stamp = first_mtime + existing + i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def landed():
    root = tempfile.mkdtemp(prefix="tallyline-stream-")
    _land(os.path.join(root, "landing"), BATCHES)
    return root


def _by_batch(df, value="count"):
    out = {}
    for r in df.collect():
        out.setdefault(r.batch_id, {})[r.word] = r[value]
    return out


def test_per_batch_counts_sql_and_blocklist(spark, landed):
    landing = os.path.join(landed, "landing")
    counted = _by_batch(jobs.file_batch_word_counts(spark, landing, os.path.join(landed, "counts")))
    assert counted == {0: {"a": 2, "b": 1, "c": 1}, 1: {"b": 2, "!": 1, "?": 1}, 3: {"a": 1}}
    totals = _by_batch(jobs.batch_sql_word_counts(spark, landing, os.path.join(landed, "sql")), "total")
    assert totals == counted
    blocklist = spark.createDataFrame([("!", True), ("?", True)], "word STRING, blocked BOOLEAN")
    kept = _by_batch(jobs.per_batch_blocklist_counts(spark, landing, os.path.join(landed, "kept"), blocklist))
    assert kept == {0: {"a": 2, "b": 1, "c": 1}, 1: {"b": 2}, 3: {"a": 1}}


def test_files_dealt_over_folders_keep_their_batches(spark, landed):
    folders = [os.path.join(landed, "dealt", str(i)) for i in range(3)]
    work = os.path.join(landed, "dealt-job")
    for i, lines in enumerate(BATCHES):
        _land(folders[i % 3], [lines], 1_700_000_000 + i)
    counted = _by_batch(jobs.file_batch_word_counts(spark, folders, work))
    assert counted == {0: {"a": 2, "b": 1, "c": 1}, 1: {"b": 2, "!": 1, "?": 1}, 3: {"a": 1}}
    _land(folders[4 % 3], [[(1, 8.5, "d")]], 1_700_000_100)
    assert _by_batch(jobs.file_batch_word_counts(spark, folders, work)) == counted | {4: {"d": 1}}
    commits = [os.listdir(os.path.join(work, "checkpoint", str(i), "commits")) for i in range(3)]
    assert [sum(not name.startswith(".") for name in names) for names in commits] == [2, 2, 1]


def test_previews_and_arrival_batches(spark, landed):
    landing = os.path.join(landed, "landing")
    previews = jobs.batch_previews(spark, landing, os.path.join(landed, "previews"))
    got = sorted((r.batch_id, r.rank, r.word, r["count"]) for r in previews.collect())
    assert got == [(0, 1, "a", 2), (0, 2, "b", 1), (0, 3, "c", 1),
                   (1, 1, "b", 2), (1, 2, "!", 1), (1, 3, "?", 1), (3, 1, "a", 1)]
    arrivals = jobs.arrival_time_batch_counts(spark, landing, os.path.join(landed, "arrivals")).collect()
    assert sorted((r.batch_id, r.word, r["count"]) for r in arrivals) == [
        (0, "a", 2), (0, "b", 1), (0, "c", 1), (1, "!", 1), (1, "?", 1), (1, "b", 2), (3, "a", 1)]
    stamps = {r.batch_id: r.ts for r in arrivals}
    assert sorted(stamps) == [0, 1, 3]
    assert stamps[0] <= stamps[1] <= stamps[3]


def test_result_rows_carry_the_time_their_file_landed(spark, landed):
    landing = os.path.join(landed, "copied")
    os.makedirs(landing)
    files = [("2024-01-01T00:00:01.999999Z", "a,a,"), ("2024-01-01T00:00:01.000000Z", "a," + "x" * 256), (None, "b")]
    for i, (landed_at, line) in enumerate(files):
        path = os.path.join(landing, f"{i}.json")
        with open(path, "w", encoding="utf-8") as out:
            out.write(json.dumps({"line_no": 1, "ts": None, "line": line, "landed_at": landed_at}) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    rows = jobs.arrival_result_rows(spark, landing, os.path.join(landed, "rows")).collect()
    second = 1_704_067_202_000
    assert sorted(map(tuple, rows)) == [(1_700_000_003_000, "b", 1), (second, "a", 1), (second, "a", 2)]


def test_rows_behind_the_watermark_are_dropped(spark):
    root = tempfile.mkdtemp(prefix="tallyline-late-")
    landing = os.path.join(root, "landing")
    _land(landing, [[(1, 1, "a")], [(1, 50, "b")], [(1, 52, "b")], [(1, 1, "late"), (2, 53, "c")], [(1, 59, "d")]])
    closed = jobs.watermarked_window_counts(spark, landing, os.path.join(root, "job"), delay="5 seconds", state_partitions=2)
    words = {r.word for r in closed.collect()}
    assert "a" in words and "late" not in words


def test_totals_state_and_restart(spark, landed):
    landing = os.path.join(landed, "landing")
    work = os.path.join(landed, "totals")
    first = {r.word: r["count"] for r in jobs.streaming_word_totals(spark, landing, work).collect()}
    assert first == {"a": 3, "b": 3, "c": 1, "!": 1, "?": 1}
    state = {r.word: (r["count"], r.last_batch_id)
             for r in jobs.custom_state_word_totals(spark, landing, os.path.join(landed, "state")).collect()}
    assert state == {"a": (3, 3), "b": (3, 1), "c": (1, 0), "!": (1, 1), "?": (1, 1)}

    _land(landing, [[(1, 8.5, "c,d")]])
    second = {r.word: r["count"] for r in jobs.streaming_word_totals(spark, landing, work).collect()}
    assert second == {"a": 3, "b": 3, "c": 2, "d": 1, "!": 1, "?": 1}
    commits = sorted(os.listdir(os.path.join(work, "checkpoint", "commits")))
    assert [c for c in commits if not c.startswith(".")] == ["0", "1", "2", "3", "4"]


def test_watermarked_windows_emit_closed_windows(spark, landed):
    landing = os.path.join(landed, "landing")
    df = jobs.watermarked_window_counts(spark, landing, os.path.join(landed, "windows"), delay="0 seconds")
    got = {}
    for r in df.collect():
        got.setdefault(r.ts - 1_704_067_200_000, {})[r.word] = r["count"]
    assert got == {
        2000: {"a": 2, "b": 1, "c": 1},
        4000: {"a": 2, "b": 3, "c": 1, "!": 1, "?": 1},
        6000: {"b": 2, "!": 1, "?": 1},
    }


def test_saved_totals_can_be_read_from_the_checkpoint(spark, landed):
    from tallyline.streaming.totals import read_saved_totals

    landing = os.path.join(landed, "landing")
    work = os.path.join(landed, "saved")
    jobs.streaming_word_totals(spark, landing, work)
    saved = {r.word: r["count"] for r in read_saved_totals(spark, os.path.join(work, "checkpoint")).collect()}
    assert saved == {"a": 3, "b": 3, "c": 1, "!": 1, "?": 1}


def test_managed_offset_counts_write_counts_and_ledger(spark):
    import datetime as dt

    from tallyline.operators.records import RECORD_SCHEMA
    from tallyline.sources.kafka import record_files_stream

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    root = tempfile.mkdtemp(prefix="tallyline-records-")
    folder = os.path.join(root, "records")
    first = [(None, b"a,b", "t1", 0, 0, t0, 0), (None, None, "t1", 0, 1, t0, 0), (None, b"b", "t2", 0, 7, t0, 0)]
    second = [(None, b"a", "t1", 0, 4, t0, 0), (None, b"a", "t1", 0, 4, t0, 0), (None, b"a", "t1", 1, 0, t0, 0)]
    spark.createDataFrame(first, RECORD_SCHEMA).coalesce(1).write.parquet(folder)
    work = os.path.join(root, "job")
    jobs.managed_offset_counts(spark, record_files_stream(spark, folder), work)
    spark.createDataFrame(second, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    counts, ledger = jobs.managed_offset_counts(spark, record_files_stream(spark, folder), work)
    assert sorted((r.batch_id, r.word, r["count"]) for r in counts.collect()) == [
        (0, "a", 1), (0, "b", 2), (1, "a", 2)]
    assert sorted((r.batch_id, r.topic, r.partition, r.from_offset, r.until_offset, r.records)
                  for r in ledger.collect()) == [
        (0, "t1", 0, 0, 2, 2), (0, "t2", 0, 7, 8, 1), (1, "t1", 0, 4, 5, 1), (1, "t1", 1, 0, 1, 1)]


def test_replayed_batch_replaces_its_folder(spark, landed):
    landing = os.path.join(landed, "landing")
    work = os.path.join(landed, "replay")
    before = sorted(tuple(r) for r in jobs.batch_output_folders(spark, landing, work).collect())
    folders = sorted(d for d in os.listdir(os.path.join(work, "counts")) if d.startswith("batch_id="))
    assert folders == ["batch_id=0", "batch_id=1", "batch_id=2", "batch_id=3"]
    # Simulate a crash after batch 3 wrote its output but before it was committed.
    commits = os.path.join(work, "checkpoint", "commits")
    for name in ("3", ".3.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    after = sorted(tuple(r) for r in jobs.batch_output_folders(spark, landing, work).collect())
    assert after == before


def test_totals_resume_from_saved_state(spark, landed):
    landing = os.path.join(landed, "landing")
    saved = spark.createDataFrame([("a", 10), ("z", 5)], "word STRING, count BIGINT")
    got = {r.word: r["count"] for r in jobs.seeded_word_totals(spark, landing, os.path.join(landed, "seeded"),
                                                                saved).collect()}
    assert got == {"a": 13, "b": 3, "c": 1, "!": 1, "?": 1, "z": 5}


def test_totals_that_hide_their_batches_read_many_files_at_once(spark, landed):
    landing, work = os.path.join(landed, "landing"), os.path.join(landed, "moved")
    later = os.path.join(landed, "later")
    _land(later, [[(1, 8.5, "a,d")], [(1, 9.5, "d")]])
    got = {r.word: (r.moved_count, r["count"]) for r in jobs.rescaled_word_totals(spark, landing, later, work, 2, 3).collect()}
    assert got == {"a": (3, 4), "b": (3, 3), "c": (1, 1), "!": (1, 1), "?": (1, 1), "d": (0, 2)}
    for run in ("first", "second"):
        commits = os.listdir(os.path.join(work, run, "checkpoint", "commits"))
        assert [name for name in commits if not name.startswith(".")] == ["0"]


def test_files_read_together_stay_batches_of_their_own(spark, landed):
    landing, work = os.path.join(landed, "landing"), os.path.join(landed, "together")
    # An empty file in the middle, and one that lands before the next run.
    first = {0: {"a": 2, "b": 1, "c": 1}, 1: {"b": 2, "!": 1, "?": 1}, 3: {"a": 1}}
    assert _by_batch(jobs.batch_output_folders(spark, landing, work, together=True)) == first
    _land(landing, [[(1, 8.5, "d")]])
    assert _by_batch(jobs.batch_output_folders(spark, landing, work, together=True)) == first | {4: {"d": 1}}
    folders = sorted(d for d in os.listdir(os.path.join(work, "counts")) if d.startswith("batch_id="))
    assert folders == [f"batch_id={i}" for i in range(5)]
    commits = os.path.join(work, "checkpoint", "commits")
    assert sorted(name for name in os.listdir(commits) if not name.startswith(".")) == ["0", "1"]
    # A crash after the output of the second run was written, but before it was committed.
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert _by_batch(jobs.batch_output_folders(spark, landing, work, together=True)) == first | {4: {"d": 1}}


def test_jobs_give_the_same_rows_for_files_read_together(spark, landed):
    landing = os.path.join(landed, "landing")
    blocklist = spark.createDataFrame([("!", True), ("?", True)], "word STRING, blocked BOOLEAN")
    runs = {
        "previews": lambda work, together: jobs.batch_previews(spark, landing, work, 2, together=together),
        "kept": lambda work, together: jobs.per_batch_blocklist_counts(spark, landing, work, blocklist, together=together),
        "rows": lambda work, together: jobs.arrival_result_rows(spark, landing, work, together=together),
        "times": lambda work, together: jobs.arrival_time_batch_counts(spark, landing, work, together=together).drop("ts"),
    }
    for name, run in runs.items():
        alone, together = (sorted(map(tuple, run(os.path.join(landed, f"{name}-{t}"), t).collect())) for t in (False, True))
        assert alone and together == alone, name
        commits = os.listdir(os.path.join(landed, f"{name}-True", "checkpoint", "commits"))
        assert [c for c in commits if not c.startswith(".")] == ["0"], name


def test_windows_over_files_read_together(spark, landed):
    landing, work = os.path.join(landed, "landing"), os.path.join(landed, "windows-together")
    _land(landing, [[]])
    first = {0: {"a": 2, "b": 1, "c": 1}, 1: {"a": 2, "b": 3, "c": 1, "!": 1, "?": 1}, 2: {"b": 2, "!": 1, "?": 1}, 3: {"a": 1}, 4: {"a": 1}}
    assert _by_batch(jobs.arrival_window_word_counts(spark, landing, work, together=True)) == first
    _land(landing, [[(1, 8.5, "d")], [(1, 9.5, "d,e")]])
    later = _by_batch(jobs.arrival_window_word_counts(spark, landing, work, 3, together=True))
    assert later == first | {5: {"a": 1, "d": 1}, 6: {"d": 2, "e": 1}}
    commits = os.listdir(os.path.join(work, "checkpoint", "commits"))
    assert sorted(c for c in commits if not c.startswith(".")) == ["0", "1"]


def test_every_file_read_together_has_a_view_and_a_query_of_its_own(spark, landed):
    folders = [os.path.join(landed, "in turn", str(i)) for i in range(2)]
    files = [*BATCHES, [(1, 8.5, "d")], [(1, 9.5, "a,d,d")]]
    for i, lines in enumerate(files):
        _land(folders[i % 2], [lines], 1_700_000_000 + i)
    # The number of rows tells apart queries that saw one batch from those that saw several; an empty batch has a query, too.
    query = "SELECT 'rows' AS word, count(*) AS total FROM words UNION ALL SELECT word, count(*) FROM words GROUP BY word"
    work = os.path.join(landed, "sql-together")
    expected = {
        0: {"rows": 4, "a": 2, "b": 1, "c": 1}, 1: {"rows": 4, "b": 2, "!": 1, "?": 1}, 2: {"rows": 0},
        3: {"rows": 1, "a": 1}, 4: {"rows": 1, "d": 1}, 5: {"rows": 3, "a": 1, "d": 2},
    }
    assert _by_batch(jobs.batch_sql_word_counts(spark, folders, work, query, together=True), "total") == expected
    _land(folders[0], [[(1, 10.5, "e")]], 1_700_000_100)
    later = jobs.batch_sql_word_counts(spark, folders, work, query, together=True)
    assert _by_batch(later, "total") == expected | {6: {"rows": 1, "e": 1}}
    assert later.count() == 18
    assert sorted(n for n in os.listdir(os.path.join(work, "sql")) if "=" in n) == ["run=0", "run=1", "run=2"]


def _commits(work):
    return sorted(name for name in os.listdir(os.path.join(work, "checkpoint", "commits")) if not name.startswith("."))


def test_custom_state_takes_a_step_for_every_file_read_together(spark, landed):
    landing, work = os.path.join(landed, "landing"), os.path.join(landed, "state-together")
    state = {r.word: (r["count"], r.last_batch_id)
             for r in jobs.custom_state_word_totals(spark, landing, work, 2, together=True).collect()}
    assert state == {"a": (3, 3), "b": (3, 1), "c": (1, 0), "!": (1, 1), "?": (1, 1)}
    steps = spark.read.parquet(os.path.join(work, "changes")).where("word = 'a'").collect()
    assert sorted((r.batch_id, r["count"]) for r in steps) == [(0, 2), (3, 3)]
    assert _commits(work) == ["0"]


def test_files_read_together_each_emit_the_full_table_of_totals(spark, landed):
    landing, work = os.path.join(landed, "landing"), os.path.join(landed, "totals-together")
    first = {"a": 2, "b": 1, "c": 1}
    second = first | {"b": 3, "!": 1, "?": 1}
    last = second | {"a": 3}
    assert {r.word: r["count"] for r in jobs.streaming_word_totals(spark, landing, work, 2, together=True).collect()} == last
    tables = {}
    for r in spark.read.parquet(os.path.join(work, "totals")).collect():
        tables.setdefault(r.version, {})[r.word] = r["count"]
    assert tables == {0: first, 1: second, 2: second, 3: last}
    assert _commits(work) == ["0"]


def test_totals_of_files_read_together_go_on_after_a_restart(spark, landed):
    landing, work = os.path.join(landed, "landing"), os.path.join(landed, "restart-together")

    def run():
        return {r.word: r["count"] for r in jobs.streaming_word_totals(spark, landing, work, 2, together=True).collect()}

    first = run()
    # A run without new files, then one that brings only an empty file, then one with lines.
    assert run() == first
    _land(landing, [[]])
    assert run() == first
    _land(landing, [[(1, 8.5, "c,d")]])
    second = first | {"c": 2, "d": 1}
    assert run() == second
    # A crash after the last output was written, but before it was committed.
    done = _commits(work)[-1]
    for name in (done, f".{done}.crc"):
        if os.path.exists(os.path.join(work, "checkpoint", "commits", name)):
            os.remove(os.path.join(work, "checkpoint", "commits", name))
    assert run() == second
