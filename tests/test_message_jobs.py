"""Jobs over message records and the ledger, against DuckDB or a Python decoder."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tallyline.operators import offsets
from tallyline.plans import kafka as jobs
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck_for

SQL_CASES = [
    (jobs.kafka_offset_ranges, jobs.KAFKA_OFFSET_RANGES_SQL),
    (jobs.kafka_next_positions, jobs.KAFKA_NEXT_POSITIONS_SQL),
    (jobs.kafka_resume_records, jobs.KAFKA_RESUME_RECORDS_SQL),
    (jobs.ledger_start_positions, jobs.LEDGER_START_POSITIONS_SQL),
    (jobs.rate_limited_backlog_batches, jobs.RATE_LIMITED_BACKLOG_BATCHES_SQL),
    (jobs.ledger_integrity_check, jobs.LEDGER_INTEGRITY_CHECK_SQL),
    (jobs.ledger_vs_records_reconciliation, jobs.LEDGER_VS_RECORDS_RECONCILIATION_SQL),
    (jobs.ledger_replay_guard, jobs.LEDGER_REPLAY_GUARD_SQL),
    (jobs.delivery_audit, jobs.DELIVERY_AUDIT_SQL),
    (jobs.offset_gaps, jobs.OFFSET_GAPS_SQL),
    (jobs.export_duplicate_records, jobs.EXPORT_DUPLICATE_RECORDS_SQL),
    (jobs.producer_retry_duplicates, jobs.PRODUCER_RETRY_DUPLICATES_SQL),
    (jobs.late_records, jobs.LATE_RECORDS_SQL),
    (jobs.hot_key_share, jobs.HOT_KEY_SHARE_SQL),
    (jobs.partition_hourly_ingest, jobs.PARTITION_HOURLY_INGEST_SQL),
    (jobs.invalid_payload_quarantine, jobs.INVALID_PAYLOAD_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = os.path.join(data_root(), folder)
    df = job(spark, root)
    names, expected = duck_rows(duck_for(root), sql)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, job.__name__)


def _java_split(line):
    if line is None:
        return []
    if line == "":
        return [""]
    stripped = line.rstrip(",")
    return stripped.split(",") if stripped else []


def _distinct_records(con):
    rows = con.execute(
        "SELECT DISTINCT topic, partition, \"offset\", value, epoch_us(timestamp) FROM kafka_records"
    ).fetchall()
    return [(t, p, o, None if v is None else bytes(v).decode("utf-8", "replace"), us) for t, p, o, v, us in rows]


def _interval_end(us, seconds):
    n = seconds * 1_000_000
    return (us // n + 1) * seconds * 1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_interval_counts_match_python_decoder(spark, folder):
    root = os.path.join(data_root(), folder)
    recs = _distinct_records(duck_for(root))
    expected = Counter()
    subscribed = Counter()
    for topic, _, _, text, us in recs:
        for word in _java_split(text):
            expected[(_interval_end(us, 5), word)] += 1
            if topic in ("weblines", "applines"):
                subscribed[(_interval_end(us, 5), word)] += 1
    got = spark_rows(jobs.kafka_interval_word_counts(spark, root))
    assert_same_rows(got, [(*k, v) for k, v in expected.items()], "kafka_interval_word_counts")
    overall = Counter()
    for (_, word), n in expected.items():
        overall[word] += n
    assert_same_rows(spark_rows(jobs.kafka_overall_word_counts(spark, root)), list(overall.items()), "overall")
    got = spark_rows(jobs.subscribed_topic_word_counts(spark, root))
    assert_same_rows(got, [(*k, v) for k, v in subscribed.items()], "subscribed_topic_word_counts")


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_payload_windows_blocklist_and_running_totals(spark, folder):
    root = os.path.join(data_root(), folder)
    con = duck_for(root)
    recs = _distinct_records(con)
    listed = {w for (w,) in con.execute("SELECT word FROM blocklist").fetchall()}
    sliding, kept, daily = Counter(), Counter(), Counter()
    day = 86_400_000_000
    last_day = max((us // day + 1) * 86_400_000 for *_, us in recs)
    for _, _, _, text, us in recs:
        for word in _java_split(text):
            end = _interval_end(us, 2)
            sliding[(end, word)] += 1
            sliding[(end + 2000, word)] += 1
            if word not in listed:
                kept[(_interval_end(us, 5), word)] += 1
            daily[((us // day + 1) * 86_400_000, word)] += 1
    assert_same_rows(spark_rows(jobs.kafka_sliding_window_counts(spark, root)),
                     [(*k, v) for k, v in sliding.items()], "sliding")
    assert_same_rows(spark_rows(jobs.kafka_blocklist_interval_counts(spark, root)),
                     [(*k, v) for k, v in kept.items()], "blocklist")
    running = []
    by_word = {}
    for (ts, word), n in daily.items():
        by_word.setdefault(word, {})[ts] = n
    for word, days in by_word.items():
        total, ts = 0, min(days)
        while ts <= last_day:
            total += days.get(ts, 0)
            running.append((ts, word, total))
            ts += 86_400_000
    assert_same_rows(spark_rows(jobs.kafka_running_word_totals(spark, root)), running, "running")


def test_resumed_drain_counts_follow_the_plan(spark, sf001):
    con = duck_for(sf001)
    plan = con.execute(jobs.RATE_LIMITED_BACKLOG_BATCHES_SQL).fetchall()
    recs = {(t, p, o): text for t, p, o, text, _ in _distinct_records(con)}
    expected = Counter()
    for batch_id, topic, partition, lo, hi, _ in plan:
        for (t, p, o), text in recs.items():
            if t == topic and p == partition and lo <= o < hi:
                for word in _java_split(text):
                    expected[(batch_id, word)] += 1
    got = spark_rows(jobs.kafka_ledger_resumed_batch_counts(spark, sf001))
    assert_same_rows(got, [(*k, v) for k, v in expected.items()], "resumed counts")


def test_drain_extends_a_ledger_that_later_runs_can_use(spark, sf001, tmp_path):
    out = str(tmp_path / "drain")
    first = spark_rows(jobs.kafka_ledger_resumed_batch_counts(spark, sf001, out))
    old = jobs.consumer_ledger(spark, sf001)
    columns = [c for c in old.columns if c != "committed_at"]
    new = spark.read.parquet(f"{out}/ledger")
    ranges = spark_rows(new.select(*columns))
    both = old.unionByName(new)
    assert offsets.remaining_rows(jobs.kafka_records(spark, sf001), both).count() == 0
    starts = {r.batch_id for r in new.select("batch_id").distinct().collect()}
    broken = [r for r in offsets.ledger_integrity(both).collect() if r.batch_id in starts]
    assert {r.rule for r in broken} <= {"gap_or_overlap"}
    # A last old batch whose replayed copies disagree breaks continuity whatever follows it.
    assert len(broken) <= len({(r.topic, r.partition) for r in offsets.ledger_integrity(old).where("rule = 'replayed'").collect()})
    assert_same_rows(spark_rows(jobs.kafka_ledger_resumed_batch_counts(spark, sf001, out)), first)
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/ledger").select(*columns)), ranges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_records_are_counted_once_in_their_lowest_failed_batch(spark, folder):
    root = os.path.join(data_root(), folder)
    con = duck_for(root)
    failed, finished = {}, {}
    for b, t, p, lo, hi, done in con.execute(
        "SELECT batch_id, topic, partition, from_offset, until_offset, completed_at IS NOT NULL FROM submitted_ranges "
        "UNION ALL SELECT batch_id, topic, partition, from_offset, until_offset, true FROM consumer_ledger"
    ).fetchall():
        (finished if done else failed).setdefault((t, p), []).append((b, lo, hi))
    expected = Counter()
    for t, p, o, text, _ in _distinct_records(con):
        held = [b for b, lo, hi in failed.get((t, p), []) if lo <= o < hi]
        if held and not any(lo <= o < hi for _, lo, hi in finished.get((t, p), [])):
            expected.update((min(held), word) for word in _java_split(text))
    got = spark_rows(jobs.failed_batch_recovery(spark, root))
    assert_same_rows(got, [(b, w, n) for (b, w), n in expected.items()])
    assert folder == "odd" or got


def test_recovered_ranges_leave_out_what_finished_batches_covered(spark, tmp_path):
    """Made-up ranges: batch 1 failed on offsets 0 to 9, of which batch 2 finished 4 and 5."""
    import datetime as dt

    from tallyline.operators.records import RECORD_SCHEMA

    now = dt.datetime(2026, 3, 2)
    ranges = "batch_id long, topic string, partition int, from_offset long, until_offset long, records long, "
    tables = {
        "kafka_records": spark.createDataFrame([(None, b"a", "t", 0, o, now, 0) for o in range(12)], RECORD_SCHEMA),
        "submitted_ranges": spark.createDataFrame(
            [(1, "t", 0, 0, 10, 10, now, None), (2, "t", 0, 4, 6, 2, now, now)], ranges + "submitted_at timestamp, completed_at timestamp"
        ),
        "consumer_ledger": spark.createDataFrame([], ranges + "committed_at timestamp"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    counts = jobs.failed_batch_recovery(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in counts] == [(1, "a", 8)]
    ledger = spark.read.parquet(f"{tmp_path}/out/ledger").orderBy("from_offset").collect()
    assert [(r.batch_id, r.from_offset, r.until_offset, r.records) for r in ledger] == [(1, 0, 4, 4), (1, 6, 10, 4)]
