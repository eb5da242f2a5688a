"""A capped stream reads few records per partition and batch, restarts where it was, and keeps a ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyline.operators.offsets import ledger_integrity
from tallyline.operators.records import RECORD_SCHEMA
from tallyline.plans import kafka
from tallyline.sources.capped import arrange_export
from tallyline.streaming import batches, jobs
from tallyline.streaming.progress import offset_ranges

TIME = dt.datetime(2026, 3, 2, 1)


def export(spark, folder):
    """Made-up records: a long partition with gaps and copies, and a short one whose last payload is no text."""
    rows = [(b"x,%d" % (o % 3), "a", 0, o) for o in [*range(10, 170, 2), 10, 12]] + [(b"y", "b", 7, o) for o in range(30)] + [(None, "b", 7, 30)]
    records = spark.createDataFrame([(None, v, t, p, o, TIME, 0) for v, t, p, o in rows], RECORD_SCHEMA)
    records.write.parquet(f"{folder}/kafka_records.parquet")
    arrange_export(records, f"{folder}/export")


def test_capped_stream_equals_planned_batches_across_a_failure(spark, tmp_path, monkeypatch):
    export(spark, str(tmp_path))
    folder, work = f"{tmp_path}/export", f"{tmp_path}/job"
    count = batches.batch_counts

    def failing(out):
        handle = count(out)

        def stop_in_the_third(batch, batch_id):
            if batch_id == 2:
                raise RuntimeError("made-up failure")
            handle(batch, batch_id)

        return stop_in_the_third

    monkeypatch.setattr(batches, "batch_counts", failing)
    with pytest.raises(Exception, match="made-up failure"):
        jobs.capped_record_counts(spark, folder, work, kafka.FIRST_BATCH_MS)
    monkeypatch.setattr(batches, "batch_counts", count)
    assert {r.batch_id for r in spark.read.parquet(f"{work}/ledger").collect()} == {0, 1}

    counts, ledger = jobs.capped_record_counts(spark, folder, work, kafka.FIRST_BATCH_MS)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, kafka.kafka_arrival_batch_counts(spark, str(tmp_path)).collect()))
    rows = {(r.batch_id, r.topic): (r.from_offset, r.until_offset, r.records) for r in ledger.collect()}
    assert rows == {
        (0, "a"): (10, 60, 25), (1, "a"): (60, 110, 25), (2, "a"): (110, 160, 25), (3, "a"): (160, 169, 5),
        (0, "b"): (0, 25, 25), (1, "b"): (25, 31, 6), (2, "b"): (31, 31, 0), (3, "b"): (31, 31, 0),
    }
    assert ledger_integrity(ledger.where("records > 0")).count() == 0

    again, _ = jobs.capped_record_counts(spark, folder, work, kafka.FIRST_BATCH_MS)
    assert again.count() == counts.count()


def test_ranges_of_a_subscription_with_a_new_partition():
    start, end = '{"a": {"0": 5, "10": 7}}', '{"a": {"0": 5, "10": 9, "11": 3}}'
    assert offset_ranges(start, end) == [("a", 0, 5, 5, 0), ("a", 10, 7, 9, 2), ("a", 11, 0, 3, 3)]
