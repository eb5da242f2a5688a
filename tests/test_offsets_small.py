"""Offset ledger operators on records and ledgers built here, with blocks smaller than a partition."""

from __future__ import annotations

import datetime as dt
import json


from tallyline.operators import offsets
from tallyline.operators.records import RECORD_SCHEMA, record_lines
from tallyline.operators.tokenize import explode_tokens
from tallyline.sources.kafka import kafka_source_options, starting_offsets_json, trigger_record_cap

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _records(spark):
    rows = [
        (b"k", b"a,b", "t1", 0, 0, T0, 0),
        (b"k", None, "t1", 0, 1, T0, 0),
        (None, b"b", "t2", 0, 7, T0, 0),
        (b"k", bytes([0x61, 0xFF, 0x62]), "t1", 0, 4, T0 + dt.timedelta(seconds=6), 0),
        (b"k", bytes([0x61, 0xFF, 0x62]), "t1", 0, 4, T0 + dt.timedelta(seconds=6), 0),
        (None, b"a", "t1", 1, 0, T0 + dt.timedelta(seconds=6), 0),
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _ledger(spark, rows):
    schema = "batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, " \
             "records BIGINT, committed_at TIMESTAMP"
    return spark.createDataFrame([(*r, T0) for r in rows], schema)


def test_resume_after_first_batch(spark):
    recs = _records(spark)
    ledger = _ledger(spark, [(0, "t1", 0, 0, 2, 2), (0, "t2", 0, 7, 8, 1)])
    rest = offsets.remaining_records(recs, ledger)
    assert sorted((r.topic, r.partition, r.offset) for r in rest.collect()) == [("t1", 0, 4), ("t1", 1, 0)]
    words = sorted(r.word for r in explode_tokens(record_lines(rest), "line").collect())
    assert words == ["a", "a�b"]
    nxt = offsets.next_positions(recs).collect()
    spec = starting_offsets_json([(r.topic, r.partition, r.next_offset) for r in nxt])
    assert json.loads(spec) == {"t1": {"0": 5, "1": 1}, "t2": {"0": 8}}
    starts = {(r.topic, r.partition): (r.start_offset, r.from_ledger)
              for r in offsets.start_positions(ledger, recs).collect()}
    assert starts == {("t1", 0): (2, True), ("t1", 1): (0, False), ("t2", 0): (8, True)}


def test_backlog_plan_caps_each_partition(spark):
    rows = [(None, b"x", "t", 0, off, T0, 0) for off in [3, 4, 6, 7, 8, 12, 13]]
    rows += [(None, b"y", "t", 1, off, T0, 0) for off in [0, 1]]
    recs = spark.createDataFrame(rows, RECORD_SCHEMA)
    ledger = _ledger(spark, [(5, "t", 0, 0, 4, 1)])
    rest = offsets.remaining_records(recs, ledger)
    assigned = offsets.assign_backlog_batches(rest, offsets.next_batch_id(ledger), per_partition=2, block_size=2)
    plan = sorted(tuple(r) for r in offsets.backlog_plan(assigned).collect())
    assert plan == [
        (6, "t", 0, 4, 7, 2),
        (6, "t", 1, 0, 2, 2),
        (7, "t", 0, 7, 12, 2),
        (8, "t", 0, 12, 14, 2),
    ]


def test_integrity_rules(spark):
    ledger = _ledger(spark, [
        (0, "t", 0, 0, 25, 25),
        (1, "t", 0, 25, 50, 25),
        (1, "t", 0, 25, 50, 25),
        (2, "t", 0, 60, 60, 0),
        (3, "t", 0, 60, 70, 11),
    ])
    got = sorted((r.batch_id, r.rule) for r in offsets.ledger_integrity(ledger, block_size=2).collect())
    assert got == [(1, "replayed"), (1, "replayed"), (2, "empty_range"), (2, "gap_or_overlap"),
                   (3, "too_many_records")]


def test_reconcile_gaps_retries_and_late(spark):
    late = T0 - dt.timedelta(minutes=30)
    rows = [(None, b"v", "t", 0, off, T0 + dt.timedelta(seconds=off), 0) for off in [0, 1, 2, 5, 6, 9]]
    rows.append((None, b"v", "t", 0, 10, T0 + dt.timedelta(seconds=9), 0))
    rows.append((None, b"w", "t", 0, 11, late, 0))
    recs = spark.createDataFrame(rows, RECORD_SCHEMA)
    ledger = _ledger(spark, [(0, "t", 0, 0, 5, 5), (1, "t", 0, 5, 10, 3), (2, "t", 0, 10, 12, 2)])
    wrong = sorted((r.batch_id, r.records, r.actual)
                   for r in offsets.reconcile_ledger(ledger, recs, block_size=3).collect())
    assert wrong == [(0, 5, 3)]
    gaps = sorted(tuple(r) for r in offsets.offset_gaps(recs, block_size=3).collect())
    assert gaps == [("t", 0, 3, 5, 2), ("t", 0, 7, 9, 2)]
    retries = sorted((r.offset, r.original_offset) for r in offsets.producer_retries(recs, block_size=3).collect())
    assert retries == [(10, 9)]
    late_rows = [(r.offset, r.lateness_us) for r in offsets.late_records(recs, block_size=3).collect()]
    assert late_rows == [(11, (30 * 60 + 9) * 1_000_000)]


def test_source_options():
    options = kafka_source_options("broker:9092", "weblines,applines", group_id="g",
                                   max_offsets_per_trigger=trigger_record_cap(4))
    assert options["subscribe"] == "weblines,applines"
    assert options["maxOffsetsPerTrigger"] == "100"
    assert options["kafka.group.id"] == "g"
