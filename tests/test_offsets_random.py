"""Ledger operators against brute force on generated records and ledgers, with tiny blocks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyline.operators import offsets
from tallyline.operators.records import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LEDGER_SCHEMA = ("batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, "
                 "records BIGINT, committed_at TIMESTAMP")


def _generate(seed):
    rng = random.Random(seed)
    records, ledger = [], []
    for topic, partition in [("a", 0), ("a", 1), ("b", 0)]:
        start = rng.randint(0, 50)
        offs = sorted(rng.sample(range(start, start + 120), rng.randint(0, 60)))
        for o in offs:
            row = (None, b"v", topic, partition, o, T0, 0)
            records.append(row)
            if rng.random() < 0.2:
                records.append(row)
        pos = start
        for batch in range(rng.randint(0, 6)):
            lo = pos + rng.choice([0, 0, 0, -3, 4])
            hi = lo + rng.choice([0, 5, 10, 25, -2])
            entry = (batch, topic, partition, lo, hi, rng.randint(0, 30), T0)
            ledger.append(entry)
            if rng.random() < 0.2:
                ledger.append(entry)
            pos = max(hi, pos)
    return records, ledger


@pytest.mark.parametrize("seed", range(4))
def test_reconcile_gaps_and_plan_match_brute_force(spark, seed):
    records, ledger = _generate(seed)
    recs = spark.createDataFrame(records, RECORD_SCHEMA)
    led = spark.createDataFrame(ledger, LEDGER_SCHEMA)
    present = {}
    for _, _, t, p, o, _, _ in records:
        present.setdefault((t, p), set()).add(o)

    expected = set()
    for b, t, p, lo, hi, n, _ in set(ledger):
        actual = len([o for o in present.get((t, p), ()) if lo <= o < hi])
        if actual != n:
            expected.add((b, t, p, lo, hi, n, actual))
    got = {tuple(r) for r in offsets.reconcile_ledger(led, recs, block_size=4).collect()}
    assert got == expected

    gaps = set()
    for (t, p), offs in present.items():
        ordered = sorted(offs)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                gaps.add((t, p, a + 1, b, b - a - 1))
    assert {tuple(r) for r in offsets.offset_gaps(recs, block_size=4).collect()} == gaps

    resume = {}
    for _, t, p, _, hi, _, _ in ledger:
        resume[(t, p)] = max(resume.get((t, p), hi), hi)
    base = max((e[0] for e in ledger), default=-1) + 1
    plan = set()
    for (t, p), offs in present.items():
        rest = sorted(o for o in offs if (t, p) not in resume or o >= resume[(t, p)])
        chunks = [rest[i:i + 3] for i in range(0, len(rest), 3)]
        for k, chunk in enumerate(chunks):
            until = chunks[k + 1][0] if k + 1 < len(chunks) else chunk[-1] + 1
            plan.add((base + k, t, p, chunk[0], until, len(chunk)))
    rows = offsets.remaining_rows(recs, led)
    assigned = offsets.assign_backlog_batches(rows, offsets.next_batch_id(led), per_partition=3, block_size=4)
    assert {tuple(r) for r in offsets.backlog_plan(assigned).collect()} == plan
