"""Block scans against brute force, with blocks small enough that groups span many blocks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyline.operators.ordered import exclusive_running, with_previous, with_rank


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for group in ("a", "b", "hot"):
        n = 400 if group == "hot" else rng.randint(0, 40)
        offsets = rng.sample(range(0, 3 * n + 5), n)
        for off in offsets:
            value = rng.choice([None, rng.randint(-50, 50)])
            rows.append((group, off, value))
    return rows


@pytest.mark.parametrize("block_size,levels", [(1, 2), (3, 2), (7, 2), (1 << 20, 2), (2, 3), (5, 1)])
def test_scans_match_brute_force(spark, block_size, levels):
    rows = _rows(block_size)
    df = spark.createDataFrame(rows, "g STRING, o BIGINT, v BIGINT")
    opts = {"block_size": block_size, "levels": levels}

    ranked = {(r.g, r.o): r.rank for r in with_rank(df, ["g"], "o", **opts).collect()}
    prev = {(r.g, r.o): (r.prev_o, r.prev_v) for r in with_previous(df, ["g"], "o", ["v"], **opts).collect()}
    sums = {(r.g, r.o): r.s for r in exclusive_running(
        df, ["g"], "o", F.coalesce("v", F.lit(0)), "s", "sum", **opts).collect()}
    maxes = {(r.g, r.o): r.m for r in exclusive_running(df, ["g"], "o", "v", "m", "max", **opts).collect()}

    by_group = {}
    for g, o, v in rows:
        by_group.setdefault(g, []).append((o, v))
    for g, items in by_group.items():
        items.sort()
        running_sum, running_max = 0, None
        for i, (o, v) in enumerate(items):
            assert ranked[(g, o)] == i + 1
            assert prev[(g, o)] == ((None, None) if i == 0 else items[i - 1])
            assert sums[(g, o)] == running_sum
            assert maxes[(g, o)] == running_max
            running_sum += v or 0
            if v is not None:
                running_max = v if running_max is None else max(running_max, v)
    assert len(ranked) == len(rows)


def test_rank_with_tiebreak_orders_markers_first(spark):
    rows = [("p", 5, 1), ("p", 5, 0), ("p", 3, 1), ("p", 9, 0)]
    df = spark.createDataFrame(rows, "g STRING, pos BIGINT, kind INT")
    out = exclusive_running(df, ["g"], "pos", F.col("kind").cast("long"), "before", "sum", tiebreak=["kind"],
                            block_size=2)
    got = sorted((r.pos, r.kind, r.before) for r in out.collect())
    assert got == [(3, 1, 0), (5, 0, 1), (5, 1, 1), (9, 0, 2)]
