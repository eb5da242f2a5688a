"""Records on a stream count once, and what is remembered of them stays small."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.operators.records import RECORD_SCHEMA
from tallyline.streaming import jobs, seen

TIME = dt.datetime(2026, 3, 2, 1)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 40), max_size=15), max_size=8))
def test_runs_are_a_set_of_offsets(batches):
    runs, known = seen.OffsetRuns(), set()
    for batch in batches:
        offsets = np.array(sorted(batch, key=lambda x: -x), dtype="int64")
        assert runs.contains(offsets).tolist() == [int(x) in known for x in offsets]
        runs.add(offsets[~runs.contains(offsets)])
        known |= batch
        runs = seen.OffsetRuns(runs.to_bytes())
        assert len(runs) == sum(x - 1 not in known for x in known)


def land(spark, folder, ids, copies=1):
    """Made-up records of one topic: a word per record, in two partitions."""
    rows = spark.createDataFrame([(int(i),) for i in ids], "id long").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    rows.select(
        F.lit(None).cast("binary").alias("key"), F.lit("w").cast("binary").alias("value"), F.lit("t").alias("topic"),
        (F.col("id") % 2).cast("int").alias("partition"), F.floor(F.col("id") / 2).alias("offset"), F.lit(TIME).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields]).write.mode("append").parquet(folder)


def test_copies_and_late_records_count_once_across_a_restart(spark, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "job")
    late = {10, 11, 5000}
    land(spark, folder, [i for i in range(100_000) if i not in late])
    assert [tuple(r) for r in jobs.record_word_totals(spark, folder, work, 4).collect()] == [("w", 99_997)]
    land(spark, folder, [*late, *range(99_000, 100_100)], copies=3)
    assert [tuple(r) for r in jobs.record_word_totals(spark, folder, work, 4).collect()] == [("w", 100_100)]
    # One unbroken run per partition is left of 100,100 records.
    state = spark.read.format("statestore").option("operatorId", 1).load(f"{work}/checkpoint")
    assert state.select(F.octet_length("value.groupState.runs")).collect() == [(16,), (16,)]
