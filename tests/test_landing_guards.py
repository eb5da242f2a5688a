"""Landing, resuming and reading back: raw payloads, topic names, start offsets, unreadable tables."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from tallyline.operators import offsets
from tallyline.operators.records import RECORD_SCHEMA
from tallyline.plans import kafka
from tallyline.session import work_root
from tallyline.sinks.tables import read_output
from tallyline.streaming import jobs
from tallyline.streaming.totals import combine_words

TIME = dt.datetime(2026, 3, 2, 1)


def records(spark, rows):
    """Records of made-up payloads: (value, topic, partition, offset)."""
    return spark.createDataFrame([(None, v, t, p, o, TIME, 0) for v, t, p, o in rows], RECORD_SCHEMA)


def test_landing_keeps_topic_text_and_bad_bytes_across_a_restart(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "job")
    records(spark, [(b"a,b", "007", 0, 1), (b"\xff\x00x", "007", 0, 2), (None, "007", 0, 3)]).write.parquet(source)
    jobs.land_records(spark, source, work)
    records(spark, [(b"a,b", "007", 0, 1), (b"c", "007", 0, 4)]).write.mode("append").parquet(source)
    landed = jobs.land_records(spark, source, work).orderBy("offset").collect()
    assert [(r.topic, r.offset, r.valid) for r in landed] == [("007", 1, True), ("007", 2, False), ("007", 3, False), ("007", 4, True)]
    refused = spark.read.parquet(f"{work}/quarantine").orderBy("offset").collect()
    assert [None if r.value is None else bytes(r.value) for r in refused] == [b"\xff\x00x", None]


def test_start_offsets_name_every_partition_with_records(spark):
    rows = records(spark, [(b"a", "b", 10, 5), (b"a", "b", 2, 5), (b"a", "b", 2, 5), (b"a", 'q"', 0, 1)])
    ledger = spark.createDataFrame([("b", 2, 40), ("b", 2, 50), ("gone", 0, 9)], "topic string, partition int, until_offset long")
    assert offsets.starting_offsets(ledger, rows).first()[0] == '{"b":{"2":50,"10":-2},"q\\"":{"0":-2}}'
    assert json.loads(offsets.starting_offsets(ledger, rows.limit(0)).first()[0]) == {}


def test_capped_batches_take_25_records_of_each_partition(spark, tmp_path):
    rows = [(b"x", "a", 0, o) for o in range(0, 120, 2)] + [(b"x,y", "a", 1, o) for o in range(30)] + [(b"x", "a", 0, 0)]
    records(spark, rows).write.parquet(str(tmp_path / "kafka_records.parquet"))
    got = {(r.batch_id, r.ts - kafka.FIRST_BATCH_MS, r.word): r["count"] for r in kafka.kafka_arrival_batch_counts(spark, str(tmp_path)).collect()}
    assert got == {(0, 0, "x"): 50, (0, 0, "y"): 25, (1, 5000, "x"): 30, (1, 5000, "y"): 5, (2, 10000, "x"): 10}


def test_frequent_word_reaches_its_state_as_one_row_per_batch():
    got = pd.concat(combine_words(iter([pd.DataFrame({"word": ["a"] * 10_000 + ["b"]}), pd.DataFrame({"word": []})])))
    assert sorted(zip(got["word"], got["n"])) == [("a", 10_000), ("b", 1)]


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_output(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_output(spark, str(tmp_path / "bad.parquet"), "a int").collect()


def test_cluster_session_needs_a_shared_folder():
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(Session())
