"""Counting each record once on a stream, with state that stays small.

A topic's partition numbers its records, so the records seen so far are mostly
one unbroken run of offsets.  The state keeps runs, not records: one entry per
partition and block of :data:`BLOCK_OFFSETS` offsets, holding the runs seen in
that block.  A block read in order has a single run, and so has one whose late
records have all arrived.  Copies are recognised at any distance, because
no entry expires.

A partition with most of the records is spread over its blocks, and no task
needs more than one block's runs and new records at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyline.operators.records import RECORD_KEY

BLOCK_OFFSETS = 100_000

# Runs as little-endian 64-bit integers: all first offsets, then all offsets after the last.
RUNS_STATE_SCHEMA = "runs BINARY"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OffsetRuns:
    """A set of offsets, kept as sorted runs that neither overlap nor touch."""

    def __init__(self, raw: bytes = b""):
        self._starts, self._ends = np.frombuffer(raw, dtype="<i8").reshape(2, -1)

    def __len__(self) -> int:
        return len(self._starts)

    def to_bytes(self) -> bytes:
        return np.concatenate([self._starts, self._ends]).tobytes()

    def contains(self, offsets: np.ndarray) -> np.ndarray:
        """Whether each offset is in the set."""
        if not len(self):
            return np.zeros(len(offsets), dtype=bool)
        run = np.searchsorted(self._starts, offsets, side="right") - 1
        return (run >= 0) & (offsets < self._ends[run])

    def add(self, offsets: np.ndarray) -> None:
        """Add offsets that are not in the set yet."""
        if not len(offsets):
            return
        starts = np.sort(np.concatenate([self._starts, offsets]))
        ends = np.sort(np.concatenate([self._ends, offsets + 1]))
        # Runs are disjoint, so the n-th start belongs to the n-th end; a run that begins where another ends joins it.
        apart = starts[1:] != ends[:-1]
        self._starts, self._ends = starts[np.append(True, apart)], ends[np.append(apart, True)]


def keep_unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block whose offset has not occurred before; the state remembers them."""
    runs = OffsetRuns(bytes(state.get[0]) if state.exists else b"")
    for pdf in batches:
        rows = pdf.drop_duplicates("offset")
        rows = rows[~runs.contains(rows["offset"].to_numpy(dtype="int64"))]
        if len(rows):
            runs.add(rows["offset"].to_numpy(dtype="int64"))
            yield rows.drop(columns="__block")
    state.update((runs.to_bytes(),))


def unseen_records(records: DataFrame) -> DataFrame:
    """Each record of a stream once, by topic, partition and offset, across batches and restarts.

    Columns pass through Python, so select only those that are needed.  Times
    travel as whole microseconds, which do not depend on a time zone.
    """
    times = [field.name for field in records.schema.fields if isinstance(field.dataType, T.TimestampType)]
    plain = records.select(*[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in records.columns])
    blocks = plain.withColumn("__block", F.floor(F.col("offset") / BLOCK_OFFSETS))
    topic, partition, _ = RECORD_KEY
    kept = blocks.groupBy(topic, partition, "__block").applyInPandasWithState(
        keep_unseen, plain.schema, RUNS_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return kept.select(*[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in records.columns])
