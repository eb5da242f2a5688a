"""A ledger of consumed offsets, taken from the running query itself.

Spark reports every finished batch with the positions before and after it.  The
listener turns them into ledger rows, one per partition of the subscription.
A partition without new records has a row with an empty range, and a failed batch has none.
Ranges are those the source was read by, so they meet without gaps
even where compaction has removed records.

A batch that is replayed replaces its rows.  If the driver is lost after a batch
but before its rows are written, the gap shows in the ledger's integrity check.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tallyline.sinks.tables import replace_batch_folder

RANGE_SCHEMA = "topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, records BIGINT"


def offset_ranges(start: str | None, end: str | None) -> list[tuple[str, int, int, int, int]]:
    """``topic, partition, from, until, records`` between two positions of a message source.

    Positions are ``{topic: {partition: offset}}``, or hold that under
    ``offsets`` and the records read so far under ``records``.  Without such
    counts, every offset counts as a record.  A partition that only the end knows begins at offset 0.
    """
    before, after = (json.loads(text) if text else {} for text in (start, end))
    first, last = (position.get("offsets", position) for position in (before, after))
    read = [position.get("records", own) for position, own in ((before, first), (after, last))]
    rows = []
    for topic, partitions in sorted(last.items()):
        for partition, until in sorted(partitions.items(), key=lambda item: int(item[0])):
            begin = first.get(topic, {}).get(partition, 0)
            records = read[1][topic][partition] - read[0].get(topic, {}).get(partition, 0)
            rows.append((topic, int(partition), begin, until, records))
    return rows


class ProgressLedger(StreamingQueryListener):
    """Writes the offset ranges of each finished batch of the query called ``name`` to ``out``.

    Spark does not report where a new query begins, so ``first`` gives the
    position that its source starts from, as JSON.
    """

    def __init__(self, spark: SparkSession, name: str, out: str, first: str | None = None):
        self._spark, self.name, self._out, self._first = spark, name, out, first
        self._written, self._changed = -1, threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.name:
            return
        rows = []
        for source in progress.sources:
            start = self._first if source.startOffset == "None" else source.startOffset
            if start != source.endOffset:
                rows += offset_ranges(start, source.endOffset)
        if rows:
            ranges = self._spark.createDataFrame(rows, RANGE_SCHEMA).coalesce(1)
            replace_batch_folder(ranges.withColumn("committed_at", F.current_timestamp()), self._out, progress.batchId)
        with self._changed:
            self._written = max(self._written, progress.batchId)
            self._changed.notify_all()

    def onQueryTerminated(self, event) -> None:
        pass

    def wait_for(self, batch_id: int, seconds: float = 60) -> None:
        """Wait until the rows of a finished batch are written; reports arrive a little after the batch."""
        with self._changed:
            if not self._changed.wait_for(lambda: self._written >= batch_id, seconds):
                raise TimeoutError(f"batch {batch_id} was not reported within {seconds} seconds")
