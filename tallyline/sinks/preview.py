"""Previews and per-row outputs.

A preview shows the most frequent words first, ties by word, so the same
input always shows the same rows.  On a stream the console sink prints each
batch's first rows; :func:`preview_table` gives the repeatable form of a
table or a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.counts import top_overall

# Rows a preview shows by default.
PREVIEW_ROWS = 10


def preview_table(counts: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """``(rank, word, count)``: the ``rows`` highest counts, ties by word."""
    return top_overall(counts, rows)


def console_preview(
    stream: DataFrame,
    checkpoint: str,
    rows: int = PREVIEW_ROWS,
    output_mode: str = "complete",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Print the first ``rows`` rows of every batch of ``stream`` to the console."""
    writer = (
        stream.writeStream.format("console")
        .option("numRows", rows)
        .option("truncate", "false")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def for_each_row(stream: DataFrame, handle: Callable[[Row], None], checkpoint: str) -> StreamingQuery:
    """Call ``handle(row)`` on the executors for every output row of ``stream``."""
    return (
        stream.writeStream.foreach(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
