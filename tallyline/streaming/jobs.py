"""Streaming jobs end to end: a landing folder in, a result table out.

Each job reads a landing folder as a stream (one file per batch for landed
lines), runs until the available input is processed, and returns its output
read back from ``work`` (a folder in the shared work area; the checkpoint
lives under it too).  Calling a job again with the same ``work`` resumes from
the checkpoint and processes only files that landed since.

Jobs that treat every file on its own also take a list of landing folders over
which the files were dealt in turn.  The folders are read side by side, still
one file per batch, so a backlog of many small files takes a fraction of the time.
With ``together``, they read one folder, many files per micro-batch; every file
still is a batch of its own in the output (see ``streaming.backlog``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.tokens import payload_text
from tallyline.operators.lookup import drop_prepared, prepared_blocklist
from tallyline.sinks.tables import read_output, written
from tallyline.sources.capped import CappedReader, capped_stream
from tallyline.sources.kafka import record_files_stream
from tallyline.sources.landed import landed_lines_stream
from tallyline.streaming import backlog, batches, records, seen, totals, windows
from tallyline.streaming.progress import ProgressLedger
from tallyline.streaming.runner import BatchHandler, run_side_by_side, run_to_end, start_batches

COUNTS = "batch_id BIGINT, word STRING, count BIGINT"
TOTALS = "batch_id BIGINT, word STRING, total BIGINT"
PREVIEWS = "batch_id BIGINT, rank INT, word STRING, count BIGINT"
RESULT_ROWS = "batch_id BIGINT, ts BIGINT, word STRING, count BIGINT"
ARRIVALS = "batch_id BIGINT, ts BIGINT, word STRING, count BIGINT"
EXPIRED = "batch_id BIGINT, word STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, count BIGINT"
WINDOWS = "batch_id BIGINT, window_start BIGINT, ts BIGINT, word STRING, count BIGINT"

# Files a batch may hold where the result does not depend on the batches: each batch reads and writes a word's state once.
FILES_PER_BATCH = 5_000


def _checkpoint(work: str) -> str:
    return f"{work}/checkpoint"


def _each_file(
    spark: SparkSession, landing: str | list[str], work: str, handler: BatchHandler,
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream,
) -> None:
    """Run ``handler`` on every landed file; batch ids follow the landing order, however many folders there are."""
    if isinstance(landing, str):
        run_to_end(prepare(landed_lines_stream(spark, landing)), handler, _checkpoint(work))
    else:
        run_side_by_side([prepare(landed_lines_stream(spark, folder)) for folder in landing], handler, _checkpoint(work))


def _backlog(
    spark: SparkSession, landing: str, work: str, out: str, step: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream,
) -> None:
    """Run ``step`` on landed files, many per micro-batch; each file is a batch of its own in ``out``."""
    stream = prepare(landed_lines_stream(spark, landing, FILES_PER_BATCH))
    run_to_end(stream, backlog.every_file(landing, f"{work}/files", out, step), _checkpoint(work))


def file_batch_word_counts(spark: SparkSession, landing: str | list[str], work: str) -> DataFrame:
    """``(batch_id, word, count)``: token counts of every landed file, one file per batch."""
    _each_file(spark, landing, work, batches.batch_counts(f"{work}/counts"))
    return batches.read_batches(spark, f"{work}/counts", ["batch_id", "word", "count"], COUNTS)


def batch_output_folders(spark: SparkSession, landing: str | list[str], work: str, together: bool = False) -> DataFrame:
    """Per-batch counts written to one folder per batch, all folders read back."""
    if not together:
        return file_batch_word_counts(spark, landing, work)
    handler = backlog.every_file(landing, f"{work}/files", f"{work}/counts", batches.file_counts, folders=True)
    run_to_end(landed_lines_stream(spark, landing, FILES_PER_BATCH), handler, _checkpoint(work))
    backlog.add_empty_batches(spark, f"{work}/files", f"{work}/counts", COUNTS)
    return batches.read_batches(spark, f"{work}/counts", ["batch_id", "word", "count"], COUNTS)


def batch_sql_word_counts(
    spark: SparkSession, landing: str | list[str], work: str, query: str = batches.WORD_TOTALS_SQL, together: bool = False
) -> DataFrame:
    """``(batch_id, word, total)``: a SQL query over each batch's view of words.

    With ``together``, ``landing`` is a list of folders, each read several files at a time.
    """
    if together:
        streams = [landed_lines_stream(spark, folder, batches.VIEWS_PER_WRITE) for folder in landing]
        handler = batches.every_sql(landing, f"{work}/files", f"{work}/sql", query)
        run_side_by_side(streams, handler, _checkpoint(work), batches.SMALL_QUERIES)
    else:
        _each_file(spark, landing, work, batches.batch_sql(f"{work}/sql", query))
    return batches.read_batches(spark, f"{work}/sql", ["batch_id", "word", "total"], TOTALS)


def per_batch_blocklist_counts(
    spark: SparkSession, landing: str | list[str], work: str, blocklist: DataFrame, together: bool = False
) -> DataFrame:
    """``(batch_id, word, count)`` of the tokens each batch keeps after the blocklist step."""
    prepared = prepared_blocklist(blocklist)

    def unlisted(tokens: DataFrame) -> DataFrame:
        return drop_prepared(tokens, prepared)

    try:
        if together:
            _backlog(spark, landing, work, f"{work}/counts", lambda lines: batches.file_counts(lines, unlisted))
        else:
            _each_file(spark, landing, work, batches.batch_counts(f"{work}/counts", unlisted))
    finally:
        prepared[0].unpersist()
    return batches.read_batches(spark, f"{work}/counts", ["batch_id", "word", "count"], COUNTS)


def batch_previews(
    spark: SparkSession, landing: str | list[str], work: str, rows: int = 10, together: bool = False
) -> DataFrame:
    """``(batch_id, rank, word, count)``: the preview of every batch."""
    if together:
        _backlog(spark, landing, work, f"{work}/previews", lambda lines: batches.file_previews(lines, rows))
    else:
        _each_file(spark, landing, work, batches.batch_previews(f"{work}/previews", rows))
    return batches.read_batches(spark, f"{work}/previews", ["batch_id", "rank", "word", "count"], PREVIEWS)


def arrival_time_batch_counts(spark: SparkSession, landing: str | list[str], work: str, together: bool = False) -> DataFrame:
    """``(batch_id, ts, word, count)`` with ``ts`` the time at which the batch was read; files read together share it."""
    if together:
        _backlog(spark, landing, work, f"{work}/counts", batches.file_time_counts, batches.with_batch_time)
    else:
        _each_file(spark, landing, work, batches.arrival_time_counts(f"{work}/counts"), batches.with_batch_time)
    return batches.read_batches(spark, f"{work}/counts", ["batch_id", "ts", "word", "count"], ARRIVALS)


def arrival_result_rows(spark: SparkSession, landing: str | list[str], work: str, together: bool = False) -> DataFrame:
    """``(ts, word, count)``: rows appended to the results table, one file per batch, stamped with its landing time."""
    if together:
        _backlog(spark, landing, work, f"{work}/rows", batches.file_result_rows)
    else:
        _each_file(spark, landing, work, batches.result_rows(f"{work}/rows"))
    return batches.read_batches(spark, f"{work}/rows", ["ts", "word", "count"], RESULT_ROWS)


def arrival_window_word_counts(
    spark: SparkSession, landing: str, work: str, length: int = 2, together: bool = False
) -> DataFrame:
    """``(batch_id, word, count)``: at every landed file, the token counts of the last ``length`` files."""
    if together:
        handler = windows.file_windows(landing, f"{work}/files", f"{work}/panes", f"{work}/windows", length)
    else:
        handler = windows.arrival_windows(f"{work}/panes", f"{work}/windows", length)
    run_to_end(landed_lines_stream(spark, landing, FILES_PER_BATCH if together else 1), handler, _checkpoint(work))
    return batches.read_batches(spark, f"{work}/windows", ["batch_id", "word", "count"], COUNTS)


def streaming_word_totals(
    spark: SparkSession, landing: str, work: str, state_partitions: int | None = None, files_per_batch: int = 1,
    together: bool = False,
) -> DataFrame:
    """``(word, count)`` after the last batch; every batch emits all totals (complete mode, or one table per file)."""
    if together:
        stream = totals.file_fold_stream(landed_lines_stream(spark, landing, FILES_PER_BATCH))
        handler = totals.every_table(landing, f"{work}/files", f"{work}/changes", f"{work}/totals")
        run_to_end(stream, handler, _checkpoint(work), "update", state_partitions)
        return totals.read_latest(spark, f"{work}/totals")
    stream = totals.word_totals_stream(landed_lines_stream(spark, landing, files_per_batch))
    run_to_end(stream, totals.latest_table(f"{work}/totals"), _checkpoint(work), "complete", state_partitions)
    return totals.read_latest(spark, f"{work}/totals")


def custom_state_word_totals(
    spark: SparkSession, landing: str, work: str, state_partitions: int | None = None, together: bool = False
) -> DataFrame:
    """``(word, count, last_batch_id)``: final state of a custom per-word fold, which takes one step per file."""
    if together:
        stream = totals.file_fold_stream(landed_lines_stream(spark, landing, FILES_PER_BATCH))
        handler = totals.file_changes(landing, f"{work}/files", f"{work}/changes")
    else:
        stream = totals.custom_fold_stream(landed_lines_stream(spark, landing))
        handler = totals.changed_rows(f"{work}/changes")
    run_to_end(stream, handler, _checkpoint(work), "update", state_partitions)
    return totals.latest_per_word(spark, f"{work}/changes", ["count"])


def seeded_word_totals(
    spark: SparkSession, landing: str, work: str, saved: DataFrame, state_partitions: int | None = None
) -> DataFrame:
    """``(word, count)``: saved totals plus every occurrence in the landed files.

    The saved totals are the initial state of the stream; a word saved but
    never seen again keeps its saved total.  A backlog is read many files at a time.
    """
    stream = totals.seeded_totals_stream(landed_lines_stream(spark, landing, FILES_PER_BATCH), saved)
    run_to_end(stream, totals.changed_rows(f"{work}/changes"), _checkpoint(work), "update", state_partitions,
               totals.ROCKSDB_STATE_STORE)
    latest = totals.latest_per_word(spark, f"{work}/changes", ["count"]).select("word", F.col("count").alias("now"))
    merged = saved.select("word", F.col("count").cast("long").alias("before")).join(latest, "word", "full_outer")
    return merged.select("word", F.coalesce("now", "before").alias("count"))


def rescaled_word_totals(spark: SparkSession, earlier: str, later: str, work: str, before: int, after: int) -> DataFrame:
    """``(word, moved_count, count)``: totals whose state moves from ``before`` to ``after`` partitions.

    A checkpoint fixes the number of its state partitions.  The first query
    stops after the files in ``earlier``.  Its saved totals are read back and
    become the initial state of a second query, which has a checkpoint of its own
    and reads only ``later``.  ``moved_count`` is what a word's state held when it moved.
    """
    streaming_word_totals(spark, earlier, f"{work}/first", before, FILES_PER_BATCH)
    moved = written(totals.read_saved_totals(spark, _checkpoint(f"{work}/first")), f"{work}/moved-{uuid.uuid4().hex[:12]}")
    final = seeded_word_totals(spark, later, f"{work}/second", moved, after)
    joined = final.join(moved.select("word", F.col("count").alias("moved_count")), "word", "left")
    return joined.select("word", F.coalesce("moved_count", F.lit(0)).cast("long").alias("moved_count"), "count")


def watermarked_window_counts(
    spark: SparkSession, landing: str, work: str, delay: str = windows.DEFAULT_DELAY,
    state_partitions: int | None = None,
) -> DataFrame:
    """``(batch_id, window_start, ts, word, count)`` of windows closed by the watermark."""
    stream = windows.watermarked_window_counts(landed_lines_stream(spark, landing), delay=delay)
    handler = totals.changed_rows(f"{work}/windows")
    run_to_end(stream, handler, _checkpoint(work), "append", state_partitions)
    return batches.read_batches(spark, f"{work}/windows", ["batch_id", "window_start", "ts", "word", "count"], WINDOWS)


def expired_word_totals(
    spark: SparkSession, landing: str, work: str, max_idle_seconds: int = 3600, delay: str = windows.DEFAULT_DELAY,
    state_partitions: int | None = None,
) -> DataFrame:
    """``(word, first_ts, last_ts, count)`` of the totals that words have lost by being idle; the others are still in the state."""
    stream = windows.expiring_totals_stream(landed_lines_stream(spark, landing), max_idle_seconds, delay)
    run_to_end(stream, totals.changed_rows(f"{work}/expired"), _checkpoint(work), "append", state_partitions)
    return batches.read_batches(spark, f"{work}/expired", ["word", "first_ts", "last_ts", "count"], EXPIRED)


def land_records(spark: SparkSession, record_dir: str, work: str, state_partitions: int | None = None) -> DataFrame:
    """The landed table ``(topic, partition, offset, key, text, valid, ts)`` after all input.

    Also writes the quarantine table ``{work}/quarantine`` of null or ill-formed payloads.
    """
    stream = records.landing_stream(record_files_stream(spark, record_dir))
    handler = records.land_batches(f"{work}/landed", f"{work}/quarantine")
    run_to_end(stream, handler, _checkpoint(work), state_partitions=state_partitions)
    return read_output(spark, f"{work}/landed", records.LANDED_SCHEMA).select(*records.landed_table_columns())


def record_word_totals(
    spark: SparkSession, record_dir: str, work: str, state_partitions: int | None = None
) -> DataFrame:
    """``(word, count)`` totals over payload tokens of distinct records (complete mode)."""
    stream = records.payload_totals_stream(record_files_stream(spark, record_dir))
    run_to_end(stream, totals.latest_table(f"{work}/totals"), _checkpoint(work), "complete", state_partitions,
               totals.ROCKSDB_STATE_STORE)
    return totals.read_latest(spark, f"{work}/totals")


LEDGER = (
    "batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, "
    "records BIGINT, committed_at TIMESTAMP"
)
LEDGER_COLUMNS = ["batch_id", "topic", "partition", "from_offset", "until_offset", "records", "committed_at"]


def managed_offset_counts(spark: SparkSession, records_stream: DataFrame, work: str,
                          deduplicate: bool = True, state_partitions: int | None = None,
                          ) -> tuple[DataFrame, DataFrame]:
    """Per-batch payload counts and the ledger of offset ranges each batch consumed.

    ``records_stream`` is a Kafka source (see ``sources.kafka.kafka_stream``,
    with ``startingOffsets`` from a previous ledger and a per-trigger cap) or
    exported record files.  Returns ``(counts, ledger)`` read back.
    """
    stream = seen.unseen_records(records_stream) if deduplicate else records_stream
    handler = records.counts_then_ledger(f"{work}/counts", f"{work}/ledger")
    run_to_end(stream, handler, _checkpoint(work), state_partitions=state_partitions)
    counts = batches.read_batches(spark, f"{work}/counts", ["batch_id", "word", "count"], COUNTS)
    return counts, batches.read_batches(spark, f"{work}/ledger", LEDGER_COLUMNS, LEDGER)


def capped_record_counts(spark: SparkSession, export: str, work: str, first_batch_ms: int, interval_ms: int = 5000,
                         ) -> tuple[DataFrame, DataFrame]:
    """Payload token counts per batch of an arranged export, and the ledger of the offsets each batch read.

    ``export`` is a folder made by ``sources.capped.arrange_export``, which also
    sets the cap per partition.  A batch's time follows from its number, so a
    replayed batch keeps it.  Returns ``(batch_id, ts, word, count)`` and the
    ledger.  Batches run one after another until nothing is left.
    """
    stream = capped_stream(spark, export, _checkpoint(work)).select(payload_text("value").alias("line"))
    first = json.dumps(CappedReader(export, None).initialOffset())
    ledger = ProgressLedger(spark, f"capped-{uuid.uuid4().hex}", f"{work}/ledger", first)
    spark.streams.addListener(ledger)
    try:
        query = start_batches(
            stream, batches.batch_counts(f"{work}/counts"), _checkpoint(work), processing_time="0 seconds", name=ledger.name
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
            # Batches that finished before a failure belong in the ledger, too.
            finished = [p.batchId for p in query.recentProgress if p.numInputRows]
            if finished:
                ledger.wait_for(finished[-1])
    finally:
        spark.streams.removeListener(ledger)
    counts = batches.read_batches(spark, f"{work}/counts", ["batch_id", "word", "count"], COUNTS)
    ts = (F.lit(first_batch_ms) + F.col("batch_id") * F.lit(interval_ms)).cast("long")
    rows = batches.read_batches(spark, f"{work}/ledger", LEDGER_COLUMNS, LEDGER)
    return counts.select("batch_id", ts.alias("ts"), "word", "count"), rows
