"""Streaming jobs over message records (a Kafka subscription or exported record files).

Records count once by ``(topic, partition, offset)``, however often an
at-least-once export delivers them.  :mod:`tallyline.streaming.seen` remembers
them as runs of offsets.  A live Kafka subscription never yields the same offset
twice within one checkpointed query, so jobs reading Kafka directly pass
``deduplicate=False`` and keep no such state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.time import utc_date
from tallyline.functions.tokens import payload_text
from tallyline.operators.records import RECORD_KEY, landed_records, record_lines
from tallyline.operators.tokenize import explode_tokens
from tallyline.sinks.tables import replace_batch_folder, replace_partitions
from tallyline.streaming.runner import BatchHandler
from tallyline.streaming.seen import unseen_records

LANDED_COLUMNS = ["topic", "partition", "offset", "key", "text", "valid", "ts"]
# Offsets of one partition that share a file.
FILE_OFFSETS = 1_000_000
LANDED_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, text STRING, valid BOOLEAN, ts TIMESTAMP"
)


def landing_stream(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Records in their landing form, with the UTC ``date`` they are filed under and the raw payload."""
    once = unseen_records(records) if deduplicate else records
    return landed_records(once, keep=("value",)).withColumn("date", utc_date("ts"))


def land_batches(out: str, quarantine: str) -> BatchHandler:
    """Handler writing each batch's new records to the landed table (by topic, date and batch) and
    their null or ill-formed payloads to the quarantine table.

    The batch is persisted because it feeds two writes; both replace only the
    folders of this batch, so a replay leaves one copy.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            # One file per folder, partition and block of offsets, however many tasks read the batch.
            filed = stamped.drop("value").repartition("topic", "partition", "date", F.floor(F.col("offset") / FILE_OFFSETS))
            replace_partitions(filed, out, ["topic", "date", "batch_id"])
            replace_batch_folder(stamped.where(~F.col("valid")).drop("batch_id"), quarantine, batch_id)
        finally:
            stamped.unpersist()

    return handle


def counts_then_ledger(counts_out: str, ledger_out: str) -> BatchHandler:
    """Handler for a managed-offset job: per batch, token counts first, then its ledger rows.

    The ledger rows are the offset ranges the batch covered, one per topic and
    partition (``from_offset`` = first offset, ``until_offset`` = last + 1,
    ``records`` = records read).  They are written only after the counts, so
    a crash between the two replays the batch (same folders, same rows)
    rather than losing it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            tokens = explode_tokens(record_lines(rows), "line")
            replace_batch_folder(tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count")), counts_out, batch_id)
            ranges = rows.groupBy("topic", "partition").agg(
                F.min("offset").alias("from_offset"),
                (F.max("offset") + F.lit(1)).alias("until_offset"),
                F.count(F.lit(1)).alias("records"),
            )
            replace_batch_folder(ranges.withColumn("committed_at", F.current_timestamp()), ledger_out, batch_id)
        finally:
            rows.unpersist()

    return handle


def payload_totals_stream(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Streaming ``(word, count)`` totals over the payload tokens of distinct records."""
    payloads = records.select(*RECORD_KEY, "value")
    lines = (unseen_records(payloads) if deduplicate else payloads).select(payload_text("value").alias("line"))
    return explode_tokens(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def landed_table_columns() -> list[str]:
    """Columns of the landed table as read back."""
    return list(LANDED_COLUMNS)
