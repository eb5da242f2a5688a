"""Jobs over message records (``kafka_records``) and the consumer ledger, run as tables.

Each job is a function of ``(spark, root)`` over the tables of a data folder.
The records table is the export of a topic subscription in the fixed record
schema; the same operators work on a Kafka source stream inside
``foreachBatch``.  SQL constants state the results for DuckDB where it can
(DuckDB has no replacement decoder for ill-formed UTF-8, so token jobs over
payloads are tested against a Python decoder instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.time import day_end_ms
from tallyline.functions.tokens import payload_text
from tallyline.operators import counts, lookup, offsets, records
from tallyline.operators.tokenize import explode_tokens
from tallyline.session import fresh_dir
from tallyline.sinks.tables import read_output, replace_table, write_new_table
from tallyline.sources.tables import BLOCKLIST, CONSUMER_LEDGER, KAFKA_RECORDS, SUBMITTED_RANGES, read_table, table_path

# Batch interval of the message jobs, in seconds.
MESSAGE_BATCH_SECONDS = 5
# Time of the first batch of a capped stream: 2026-03-16 00:00:05 UTC.
FIRST_BATCH_MS = 1_773_619_205_000
# Sliding window on record time: length and slide, in seconds.
WINDOW_SECONDS = 4
SLIDE_SECONDS = 2
# Records whose tokens one task counts.
RECORDS_PER_TASK = 50_000
# Topics the subscribing job reads, as a comma-separated list.
SUBSCRIBED_TOPICS = "weblines,applines"


def kafka_records(spark: SparkSession, root: str) -> DataFrame:
    """The message records of the data folder, read with the fixed record schema."""
    return spark.read.schema(records.RECORD_SCHEMA).parquet(table_path(root, KAFKA_RECORDS))


def consumer_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger written by an earlier consumer run."""
    return read_table(spark, root, CONSUMER_LEDGER)


def _payload_tokens(rows: DataFrame) -> DataFrame:
    """Tokens of each distinct record's payload, with the record time."""
    return explode_tokens(records.record_lines(records.distinct_records(rows)), "line", keep=("timestamp",))


def kafka_overall_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payload token counts over all distinct records: the batch form of the streaming totals."""
    return counts.word_counts(_payload_tokens(kafka_records(spark, root)))


def kafka_interval_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payload token counts per 5-second interval of record time, all topics together."""
    tokens = _payload_tokens(kafka_records(spark, root))
    return counts.tumbling_counts(tokens, "timestamp", MESSAGE_BATCH_SECONDS)


def subscribed_topic_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payload token counts per 5-second interval for the subscribed topics only."""
    rows = records.subscribed(kafka_records(spark, root), SUBSCRIBED_TOPICS)
    return counts.tumbling_counts(_payload_tokens(rows), "timestamp", MESSAGE_BATCH_SECONDS)


def kafka_sliding_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payload token counts over windows of 4 seconds every 2 seconds of record time.

    A record's tokens, each in two windows, take many times the room of its
    compressed payload, by which Spark would size the tasks.  So their number
    follows the number of records, and a task needs no more memory for more input.
    """
    rows = kafka_records(spark, root)
    tasks = 1 + rows.count() // RECORDS_PER_TASK
    tokens = _payload_tokens(rows.repartition(tasks, *records.RECORD_KEY))
    return counts.sliding_counts(tokens, "timestamp", WINDOW_SECONDS, SLIDE_SECONDS, tasks=tasks)


def kafka_blocklist_interval_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per 5-second interval, counts of the payload tokens that survive the blocklist."""
    tokens = _payload_tokens(kafka_records(spark, root))
    kept = lookup.drop_listed(tokens, read_table(spark, root, BLOCKLIST))
    return counts.tumbling_counts(kept, "timestamp", MESSAGE_BATCH_SECONDS)


def kafka_running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily running totals of payload tokens, idle days filled up to the last record day."""
    rows = kafka_records(spark, root)
    daily = counts.daily_counts(_payload_tokens(rows), "timestamp")
    last_day = rows.select(F.max(day_end_ms("timestamp"))).scalar()
    return counts.running_totals(daily, last_day, fill=True)


KAFKA_OFFSET_RANGES_SQL = """
SELECT (epoch_us(timestamp) // 86400000000 + 1) * 86400000 AS ts, topic, partition,
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(DISTINCT "offset")::BIGINT AS records
FROM kafka_records GROUP BY ALL
"""


def kafka_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the offset range each partition delivered and its record count."""
    return offsets.daily_offset_ranges(kafka_records(spark, root))


KAFKA_NEXT_POSITIONS_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset FROM kafka_records GROUP BY ALL
"""


def kafka_next_positions(spark: SparkSession, root: str) -> DataFrame:
    """The next read position of every partition after all records."""
    return offsets.next_positions(kafka_records(spark, root))


_RESUME_CTE = """
resume AS (SELECT topic, partition, max(until_offset) AS resume_offset FROM consumer_ledger GROUP BY ALL),
rest AS (
  SELECT DISTINCT r.topic, r.partition, r."offset", r.key, r.value, r.timestamp
  FROM kafka_records r LEFT JOIN resume p USING (topic, partition)
  WHERE p.resume_offset IS NULL OR r."offset" >= p.resume_offset
)"""

KAFKA_RESUME_RECORDS_SQL = f"""
WITH {_RESUME_CTE}
SELECT * FROM rest
"""


def kafka_resume_records(spark: SparkSession, root: str) -> DataFrame:
    """Records a resumed reader still has to read, after the ledger's positions."""
    rest = offsets.remaining_records(kafka_records(spark, root), consumer_ledger(spark, root))
    return rest.select("topic", "partition", "offset", "key", "value", "timestamp")


LEDGER_START_POSITIONS_SQL = """
WITH firsts AS (SELECT topic, partition, min("offset") AS first_offset FROM kafka_records GROUP BY ALL),
resume AS (SELECT topic, partition, max(until_offset) AS resume_offset FROM consumer_ledger GROUP BY ALL)
SELECT f.topic, f.partition, coalesce(r.resume_offset, f.first_offset) AS start_offset,
       r.resume_offset IS NOT NULL AS from_ledger
FROM firsts f LEFT JOIN resume r USING (topic, partition)
"""


def ledger_start_positions(spark: SparkSession, root: str) -> DataFrame:
    """Start offset of every partition with records: the ledger's, else its first offset."""
    return offsets.start_positions(consumer_ledger(spark, root), kafka_records(spark, root))


RATE_LIMITED_BACKLOG_BATCHES_SQL = f"""
WITH {_RESUME_CTE},
ranked AS (
  SELECT topic, partition, "offset",
         (row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") - 1) // 25 AS chunk
  FROM rest
),
chunks AS (
  SELECT topic, partition, chunk, min("offset") AS from_offset, max("offset") AS last_offset, count(*) AS records
  FROM ranked GROUP BY ALL
),
base AS (SELECT coalesce(max(batch_id) + 1, 0) AS b FROM consumer_ledger)
SELECT (SELECT b FROM base) + c.chunk AS batch_id, c.topic, c.partition, c.from_offset,
       coalesce(n.from_offset, c.last_offset + 1) AS until_offset, c.records::BIGINT AS records
FROM chunks c LEFT JOIN chunks n ON n.topic = c.topic AND n.partition = c.partition AND n.chunk = c.chunk + 1
"""


def _assigned_backlog(spark: SparkSession, root: str) -> DataFrame:
    ledger = consumer_ledger(spark, root)
    rest = offsets.remaining_rows(kafka_records(spark, root), ledger)
    return offsets.assign_backlog_batches(rest, offsets.next_batch_id(ledger))


def rate_limited_backlog_batches(spark: SparkSession, root: str) -> DataFrame:
    """Plan of the backlog drain: 25 records per partition per batch, numbered after the ledger."""
    return offsets.backlog_plan(_assigned_backlog(spark, root))


LEDGER_INTEGRITY_CHECK_SQL = """
WITH l AS (SELECT * FROM consumer_ledger),
copies AS (SELECT batch_id, topic, partition, count(*) AS n FROM l GROUP BY ALL),
per_batch AS (
  SELECT topic, partition, batch_id, min(until_offset) AS lo, max(until_offset) AS hi,
         lag(batch_id) OVER (PARTITION BY topic, partition ORDER BY batch_id) AS prev_batch
  FROM l GROUP BY topic, partition, batch_id
),
prev AS (
  SELECT a.topic, a.partition, a.batch_id, b.lo, b.hi
  FROM per_batch a JOIN per_batch b ON a.topic = b.topic AND a.partition = b.partition AND b.batch_id = a.prev_batch
),
checked AS (
  SELECT l.*, c.n, p.lo, p.hi FROM l JOIN copies c USING (batch_id, topic, partition)
  LEFT JOIN prev p USING (topic, partition, batch_id)
)
SELECT batch_id, topic, partition, committed_at, from_offset, until_offset, 'empty_range' AS rule
FROM checked WHERE until_offset <= from_offset
UNION ALL
SELECT batch_id, topic, partition, committed_at, from_offset, until_offset, 'too_many_records'
FROM checked WHERE records > until_offset - from_offset
UNION ALL
SELECT batch_id, topic, partition, committed_at, from_offset, until_offset, 'replayed' FROM checked WHERE n > 1
UNION ALL
SELECT batch_id, topic, partition, committed_at, from_offset, until_offset, 'gap_or_overlap'
FROM checked WHERE lo IS NOT NULL AND (from_offset <> lo OR from_offset <> hi)
"""


def ledger_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that break a rule: empty range, too many records, replayed, gap or overlap."""
    return offsets.ledger_integrity(consumer_ledger(spark, root))


LEDGER_VS_RECORDS_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT batch_id, topic, partition, from_offset, until_offset, records FROM consumer_ledger),
o AS (SELECT DISTINCT topic, partition, "offset" FROM kafka_records),
a AS (
  SELECT e.batch_id, e.topic, e.partition, e.from_offset, e.until_offset, e.records, count(o."offset")::BIGINT AS actual
  FROM e LEFT JOIN o ON o.topic = e.topic AND o.partition = e.partition
                     AND o."offset" >= e.from_offset AND o."offset" < e.until_offset
  GROUP BY ALL
)
SELECT * FROM a WHERE actual <> records
"""


def ledger_vs_records_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries whose recorded count differs from the records present in their range."""
    return offsets.reconcile_ledger(consumer_ledger(spark, root), kafka_records(spark, root))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM kafka_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each partition's offset range."""
    return offsets.offset_gaps(kafka_records(spark, root))


EXPORT_DUPLICATE_RECORDS_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies FROM kafka_records GROUP BY ALL HAVING count(*) > 1
"""


def export_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the at-least-once export delivered more than once."""
    return records.export_duplicates(kafka_records(spark, root))


PRODUCER_RETRY_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM kafka_records),
p AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(key) OVER w AS prev_key,
         lag(value) OVER w AS prev_value, lag(timestamp) OVER w AS prev_ts
  FROM d WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")
)
SELECT topic, partition, "offset", prev_offset AS original_offset FROM p
WHERE prev_offset IS NOT NULL AND key IS NOT DISTINCT FROM prev_key
  AND value IS NOT DISTINCT FROM prev_value AND timestamp IS NOT DISTINCT FROM prev_ts
"""


def producer_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records repeating the key, value and time of their partition's previous record."""
    return offsets.producer_retries(kafka_records(spark, root))


LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM kafka_records WHERE timestampType = 0),
p AS (
  SELECT *, max(epoch_us(timestamp)) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT topic, partition, "offset", timestamp, prior_max - epoch_us(timestamp) AS lateness_us
FROM p WHERE prior_max - epoch_us(timestamp) > 600000000
"""


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Create-time records more than 10 minutes behind the latest earlier time of their partition."""
    return offsets.late_records(kafka_records(spark, root))


HOT_KEY_SHARE_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", key FROM kafka_records)
SELECT key, count(*)::BIGINT AS records, count(*) / (SELECT count(*) FROM d) AS share FROM d GROUP BY key
"""


def hot_key_share(spark: SparkSession, root: str) -> DataFrame:
    """Records per message key and their share of all records."""
    return records.hot_key_share(kafka_records(spark, root))


PARTITION_HOURLY_INGEST_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", value, timestamp FROM kafka_records)
SELECT topic, partition, make_timestamptz(epoch_us(timestamp) // 3600000000 * 3600000000) AS hour,
       count(*)::BIGINT AS records, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones
FROM d GROUP BY ALL
"""


def partition_hourly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Records, payload bytes and tombstones per topic partition and UTC hour."""
    return records.partition_hourly_ingest(kafka_records(spark, root))


INVALID_PAYLOAD_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", value FROM kafka_records)
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS reason, value
FROM d WHERE value IS NULL OR try(decode(value)) IS NULL
"""


def invalid_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records with a null or ill-formed payload, written to a quarantine table of their own."""
    path = fresh_dir(spark, "quarantine")
    write_new_table(records.invalid_payloads(kafka_records(spark, root)), path)
    return spark.read.parquet(path)


def kafka_arrival_batch_counts(spark: SparkSession, root: str, first_batch_ms: int = FIRST_BATCH_MS) -> DataFrame:
    """Payload token counts per batch of a stream capped at 25 records per partition, with the batch time.

    A record's batch follows from its place in its partition, so a replayed
    batch holds the same records and has the same time.
    """
    assigned = offsets.assign_backlog_batches(
        kafka_records(spark, root).select(*records.RECORD_KEY, "value"), F.lit(0).cast("long")
    )
    lines = assigned.select("batch_id", payload_text("value").alias("line"))
    counted = counts.word_counts(explode_tokens(lines, "line", keep=("batch_id",)), ["batch_id"])
    ts = F.lit(first_batch_ms) + F.col("batch_id") * F.lit(1000 * MESSAGE_BATCH_SECONDS)
    return counted.select("batch_id", ts.cast("long").alias("ts"), "word", "count")


LEDGER_REPLAY_GUARD_SQL = """
WITH s AS (
  SELECT DISTINCT batch_id, topic, partition, from_offset, until_offset
  FROM submitted_ranges WHERE completed_at IS NOT NULL
)
SELECT s.*,
  EXISTS (SELECT 1 FROM consumer_ledger l
          WHERE l.batch_id = s.batch_id AND l.topic = s.topic AND l.partition = s.partition) AS batch_recorded,
  EXISTS (SELECT 1 FROM consumer_ledger l
          WHERE l.topic = s.topic AND l.partition = s.partition
            AND greatest(l.from_offset, s.from_offset) < least(l.until_offset, s.until_offset)) AS offsets_recorded
FROM s
"""


def ledger_replay_guard(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of a new run, flagged where the existing ledger has their batch or offsets."""
    return offsets.replay_guard(read_table(spark, root, SUBMITTED_RANGES), consumer_ledger(spark, root))


DELIVERY_AUDIT_SQL = """
WITH a AS (
  SELECT topic, partition, from_offset, until_offset FROM (SELECT DISTINCT * FROM consumer_ledger)
  UNION ALL
  SELECT topic, partition, from_offset, until_offset FROM (SELECT DISTINCT * FROM submitted_ranges WHERE completed_at IS NOT NULL)
),
o AS (SELECT DISTINCT topic, partition, "offset" FROM kafka_records),
t AS (
  SELECT o.topic, o.partition, o."offset", count(a.topic)::BIGINT AS times
  FROM o LEFT JOIN a ON a.topic = o.topic AND a.partition = o.partition AND o."offset" >= a.from_offset AND o."offset" < a.until_offset
  GROUP BY ALL
)
SELECT topic, partition, times, count(*)::BIGINT AS records FROM t GROUP BY ALL
"""


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many records of each partition finished batches processed never, once or repeatedly."""
    ends = [*offsets.PARTITION_KEY, "from_offset", "until_offset"]
    finished = read_table(spark, root, SUBMITTED_RANGES).where("completed_at IS NOT NULL").distinct().select(*ends)
    attempts = consumer_ledger(spark, root).distinct().select(*ends).union(finished)
    return offsets.delivery_counts(kafka_records(spark, root), attempts)


def starting_offsets_json(spark: SparkSession, root: str) -> DataFrame:
    """The start offsets of every partition with records, as the JSON text a resumed reader takes."""
    return offsets.starting_offsets(consumer_ledger(spark, root), kafka_records(spark, root))


def failed_batch_recovery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Token counts of the records that failed batches left behind, per failed batch.

    The counts are written to ``{out}/counts`` (``out`` is a new work folder
    unless given), and only then the recovered ranges to ``{out}/ledger``.
    """
    out = out or fresh_dir(spark, "recovered-batches")
    submitted = read_table(spark, root, SUBMITTED_RANGES)
    replace_table(offsets.lost_records(kafka_records(spark, root), submitted, consumer_ledger(spark, root)), f"{out}/records")
    lost = spark.read.parquet(f"{out}/records")
    return _counts_then_ledger(lost, offsets.unbroken_ranges(lost), out)


def _counts_then_ledger(assigned: DataFrame, ledger_rows: DataFrame, out: str) -> DataFrame:
    """Write the payload token counts per batch, then the ledger rows; returns the counts."""
    payloads = assigned.select("batch_id", payload_text("value").alias("line"))
    replace_table(counts.word_counts(explode_tokens(payloads, "line", keep=("batch_id",)), ["batch_id"]), f"{out}/counts")
    replace_table(ledger_rows.withColumn("committed_at", F.current_timestamp()), f"{out}/ledger")
    return assigned.sparkSession.read.parquet(f"{out}/counts").select("batch_id", "word", "count")


def kafka_ledger_resumed_batch_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Managed-offset drain: resume after the ledger, 25 records per partition per batch.

    All remaining batches are planned and counted in one distributed pass.
    The counts go to ``{out}/counts`` first, and the new ledger rows (one per
    batch and partition) to ``{out}/ledger`` only after that succeeded.  A later
    run resumes from the old ledger and these rows together.  Draining again
    from the same ledger to the same ``out`` writes the same rows, so a replayed
    batch changes nothing.  Without ``out``, a new work folder is taken.
    """
    out = out or fresh_dir(spark, "resumed-batches")
    backlog = _assigned_backlog(spark, root).select(*records.RECORD_KEY, "value", "chunk", "batch_id")
    replace_table(backlog, f"{out}/assigned")
    assigned = spark.read.parquet(f"{out}/assigned")
    ledger_rows = offsets.joined_to_resume_points(offsets.backlog_plan(assigned), consumer_ledger(spark, root))
    return _counts_then_ledger(assigned, ledger_rows, out)


COMMITS = (
    "run BIGINT, batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, records BIGINT, "
    "tokens BIGINT, counts ARRAY<STRUCT<word: STRING, count: BIGINT>>"
)


def kafka_partition_commits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count message tokens exactly once, with counts and offset range of a partition's batch in one row.

    The rows at ``out`` (a new work folder unless given) are results and ledger
    in one.  A later run with the same ``out`` continues from the saved ranges
    and adds its own folder; a run that failed leaves nothing, and
    its repetition writes the same rows.
    """
    out = out or fresh_dir(spark, "partition-commits")
    saved = read_output(spark, out, COMMITS)
    first = saved.select(offsets.next_batch_id(saved).alias("first")).first()

    def tokens_of(rows: DataFrame) -> DataFrame:
        keep = ("batch_id", *offsets.PARTITION_KEY)
        return explode_tokens(rows.select(*keep, payload_text("value").alias("line")), "line", keep=keep)

    commits = offsets.partition_commits(kafka_records(spark, root), saved, tokens_of)
    replace_table(commits, f"{out}/run={first['first'] if first else 0}")
    columns = ["batch_id", *offsets.PARTITION_KEY, "from_offset", "until_offset", "records", "tokens"]
    return read_output(spark, out, COMMITS).select(*columns)
