"""Offset ledgers: ranges delivered, resume points, backlog plans and checks.

A ledger row is ``(batch_id, topic, partition, from_offset, until_offset,
records)`` with a half-open range ``[from_offset, until_offset)``.  Scans in
offset order within a partition go through :mod:`tallyline.operators.ordered`,
so one very large partition is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.time import day_end_ms, epoch_micros
from tallyline.operators.joins import join_small
from tallyline.session import fresh_dir
from tallyline.sinks.tables import write_new_table, written
from tallyline.operators.ordered import DEFAULT_BLOCK_SIZE, by_block, exclusive_running, with_previous, with_rank
from tallyline.operators.records import RECORD_KEY, distinct_records

PARTITION_KEY = ("topic", "partition")
# Records per partition per batch: 5 records per second over a 5-second batch.
RECORDS_PER_PARTITION_PER_BATCH = 25
# Offsets per block in which records meet the ranges that hold them.
RANGE_BLOCK_SIZE = 256
# Most offsets that one recovered range covers.
RUN_BLOCK_SIZE = 1_000_000
LATE_AFTER_MICROS = 10 * 60 * 1_000_000


def daily_offset_ranges(records: DataFrame) -> DataFrame:
    """``(ts, topic, partition, from_offset, until_offset, records)`` per UTC day.

    ``ts`` is the day's end in epoch ms.  Copies of a record share its
    timestamp, so grouping the distinct offsets per day first removes them.
    """
    per_offset = records.select(day_end_ms("timestamp").alias("ts"), *RECORD_KEY).distinct()
    return per_offset.groupBy("ts", *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def next_positions(records: DataFrame) -> DataFrame:
    """``(topic, partition, next_offset)``: the offset after the last one read."""
    return records.groupBy(*PARTITION_KEY).agg((F.max("offset") + F.lit(1)).alias("next_offset"))


def ledger_resume_points(ledger: DataFrame) -> DataFrame:
    """``(topic, partition, resume_offset)``: the largest ``until_offset`` per partition."""
    return ledger.groupBy(*PARTITION_KEY).agg(F.max("until_offset").alias("resume_offset"))


def start_positions(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """``(topic, partition, start_offset, from_ledger)`` for every partition with records.

    The ledger's resume point where it has one, else the partition's first offset.
    """
    firsts = records.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("first_offset"))
    joined = join_small(firsts, ledger_resume_points(ledger), list(PARTITION_KEY), "left")
    return joined.select(
        *PARTITION_KEY,
        F.coalesce("resume_offset", "first_offset").alias("start_offset"),
        F.col("resume_offset").isNotNull().alias("from_ledger"),
    )


def remaining_rows(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Record rows (copies included) at or after their partition's resume point.

    A partition the ledger never saw is read from its first offset.  The
    resume points are one row per partition and are broadcast after a size
    check, so the records are never shuffled by partition.
    """
    points = ledger_resume_points(ledger)
    joined = join_small(records, points, list(PARTITION_KEY), "left")
    left = joined.where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")))
    return left.drop("resume_offset")


def remaining_records(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct records at or after their partition's resume point."""
    return distinct_records(remaining_rows(records, ledger))


def next_batch_id(ledger: DataFrame):
    """Scalar column: the batch number after the ledger's last one (0 for an empty ledger)."""
    return ledger.select(F.coalesce(F.max("batch_id") + F.lit(1), F.lit(0).cast("long"))).scalar()


def assign_backlog_batches(
    remaining: DataFrame,
    first_batch,
    per_partition: int = RECORDS_PER_PARTITION_PER_BATCH,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``batch_id`` and ``chunk``: chunk k holds ranks ``25k+1 .. 25k+25`` of its partition.

    Copies of a record in ``remaining`` are dropped first (in the same shuffle
    as the ranking).  Chunk k of every partition belongs to batch
    ``first_batch + k``.
    """
    rows = by_block(remaining, PARTITION_KEY, "offset", block_size, distinct_on=["offset"])
    ranked = with_rank(rows, PARTITION_KEY, "offset", "__rank", block_size=block_size)
    chunk = F.floor((F.col("__rank") - F.lit(1)) / F.lit(per_partition)).cast("long")
    return ranked.withColumn("chunk", chunk).withColumn("batch_id", first_batch + F.col("chunk")).drop("__rank")


def backlog_plan(assigned: DataFrame) -> DataFrame:
    """``(batch_id, topic, partition, from_offset, until_offset, records)`` per batch and partition.

    ``until_offset`` is the first offset of the partition's next chunk, or the
    last offset + 1 for its final chunk.  The next chunk is found by an
    equi-join on ``chunk - 1``, not by a window over the whole partition.
    """
    chunks = assigned.groupBy("batch_id", *PARTITION_KEY, "chunk").agg(
        F.min("offset").alias("from_offset"),
        F.max("offset").alias("__last"),
        F.count(F.lit(1)).alias("records"),
    )
    following = chunks.select(
        *PARTITION_KEY,
        (F.col("chunk") - F.lit(1)).alias("chunk"),
        F.col("from_offset").alias("__next_from"),
    )
    linked = chunks.join(following, [*PARTITION_KEY, "chunk"], "left")
    return linked.select(
        "batch_id",
        *PARTITION_KEY,
        "from_offset",
        F.coalesce("__next_from", F.col("__last") + F.lit(1)).alias("until_offset"),
        "records",
    )


def joined_to_resume_points(plan: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows of a ``plan`` that resumes after ``ledger``.

    A partition's first range starts where the ledger ends, even if compaction
    has removed the next records, so that the ledger stays without gaps.
    """
    linked = join_small(plan, ledger_resume_points(ledger), list(PARTITION_KEY), "left")
    first = F.col("batch_id") == next_batch_id(ledger)
    from_offset = F.when(first, F.coalesce("resume_offset", "from_offset")).otherwise(F.col("from_offset"))
    return linked.select("batch_id", *PARTITION_KEY, from_offset.alias("from_offset"), "until_offset", "records")


def _in_blocks(ranges: DataFrame, block_size: int) -> DataFrame:
    """Non-empty ranges, one row per block of offsets that they touch."""
    touched = F.sequence(F.floor(F.col("from_offset") / block_size), F.floor((F.col("until_offset") - 1) / block_size))
    return ranges.where("until_offset > from_offset").withColumn("__block", F.explode(touched))


def lost_records(
    records: DataFrame, submitted: DataFrame, ledger: DataFrame, block_size: int = RANGE_BLOCK_SIZE
) -> DataFrame:
    """``(topic, partition, offset, value, batch_id)`` of records that only failed batches covered.

    A record belongs to the lowest failed batch that held it.  Records meet
    ranges by blocks of offsets, so a large partition is spread over many
    tasks and a record is compared with the few ranges around it.
    """
    ends = [*PARTITION_KEY, "from_offset", "until_offset"]
    failed = submitted.where("completed_at IS NULL").groupBy(*ends).agg(F.min("batch_id").alias("batch_id"))
    finished = submitted.where("completed_at IS NOT NULL").select(*ends).union(ledger.select(*ends)).distinct()
    placed = records.select(*RECORD_KEY, "value").withColumn("__block", F.floor(F.col("offset") / block_size))

    def holding(ranges: DataFrame, rows: DataFrame):
        same = [rows[c] == ranges[c] for c in (*PARTITION_KEY, "__block")]
        return [*same, rows["offset"] >= ranges["from_offset"], rows["offset"] < ranges["until_offset"]]

    failed, finished = _in_blocks(failed, block_size), _in_blocks(finished, block_size)
    uncovered = placed.join(finished, holding(finished, placed), "left_anti")
    found = uncovered.join(failed, holding(failed, uncovered)).select(
        *[uncovered[c] for c in (*RECORD_KEY, "value")], failed["batch_id"]
    )
    return found.groupBy(*RECORD_KEY).agg(F.first("value").alias("value"), F.min("batch_id").alias("batch_id"))


def unbroken_ranges(records: DataFrame, block_size: int = RUN_BLOCK_SIZE) -> DataFrame:
    """``(batch_id, topic, partition, from_offset, until_offset, records)``: one row per run of consecutive offsets.

    ``records`` holds each offset once.  Runs end where an offset is missing or
    belongs to another batch, so no range covers a record that is not in it.
    They also end at blocks of offsets, which spreads a large partition over many tasks.
    """
    block = F.floor(F.col("offset") / block_size)
    rows = records.select("batch_id", *PARTITION_KEY, "offset", block.alias("__block"))
    order = Window.partitionBy("batch_id", *PARTITION_KEY, "__block").orderBy("offset")
    # Within a run, offset and row number grow alike.
    runs = rows.withColumn("__run", F.col("offset") - F.row_number().over(order))
    return runs.groupBy("batch_id", *PARTITION_KEY, "__block", "__run").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    ).drop("__block", "__run")


def partition_commits(records: DataFrame, ledger: DataFrame, tokens_of) -> DataFrame:
    """What a capped run saves: one row per batch and partition, with its offset range and its token counts.

    Batches continue the ledger's numbers and take each partition's next
    records from where the ledger ends.  ``tokens_of`` turns the rows into
    ``(batch_id, topic, partition, word)``.  A row holds the tokens of one
    partition's share of a batch, so range and counts are saved together or not at
    all.  Partitions with nothing left have an empty range until the last batch.
    """
    key = ["batch_id", *PARTITION_KEY]
    assigned = written(
        assign_backlog_batches(remaining_rows(records, ledger).select(*RECORD_KEY, "value"), next_batch_id(ledger)),
        fresh_dir(records.sparkSession, "assigned"),
    )
    words = tokens_of(assigned).groupBy(*key, "word").agg(F.count(F.lit(1)).alias("count"))
    counts = words.groupBy(*key).agg(F.sum("count").alias("tokens"), F.collect_list(F.struct("word", "count")).alias("counts"))
    taken = assigned.groupBy(*key).agg((F.max("offset") + F.lit(1)).alias("until_offset"), F.count(F.lit(1)).alias("records"))
    taken = written(taken, fresh_dir(records.sparkSession, "taken"))

    # A partition's batches follow each other without a gap, so each begins where the one before it ended.
    previous = taken.select((F.col("batch_id") + 1).alias("batch_id"), *PARTITION_KEY, F.col("until_offset").alias("__before"))
    starts = start_positions(ledger, records)
    busy = join_small(taken.join(previous, key, "left"), starts, list(PARTITION_KEY)).select(
        *key, F.coalesce("__before", "start_offset").alias("from_offset"), "until_offset", "records"
    )
    ends = taken.groupBy(*PARTITION_KEY).agg(F.max("batch_id").alias("__last"), F.max("until_offset").alias("__end"))
    spans = taken.agg(F.min("batch_id").alias("__first"), F.max("batch_id").alias("__final"))
    idle = starts.join(ends, list(PARTITION_KEY), "left").join(F.broadcast(spans), F.lit(True)).where("coalesce(__last + 1, __first) <= __final")
    end = F.coalesce("__end", "start_offset")
    idle = idle.select(
        F.explode(F.sequence(F.coalesce(F.col("__last") + 1, "__first"), F.col("__final"))).alias("batch_id"),
        *PARTITION_KEY, end.alias("from_offset"), end.alias("until_offset"), F.lit(0).cast("long").alias("records"),
    )
    return busy.unionByName(idle).join(counts, key, "left").withColumn("tokens", F.coalesce("tokens", F.lit(0).cast("long")))


def starting_offsets(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """One JSON text with a start offset for every partition of ``records``, as a Kafka source takes it.

    A partition starts where the ledger ends, or at -2 (the earliest record) if
    the ledger never saw it: the source refuses a text that leaves one out.
    """
    present = records.select(*PARTITION_KEY).distinct()
    joined = present.join(ledger_resume_points(ledger), list(PARTITION_KEY), "left")
    place = F.struct("partition", F.coalesce("resume_offset", F.lit(-2).cast("long")).alias("offset"))
    by_topic = joined.groupBy("topic").agg(F.array_sort(F.collect_list(place)).alias("places"))
    named = F.transform("places", lambda p: F.struct(p["partition"].cast("string"), p["offset"]))
    topics = by_topic.select(F.struct("topic", F.map_from_entries(named).alias("offsets")).alias("entry"))
    # Maps have no order, so topics are sorted by name before they are put together.
    gathered = topics.agg(F.collect_list("entry").alias("entries"))
    ordered = F.array_sort("entries", lambda a, b: F.when(a["topic"] < b["topic"], -1).otherwise(1))
    return gathered.select(F.to_json(F.map_from_entries(ordered)).alias("starting_offsets"))


def replay_guard(submitted: DataFrame, ledger: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Finished ``submitted`` ranges, flagged where the ledger already has their batch or their offsets.

    A range overlaps the ledger if, among the ledger's ranges that start before
    its end, the furthest end lies beyond its start.  That end is a running
    maximum in offset order, so no range is paired with another.
    """
    key = ["batch_id", *PARTITION_KEY, "from_offset", "until_offset"]
    finished = submitted.where(F.col("completed_at").isNotNull()).select(*key).distinct()
    recorded = ledger.select("batch_id", *PARTITION_KEY).distinct().withColumn("__recorded", F.lit(True))
    known = ledger.where("until_offset > from_offset").select(
        *PARTITION_KEY, F.col("from_offset").alias("pos"), F.lit(1).alias("kind"), F.col("until_offset").alias("end"),
        *[F.lit(None).cast("long").alias(c) for c in ("batch_id", "from_offset", "until_offset")],
    )
    asked = finished.select(
        *PARTITION_KEY, F.col("until_offset").alias("pos"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("end"),
        "batch_id", "from_offset", "until_offset",
    )
    scanned = exclusive_running(
        known.unionByName(asked), PARTITION_KEY, "pos", "end", "__furthest", "max", tiebreak=["kind"], block_size=block_size
    ).where("kind = 0")
    overlaps = (F.col("until_offset") > F.col("from_offset")) & (F.col("__furthest") > F.col("from_offset"))
    return scanned.join(recorded, ["batch_id", *PARTITION_KEY], "left").select(
        *key,
        F.coalesce("__recorded", F.lit(False)).alias("batch_recorded"),
        F.coalesce(overlaps, F.lit(False)).alias("offsets_recorded"),
    )


def delivery_counts(records: DataFrame, attempts: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(topic, partition, times, records)``: how many records were in no, one or several of the ranges in ``attempts``.

    A range adds one where it begins and takes it away where it ends.  The
    running sum of these steps in offset order is the number of ranges that hold
    a record, so records and ranges are never paired.
    """
    ends = F.explode(F.array(
        F.struct(F.col("from_offset").alias("pos"), F.lit(1).cast("long").alias("step")),
        F.struct(F.col("until_offset").alias("pos"), F.lit(-1).cast("long").alias("step")),
    ))
    steps = attempts.where("until_offset > from_offset").select(*PARTITION_KEY, ends.alias("end"))
    steps = steps.groupBy(*PARTITION_KEY, "end.pos").agg(F.sum("end.step").alias("step")).withColumn("kind", F.lit(0))
    present = records.select(*PARTITION_KEY, F.col("offset").alias("pos")).distinct()
    rows = steps.unionByName(present.withColumn("step", F.lit(0).cast("long")).withColumn("kind", F.lit(1)))
    # Steps sort before a record at the same offset: a range holds its first offset, but not its end.
    scanned = exclusive_running(rows, PARTITION_KEY, "pos", "step", "times", "sum", tiebreak=["kind"], block_size=block_size)
    return scanned.where("kind = 1").groupBy(*PARTITION_KEY, "times").agg(F.count(F.lit(1)).alias("records"))


def offset_gaps(records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(topic, partition, gap_from, gap_until, missing)`` per run of missing offsets."""
    present = by_block(records.select(*RECORD_KEY), PARTITION_KEY, "offset", block_size, distinct_on=["offset"])
    linked = with_previous(present, PARTITION_KEY, "offset", [], block_size=block_size)
    gaps = linked.where(F.col("offset") - F.col("prev_offset") > F.lit(1))
    return gaps.select(
        *PARTITION_KEY,
        (F.col("prev_offset") + F.lit(1)).alias("gap_from"),
        F.col("offset").alias("gap_until"),
        (F.col("offset") - F.col("prev_offset") - F.lit(1)).alias("missing"),
    )


def producer_retries(records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(topic, partition, offset, original_offset)`` for records repeating their predecessor.

    A retry repeats key, value and timestamp of the record at the next lower
    present offset (nulls equal).  In a chain each repeat points to the one
    before it.  Payloads are read once and compared by SHA-256 digests, which
    are written as a narrow table; the payloads themselves are never shuffled.
    """
    picked = records.select(*RECORD_KEY, F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"), "timestamp")
    narrow = fresh_dir(records.sparkSession, "record-digests")
    write_new_table(picked, narrow)
    digests = records.sparkSession.read.parquet(narrow)
    rows = by_block(digests, PARTITION_KEY, "offset", block_size, distinct_on=["offset"])
    carried = ["key", "value", "timestamp"]
    linked = with_previous(rows, PARTITION_KEY, "offset", carried, block_size=block_size)
    same = F.col("prev_offset").isNotNull()
    for c in carried:
        same &= F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return linked.where(same).select(*RECORD_KEY, F.col("prev_offset").alias("original_offset"))


def late_records(
    records: DataFrame,
    threshold_micros: int = LATE_AFTER_MICROS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Create-time records more than ``threshold_micros`` behind the latest earlier time.

    ``prior_max`` is the largest timestamp among lower offsets of the same
    partition; the first record of a partition is never late.
    """
    picked = records.where(F.col("timestampType") == F.lit(0)).select(*RECORD_KEY, "timestamp")
    rows = by_block(picked, PARTITION_KEY, "offset", block_size, distinct_on=["offset"])
    rows = rows.withColumn("__us", epoch_micros("timestamp"))
    scanned = exclusive_running(rows, PARTITION_KEY, "offset", "__us", "__prior_max", "max", block_size=block_size)
    lateness = F.col("__prior_max") - F.col("__us")
    return scanned.where(lateness > F.lit(threshold_micros)).select(
        *RECORD_KEY, "timestamp", lateness.alias("lateness_us")
    )


def ledger_integrity(ledger: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per ledger row and rule it breaks; the ledger itself is not changed.

    Rules: ``empty_range`` (until not above from), ``too_many_records``
    (more records than the range holds), ``replayed`` (another row has the
    same batch and partition; every copy is flagged) and ``gap_or_overlap``
    (from differs from the until of the partition's next lower batch).
    """
    cols = ["batch_id", *PARTITION_KEY, "committed_at", "from_offset", "until_offset"]
    rows = ledger.select(*cols, "records")

    per_batch = rows.groupBy(*PARTITION_KEY, "batch_id").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.min("until_offset").alias("__until_lo"),
        F.max("until_offset").alias("__until_hi"),
    )
    prev = with_previous(per_batch, PARTITION_KEY, "batch_id", ["__until_lo", "__until_hi"], block_size=block_size)
    prev = prev.select(*PARTITION_KEY, "batch_id", "__copies", "prev_batch_id", "prev___until_lo", "prev___until_hi")

    checked = rows.join(prev, [*PARTITION_KEY, "batch_id"], "inner")
    broken = (
        F.col("prev_batch_id").isNotNull()
        & (
            (F.col("from_offset") != F.col("prev___until_lo"))
            | (F.col("from_offset") != F.col("prev___until_hi"))
        )
    )
    rules = F.array_compact(
        F.array(
            F.when(F.col("until_offset") <= F.col("from_offset"), F.lit("empty_range")),
            F.when(F.col("records") > F.col("until_offset") - F.col("from_offset"), F.lit("too_many_records")),
            F.when(F.col("__copies") > F.lit(1), F.lit("replayed")),
            F.when(broken, F.lit("gap_or_overlap")),
        )
    )
    return checked.select(*cols, F.explode(rules).alias("rule"))


def reconcile_ledger(ledger: DataFrame, records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Ledger entries whose recorded count differs from the distinct offsets in their range.

    ``actual`` = distinct offsets in ``[from_offset, until_offset)`` of the
    partition.  Instead of a range join, each range end becomes a marker row
    in the offset order of its partition; the count of offsets before a
    marker is a running sum, and ``actual`` is the difference of the two ends.
    """
    entry = ["batch_id", *PARTITION_KEY, "from_offset", "until_offset", "records"]
    entries = ledger.select(*entry).distinct()
    offsets = records.select(*PARTITION_KEY, "offset").distinct()

    offset_rows = offsets.select(
        *PARTITION_KEY,
        F.col("offset").alias("pos"),
        F.lit(1).alias("kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("batch_id", "long"), ("from_offset", "long"), ("until_offset", "long"), ("records", "long"))],
        F.lit(None).cast("int").alias("end"),
    )
    markers = entries.select(
        *PARTITION_KEY,
        F.explode(F.array(
            F.struct(F.col("from_offset").alias("pos"), F.lit(0).alias("end")),
            F.struct(F.col("until_offset").alias("pos"), F.lit(1).alias("end")),
        )).alias("__m"),
        "batch_id", "from_offset", "until_offset", "records",
    ).select(
        *PARTITION_KEY,
        F.col("__m.pos").alias("pos"),
        F.lit(0).alias("kind"),
        "batch_id", "from_offset", "until_offset", "records",
        F.col("__m.end").alias("end"),
    )
    both = offset_rows.unionByName(markers)
    # Markers sort before an offset equal to them, so "before" means strictly lower offsets.
    scanned = exclusive_running(
        both, PARTITION_KEY, "pos", F.col("kind").cast("long"), "__before", "sum",
        tiebreak=["kind"], block_size=block_size,
    )
    ends = scanned.where(F.col("kind") == F.lit(0))
    difference = F.sum(F.when(F.col("end") == F.lit(1), F.col("__before"))) - F.sum(
        F.when(F.col("end") == F.lit(0), F.col("__before"))
    )
    # An inverted range holds no offset.
    actual = ends.groupBy(*entry).agg(F.greatest(difference, F.lit(0)).cast("long").alias("actual"))
    return actual.where(F.col("actual") != F.col("records")).select(*entry, "actual")
