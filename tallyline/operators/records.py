"""Message records in the shape Spark's Kafka source yields them.

Columns: ``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT``.  A record is identified by
``(topic, partition, offset)``; an at-least-once export can hold copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.time import utc_hour_start
from tallyline.functions.tokens import payload_is_valid, payload_text

RECORD_KEY = ("topic", "partition", "offset")

# The fixed record schema of Spark's Kafka source.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once: copies share ``(topic, partition, offset)`` and every other column."""
    return records.dropDuplicates(list(RECORD_KEY))


def record_lines(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, timestamp, line)`` with the payload decoded as text.

    Ill-formed UTF-8 becomes U+FFFD; a null payload gives a null line, which
    yields no tokens.  Embedded newlines stay part of the one line.
    """
    return records.select(*RECORD_KEY, "timestamp", payload_text("value").alias("line"))


def subscribed(records: DataFrame, topics: str) -> DataFrame:
    """Records of the topics in a comma-separated list, matched by exact name."""
    names = [t for t in topics.split(",") if t]
    return records.where(F.col("topic").isin(names))


def export_duplicates(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, copies)`` for every record held by more than one row."""
    per_record = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.where(F.col("copies") > F.lit(1))


def hot_key_share(records: DataFrame) -> DataFrame:
    """``(key, records, share)``: records per message key and their share of all.

    All null keys form one group.  The total is a scalar subquery over the
    per-key aggregate, so it costs no extra pass over the records.
    """
    per_key = distinct_records(records).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = per_key.select(F.sum("records")).scalar()
    return per_key.select("key", "records", (F.col("records") / total).cast("double").alias("share"))


def partition_hourly_ingest(records: DataFrame) -> DataFrame:
    """Records, payload bytes and tombstones per topic, partition and UTC hour."""
    rows = distinct_records(records)
    return rows.groupBy("topic", "partition", utc_hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("tombstones"),
    )


def invalid_payloads(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, reason, value)`` for null or ill-formed payloads."""
    rows = distinct_records(records)
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(
        ~payload_is_valid("value"), F.lit("invalid_utf8")
    )
    flagged = rows.select(*RECORD_KEY, reason.alias("reason"), "value")
    return flagged.where(F.col("reason").isNotNull())


def landed_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The landing form of records: decoded text, a validity flag and the record time; ``keep`` adds raw columns."""
    return records.select(
        *RECORD_KEY,
        "key",
        payload_text("value").alias("text"),
        payload_is_valid("value").alias("valid"),
        F.col("timestamp").alias("ts"),
        *keep,
    )
