"""Message records as a stream: a Kafka subscription or exported record files.

:func:`kafka_stream` builds Spark's Kafka source for a comma-separated topic
list.  The rate cap of the message jobs is per partition per second; Spark's
source caps a whole trigger, so the cap becomes ``rate x interval x
partitions`` records per trigger.  Resuming from a ledger is done by passing
the ledger's positions as ``startingOffsets`` (ignored once the query has a
checkpoint, which then decides).

:func:`record_files_stream` reads exported records in the same fixed schema
from a folder, for replay and testing without a broker.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.records import RECORD_SCHEMA

# Records per second per partition that the message jobs read.
RATE_PER_PARTITION = 5
# Batch interval of the message jobs, in seconds.
BATCH_INTERVAL_SECONDS = 5
# Largest fetch per partition, in bytes.
MAX_PARTITION_FETCH_BYTES = 209_715_200


def trigger_record_cap(partitions: int, rate: int = RATE_PER_PARTITION, interval: int = BATCH_INTERVAL_SECONDS) -> int:
    """Records per trigger that keep the per-partition rate cap on average."""
    return rate * interval * partitions


def starting_offsets_json(positions: list[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON from ``(topic, partition, offset)`` positions."""
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        spec.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(spec, sort_keys=True)


def kafka_source_options(
    bootstrap_servers: str,
    topics: str,
    group_id: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    max_partition_fetch_bytes: int = MAX_PARTITION_FETCH_BYTES,
) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription to ``topics`` (comma-separated)."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(t for t in topics.split(",") if t),
        "startingOffsets": starting_offsets,
        "kafka.max.partition.fetch.bytes": str(max_partition_fetch_bytes),
    }
    if group_id:
        options["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """Spark's Kafka source with :func:`kafka_source_options`; needs the Kafka connector."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_source_options(**options).items():
        reader = reader.option(key, value)
    return reader.load().select(*RECORD_SCHEMA.fieldNames())


def record_files_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Exported records (Parquet, fixed record schema) read as a stream."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select(*RECORD_SCHEMA.fieldNames())
