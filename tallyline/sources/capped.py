"""Exported message records as a stream with a cap per partition.

A live subscription caps a whole trigger, so a busy partition can take the share
of a quiet one.  This source gives every batch at most a set number of records of
each partition, in offset order, and knows how far each partition has been read.

:func:`arrange_export` numbers the records once, as a Spark job: batch k holds
every partition's k-th portion.  Copies of a record are dropped there.  It writes
the records in batch order, and a plan with one row per batch and partition.
:class:`CappedRecords` streams such a folder.  Its driver side reads only the
plan rows of the next batch, and one task per partition reads that batch's records.
Workers read the files through Arrow, so the path must be one that Arrow opens.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tallyline.operators.offsets import RECORDS_PER_PARTITION_PER_BATCH, assign_backlog_batches, backlog_plan
from tallyline.operators.records import RECORD_SCHEMA
from tallyline.sinks.tables import written

ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ]
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arrange_export(records: DataFrame, folder: str, per_partition: int = RECORDS_PER_PARTITION_PER_BATCH) -> None:
    """Write ``records`` to the new folder in the order in which :class:`CappedRecords` reads them."""
    numbered = assign_backlog_batches(records, F.lit(0).cast("long"), per_partition)
    order = ["batch_id", "topic", "partition", "offset"]
    assigned = written(numbered.repartitionByRange(*order).sortWithinPartitions(*order), f"{folder}/records")
    written(backlog_plan(assigned).repartitionByRange("batch_id").sortWithinPartitions("batch_id"), f"{folder}/plan")


def _scan(path: str, columns: list[str], **equal: object) -> pa.Table:
    """The rows of a Parquet folder that match ``equal``; other row groups are skipped by their statistics."""
    import pyarrow.dataset as ds
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(path)
    condition = None
    for column, value in equal.items():
        own = ds.field(column) == value
        condition = own if condition is None else condition & own
    return ds.dataset(name, filesystem=system, format="parquet").to_table(columns, filter=condition)


@dataclass
class Portion(InputPartition):
    """One partition's records of one batch."""

    batch_id: int
    topic: str
    partition: int


class CappedReader(DataSourceStreamReader):
    """Positions are ``{"batch": next batch, "offsets": {topic: {partition: next offset}}, "records": the same with records read}``."""

    def __init__(self, path: str, position: dict | None):
        self._path = path
        self._position = position or self.initialOffset()

    def _planned(self, batch_id: int) -> list[dict]:
        columns = ["topic", "partition", "from_offset", "until_offset", "records"]
        return _scan(f"{self._path}/plan", columns, batch_id=batch_id).to_pylist()

    def initialOffset(self) -> dict:
        offsets: dict = {}
        for row in self._planned(0):
            offsets.setdefault(row["topic"], {})[str(row["partition"])] = row["from_offset"]
        return {"batch": 0, "offsets": offsets, "records": {t: dict.fromkeys(own, 0) for t, own in offsets.items()}}

    def latestOffset(self) -> dict:
        """One batch beyond the last position; the same position once nothing is left."""
        rows = self._planned(self._position["batch"])
        if rows:
            after = json.loads(json.dumps(self._position))
            after["batch"] += 1
            for row in rows:
                after["offsets"][row["topic"]][str(row["partition"])] = row["until_offset"]
                after["records"][row["topic"]][str(row["partition"])] += row["records"]
            self._position = after
        return self._position

    def partitions(self, start: dict, end: dict) -> Sequence[Portion]:
        if end["batch"] > self._position["batch"]:
            self._position = end
        return [
            Portion(batch_id, row["topic"], row["partition"])
            for batch_id in range(start["batch"], end["batch"])
            for row in self._planned(batch_id)
        ]

    def read(self, partition: Portion) -> Iterator[pa.RecordBatch]:
        wanted = {"batch_id": partition.batch_id, "topic": partition.topic, "partition": partition.partition}
        yield from _scan(f"{self._path}/records", ARROW_SCHEMA.names, **wanted).cast(ARROW_SCHEMA).to_batches()


class CappedRecords(DataSource):
    """``capped_records``: streams the folder ``path`` from ``position``, a position as JSON."""

    @classmethod
    def name(cls) -> str:
        return "capped_records"

    def schema(self) -> StructType:
        return RECORD_SCHEMA

    def streamReader(self, schema: StructType) -> CappedReader:
        position = self.options.get("position")
        return CappedReader(self.options["path"], json.loads(position) if position else None)


def last_position(spark: SparkSession, checkpoint: str) -> str | None:
    """The position after the last batch that a query with this checkpoint has begun, as JSON."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/offsets")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    # One file per batch, named by its number; the last line holds the source's position.
    logs = spark.read.text(f"{checkpoint}/offsets", wholetext=True).select("value", F.col("_metadata.file_name").cast("long").alias("batch"))
    last = logs.agg(F.max_by("value", "batch").alias("text")).first()["text"]
    return last.strip().splitlines()[-1] if last else None


def capped_stream(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """The records that :func:`arrange_export` wrote, for a query with the given checkpoint.

    Spark does not tell a Python source where a restarted query stands, so the
    position is taken from the checkpoint.
    """
    spark.dataSource.register(CappedRecords)
    reader = spark.readStream.format("capped_records").option("path", folder)
    position = last_position(spark, checkpoint)
    return (reader.option("position", position) if position else reader).load()
