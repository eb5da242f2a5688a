"""Shared steps of the text operators: bounded Arrow batches, saved tables, text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import fresh_dir
from tallyline.sources.tables import read_table

# Bytes of one Arrow batch sent to a Python worker.  Texts differ in length by
# four orders of magnitude, so a limit on rows alone does not bound memory.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes up to which a saved side table is broadcast.
BROADCAST_BYTES = 32 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session has a lower limit."""
    if int(spark.conf.get(_BATCH_SETTING, str(2**31 - 1)).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def released(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, giving unused Arrow memory back after every batch: workers live on, and would keep it."""

    def batch_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch
            pa.default_memory_pool().release_unused()

    return batch_by_batch


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_side(big: DataFrame, side: DataFrame, on: list[str], how: str, row_bytes: Column | int) -> DataFrame:
    """Join a saved ``side`` table, which is broadcast while its rows' ``row_bytes`` add up to little.

    Beyond :data:`BROADCAST_BYTES` it is an ordinary shuffle join, whose skewed
    partitions Spark splits at run time.
    """
    size = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    if (side.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES:
        side = F.broadcast(side)
    return big.join(side, on, how)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a data folder."""
    bound_batches(spark)
    return read_table(spark, root, "documents")
