"""Writing results as Parquet tables in a shared folder.

``replace_partitions`` is the idempotent write used for per-batch output: it
overwrites only the partition folders present in the data it writes, so a
replayed batch replaces its own folder and leaves every other batch alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_new_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new Parquet table; fails if ``path`` already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a new table at ``path`` and read back, for results that are used more than once."""
    write_new_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole Parquet table at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_batch_folder(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write ``df`` as folder ``<column>=<batch_id>`` of the table at ``path``, replacing it.

    Reading ``path`` then yields a partition column of that name.  A replayed
    batch replaces exactly its own folder.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={int(batch_id)}")


def read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` if nothing was written yet.

    Columns in ``schema`` have the types given there, partition columns too: a
    topic named ``007`` stays text.  A table that exists but cannot be read is
    an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
