"""Appending counts to a database table over JDBC with Spark's writer.

Three commit disciplines, all plain inserts (at-least-once: a retried task or
batch inserts its rows again; ``(ts, word)`` is the natural key for anyone who
deduplicates later):

``autocommit``
    No transaction; every flushed JDBC batch is committed as it goes.
``partition``
    One transaction per write partition: a failed partition leaves none of
    its rows.  The default.
``chunked``
    Transactions of at most ``chunk_rows`` rows: the input is laid out so
    that every write partition holds one chunk, then written as ``partition``.
    A failure keeps only whole committed chunks.

Spark opens one connection per write partition; ``max_connections`` caps the
number of partitions (and so connections) for ``autocommit`` and
``partition``.  It is not applied to ``chunked``, where merging partitions
would merge transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import join_small
from tallyline.session import fresh_dir

MODES = ("autocommit", "partition", "chunked")
# Rows per committed chunk of the chunked writer.
DEFAULT_CHUNK_ROWS = 500
# Rows per JDBC batch flush.
DEFAULT_BATCH_ROWS = 500
# Column types for the results table; a VARCHAR word keeps it comparable.
WORDCOUNT_COLUMN_TYPES = "ts BIGINT, word VARCHAR(255), count BIGINT"

_LOCAL_BITS = 33


def jdbc_options(
    mode: str = "partition",
    batch_rows: int = DEFAULT_BATCH_ROWS,
    max_connections: int | None = None,
    column_types: str | None = WORDCOUNT_COLUMN_TYPES,
) -> dict[str, str]:
    """Writer options for a commit discipline."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    options = {
        "batchsize": str(batch_rows),
        "isolationLevel": "NONE" if mode == "autocommit" else "READ_COMMITTED",
    }
    if max_connections is not None and mode != "chunked":
        options["numPartitions"] = str(max_connections)
    if column_types:
        options["createTableColumnTypes"] = column_types
    return options


def chunk_layout(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``df`` laid out as one write partition per chunk of at most ``chunk_rows`` rows.

    The input is first written as a table in the shared work folder, so that
    row positions are stable (and its lineage cut); a
    row's chunk is the chunks of all earlier input partitions plus its
    position in its own partition divided by ``chunk_rows``.  The per-partition
    counts are one row per input partition.
    """
    staged = fresh_dir(df.sparkSession, "chunked-rows")
    df.write.parquet(staged)
    stable = df.sparkSession.read.parquet(staged)
    cols = stable.columns
    ided = stable.withColumn("__row_id", F.monotonically_increasing_id())
    ided = ided.withColumn("__part", F.shiftright("__row_id", _LOCAL_BITS)).withColumn(
        "__local", F.col("__row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = ided.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    sizes = sizes.withColumn("__chunks", F.ceil(F.col("__rows") / F.lit(chunk_rows)))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("__part", "__chunks", F.coalesce(F.sum("__chunks").over(running), F.lit(0)).alias("__first"))
    total = int(sizes.select(F.coalesce(F.sum("__chunks"), F.lit(0))).first()[0])
    placed = join_small(ided, sizes, "__part", "inner").withColumn(
        "__chunk", (F.col("__first") + F.floor(F.col("__local") / F.lit(chunk_rows))).cast("int")
    )
    return placed.repartitionById(max(total, 1), "__chunk").select(*cols)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "partition",
    properties: dict[str, str] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    max_connections: int | None = None,
    column_types: str | None = WORDCOUNT_COLUMN_TYPES,
) -> None:
    """Append ``df`` to ``table`` at ``url`` with the chosen commit discipline."""
    options = jdbc_options(mode, batch_rows, max_connections, column_types)
    if mode == "chunked":
        df = chunk_layout(df, chunk_rows)
    writer = df.write.mode("append")
    for key, value in {**options, **(properties or {})}.items():
        writer = writer.option(key, value)
    writer.jdbc(url, table)


def stamp_batch_time(df: DataFrame, batch_time_ms: int, column: str = "ts") -> DataFrame:
    """Add the batch's time (epoch ms) to every row, for arrival-time batches."""
    return df.select(F.lit(batch_time_ms).cast("long").alias(column), *df.columns)


def jdbc_batch_writer(url: str, table: str, mode: str = "partition", **kwargs):
    """A ``foreachBatch`` function appending each micro-batch to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, table, mode, **kwargs)

    return write
