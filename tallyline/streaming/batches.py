"""Per-batch jobs: what each arrival batch of lines turns into.

Each function returns a ``foreachBatch`` handler.  Handlers write one
partition folder per ``batch_id`` under ``out`` and replace only that folder,
so a batch replayed after a failure overwrites its own output and nothing
else.  The work inside a batch is ordinary DataFrame code, planned by Catalyst
like any table query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.time import interval_end_ms
from tallyline.functions.tokens import split_tokens
from tallyline.operators.counts import top_overall, top_per_group, tumbling_counts, word_counts
from tallyline.operators.tokenize import explode_tokens
from tallyline.operators.wordcount_table import fits_word_column
from tallyline.sinks.tables import read_output, replace_batch_folder
from tallyline.sources.landed import landed_lines
from tallyline.streaming.backlog import KEYS, RUN, files_in_turn, number_files, plain_name
from tallyline.streaming.runner import BatchHandler

# View name under which a batch's tokens are exposed to SQL.
WORDS_VIEW = "words"
# Grouped count over the per-batch view of words.
WORD_TOTALS_SQL = "SELECT word, count(*) AS total FROM words GROUP BY word"
# Files per micro-batch that each have a view and a query of their own.
VIEWS_PER_WRITE = 30
# For many queries on small files: planning them takes longer than running them.
SMALL_QUERIES = {"spark.sql.adaptive.enabled": "false", "spark.sql.codegen.wholeStage": "false"}


def batch_counts(out: str, step: Callable[[DataFrame], DataFrame] | None = None) -> BatchHandler:
    """Handler writing ``(word, count)`` of each batch, after an optional table-to-table step."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = explode_tokens(batch, "line")
        if step is not None:
            tokens = step(tokens)
        replace_batch_folder(word_counts(tokens), out, batch_id)

    return handle


def file_counts(lines: DataFrame, step: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Step of a backlog: ``(word, count)`` of every file, after an optional table-to-table step."""
    tokens = explode_tokens(lines, "line", keep=KEYS)
    return word_counts(tokens if step is None else step(tokens), KEYS)


def file_previews(lines: DataFrame, rows: int = 10) -> DataFrame:
    """Step of a backlog: the ``rows`` most frequent tokens of every file, ties by word."""
    return top_per_group(file_counts(lines), KEYS, rows)


def file_time_counts(lines: DataFrame) -> DataFrame:
    """Step of a backlog carrying ``batch_ts``: ``(ts, word, count)`` of every file, with ``ts`` the batch time in ms."""
    tokens = explode_tokens(lines, "line", keep=(*KEYS, "batch_ts"))
    return word_counts(tokens.withColumn("ts", F.unix_millis("batch_ts")), [*KEYS, "ts"])


def file_result_rows(lines: DataFrame, seconds: float = 1) -> DataFrame:
    """Step of a backlog: the ``(ts, word, count)`` rows that every file adds to the results table, as in :func:`result_rows`."""
    tokens = explode_tokens(lines, "line", keep=(*KEYS, "file_mtime")).where(fits_word_column())
    return word_counts(tokens.withColumn("ts", interval_end_ms("file_mtime", seconds)), [*KEYS, "ts"])


def batch_sql(out: str, query: str = WORD_TOTALS_SQL, view: str = WORDS_VIEW) -> BatchHandler:
    """Handler exposing each batch's tokens as view ``view`` and writing ``query``'s result.

    The view lives in the batch's own session and is replaced by every batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        explode_tokens(batch, "line").select("word").createOrReplaceTempView(view)
        result = batch.sparkSession.sql(query)
        replace_batch_folder(result, out, batch_id)

    return handle


def every_sql(
    landing: Sequence[str], log: str, out: str, query: str = WORD_TOTALS_SQL, view: str = WORDS_VIEW
) -> BatchHandler:
    """Like :func:`batch_sql`, for a backlog dealt in turn over the folders ``landing``, which are read side by side.

    A micro-batch brings several files.  Each is a batch of its own: it replaces
    the view, and ``query`` runs on it.  The results are written together.
    """
    word = F.explode(split_tokens("line")).alias("word")

    def handle(batch: DataFrame, run: int) -> None:
        spark, place = batch.sparkSession, run % len(landing)
        lines = landed_lines(spark, landing[place]).withColumn("file_name", plain_name("file_name"))
        results = []
        for file in files_in_turn(batch, number_files(spark, landing[place], f"{log}/{place}")):
            own = lines.where(F.col("file_name") == file.file_name)
            # A small file is counted by one task, without a shuffle.
            own = own if file.parts > 1 else own.coalesce(1)
            own.select(word).createOrReplaceTempView(view)
            number = F.lit(file.batch_id * len(landing) + place).cast("long")
            results.append(spark.sql(query).withColumn("batch_id", number))
        if results:
            replace_batch_folder(reduce(DataFrame.union, results), out, run, RUN)

    return handle


def batch_previews(out: str, rows: int = 10, show: bool = False) -> BatchHandler:
    """Handler writing each batch's ``rows`` most frequent tokens, ties by word; optionally shown."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = top_overall(word_counts(explode_tokens(batch, "line")), rows)
        if show:
            top.show(rows, truncate=False)
        replace_batch_folder(top, out, batch_id)

    return handle


def arrival_time_counts(out: str) -> BatchHandler:
    """Handler for a stream carrying ``batch_ts``: ``(ts, word, count)`` with ``ts`` the batch time in ms.

    ``batch_ts`` must be ``current_timestamp()`` taken on the stream, which
    Spark fixes per batch and keeps when the batch is replayed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = explode_tokens(batch, "line", keep=("batch_ts",))
        counted = tokens.groupBy(F.unix_millis("batch_ts").alias("ts"), "word").agg(F.count(F.lit(1)).alias("count"))
        replace_batch_folder(counted, out, batch_id)

    return handle


def result_rows(out: str, seconds: float = 1) -> BatchHandler:
    """Handler appending each file's ``(ts, word, count)`` rows to the results table at ``out``.

    ``ts`` is the end, in ms, of the interval of ``seconds`` in which the file
    landed, so a replayed batch keeps it.  Words too long for the table's word
    column are left out.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = explode_tokens(batch, "line", keep=("file_mtime",)).where(fits_word_column())
        replace_batch_folder(tumbling_counts(tokens, "file_mtime", seconds), out, batch_id)

    return handle


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_ts``, the time of the micro-batch that reads each row."""
    return stream.withColumn("batch_ts", F.current_timestamp())


def read_batches(spark: SparkSession, out: str, columns: list[str], schema: str) -> DataFrame:
    """All per-batch folders under ``out`` read back, ``batch_id`` as BIGINT.

    ``schema`` (a DDL string of ``columns``) describes the result when no batch ran.
    """
    df = read_output(spark, out, schema)
    return df.withColumn("batch_id", F.col("batch_id").cast("long")).select(*columns)
