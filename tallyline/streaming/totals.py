"""Running totals on a stream, kept in Spark's state store.

``word_totals_stream`` is the built-in form: a streaming ``groupBy(word)``
count.  In ``complete`` mode every batch emits the totals of every word seen
so far (the classic running-total output); ``update`` mode emits
only the words a batch touched and suits large vocabularies.

``custom_fold_stream`` is the hook for a user-defined fold: each word's new
occurrences are combined with its previous state by a Python function run
through ``applyInPandasWithState`` (Arrow batches per group, state in the
state store).  It emits the words it updated, so the sink can stamp them with
the batch id.

Both keep state and source progress in the checkpoint: a restart with the
same checkpoint resumes the totals without recounting any input.

``file_fold_stream`` reads a backlog many files at a time.  A word's state still
takes one step per file, in landing order, and emits its total after each.
:func:`every_table` makes the full table after every file from these.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyline.operators.tokenize import explode_tokens
from tallyline.sinks.tables import read_output, replace_batch_folder, replace_table
from tallyline.streaming.backlog import RUN, batches_around, numbered_names, with_place
from tallyline.streaming.runner import BatchHandler

TOTALS_SCHEMA = "word STRING, count BIGINT"
COUNT_STATE_SCHEMA = "count BIGINT"
VERSIONS_SCHEMA = TOTALS_SCHEMA + ", version BIGINT"
FILE_TOTALS_SCHEMA = "word STRING, name STRING, count BIGINT"
CHANGES_SCHEMA = "word STRING, count BIGINT, batch_id BIGINT"
# State store that keyed state with an initial state needs.
ROCKSDB_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# Python workers get this module's functions by value, so they need not be
# able to import the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_totals_stream(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, count)`` totals of the tokens of ``lines``."""
    return explode_tokens(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def latest_table(out: str) -> BatchHandler:
    """Handler for ``complete`` mode: each batch's full table replaces the one before the previous one.

    Two folders take turns, so the last complete table stays readable while the
    next one is written.  :func:`read_latest` reads it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.withColumn("version", F.lit(batch_id).cast("long")), f"{out}/turn={batch_id % 2}")

    return handle


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """``(word, count)`` of the newest table that :func:`latest_table` has written."""
    return _newest(read_output(spark, out, VERSIONS_SCHEMA)).select("word", "count")


def _newest(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("version") == tables.select(F.max("version")).scalar())


def changed_rows(out: str) -> BatchHandler:
    """Handler for ``update`` mode: each batch's changed rows go to its own folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_batch_folder(batch, out, batch_id)

    return handle


def latest_per_word(spark: SparkSession, out: str, value_columns: list[str]) -> DataFrame:
    """From per-batch changed rows: each word's row of its last batch, plus ``last_batch_id``."""
    schema = "word STRING, " + ", ".join(f"{c} BIGINT" for c in value_columns) + ", batch_id BIGINT"
    changes = read_output(spark, out, schema).withColumn("batch_id", F.col("batch_id").cast("long"))
    last = changes.groupBy("word").agg(
        F.max_by(F.struct(*value_columns), "batch_id").alias("__last"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return last.select("word", *[F.col("__last")[c].alias(c) for c in value_columns], "last_batch_id")


def combine_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(word, n)`` per Arrow batch of words, so that a frequent word reaches its state as a few rows."""
    for pdf in batches:
        counted = pdf["word"].value_counts(sort=False)
        yield pd.DataFrame({"word": counted.index, "n": counted.to_numpy()})


def combined_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of ``lines`` with how often each occurs in its part of the batch."""
    return explode_tokens(lines, "line").select("word").mapInPandas(combine_words, "word STRING, n BIGINT")


def add_counts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold: previous total plus this batch's occurrences."""
    total = state.get[0] if state.exists else 0
    for pdf in batches:
        total += int(pdf["n"].sum())
    state.update((int(total),))
    yield pd.DataFrame({"word": [key[0]], "count": [int(total)]})


def custom_fold_stream(
    lines: DataFrame,
    fold: Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]] = add_counts,
    output_schema: str = TOTALS_SCHEMA,
    state_schema: str = COUNT_STATE_SCHEMA,
) -> DataFrame:
    """Per-word custom state over the tokens of ``lines``; emits updated words (``update`` mode).

    ``fold`` gets ``(word, n)`` rows whose ``n`` add up to the word's new occurrences.
    """
    return combined_tokens(lines).groupBy("word").applyInPandasWithState(
        fold, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def combine_file_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Like :func:`combine_words`, for each file on its own."""
    for pdf in batches:
        yield pdf.groupby(["modified", "name", "word"], sort=False).size().reset_index(name="n")


def add_file_counts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold over files read together: the previous total plus the occurrences in each file, one file after another."""
    found = pd.concat(list(batches)).groupby(["modified", "name"])["n"].sum()
    counts = found.to_numpy().cumsum() + (state.get[0] if state.exists else 0)
    state.update((int(counts[-1]),))
    yield pd.DataFrame({"word": key[0], "name": found.index.get_level_values("name"), "count": counts})


def file_fold_stream(
    lines: DataFrame,
    fold: Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]] = add_file_counts,
    output_schema: str = FILE_TOTALS_SCHEMA,
    state_schema: str = COUNT_STATE_SCHEMA,
) -> DataFrame:
    """Per-word custom state over files read together; emits a word once per file that holds it (``update`` mode).

    ``fold`` gets ``(modified, name, word, n)`` rows, whose first two columns give the landing order.
    """
    tokens = explode_tokens(with_place(lines), "line", keep=("modified", "name"))
    combined = tokens.mapInPandas(combine_file_words, "modified TIMESTAMP, name STRING, word STRING, n BIGINT")
    return combined.groupBy("word").applyInPandasWithState(
        fold, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def file_changes(landing: str, log: str, out: str) -> BatchHandler:
    """Handler for :func:`file_fold_stream`: the changed rows of all files, with their batch numbers, are written to ``out``."""

    def handle(batch: DataFrame, run: int) -> None:
        replace_batch_folder(numbered_names(batch, landing, log), out, run, RUN)

    return handle


def every_table(landing: str, log: str, changes: str, out: str) -> BatchHandler:
    """Handler for :func:`file_fold_stream`: after every file the full table of totals, as ``version`` the file's number.

    A total holds from the file that changed it until the next one that does.
    The tables of one micro-batch replace those before the previous one's, as in
    :func:`latest_table`.
    """
    save = file_changes(landing, log, changes)

    def handle(batch: DataFrame, run: int) -> None:
        save(batch, run)
        spark = batch.sparkSession
        changed = read_output(spark, f"{changes}/{RUN}={run}", CHANGES_SCHEMA)
        first, last = batches_around(changed, log)
        tables = before = _newest(read_output(spark, f"{out}/turn={(run - 1) % 2}", VERSIONS_SCHEMA))
        if first <= last:
            since = before.select("word", "count", F.lit(first).cast("long").alias("since")).union(
                changed.select("word", "count", "batch_id")
            )
            following = F.lead("since", 1, last + 1).over(Window.partitionBy("word").orderBy("since", "count"))
            held = since.withColumn("until", following).where("since < until")
            tables = held.select("word", "count", F.explode(F.sequence("since", F.col("until") - 1)).alias("version"))
        replace_table(tables, f"{out}/turn={run % 2}")

    return handle


def read_saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``(word, count)`` as saved in the state of a running-total query's checkpoint.

    Reads Spark's state store through the ``statestore`` data source, so the
    totals can be inspected (or seeded elsewhere) without running the query.
    """
    saved = spark.read.format("statestore").load(checkpoint)
    return saved.select(F.col("key.word").alias("word"), F.col("value.count").cast("long").alias("count"))


class SeededTotals(StatefulProcessor):
    """Per-word total that starts from a saved total (0 for a word never saved)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", T.StructType([T.StructField("count", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        total = self.total.get()[0] if self.total.exists() else 0
        for pdf in rows:
            total += int(pdf["n"].sum())
        self.total.update((int(total),))
        yield pd.DataFrame({"word": [key[0]], "count": [int(total)]})

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.total.update((int(initialState["count"].iloc[0]),))

    def close(self) -> None:
        pass


def seeded_totals_stream(lines: DataFrame, saved: DataFrame) -> DataFrame:
    """Streaming running totals that resume from ``saved`` ``(word, count)`` totals.

    The saved totals are loaded as the initial keyed state; each batch emits
    the words it updated (``update`` mode).  Needs the RocksDB state store
    (:data:`ROCKSDB_STATE_STORE`).
    """
    tokens = combined_tokens(lines)
    initial = saved.select("word", F.col("count").cast("long").alias("count")).groupBy("word")
    return tokens.groupBy("word").transformWithStateInPandas(
        statefulProcessor=SeededTotals(),
        outputStructType=TOTALS_SCHEMA,
        outputMode="Update",
        timeMode="None",
        initialState=initial,
    )
