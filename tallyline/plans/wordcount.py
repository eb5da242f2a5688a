"""Jobs over the ``wordcount(ts, word, count)`` results table.

New rows for the table come from the landed lines: token counts per 1-second
event-time interval (the database job's batch interval), stamped with the
interval end in epoch ms, keeping only words that fit the 255-character word
column.  The merge writes a new version of the table into the shared work
folder; the JDBC writers for a database table live in
:mod:`tallyline.sinks.jdbc`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import counts
from tallyline.operators.tokenize import explode_tokens
from tallyline.operators.wordcount_table import (
    daily_rollup,
    distinct_rows,
    fits_word_column,
    merge_counts,
    retry_report,
)
from tallyline.plans.text_lines import DUCKDB_TOKENS, lines
from tallyline.session import fresh_dir
from tallyline.sinks.tables import written
from tallyline.sources.tables import WORDCOUNT, read_table

# Batch interval of the database job, in seconds.
DATABASE_BATCH_SECONDS = 1


def wordcount_table(spark: SparkSession, root: str) -> DataFrame:
    """The existing results table of the data folder."""
    return read_table(spark, root, WORDCOUNT).select("ts", "word", "count")


def new_interval_rows(spark: SparkSession, root: str) -> DataFrame:
    """``(ts, word, count)`` per 1-second interval, words of at most 255 code points.

    These are the rows the database job appends to the results table; longer
    words are reported by the oversized-token job instead.
    """
    tokens = explode_tokens(lines(spark, root), "line", keep=("ts",))
    return counts.tumbling_counts(tokens.where(fits_word_column()), "ts", DATABASE_BATCH_SECONDS)


# New rows for the results table, as DuckDB states them.
NEW_INTERVAL_ROWS_SQL = f"""
SELECT (epoch_us(ts) // 1000000 + 1) * 1000 AS ts, word, count(*)::BIGINT AS count
FROM (SELECT ts, unnest({DUCKDB_TOKENS}) AS word FROM text_lines)
WHERE ts IS NOT NULL AND length(word) <= 255 GROUP BY ALL
"""

WORDCOUNT_DEDUP_SQL = "SELECT DISTINCT ts, word, count FROM wordcount"


def wordcount_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The results table with verbatim repeated rows kept once."""
    return distinct_rows(wordcount_table(spark, root))


WORDCOUNT_DAILY_ROLLUP_SQL = """
SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, word, sum(count)::BIGINT AS count
FROM (SELECT DISTINCT ts, word, count FROM wordcount) GROUP BY ALL
"""


def wordcount_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per word from the results table, verbatim repeats dropped."""
    return daily_rollup(wordcount_table(spark, root))


WORDCOUNT_RETRY_REPORT_SQL = """
SELECT ts, word, count(*)::BIGINT AS rows, count(DISTINCT count)::BIGINT AS distinct_counts
FROM wordcount GROUP BY ts, word HAVING count(*) > 1
"""


def wordcount_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ``(ts, word)`` stored more than once: rows and distinct count values."""
    return retry_report(wordcount_table(spark, root))


WORDCOUNT_UPSERT_INTERVAL_COUNTS_SQL = f"""
WITH n AS ({NEW_INTERVAL_ROWS_SQL})
SELECT w.ts, w.word, w.count FROM wordcount w
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ts = w.ts AND n.word = w.word)
UNION ALL
SELECT ts, word, count FROM n
"""


def wordcount_upsert_interval_counts(spark: SparkSession, root: str) -> DataFrame:
    """The results table after merging the new interval counts keyed by ``(ts, word)``.

    The merged table is written as a new version in the work folder and read back.
    """
    new_rows = written(new_interval_rows(spark, root), fresh_dir(spark, "interval-rows"))
    merged = merge_counts(wordcount_table(spark, root), new_rows)
    return written(merged, fresh_dir(spark, "wordcount-merged"))
