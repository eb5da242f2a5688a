"""Jobs over landed lines (``text_lines``) and the blocklist, run as tables.

Every job is a function of ``(spark, root)``, where ``root`` is a data folder
holding the input tables, and returns a lazy DataFrame.  The SQL constants
state the same results for DuckDB over the same tables (views named like the
tables); they are used to test the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.time import day_end_ms, utc_date
from tallyline.functions.tokens import normalize_word
from tallyline.operators import counts, files, lookup
from tallyline.operators.tokenize import explode_tokens, weighted_tokens
from tallyline.operators.wordcount_table import WORD_COLUMN_CHARS
from tallyline.sources.tables import BLOCKLIST, SAVED_TOTALS, TEXT_LINES, WORDCOUNT, read_table

# Default interval of the per-interval counts, in seconds.
BATCH_SECONDS = 2
# Default sliding window: length and slide, in seconds.
WINDOW_SECONDS = 4
SLIDE_SECONDS = 2
# Number of rows a preview shows.
PREVIEW_ROWS = 10

LINE_COLUMNS = ("file_name", "file_mtime", "line_no", "ts", "line")


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines of the data folder."""
    return read_table(spark, root, TEXT_LINES).select(*LINE_COLUMNS)


def _tokens(spark: SparkSession, root: str, keep=("ts",), with_pos=False) -> DataFrame:
    return explode_tokens(lines(spark, root), "line", keep, with_pos)


# DuckDB twin of the tokeniser: Java split semantics over a column ``line``.
DUCKDB_TOKENS = (
    "CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] "
    "WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ','), ',') END"
)

# Token occurrences of text_lines with their 1-based position.
LINE_TOKENS_SQL = f"""
SELECT file_name, line_no, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS token_pos,
       unnest(toks) AS word, CAST(1 AS BIGINT) AS count
FROM (SELECT file_name, line_no, {DUCKDB_TOKENS} AS toks FROM text_lines)
"""

_TOKENS_CTE = f"""
tok AS (
  SELECT file_name, line_no, ts, unnest(toks) AS word
  FROM (SELECT file_name, line_no, ts, {DUCKDB_TOKENS} AS toks FROM text_lines)
)"""


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence with its position and weight 1."""
    tokens = _tokens(spark, root, keep=("file_name", "line_no"), with_pos=True)
    return weighted_tokens(tokens, keep=("file_name", "line_no", "token_pos"))


OVERALL_WORD_COUNTS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word
"""


def overall_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over all lines, copies of files included."""
    return counts.word_counts(_tokens(spark, root, keep=()))


INTERVAL_WORD_COUNTS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT (epoch_us(ts) // 2000000 + 1) * 2000 AS ts, word, count(*)::BIGINT AS count
FROM tok WHERE ts IS NOT NULL GROUP BY ALL
"""


def interval_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per 2-second event-time interval, stamped with the interval end in ms."""
    return counts.tumbling_counts(_tokens(spark, root), "ts", BATCH_SECONDS)


SLIDING_WINDOW_WORD_COUNTS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT (epoch_us(ts) // 2000000 + 1 + k) * 2000 AS ts, word, count(*)::BIGINT AS count
FROM tok, (SELECT unnest([0, 1]) AS k) WHERE ts IS NOT NULL GROUP BY ALL
"""


def sliding_window_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over event-time windows of 4 seconds sliding every 2 seconds."""
    return counts.sliding_counts(_tokens(spark, root), "ts", WINDOW_SECONDS, SLIDE_SECONDS)


_DAILY_CTE = f"""
{_TOKENS_CTE},
daily AS (
  SELECT (epoch_us(ts) // 86400000000 + 1) * 86400000 AS ts, word, count(*) AS c
  FROM tok WHERE ts IS NOT NULL GROUP BY ALL
),
bounds AS (
  SELECT max((epoch_us(ts) // 86400000000 + 1) * 86400000) AS last_day FROM text_lines WHERE ts IS NOT NULL
),
firsts AS (SELECT word, min(ts) AS first_day FROM daily GROUP BY word)"""

RUNNING_WORD_TOTALS_SQL = f"""
WITH {_DAILY_CTE},
grid AS (
  SELECT f.word, d.ts FROM firsts f, bounds b,
         (SELECT unnest(generate_series((SELECT min(first_day) FROM firsts), (SELECT last_day FROM bounds),
                                        86400000)) AS ts) d
  WHERE d.ts >= f.first_day AND d.ts <= b.last_day
)
SELECT g.ts, g.word, sum(x.c)::BIGINT AS count
FROM grid g JOIN daily x ON x.word = g.word AND x.ts <= g.ts
GROUP BY g.ts, g.word
"""


def _daily_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return counts.daily_counts(_tokens(spark, root), "ts")


def _last_day(spark: SparkSession, root: str):
    timed = lines(spark, root).where(F.col("ts").isNotNull())
    return timed.select(F.max(day_end_ms("ts"))).scalar()


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily running totals for every token already seen, idle days filled."""
    return counts.running_totals(_daily_token_counts(spark, root), _last_day(spark, root), fill=True)


RUNNING_WORD_TOTAL_CHANGES_SQL = f"""
WITH {_DAILY_CTE}
SELECT a.ts, a.word, sum(b.c)::BIGINT AS count
FROM daily a JOIN daily b ON a.word = b.word AND b.ts <= a.ts
GROUP BY a.ts, a.word
"""


def running_word_total_changes(spark: SparkSession, root: str) -> DataFrame:
    """Daily running totals, only on days where the token got new occurrences."""
    return counts.running_totals(_daily_token_counts(spark, root), F.lit(None), fill=False)


def blocklist(spark: SparkSession, root: str) -> DataFrame:
    """The blocklist entries of the data folder."""
    return read_table(spark, root, BLOCKLIST)


BLOCKLIST_TOKEN_FILTER_SQL = f"""
SELECT * FROM ({LINE_TOKENS_SQL}) t WHERE word NOT IN (SELECT word FROM blocklist)
"""


def blocklist_token_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of an unlisted token as ``(word, 1)``; listed ones dropped."""
    tokens = _tokens(spark, root, keep=("file_name", "line_no"), with_pos=True)
    kept = lookup.drop_listed(tokens, blocklist(spark, root))
    return weighted_tokens(kept, keep=("file_name", "line_no", "token_pos"))


LOOKUP_LEFT_JOIN_TOKENS_SQL = f"""
SELECT t.file_name, t.line_no, t.token_pos, t.word,
       CASE WHEN t.word IN (SELECT word FROM blocklist) THEN TRUE ELSE NULL END AS blocked
FROM ({LINE_TOKENS_SQL}) t
"""


def lookup_left_join_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each token occurrence tagged ``blocked = true`` if listed, else null."""
    tokens = _tokens(spark, root, keep=("file_name", "line_no"), with_pos=True)
    tagged = lookup.tag_with_lookup(tokens, lookup.lookup_table(blocklist(spark, root)))
    return tagged.select("file_name", "line_no", "token_pos", "word", "blocked")


BLOCKLIST_INTERVAL_COUNTS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT (epoch_us(ts) // 2000000 + 1) * 2000 AS ts, word, count(*)::BIGINT AS count
FROM tok WHERE ts IS NOT NULL AND word NOT IN (SELECT word FROM blocklist) GROUP BY ALL
"""


def blocklist_interval_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per 2-second interval of the tokens that survive the blocklist."""
    timed = _tokens(spark, root).where(F.col("ts").isNotNull())
    kept = lookup.drop_listed(timed, blocklist(spark, root))
    return counts.tumbling_counts(kept, "ts", BATCH_SECONDS)


BLOCKLIST_HIT_COUNTS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT b.word, count(t.word)::BIGINT AS hits
FROM (SELECT DISTINCT word FROM blocklist) b LEFT JOIN tok t ON t.word = b.word
GROUP BY b.word
"""


def blocklist_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each distinct blocklist word matched a token exactly, 0 if never."""
    return lookup.hit_counts(_tokens(spark, root, keep=()), blocklist(spark, root))


WORD_COUNT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({OVERALL_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 10
"""


def word_count_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent tokens overall, ties by word, as a repeatable preview."""
    return counts.top_overall(overall_word_counts(spark, root), PREVIEW_ROWS)


TOP_WORDS_PER_DAY_SQL = f"""
WITH {_TOKENS_CTE},
c AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, word, count(*)::BIGINT AS count
  FROM tok WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT day, rank, word, count FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
  FROM c
) WHERE rank <= 10
"""


def top_words_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent tokens of each UTC day of event time."""
    timed = _tokens(spark, root).where(F.col("ts").isNotNull()).select(utc_date("ts").alias("day"), "word")
    per_day = counts.word_counts(timed, ["day"])
    return counts.top_per_group(per_day, ["day"], PREVIEW_ROWS).select("day", "rank", "word", "count")


WORD_FIRST_LAST_SEEN_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS count
FROM tok WHERE ts IS NOT NULL GROUP BY word
"""


def word_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last event time of each token, with its count."""
    return counts.first_last_seen(_tokens(spark, root), "ts")


OVERSIZED_TOKEN_REPORT_SQL = f"""
SELECT file_name, line_no, token_pos, CAST(length(word) AS INTEGER) AS length
FROM ({LINE_TOKENS_SQL}) WHERE length(word) > 255
"""


def oversized_token_report(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences longer than the word column of the results table allows."""
    tokens = _tokens(spark, root, keep=("file_name", "line_no"), with_pos=True)
    length = F.char_length("word")
    return tokens.where(length > F.lit(WORD_COLUMN_CHARS)).select(
        "file_name", "line_no", "token_pos", length.cast("int").alias("length")
    )


def _normalized_raw_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw word counts with a normalised form; the UDF sees each distinct word once."""
    raw = counts.word_counts(_tokens(spark, root, keep=()))
    return raw.withColumn("norm", normalize_word(F.col("word")))


def normalized_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts after NFC, lower-casing and trimming edge white space; empty forms dropped."""
    raw = _normalized_raw_counts(spark, root).where(F.col("norm").isNotNull())
    return raw.groupBy(F.col("norm").alias("word")).agg(F.sum("count").cast("long").alias("count"))


def word_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Normalised forms spelled in at least two raw variants, with their total count."""
    raw = _normalized_raw_counts(spark, root).where(F.col("norm").isNotNull())
    grouped = raw.groupBy(F.col("norm").alias("word")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("count").cast("long").alias("count"),
    )
    return grouped.where(F.col("variants") >= F.lit(2))


def approx_distinct_words_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tokens per UTC day (HyperLogLog++, 1% relative error)."""
    return counts.approx_distinct_per_day(_tokens(spark, root), "ts")


LATE_COUNT_RESTATEMENT_SQL = f"""
WITH tok AS (
  SELECT ts, file_mtime, unnest(toks) AS word
  FROM (SELECT ts, file_mtime, {DUCKDB_TOKENS} AS toks FROM text_lines WHERE ts IS NOT NULL)
)
SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, word,
       count(*) FILTER (WHERE epoch_us(file_mtime) < (epoch_us(ts) // 86400000000 + 1) * 86400000000)::BIGINT AS published_count,
       count(*)::BIGINT AS final_count
FROM tok GROUP BY ALL HAVING published_count <> final_count
"""


def late_count_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Daily token counts that changed after the day's end, as lines of that day were still landing."""
    return counts.restated_daily_counts(_tokens(spark, root, keep=("ts", "file_mtime")), "ts", "file_mtime")


EXPIRING_WORD_TOTALS_SQL = f"""
WITH {_TOKENS_CTE},
gaps AS (
  SELECT word, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY word ORDER BY ts) > 3600000000 AS starts
  FROM tok WHERE ts IS NOT NULL
),
periods AS (
  SELECT word, ts, count(*) FILTER (WHERE starts) OVER (PARTITION BY word ORDER BY ts) AS period FROM gaps
)
SELECT word, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS count FROM periods GROUP BY word, period
"""


def expiring_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every token, started anew after each pause of more than an hour."""
    return counts.expiring_totals(_tokens(spark, root), "ts")


TRENDING_WORDS_SQL = f"""
WITH {_TOKENS_CTE},
c AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, word, count(*)::HUGEINT AS n
  FROM tok WHERE ts IS NOT NULL GROUP BY ALL
),
d AS (SELECT day, sum(n)::HUGEINT AS n FROM c GROUP BY day),
w AS (SELECT a.day, a.n, sum(b.n)::HUGEINT AS before FROM d a JOIN d b ON b.day < a.day AND b.day >= a.day - 7 GROUP BY ALL),
x AS (
  SELECT c.day, c.word, c.n, w.before, w.n * coalesce(sum(e.n), 0)::HUGEINT AS due
  FROM c JOIN w USING (day) LEFT JOIN c e ON e.word = c.word AND e.day < c.day AND e.day >= c.day - 7
  GROUP BY c.day, c.word, c.n, w.before, w.n
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n * before - due DESC, word) AS INTEGER) AS rank,
       word, n::BIGINT AS count, due::DOUBLE / before::DOUBLE AS expected
FROM x WHERE n * before > due QUALIFY rank <= 10
"""


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten tokens of each day that most exceed the count expected from the week before."""
    return counts.trending_per_day(_tokens(spark, root), "ts", PREVIEW_ROWS)


NEW_VOCABULARY_SQL = f"""
SELECT word, count(*)::BIGINT AS count, min(file_mtime) AS first_landed
FROM (SELECT file_mtime, unnest({DUCKDB_TOKENS}) AS word FROM text_lines)
WHERE word NOT IN (SELECT word FROM wordcount) GROUP BY word
"""


def new_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that the results table has never held, with their count and the time they first landed.

    Both sides are reduced to one row per word before they meet.
    """
    seen = _tokens(spark, root, keep=("file_mtime",)).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.min("file_mtime").alias("first_landed")
    )
    return seen.join(read_table(spark, root, WORDCOUNT).select("word").distinct(), "word", "left_anti")


APPROX_HEAVY_HITTERS_PER_DAY_SQL = f"""
WITH {_TOKENS_CTE},
c AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, word, count(*)::BIGINT AS n
  FROM tok WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT day, word, n AS est_count FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c AS d WHERE d.day = c.day)
"""


def approx_heavy_hitters_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Tokens making up at least 1% of their day's tokens."""
    return counts.heavy_hitters_per_day(_tokens(spark, root), "ts", 0.01)


FILE_INGEST_AUDIT_SQL = f"""
SELECT file_name, min(file_mtime) AS file_mtime, count(*)::BIGINT AS lines,
       sum(len({DUCKDB_TOKENS}))::BIGINT AS tokens,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS null_ts_lines,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM text_lines GROUP BY file_name
"""


def file_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, tokens, empty lines, lines without time and time range."""
    return files.file_audit(lines(spark, root))


LATE_LINES_SQL = """
SELECT file_name, line_no, ts, file_mtime, epoch_us(file_mtime) - epoch_us(ts) AS lag_us
FROM text_lines WHERE ts IS NOT NULL AND epoch_us(file_mtime) - epoch_us(ts) > 3600000000
"""


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose event time is more than an hour older than their file."""
    return files.late_lines(lines(spark, root))


RELANDED_FILE_DETECTION_SQL = """
WITH f AS (
  SELECT file_name, min(file_mtime) AS file_mtime, count(*) AS n,
         string_agg(coalesce(CAST(epoch_us(ts) AS VARCHAR), 'null') || ':' || line, chr(31) ORDER BY line_no) AS body
  FROM text_lines GROUP BY file_name
),
o AS (SELECT n, body, arg_min(file_name, (file_mtime, file_name)) AS original_file_name FROM f GROUP BY n, body)
SELECT f.file_name, o.original_file_name FROM f JOIN o USING (n, body) WHERE f.file_name <> o.original_file_name
"""


def relanded_file_detection(spark: SparkSession, root: str) -> DataFrame:
    """Files that are re-landed copies of an earlier file, with the original's name."""
    return files.relanded_files(lines(spark, root))


DEDUPLICATED_WORD_COUNTS_SQL = f"""
WITH copies AS ({RELANDED_FILE_DETECTION_SQL}),
{_TOKENS_CTE.strip()}
SELECT word, count(*)::BIGINT AS count FROM tok WHERE file_name NOT IN (SELECT file_name FROM copies) GROUP BY word
"""


def deduplicated_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over the lines of original files, re-landed copies left out."""
    kept = files.without_relanded(lines(spark, root))
    return counts.word_counts(explode_tokens(kept, "line"))


SAVED_STATE_RESUMED_TOTALS_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT coalesce(s.word, c.word) AS word, (coalesce(s.count, 0) + coalesce(c.n, 0))::BIGINT AS count
FROM saved_totals s FULL OUTER JOIN c ON s.word = c.word
"""


def saved_state_resumed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals saved by an earlier run plus every occurrence in the landed lines."""
    saved = read_table(spark, root, SAVED_TOTALS).select("word", F.col("count").cast("long").alias("saved"))
    seen = counts.word_counts(_tokens(spark, root, keep=()))
    merged = saved.join(seen, "word", "full_outer")
    return merged.select(
        "word",
        (F.coalesce("saved", F.lit(0)) + F.coalesce("count", F.lit(0))).cast("long").alias("count"),
    )
