"""Keyed counts: per key, per interval, over sliding windows and as running totals.

Inputs are token rows (a ``word`` column plus whatever the caller keys by).
Every count is a hash aggregate with a partial (map-side) step, so a word
that makes up a large share of all tokens is combined inside each task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.time import (
    MICROS_PER_HOUR,
    bucket_start_micros,
    day_end_ms,
    interval_end_ms,
    micros_between,
    utc_date,
)
from tallyline.operators.joins import join_small
from tallyline.session import fresh_dir
from tallyline.sinks.tables import written

DAY_MS = 86_400_000


def count_by(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """One row per distinct ``keys``, with the number of rows as a BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str], value: str = "count", out: str = "count") -> DataFrame:
    """One row per distinct ``keys``, with the BIGINT sum of ``value``."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(out))


def word_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, word, count)``: occurrences of each word, optionally per ``by`` key."""
    return count_by(tokens, [*by, "word"])


def tumbling_counts(tokens: DataFrame, ts: str, seconds: float, out_ts: str = "ts") -> DataFrame:
    """``(ts, word, count)`` per epoch-aligned interval; ``ts`` is the interval end in ms.

    Rows with a null time are left out.
    """
    stamped = tokens.where(F.col(ts).isNotNull()).select(interval_end_ms(ts, seconds).alias(out_ts), "word")
    return word_counts(stamped, [out_ts])


def daily_counts(tokens: DataFrame, ts: str, out_ts: str = "ts") -> DataFrame:
    """``(ts, word, count)`` per UTC day; ``ts`` is the day's end in epoch ms."""
    return tumbling_counts(tokens, ts, 86_400, out_ts)


def sliding_counts(
    tokens: DataFrame,
    ts: str,
    length_seconds: int,
    slide_seconds: int,
    out_ts: str = "ts",
    tasks: int | None = None,
) -> DataFrame:
    """``(ts, word, count)`` over windows ``[s, s + length)`` for every aligned multiple ``s`` of the slide.

    ``ts`` is the window end in epoch ms.  Each row lands in ``length / slide``
    windows; a window without rows is absent.  Works on a stream too (add a
    watermark on ``ts`` first to bound the state).

    With ``tasks``, so many count the windows, whatever the session's number of
    shuffle partitions is.  Tokens are then not combined before the shuffle, which
    suits short windows, where few of them are equal.
    """
    window = F.window(F.col(ts).cast("timestamp"), f"{length_seconds} seconds", f"{slide_seconds} seconds")
    held = tokens.where(F.col(ts).isNotNull())
    if tasks is None:
        counted = held.groupBy(window.alias("window"), "word")
    else:
        counted = held.select(window.alias("window"), "word").repartition(tasks, "window", "word").groupBy("window", "word")
    counted = counted.agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.unix_millis(F.col("window.end")).alias(out_ts), "word", "count")


def pane_window_counts(
    tokens: DataFrame, ts: str, length_seconds: int, slide_seconds: int, out_ts: str = "ts"
) -> DataFrame:
    """The rows of :func:`sliding_counts` for windows that are many slides long; ``length`` must be a multiple of the slide.

    Tokens are counted once per slide.  A count enters the windows at its own
    slide and leaves them one length later, so each word's window count is a
    running sum over these changes and holds until the next one.  The work
    grows with the slides in which a word occurs, not with the window's length.
    """
    if length_seconds % slide_seconds:
        raise ValueError("a window must hold whole slides")
    length, slide = F.lit(1000 * length_seconds), F.lit(1000 * slide_seconds)
    panes = tumbling_counts(tokens, ts, slide_seconds, "__at")
    leaving = panes.select((F.col("__at") + length).alias("__at"), "word", (-F.col("count")).alias("count"))
    changes = sum_by(panes.union(leaving), ["word", "__at"])
    order = Window.partitionBy("word").orderBy("__at")
    held = changes.select(
        "word", "__at", F.lead("__at").over(order).alias("__next"), F.sum("count").over(order).alias("count")
    ).where("count > 0")
    ends = F.explode(F.sequence("__at", F.col("__next") - slide, slide))
    return held.select(ends.alias(out_ts), "word", "count")


def running_totals(
    bucket_counts: DataFrame,
    last_ts: Column,
    step_ms: int = DAY_MS,
    fill: bool = True,
    ts: str = "ts",
) -> DataFrame:
    """Running total per word over buckets ``(ts, word, count)`` with ``ts`` the bucket end.

    With ``fill``, every word gets a row at every bucket from its first one
    through ``last_ts`` (a scalar column, the last bucket overall), repeating
    its total in idle buckets.  Without ``fill``, only buckets where the word
    got new rows are returned (the changes-only form).

    The window is partitioned by word, and a word has at most one row per
    bucket here, so no group grows with the number of occurrences.
    """
    by_word = Window.partitionBy("word").orderBy(ts)
    totals = bucket_counts.select(
        ts,
        "word",
        F.sum("count").over(by_word.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
        F.lead(ts).over(by_word).alias("__next"),
    )
    if not fill:
        return totals.drop("__next")
    until = F.coalesce(F.col("__next") - F.lit(step_ms), last_ts)
    filled = totals.select(
        F.explode(F.sequence(F.col(ts), until, F.lit(step_ms).cast("long"))).alias(ts),
        "word",
        "count",
    )
    return filled


def top_per_group(
    counts: DataFrame,
    group: Sequence[str],
    k: int,
    count: str = "count",
    word: str = "word",
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the highest ``count`` per group, ties by ``word`` ascending.

    ``rank`` is 1-based.  Spark plans the ``row_number() <= k`` filter as a
    group limit, which keeps only ``k`` rows per group in each task before the
    shuffle.
    """
    order = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(word).asc())
    ranked = counts.withColumn(rank, F.row_number().over(order))
    return ranked.where(F.col(rank) <= F.lit(k)).withColumn(rank, F.col(rank).cast("int"))


def top_overall(counts: DataFrame, k: int, count: str = "count", word: str = "word") -> DataFrame:
    """``(rank, word, count)``: the ``k`` highest counts, ties by word ascending."""
    top = counts.orderBy(F.col(count).desc(), F.col(word).asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(word).asc())).cast("int"),
    )
    return ranked.select("rank", word, count)


def first_last_seen(tokens: DataFrame, ts: str) -> DataFrame:
    """``(word, first_ts, last_ts, count)`` over rows with a non-null time."""
    timed = tokens.where(F.col(ts).isNotNull())
    return timed.groupBy("word").agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("count"),
    )


def restated_daily_counts(tokens: DataFrame, ts: str, landed: str) -> DataFrame:
    """``(day, word, published_count, final_count)`` where words landed after their day had ended.

    A day's published counts cover the rows ``landed`` before the next UTC
    midnight, its final counts all rows.  Both come from one aggregate.
    """
    timed = tokens.where(F.col(ts).isNotNull())
    in_time = F.unix_micros(landed) < day_end_ms(ts) * F.lit(1000)
    both = timed.groupBy(utc_date(ts).alias("day"), "word").agg(
        F.count_if(in_time).alias("published_count"), F.count(F.lit(1)).alias("final_count")
    )
    return both.where(F.col("final_count") > F.col("published_count"))


def expiring_totals(tokens: DataFrame, ts: str, max_idle_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """``(word, first_ts, last_ts, count)`` per period in which a word is never idle for longer than allowed.

    Occurrences in one bucket as long as the allowed pause always share a
    period, so each task first combines them.  Only buckets, not occurrences,
    are then put in order per word, which keeps a frequent word small.
    """
    timed = tokens.where(F.col(ts).isNotNull())
    buckets = timed.groupBy("word", bucket_start_micros(ts, max_idle_micros).alias("__bucket")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("count")
    )
    in_order = Window.partitionBy("word").orderBy("__bucket")
    idle = micros_between("first_ts", F.lag("last_ts").over(in_order))
    starts = F.coalesce((idle > F.lit(max_idle_micros)).cast("long"), F.lit(0))
    periods = buckets.withColumn("__start", starts).withColumn("__period", F.sum("__start").over(in_order))
    return periods.groupBy("word", "__period").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("count").alias("count")
    ).drop("__period")


def trending_per_day(tokens: DataFrame, ts: str, k: int, days: int = 7) -> DataFrame:
    """``(day, rank, word, count, expected)``: the ``k`` words per UTC day that most exceed their expected count.

    A word is expected to have the share of the day's tokens that it had of all
    tokens in the ``days`` before.  Ranks compare exact whole numbers, so equal
    excesses are ties, which go by word.  The daily counts are written once, as
    the totals are taken from them too.
    """
    timed = tokens.where(F.col(ts).isNotNull()).select(utc_date(ts).alias("day"), "word")
    per_word = written(count_by(timed, ["day", "word"]), fresh_dir(tokens.sparkSession, "daily-words"))
    per_day = sum_by(per_word, ["day"], out="__day_total")
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))
    before = per_day.select("day", "__day_total", later.alias("__later")).select(F.date_add("day", F.col("__later")).alias("day"), "__day_total")
    totals = per_day.join(sum_by(before, ["day"], "__day_total", "__total_before"), "day")
    # At most one row per day and word.
    earlier = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    known = per_word.withColumn("__before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    whole = "decimal(19,0)"
    due = F.col("__before").cast(whole) * F.col("__day_total").cast(whole)
    excess = F.col("count").cast(whole) * F.col("__total_before").cast(whole) - due
    rated = join_small(known, totals, "day").withColumn("__excess", excess).where("__excess > 0")
    expected = due.cast("double") / F.col("__total_before")
    return top_per_group(rated, ["day"], k, "__excess").select("day", "rank", "word", "count", expected.alias("expected"))


def approx_distinct_per_day(tokens: DataFrame, ts: str, rsd: float = 0.01) -> DataFrame:
    """``(day, distinct_words)``: HyperLogLog++ estimate of distinct words per UTC day.

    Each task keeps one fixed-size sketch per day; no word is shuffled.
    """
    timed = tokens.where(F.col(ts).isNotNull()).select(utc_date(ts).alias("day"), "word")
    return timed.groupBy("day").agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_hitters_per_day(tokens: DataFrame, ts: str, share: float = 0.01) -> DataFrame:
    """``(day, word, est_count)``: words making up at least ``share`` of their day's tokens.

    The counts are exact: a partial-then-final aggregate per (day, word), which
    spills rather than holding a day in memory.  They are written once, as the
    day totals are taken from them too.
    """
    timed = tokens.where(F.col(ts).isNotNull()).select(utc_date(ts).alias("day"), "word")
    per_word = written(count_by(timed, ["day", "word"]), fresh_dir(tokens.sparkSession, "daily-words"))
    per_day = per_word.groupBy("day").agg(F.sum("count").alias("__n"))
    joined = join_small(per_word, per_day, "day")
    hitters = joined.where(F.col("count") >= F.col("__n") * F.lit(share))
    return hitters.select("day", "word", F.col("count").alias("est_count"))

