"""Checks over landed files and their lines.

Lines carry ``file_name, file_mtime, line_no, ts, line``.  Everything here is
an aggregate per file (partial aggregation keeps a very large file spread over
many tasks) or a row filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.time import MICROS_PER_HOUR, micros_between
from tallyline.functions.tokens import token_count
from tallyline.operators.joins import join_small
from tallyline.session import fresh_dir
from tallyline.sinks.tables import written


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: mtime, lines, tokens, empty lines, lines without time, time range."""
    return lines.groupBy("file_name").agg(
        F.min("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(token_count("line").cast("long")).alias("tokens"),
        F.count(F.when(F.col("line") == F.lit(""), F.lit(1))).alias("empty_lines"),
        F.count(F.when(F.col("ts").isNull(), F.lit(1))).alias("null_ts_lines"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def late_lines(lines: DataFrame, max_lag_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Lines whose event time is more than ``max_lag_micros`` older than their file."""
    lag = micros_between("file_mtime", "ts")
    return lines.where(F.col("ts").isNotNull() & (lag > F.lit(max_lag_micros))).select(
        "file_name", "line_no", "ts", "file_mtime", lag.alias("lag_us")
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and a 128-bit order-aware digest of ``(line_no, ts, line)``.

    Each line hashes with its line number, and the per-file digest XORs the
    line hashes (line numbers are unique in a file), so two files get equal
    digests when they hold equal ``ts`` and ``line`` at every line number.
    Two independent 64-bit hashes make an accidental match negligible.
    """
    us = F.unix_micros(F.col("ts"))
    h1 = F.xxhash64(F.col("line_no"), us, F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.lit("tallyline"), us, F.col("line_no"), F.isnull(us))
    return lines.groupBy("file_name").agg(
        F.min("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(h1).alias("d1"),
        F.bit_xor(h2).alias("d2"),
    )


def relanded_files(lines: DataFrame) -> DataFrame:
    """``(file_name, original_file_name)`` for every file that copies an earlier one.

    Files with the same content form a group; the original is the first by
    ``(file_mtime, file_name)``.  One row per file, never a pair per two copies.
    The lines are read once; their digests are written as a table of one row per file.
    """
    prints = written(file_fingerprints(lines), fresh_dir(lines.sparkSession, "file-digests"))
    digest = ["lines", "d1", "d2"]
    originals = prints.groupBy(*digest).agg(
        F.min(F.struct("file_mtime", "file_name")).getField("file_name").alias("original_file_name")
    )
    tagged = prints.join(originals, digest, "inner")
    return tagged.where(F.col("file_name") != F.col("original_file_name")).select("file_name", "original_file_name")


def without_relanded(lines: DataFrame) -> DataFrame:
    """The lines of original files only (re-landed copies left out)."""
    copies = written(relanded_files(lines).select("file_name"), fresh_dir(lines.sparkSession, "file-copies"))
    return join_small(lines, copies, "file_name", "left_anti")
