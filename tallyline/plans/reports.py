"""Reports that combine landed lines and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.time import utc_date
from tallyline.functions.tokens import normalize_word
from tallyline.operators import files, lookup, records
from tallyline.operators.tokenize import explode_tokens
from tallyline.plans.kafka import kafka_records
from tallyline.plans.text_lines import blocklist, lines
from tallyline.session import fresh_dir
from tallyline.sinks.tables import read_output, replace_partitions

DAILY_REPORT = "word STRING, line_count BIGINT, message_count BIGINT, day DATE"


def daily_word_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``(day, word, line_count, message_count)``: words per UTC day in landed lines and in messages.

    Re-landed files and repeated records are left out, spelling variants merged
    and blocklisted words dropped, in any spelling.  The report at ``out`` (a new
    work folder unless given) is kept by day: a rerun replaces the days it covers.
    """
    out = out or fresh_dir(spark, "daily-report")
    landed = files.without_relanded(lines(spark, root)).where("ts IS NOT NULL").select(F.col("ts").alias("time"), "line")
    sent = records.record_lines(records.distinct_records(kafka_records(spark, root))).select(F.col("timestamp").alias("time"), "line")
    both = landed.withColumn("landed", F.lit(1)).union(sent.withColumn("landed", F.lit(0)))
    tokens = explode_tokens(both.select(utc_date("time").alias("day"), "landed", "line"), "line", keep=("day", "landed"))
    # Each spelling is normalised once per day, not once per occurrence.
    spelled = tokens.groupBy("day", "word").agg(F.sum("landed").alias("line_count"), F.sum(1 - F.col("landed")).alias("message_count"))
    words = spelled.withColumn("word", normalize_word("word")).where("word IS NOT NULL")
    listed = blocklist(spark, root).select(normalize_word("word").alias("word"))
    report = lookup.drop_listed(words, listed).groupBy("day", "word").agg(
        F.sum("line_count").alias("line_count"), F.sum("message_count").alias("message_count")
    )
    replace_partitions(report, out, ["day"])
    return read_output(spark, out, DAILY_REPORT).select("day", "word", "line_count", "message_count")
