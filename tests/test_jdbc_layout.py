"""Commit disciplines of the JDBC writer: options and the chunk layout (no database)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.sinks.jdbc import chunk_layout, jdbc_options


def test_options_per_mode():
    assert jdbc_options("autocommit")["isolationLevel"] == "NONE"
    assert jdbc_options("partition")["isolationLevel"] == "READ_COMMITTED"
    assert "numPartitions" not in jdbc_options("chunked", max_connections=4)
    assert jdbc_options("partition", max_connections=4)["numPartitions"] == "4"


def test_chunk_layout_puts_whole_chunks_in_partitions(spark):
    df = spark.range(0, 2_345, numPartitions=3).withColumn("word", F.concat(F.lit("w"), F.col("id")))
    laid = chunk_layout(df, 500)
    sizes = [r["n"] for r in laid.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 2_345
    assert max(sizes) <= 500
    assert sorted(r.id for r in laid.select("id").collect()) == list(range(2_345))
