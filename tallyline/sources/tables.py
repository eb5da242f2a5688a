"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Readers select only the columns a job uses, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_LINES = "text_lines"
KAFKA_RECORDS = "kafka_records"
CONSUMER_LEDGER = "consumer_ledger"
SUBMITTED_RANGES = "submitted_ranges"
WORDCOUNT = "wordcount"
BLOCKLIST = "blocklist"
SAVED_TOTALS = "saved_totals"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))
