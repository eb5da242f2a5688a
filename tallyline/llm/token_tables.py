"""Token ids as Parquet list columns that allow selective reads.

Documents are range-partitioned by id and written in ascending order, one row
per document with its ids in a list column.  The ids repeat heavily, so they
are dictionary-encoded (bit-packed, with delta encoding as the fallback of the
version 2 writer).  Row groups and pages have set sizes and page indexes, so a
reader that asks for a range of documents, or only for counts and positions,
skips all other pages and the token column.

A null text counts as empty.  Every document ends with ``end_id``.  Documents
with equal ids keep an arbitrary order among themselves; null ids come first.
Other columns of the input are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tokens import BYTE_BPE_JSON, byte_bpe_encoder, tokenizer_folder
from tallyline.llm.work import bound_batches, documents, released
from tallyline.session import fresh_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10

TABLE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"
RESULT_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long"


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``doc_id, text`` rows and write them to a new table at ``path``."""
    bound_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = byte_bpe_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.asarray([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids = [x + end for x in encoder.encode(batch.column(1).to_pylist())]
            counts = np.fromiter((len(x) // 4 for x in ids), dtype=np.int64, count=len(ids))
            ends = np.cumsum(counts)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(offsets), flat),
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
            )
            start += int(counts.sum())

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(released(encode), TABLE_SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.size", str(PAGE_BYTES))
        .parquet(path)
    )


def part_starts(table: DataFrame) -> DataFrame:
    """``part, part_start``: ids in all earlier parts, from the count column alone (one row per file)."""
    sizes = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))


def document_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole token sequence, with a checksum of its stored ids."""
    bound_batches(spark)
    table = spark.read.parquet(path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            at, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            raw = memoryview(np.ascontiguousarray(flat)).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(np.diff(at).astype(np.int64)), pa.array(crc, pa.int64())],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"],
            )

    measured = table.select("doc_id", "part", "start_in_part", "tokens").mapInArrow(released(measure), RESULT_SCHEMA)
    return measured.join(part_starts(table), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_table(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of every document as a token table and read their positions back."""
    path = fresh_dir(spark, "token-table")
    write_token_table(documents(spark, root), path, f"{tokenizer_folder(tokenizers)}/{BYTE_BPE_JSON}", end_id=0)
    return document_positions(spark, path)
