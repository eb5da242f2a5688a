"""Token counts of the documents in flat token files that have no index.

Such a file is a run of fixed-size token ids; only an end-of-document id marks
where a document stops.  Files are cut into blocks of equal size, so one huge
file is read by many tasks.  Each block is searched for separators with one
vectorised comparison.  A document that spans blocks is stitched by a prefix
scan over one short row per block: the last separator seen so far and the
number of separators so far.  The separators themselves are saved by block and
never pass through that scan.

A document's count leaves out its separator.  Tokens after a file's last
separator form a last document; two separators in a row enclose an empty one;
an empty file has none.  Files are named by URI or path and read through
Arrow's file systems, and must not change during the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.work import join_side, saved

BLOCK_BYTES = 8 << 20

_BLOCK_SCHEMA = "path string, block long, n long, last long, ends array<long>"


def document_lengths(files: DataFrame, end_id: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, ordinal, start, n_tokens`` of every document in ``files`` (``path string, bytes long``)."""
    if block_bytes % token_bytes:
        raise ValueError("a block must hold whole tokens")
    blocks = (
        files.filter("bytes > 0")
        .select("path", "bytes", F.explode(F.sequence(F.lit(0), F.floor((F.col("bytes") - 1) / block_bytes))).alias("block"))
        .repartition("path", "block")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        kind = np.dtype(f"<u{token_bytes}")
        for batch in batches:
            for path, size, block in zip(*(c.to_pylist() for c in batch.columns)):
                if size % token_bytes:
                    raise ValueError(f"{path} does not hold whole tokens")
                system, name = fs.FileSystem.from_uri(path)
                first = block * block_bytes
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, size - first), first), dtype=kind)
                ends = np.flatnonzero(ids == end_id) + first // token_bytes
                if first + block_bytes >= size and ids[-1] != end_id:
                    ends = np.append(ends, size // token_bytes)
                row = [[path], [block], [len(ends)], [ends[-1] if len(ends) else None], [ends]]
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, kinds)], names=["path", "block", "n", "last", "ends"])

    found = saved(blocks.mapInArrow(search, _BLOCK_SCHEMA), "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(
        found.select(
            "path",
            "block",
            F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last_end"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ended"),
        ),
        "blocks",
    )
    stitched = join_side(found.select("path", "block", "ends"), before, ["path", "block"], "inner", F.length("path") + 64)
    each = stitched.select("path", "ended", F.posexplode(F.arrays_zip(
        (F.concat(F.array("last_end"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))).alias("before")),
        F.col("ends").alias("end"),
    )).alias("at", "pair")).filter("pair.end is not null")
    start = F.col("pair.before") + 1
    return each.select("path", (F.col("ended") + F.col("at")).alias("ordinal"), start.alias("start"), (F.col("pair.end") - start).alias("n_tokens"))
