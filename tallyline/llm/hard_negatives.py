"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

All scores are exact inner products of whole numbers.  To get several of them
from one multiplication, each component of a few candidates is raised to zero or
more and put into its own field of one wide integer (Kronecker substitution).
The fields are wide enough that the sum over all components cannot spill into
the next one, so after one multiplication per component of the anchor, a shift
and a mask give each candidate's score.  Integers of up to 53 bits are multiplied as
floating-point numbers, which hold them exactly; wider ones as Python's own.

The first search finds each anchor's positives among the rows of its label.  The
second one goes through all other labels and keeps, for every positive, the best
rows whose score lies within the given shares of the positive's.  Both go block
by block: each block holds rows of one label only, a label with most of the rows
is many blocks, and anchors meet candidates in groups of limited size.

Rows with a null id, label or vector, or with a null or non-finite component,
take no part; a shorter vector counts as padded with zeros.  Higher scores come
first, equal ones by id.  A row is never matched with its own id.  Rows that
repeat an id and a label count once.  An id with several labels is an anchor
under the smallest one.  Scores beyond 64 bits count as the nearest 64-bit
number.  Without anchors, positives or negatives the result is empty.  Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.vector_search import whole_vector
from tallyline.llm.work import BROADCAST_BYTES, bound_batches, saved

BLOCK_ROWS = 2048
ANCHOR_BLOCK_ROWS = 256

# Candidate blocks that meet one group of anchors in one key of a shuffle join.
BLOCKS_PER_CELL = 64

# Bits that a floating-point number holds exactly, and fields of the wider integers.
FLOAT_BITS = 53
WIDE_FIELDS = 8

_BLOCK_SCHEMA = "label long, ids binary, vectors binary, wanted binary"
_PAIR_COLUMNS = ["ids", "vectors", "anchor_ids", "anchor_vectors", "wanted"]


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``anchors`` with every row of ``candidates``, several per multiplication."""
    (n_anchors, width), n = anchors.shape, len(candidates)
    if not width or not n or not n_anchors:
        return np.zeros((n_anchors, n), dtype=np.int64)
    low_a, low_c = int(anchors.min()), int(candidates.min())
    highest = width * (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c)
    bits = max(1, highest.bit_length())
    floating = bits <= FLOAT_BITS
    fields, kind = (FLOAT_BITS // bits, np.int64) if floating else (WIDE_FIELDS, object)
    a, c = anchors.astype(kind), candidates.astype(kind)

    per_field = -(-n // fields)
    raised = np.zeros((fields * per_field, width), dtype=kind)
    raised[:n] = c - low_c
    words = sum(part << bits * f for f, part in enumerate(raised.reshape(fields, per_field, width)))
    if floating:
        products = ((a - low_a).astype(float) @ words.T.astype(float)).astype(np.int64)
    else:
        products = (a - low_a) @ words.T
    scores = np.concatenate([products >> bits * f & (1 << bits) - 1 for f in range(fields)], axis=1)[:, :n]
    # Raising the components added these terms to each product.
    scores = scores + low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1) - width * low_a * low_c
    return scores if floating else np.clip(scores, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _first(row: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the best ``k`` entries of each row, best first."""
    order = np.lexsort((vec_id, -score, row))
    ordered = row[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _blocks(rows: DataFrame, size: int, width: int) -> DataFrame:
    """``label, vec_id, vector, wanted`` rows in blocks of one label; ``wanted`` is an array of fixed length."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            label, vec_id = (batch.column(i).to_numpy() for i in (0, 1))
            x, wanted = _matrix(batch.column(2), width), batch.column(3)
            wanted = wanted.flatten().to_numpy().reshape(len(label), -1)
            new = np.ones(len(label), dtype=bool)
            new[1:] = (np.diff(label) != 0) | (np.diff(vec_id) != 0)
            if len(label):
                new[0] = last != (label[0], vec_id[0])
                last = label[-1], vec_id[-1]
            kept, out = np.flatnonzero(new), []
            for own in np.split(kept, np.flatnonzero(np.diff(label[kept])) + 1):
                for at in range(0, len(own), size):
                    part = own[at : at + size]
                    out.append((int(label[part[0]]), vec_id[part].tobytes(), x[part].tobytes(), wanted[part].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    names=["label", "ids", "vectors", "wanted"],
                )

    order = ["label", "vec_id", "vector"]
    dealt = rows.select(*order, "wanted").repartitionByRange("label", "vec_id").sortWithinPartitions(*order)
    return dealt.mapInArrow(gather, _BLOCK_SCHEMA)


def _meet(candidates: DataFrame, anchors: DataFrame, same_label: bool) -> DataFrame:
    """Every pair of a candidate block and an anchor block whose labels are equal, or differ.

    Anchors are dealt into groups small enough to be broadcast.  A single group
    is; several meet the candidates in a shuffle join, whose keys each hold one
    group and a limited number of candidate blocks.
    """
    size = anchors.agg(F.sum(F.octet_length("vectors") + F.octet_length("wanted"))).first()[0] or 0
    groups = -(-size // BROADCAST_BYTES) or 1
    parts = 1 if groups == 1 else -(-candidates.count() // BLOCKS_PER_CELL) or 1
    group, part = (F.pmod(F.xxhash64("ids"), F.lit(n)) for n in (groups, parts))
    every_group, every_part = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, parts))
    left = candidates.select("*", part.cast("int").alias("part")).select("*", every_group.alias("group"))
    right = anchors.select(
        F.col("label").alias("anchor_label"), F.col("ids").alias("anchor_ids"), F.col("vectors").alias("anchor_vectors"), "wanted",
        group.cast("int").alias("group"),
    ).select("*", every_part.alias("part"))
    if groups == 1:
        right = F.broadcast(right)
    pairs = left.drop("wanted").join(right, ["group", "part"])
    return pairs.filter((F.col("label") == F.col("anchor_label")) == F.lit(same_label)).select(*_PAIR_COLUMNS)


def _pairs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Candidate ids, anchor ids, scores by anchor and candidate, and what the anchors want."""
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            ids, vectors, anchor_ids, anchor_vectors, wanted = (np.frombuffer(raw, dtype=np.int64) for raw in row)
            scores = packed_products(anchor_vectors.reshape(len(anchor_ids), width), vectors.reshape(len(ids), width))
            yield ids, anchor_ids, scores, wanted.reshape(len(anchor_ids), -1)


def _share(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of each score, rounded up or down, without leaving 64 bits."""
    whole, rest = np.divmod(score, 100)
    rest = rest * percent
    return whole * percent + (-(-rest // 100) if up else rest // 100)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` and ``anchors`` hold ``vec_id long, label long, vector array<long>``.
    ``percent`` are the lowest and highest share of the positive's score that a
    negative may have.
    """
    bound_batches(vectors.sparkSession)
    complete = "vec_id is not null and label is not null and vector is not null"
    nothing = F.array().cast("array<long>").alias("wanted")
    rows = vectors.filter(complete)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    candidates = saved(_blocks(rows.select("label", "vec_id", "vector", nothing), BLOCK_ROWS, width), "candidates")
    own = anchors.filter(complete).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    own = saved(own, "anchors")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, anchor_ids, scores, _ in _pairs(batches, width):
            able = ids != anchor_ids[:, None]
            if len(ids) > positives + 1:
                # One more than wanted, as the anchor itself may be among them.
                able &= scores >= np.partition(scores, -positives - 1, axis=1)[:, -positives - 1, None]
            row, place = np.nonzero(able)
            best = _first(row, scores[row, place], ids[place], positives)
            row, place = row[best], place[best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor_ids[row]), pa.array(ids[place]), pa.array(scores[row, place])], names=["anchor_id", "positive_id", "score"]
            )

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        for ids, anchor_ids, scores, wanted in _pairs(batches, width):
            found, score = wanted[:, :positives], wanted[:, positives:]
            low, high = _share(score, percent[0], up=True), _share(score, percent[1], up=False)
            # A negative score stands for no positive, and its range is empty.
            low = np.where(score < 0, np.iinfo(np.int64).max, low)
            row, place = np.nonzero(scores >= low.min(axis=1)[:, None])
            value, columns = scores[row, place], []
            order = np.lexsort((ids[place], -value, row))
            row, place, value = row[order], place[order], value[order]
            for p in range(positives):
                fit = np.flatnonzero((value >= low[row, p]) & (value <= high[row, p]))
                fit = fit[np.arange(len(fit)) - np.searchsorted(row[fit], row[fit]) < negatives]
                at = row[fit]
                columns.append((anchor_ids[at], found[at, p], score[at, p], ids[place[fit]], value[fit]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], names=names)

    def best_first(score: str, vec_id: str, *of: str) -> Window:
        return Window.partitionBy(*of).orderBy(F.desc(score), vec_id)

    searching = _blocks(own.select("label", "vec_id", "vector", nothing), ANCHOR_BLOCK_ROWS, width)
    near = _meet(candidates, saved(searching, "anchor-blocks"), same_label=True).mapInArrow(
        nearest, "anchor_id long, positive_id long, score long"
    )
    near = near.withColumn("rank", F.row_number().over(best_first("score", "positive_id", "anchor_id"))).filter(F.col("rank") <= positives)
    # At most ``positives`` rows per anchor, padded to one length.
    listed = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("found"))

    def padded(field: str) -> Column:
        return F.concat(f"found.{field}", F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("found")))

    known = own.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "label", "vec_id", "vector", F.concat(padded("positive_id"), padded("score")).alias("wanted")
    )
    hard = _meet(candidates, saved(_blocks(known, ANCHOR_BLOCK_ROWS, width), "anchor-positives"), same_label=False).mapInArrow(
        within, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    order = best_first("negative_score", "negative_id", "anchor_id", "positive_id")
    return hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(embeddings: DataFrame, scale: int = 256, every: int = 50) -> DataFrame:
    """Hard negatives of every row of ``vec_id, embedding, label`` whose id is divisible by ``every``.

    Scores are taken from each component times ``scale``, rounded down.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole_vector(F.col("embedding"), scale).alias("vector")
    )
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % every == 0))
