"""Packing documents into training windows without padding, cutting few of them.

A document's full windows stand alone.  Its rest is shorter than a window, and
the histogram of these rests, which has fewer entries than a window has tokens,
is all that the plan needs:

1. All combinations of two or three lengths that fill a window exactly are
   listed.  How often to use each is the solution of a non-negative
   least-squares problem: the pieces taken from every length should match the
   histogram.  It is solved by multiplicative updates.
2. The solution is rounded to whole windows, within the pieces there are.
   What is left is solved and rounded again while that places a fair share.
3. Residual pieces are packed greedily: the longest that fits goes in next,
   however many it takes, and windows that come out full are used.  Lengths of which this
   leaves some over are laid end to end and cut where a window is full.
   The last window is cut once more into lengths that are powers of two,
   which need no padding.

Each rest gets a number among those of its length, from running counts per
input partition and the counts of earlier partitions, and looks up its place in
the plan.  No length is gathered in one task.

A null text is empty, and every document ends with ``end_id``, so each has a
piece.  Repeated rows are packed separately.  An empty table gives an empty
result.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.packing import Places
from tallyline.llm.tokens import BYTE_BPE_JSON, byte_bpe_encoder, tokenizer_folder
from tallyline.llm.work import bound_batches, documents, join_side, released, saved

WINDOW_TOKENS = 2048

# Updates per solution, and the share of pieces that a solution must place for another one to follow.
UPDATES = 60
FAIR_SHARE = 0.1

# Full windows are numbered per partition from here on, beyond all planned ones.
FULL_WINDOWS = 1 << 40

ENCODED_SCHEMA = "doc_id long, ids binary, part int, rest int, number long, full_before long"
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All sets of two or three of ``lengths`` that add up to ``window``, one per row, longest first (0: no third)."""
    there = np.zeros(window + 1, dtype=bool)
    there[lengths] = there[0] = True
    first, second = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    third = window - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    first, second, third = first[fits], second[fits], third[fits]
    able = there[third]
    return np.stack([first[able], second[able], third[able]], axis=1)


def repeat_counts(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each set so that the pieces taken come closest to ``counts``, relative to their size."""
    used = (sets > 0).sum(axis=1)
    weight = np.where(counts > 0, 1 / np.maximum(counts, 1), 0.0)
    times = np.full(len(sets), counts.sum() / max(1, used.sum()))
    for _ in range(UPDATES):
        taken = np.bincount(sets.ravel(), weights=np.repeat(times, 3), minlength=len(counts))
        taken[0] = 0
        times *= used / np.maximum((taken * weight)[sets].sum(axis=1), 1e-12)
    return times


def fill_windows(counts: np.ndarray, window: int) -> tuple[Counter[tuple[int, ...]], np.ndarray]:
    """Sets that fill a window, with how often to use each, and the counts of the lengths they leave."""
    left, plan = counts.copy(), Counter()
    while (there := int(left.sum())) > 1:
        sets = combinations(np.flatnonzero(left), window)
        if not len(sets):
            break
        times = repeat_counts(sets, left)
        # Rounding the running sum keeps the total even where every single count is below one.
        whole = np.diff(np.floor(times.cumsum() + 0.5), prepend=0).astype(np.int64)
        chosen = np.flatnonzero(whole)
        for pieces, n in zip(sets[chosen].tolist(), whole[chosen].tolist()):
            held = Counter(k for k in pieces if k)
            n = min(n, *(int(left[k]) // m for k, m in held.items()))
            if n > 0:
                plan[tuple(held.elements())] += n
                for k, m in held.items():
                    left[k] -= n * m
        if there - left.sum() < FAIR_SHARE * there:
            break
    return plan, left


def fill_greedily(counts: np.ndarray, window: int) -> tuple[Counter[tuple[int, ...]], np.ndarray]:
    """Full windows of any number of pieces, longest first, and the counts of the lengths they leave."""
    left, over, plan = counts.copy(), np.zeros_like(counts), Counter()
    while left.any():
        held: dict[int, int] = {}
        room, longest = window, window
        while room and len(there := np.flatnonzero(left[1 : min(room, longest - 1) + 1])):
            longest = int(there[-1]) + 1
            held[longest] = min(int(left[longest]), room // longest)
            room -= held[longest] * longest
        if room:
            first = next(iter(held))
            over[first] += left[first]
            left[first] = 0
        else:
            n = min(int(left[k]) // m for k, m in held.items())
            plan[tuple(Counter(held).elements())] += n
            for k, m in held.items():
                left[k] -= n * m
    return plan, over


class WindowPlan:
    """Where the rests of documents lie, given how many there are of each length."""

    def __init__(self, counts: np.ndarray, window: int = WINDOW_TOKENS):
        plan, residual = fill_windows(counts, window)
        greedy, left = fill_greedily(residual, window)
        plan += greedy
        self._window = window
        self._places = Places(plan, window)
        self._filled = counts - left
        # Residual pieces lie end to end, longest first.
        size = left * np.arange(len(left))
        self._residual_start = size[::-1].cumsum()[::-1] - size
        total = int(size.sum())
        full, last = divmod(total, window)
        self._ends = [full * window]
        for bit in reversed(range(last.bit_length())):
            if last >> bit & 1:
                self._ends.append(self._ends[-1] + (1 << bit))

    def find(self, length: np.ndarray, number: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """Sequence, offset and length of the parts of each rest, in order."""
        out: list[list[tuple[int, int, int]]] = [[]] * len(length)
        planned = np.flatnonzero((length > 0) & (number < self._filled[length]))
        for at, *place in zip(planned.tolist(), *(x.tolist() for x in self._places.find(length[planned], number[planned])), length[planned].tolist()):
            out[at] = [tuple(place)]
        residual = np.flatnonzero((length > 0) & (number >= self._filled[length]))
        starts = self._residual_start[length[residual]] + (number[residual] - self._filled[length[residual]]) * length[residual]
        for at, start, size in zip(residual.tolist(), starts.tolist(), length[residual].tolist()):
            out[at] = self._cut(start, start + size)
        return out

    def _cut(self, start: int, end: int) -> list[tuple[int, int, int]]:
        parts, full = [], self._ends[0]
        while start < end:
            if start < full:
                sequence, begin = start // self._window, start // self._window * self._window
                stop = begin + self._window
            else:
                after = next(i for i, e in enumerate(self._ends) if e > start)
                sequence, begin, stop = full // self._window + after - 1, self._ends[after - 1], self._ends[after]
            parts.append((self._places.sequences + sequence, start - begin, min(end, stop) - start))
            start = stop
        return parts


def encode_and_number(docs: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """The ids of every document, with the length of its rest and its number among equal rests of the partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_bpe_encoder(tokenizer_path), np.asarray([end_id], dtype="<u4").tobytes()
        seen, full, part = np.zeros(window, dtype=np.int64), 0, TaskContext.get().partitionId()
        for batch in batches:
            ids = [raw + end for raw in encoder.encode(batch.column(1).to_pylist())]
            windows, rest = np.divmod(np.fromiter((len(raw) // 4 for raw in ids), dtype=np.int64, count=len(ids)), window)
            order = np.argsort(rest, kind="stable")
            within = np.empty_like(rest)
            within[order] = np.arange(len(rest)) - np.searchsorted(rest[order], rest[order])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(ids, pa.binary()),
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    pa.array(rest.astype(np.int32)),
                    pa.array(within + seen[rest]),
                    pa.array(full + windows.cumsum() - windows),
                ],
                names=["doc_id", "ids", "part", "rest", "number", "full_before"],
            )
            seen += np.bincount(rest, minlength=window)
            full += int(windows.sum())

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(released(encode), ENCODED_SCHEMA)


def pack_windows(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of all ``doc_id, text`` rows with their place in the training windows."""
    bound_batches(docs.sparkSession)
    encoded = saved(encode_and_number(docs, tokenizer_path, end_id, window), "encoded")
    classes = encoded.groupBy("part", "rest").count()
    counts = np.zeros(window, dtype=np.int64)
    for row in classes.groupBy("rest").agg(F.sum("count").alias("n")).collect():
        counts[row["rest"]] = row["n"]
    counts[0] = 0
    plan = docs.sparkSession.sparkContext.broadcast(WindowPlan(counts, window))

    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(classes.select("part", "rest", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "counts-before")
    numbered = join_side(encoded, before, ["part", "rest"], "inner", 16)
    numbered = numbered.select("doc_id", "ids", "part", "rest", (F.col("number") + F.col("before")).alias("number"), "full_before")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, all_ids, parts, full_before = (batch.column(i).to_pylist() for i in (0, 1, 2, 5))
            rests = plan.value.find(batch.column(3).to_numpy().astype(np.int64), batch.column(4).to_numpy())
            rows = []
            for doc_id, ids, part, first, rest in zip(doc_ids, all_ids, parts, full_before, rests):
                n, start = len(ids) // 4, 0
                own = (part + 1) * FULL_WINDOWS + first
                for sequence, offset, length in [(own + i, 0, window) for i in range(n // window)] + rest:
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), n, sequence, offset))
                    start += length
            names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 7, names=names)

    return numbered.mapInArrow(released(cut), PIECE_SCHEMA)


def documents_in_windows(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into windows of :data:`WINDOW_TOKENS` tokens, each document closed by id 1."""
    return pack_windows(documents(spark, root), f"{tokenizer_folder(tokenizers)}/{BYTE_BPE_JSON}", end_id=1)
