"""Packing pieces of text into as few fixed-length sequences as possible.

Only the histogram of lengths matters for the number of sequences, and it has
at most ``capacity`` entries however large the corpus is.  So the packing is
planned on the driver from the histogram and carried out by Spark:

1. A *pattern* is a set of lengths that fit one sequence together.  The linear
   program "cover every length's pieces with the fewest patterns" is solved by
   multiplicative weights: lengths covered least are priced highest, and a
   knapsack over the prices finds the best patterns to add.
2. Each step is rounded down to whole sequences.  Only full sequences are used,
   and they cover most pieces.  What is left is placed by best fit in decreasing length,
   which works on counts, too.  Sequences of many short pieces can use up what
   would have filled gaps elsewhere, so the plan is also tried without the
   part of them that holds the most pieces, and the best one is taken.
3. Every piece gets a number within its length class, from running counts per
   input partition and the counts of earlier partitions, and looks up its
   sequence and offset in the plan.  No class is gathered in one task.

Lengths must be from 1 to the capacity; other rows (null included) raise an
error.  An empty table gives an empty result.  Equal pieces are packed
separately.  Other columns are kept, but for any called ``sequence_id`` or
``offset``, which are replaced.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.tokens import BYTE_BPE_JSON, byte_bpe_encoder, tokenizer_folder
from tallyline.llm.work import bound_batches, documents, released, saved

SEQUENCE_TOKENS = 1024

# The solution covers this share of every length's pieces, and these shares of its sequences are tried.
SOLVED_SHARE = 0.9
KEPT_SHARES = (1, 0.75, 0.5, 0.25)

# Share of a length's pieces that one step may cover (or one pattern), patterns taken per
# pricing, and how fast a price falls with the share covered.  Each piece and
# each place left empty costs a little, in shares of a sequence, so full
# patterns of few pieces come first.
STEP = 0.03
PATTERNS_PER_PRICING = 64
SLOPE = 0.5
PIECE_COST = 1e-2
EMPTY_COST = 4e-3

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _knapsack(price: np.ndarray, capacity: int) -> np.ndarray:
    """For each room 0..capacity, the length to put in first for the highest total price (0: leave one place empty)."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        worth = price[: room + 1] + best[room::-1]
        worth[0] = best[room - 1] - EMPTY_COST
        first[room] = at = int(worth.argmax())
        best[room] = worth[at]
    return first


def _pattern(length: int, first: np.ndarray, capacity: int) -> tuple[int, ...]:
    """The best-priced pattern that holds ``length``, longest first."""
    out, room = [length], capacity - length
    while room > 0:
        if first[room]:
            out.append(int(first[room]))
        room -= max(1, int(first[room]))
    return tuple(sorted(out, reverse=True))


def cover(counts: np.ndarray, capacity: int) -> tuple[Counter[tuple[int, ...]], np.ndarray]:
    """Full patterns for most of ``counts``, and the counts they leave.

    Each use is a step of the multiplicative-weights solution, rounded to whole
    sequences as it is taken: a length's price falls as its covered share
    grows, so all lengths run out together and what is left keeps the shape of
    the whole.
    """
    kept = (counts * (1 - SOLVED_SHARE)).astype(np.int64)
    left, plan = counts - kept, Counter()
    need = np.maximum(left, 1).astype(float)
    size = np.arange(capacity + 1) / capacity
    while True:
        there, covered = left > 0, 1 - left / need
        behind = np.flatnonzero(there)
        if not len(behind):
            break
        # Prices start at the length's share of a sequence, which is optimal where no room is lost.
        # Every piece costs a little, so that of equal patterns the one with fewer pieces wins.
        price = np.where(there, size * np.exp((covered[there].min() - covered) * SLOPE) - PIECE_COST, -np.inf)
        first, placed = _knapsack(price, capacity), False
        for length in behind[np.argsort(covered[behind], kind="stable")][:PATTERNS_PER_PRICING].tolist():
            pattern = _pattern(length, first, capacity)
            held = Counter(pattern)
            times = int(min(min(max(STEP * need[k], n), left[k]) // n for k, n in held.items()))
            if times > 0 and sum(pattern) == capacity:
                placed = True
                plan[pattern] += times
                for k, n in held.items():
                    left[k] -= times * n
        if not placed:
            break
    return plan, left + kept


def best_fit(counts: np.ndarray, capacity: int) -> Counter[tuple[int, ...]]:
    """Patterns made by putting each piece, longest first, where it leaves the least room.

    Sequences with equal pieces are kept as one entry with their number.  The
    next piece of the same length goes where the last one went while it fits,
    so an entry takes as many as it can hold at once.
    """
    with_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms = 0  # bit r: some open sequence has room r

    def keep(pattern: tuple[int, ...], times: int, room: int) -> None:
        nonlocal rooms
        if times:
            with_room.setdefault(room, []).append((pattern, times))
            rooms |= 1 << room

    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                pattern, times = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, pattern, times = capacity, (), -(-n // (capacity // length))
            each = room // length
            full = min(times, n // each)
            n -= full * each
            keep(pattern + (length,) * each, full, room - each * length)
            if full < times and n:
                keep(pattern + (length,) * n, 1, room - n * length)
                full, n = full + 1, 0
            keep(pattern, times - full, room)
    out: Counter[tuple[int, ...]] = Counter()
    for group in with_room.values():
        for pattern, times in group:
            out[pattern] += times
    return out


def plan_patterns(counts: np.ndarray, capacity: int) -> Counter[tuple[int, ...]]:
    """How often to use each pattern so that all pieces are placed; ``counts`` is indexed by length."""
    short = counts.astype(np.int64).copy()
    short[capacity] = 0
    solved, left = cover(short, capacity)
    plans = []
    for share in KEPT_SHARES:
        kept, rest, most = Counter(), left.copy(), math.ceil(share * solved.total())
        for pattern in sorted(solved, key=lambda p: (len(p), -p[0])):
            kept[pattern] = min(solved[pattern], most)
            most -= kept[pattern]
            for length in pattern:
                rest[length] += solved[pattern] - kept[pattern]
        plans.append(+(kept + best_fit(rest, capacity)))
    best = min(plans, key=Counter.total)
    if counts[capacity]:
        best[(capacity,)] += int(counts[capacity])
    return best


class Places:
    """Looks up sequence and offset by length and number within the length's class."""

    def __init__(self, plan: Counter[tuple[int, ...]], capacity: int):
        rows, taken, sequence = [], [0] * (capacity + 1), 0
        for pattern, times in sorted(plan.items(), reverse=True):
            offset = 0
            for length, n in sorted(Counter(pattern).items(), reverse=True):
                rows.append((length, taken[length], sequence, n, offset))
                taken[length] += times * n
                offset += n * length
            sequence += times
        self._rows = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
        self._by_length = np.searchsorted(self._rows[0], np.arange(capacity + 2))
        self.sequences = sequence

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.empty(len(length), dtype=np.int64)
        for k in np.unique(length):
            a, b = self._by_length[k], self._by_length[k + 1]
            own = length == k
            at[own] = a + np.searchsorted(self._rows[1, a:b], number[own], side="right") - 1
        _, start, sequence, held, offset = self._rows[:, at]
        turn, place = np.divmod(number - start, held)
        return sequence + turn, offset + place * length


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` for each row."""
    bound_batches(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    column = pieces.columns.index(length)
    part, number = "__pack_part", "__pack_number"
    numbered = T.StructType(pieces.schema.fields + [T.StructField(part, T.IntegerType()), T.StructField(number, T.LongType())])

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            if batch.column(column).null_count:
                raise ValueError("a piece has no length")
            lengths = batch.column(column).to_numpy(zero_copy_only=False).astype(np.int64)
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"a piece's length is not within 1 to {capacity}")
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            within = np.empty_like(lengths)
            within[order] = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task, dtype=np.int32)), pa.array(within + seen[lengths])],
                names=[*batch.schema.names, part, number],
            )
            seen += np.bincount(lengths, minlength=capacity + 1)

    table = saved(pieces.mapInArrow(released(count_up), numbered), "packing")
    key = F.col(length).cast("long")
    classes = table.groupBy(part, key.alias("__pack_length")).count()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in classes.groupBy("__pack_length").agg(F.sum("count").alias("n")).collect():
        counts[row["__pack_length"]] = row["n"]
    places = Places(plan_patterns(counts, capacity), capacity)

    earlier = Window.partitionBy("__pack_length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = classes.select(
        F.col(part).alias("__pack_at"), "__pack_length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__pack_before")
    )
    ranked = table.join(before, (F.col(part) == F.col("__pack_at")) & (key == F.col("__pack_length"))).select(
        *[F.col(f"`{c}`") for c in pieces.columns], (F.col(number) + F.col("__pack_before")).alias(number)
    )
    placed = T.StructType(pieces.schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(column).to_numpy(zero_copy_only=False).astype(np.int64)
            found = places.find(lengths, batch.column(batch.num_columns - 1).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=placed.names)

    return ranked.mapInArrow(released(place), placed)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of ``doc_id, text`` rows, each document closed by ``end_id``.

    Only documents longer than ``capacity`` are cut; their first piece takes
    the remainder, so all others fill a sequence.  A null text is empty.
    """
    bound_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_bpe_encoder(tokenizer_path), np.asarray([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, raw in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = raw + end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(released(cut), PIECE_SCHEMA)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, cut and packed into sequences of :data:`SEQUENCE_TOKENS` tokens."""
    return pack(cut_documents(documents(spark, root), f"{tokenizer_folder(tokenizers)}/{BYTE_BPE_JSON}", end_id=2))
