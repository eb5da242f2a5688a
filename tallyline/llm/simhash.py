"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has one bit per bit position of its shingles' hashes, set where
more than half of them have it.  Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form groups.

All copies of a fingerprint are one entry.  The index has two kinds of nodes:

* Upper nodes group the entries that share a masked bit pattern.  The bits are
  cut into ``max_bits + 2`` blocks; two fingerprints within the distance agree
  in at least two blocks, so they meet under a node that fixes those two.
* Under an upper node, entries are sorted by Gray rank, where neighbours differ
  in few bits, and runs of them are factored again: a run keeps the bits that
  all its entries share.  Differences to those shared bits accumulate on the
  way down, and a run is left as soon as they exceed the distance.

An upper node with very many entries is divided like the whole: its free bits are
cut into ``max_bits + 1`` blocks, of which two near fingerprints share at least
one.  So no link is lost, and every node fits into one task.

An upper node yields one link per entry at most, to the smallest entry it hangs
together with, so a large group of near copies does not produce all its pairs.

Words are runs of anything but ASCII white space, with A to Z lower-cased.  A
null text has none, and its fingerprint is zero like that of any text without
words; a text shorter than a shingle is one shingle.  Repeated shingles count
each time.  Input columns other than the id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.components import connected_components
from tallyline.llm.work import bound_batches, documents, join_side, released, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Entries in a lowest run of the index, and runs under one run above.
RUN = 64

# Most entries of an upper node that one task links; larger nodes are divided.
NODE_ENTRIES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text."""
    import xxhash

    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``: each document's fingerprint as a signed 64-bit number; ids keep their type."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("print", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(released(run), schema)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Entries in Gray order under runs that keep their shared bits, several levels high."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints), kind="stable")]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # lowest first: shared mask, shared bits
        ones = zeros = self.prints
        while len(ones) > RUN:
            starts = np.arange(0, len(ones), RUN)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            self.levels.append((ones | ~zeros, ones))

    def near(self, code: np.uint64, max_bits: int) -> np.ndarray:
        """Places of all entries within ``max_bits`` bits of ``code``."""
        top = len(self.levels[-1][0]) if self.levels else len(self.prints)
        at = np.arange(top)
        for level in range(len(self.levels) - 1, -1, -1):
            mask, bits = self.levels[level]
            at = at[np.bitwise_count((bits[at] ^ code) & mask[at]) <= max_bits]
            below = len(self.levels[level - 1][0]) if level else len(self.prints)
            at = (at[:, None] * RUN + np.arange(RUN)).ravel()
            at = at[at < below]
        return at[np.bitwise_count(self.prints[at] ^ code) <= max_bits]


def links_within(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each entry and the smallest entry that it hangs together with, where they differ."""
    index = GrayIndex(prints)
    group = np.full(len(prints), -1)
    for first in range(len(prints)):
        if group[first] >= 0:
            continue
        group[first], ahead = first, [first]
        while ahead:
            found = index.near(index.prints[ahead.pop()], max_bits)
            found = found[group[found] < 0]
            group[found] = first
            ahead += found.tolist()
    order = np.argsort(group, kind="stable")
    codes, starts = index.prints.view(np.int64)[order], np.flatnonzero(np.diff(group[order], prepend=-1))
    least = np.repeat(np.minimum.reduceat(codes, starts), np.diff(np.append(starts, len(codes))))
    apart = codes != least
    return codes[apart], least[apart]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks(free: list[int], n: int) -> list[int]:
    """Masks of ``n`` blocks of about equal size that the bit positions ``free`` are cut into."""
    return [sum(1 << int(bit) for bit in block) for block in np.array_split(free, n)]


def upper_nodes(prints: DataFrame, max_bits: int, node_entries: int) -> DataFrame:
    """``mask, bits, n, print``: the entries of every upper node that has at least two.

    Starts from the nodes of whole blocks and divides those that are too large,
    again and again.  Each division fixes further bits, and ``b`` free bits leave
    room for ``2 ** b`` entries, so few divisions are ever needed.
    """
    spark = prints.sparkSession
    masks = [a | b for a, b in combinations(_blocks(list(range(64)), max_bits + 2), 2)]
    nodes = prints.select("print", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    done = None
    while True:
        nodes = nodes.withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))
        sizes = saved(nodes.groupBy("mask", "bits").agg(F.count("*").alias("n")).filter("n > 1"), "nodes")
        too_large = (F.col("n") > node_entries) & (F.bit_count(F.bitwise_not("mask")) > max_bits)
        small = join_side(nodes, sizes.filter(~too_large), ["mask", "bits"], "inner", 48).select("mask", "bits", "n", "print")
        done = small if done is None else done.union(small)
        large = sizes.filter(too_large).drop("n")
        if large.isEmpty():
            return done
        finer = {m: [m | block for block in _blocks([i for i in range(64) if not m >> i & 1], max_bits + 1)] for m in masks if 64 - m.bit_count() > max_bits}
        masks = sorted({m for below in finer.values() for m in below})
        below = spark.createDataFrame([(_signed(m), _signed(f)) for m, more in finer.items() for f in more], "mask long, finer long")
        divided = join_side(nodes, large, ["mask", "bits"], "inner", 32).join(F.broadcast(below), "mask")
        nodes = saved(divided.select("print", F.col("finer").alias("mask")), "divided")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, node_entries: int = NODE_ENTRIES) -> DataFrame:
    """``a, b``: links that connect all distinct ``print`` values within ``max_bits`` bits of each other."""
    together = upper_nodes(prints, max_bits, node_entries).repartition("mask", "bits").sortWithinPartitions("mask", "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        key, missing = None, 0
        for batch in batches:
            mask, bits, n, codes = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero((np.diff(mask, prepend=-1) != 0) | (np.diff(bits, prepend=bits[:1]) != 0)) if len(mask) else []
            out: list[tuple[np.ndarray, np.ndarray]] = []
            for a, b in zip(starts, [*starts[1:], len(mask)]):
                if (mask[a], bits[a]) != key:
                    key, missing, held = (mask[a], bits[a]), int(n[a]), []
                held.append(codes[a:b])
                missing -= b - a
                if missing == 0:
                    out.append(links_within(np.concatenate(held).view(np.uint64), max_bits))
                    held = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["a", "b"])

    return together.select("mask", "bits", "n", "print").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id`` of every document; a component is named by its smallest id."""
    found = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    entries = saved(found.groupBy("print").agg(F.min("doc_id").alias("first_id")), "entries")
    joined = connected_components(near_links(entries.select("print"), max_bits))
    named = entries.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # One row per fingerprint; a fingerprint that very many documents share is split by Spark's skew handling.
    return found.join(named.join(least, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, root).select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
