"""Removal of passages that occur more than once, found by difference-cover anchors.

A window is :data:`WINDOW` consecutive words of one document.  Every word of a
window whose word sequence also starts anywhere else, in the same document or
another, is removed.

Counting all windows would shuffle one row per word.  Instead, shorter anchor
windows are hashed at some positions only: those whose number modulo
:data:`PERIOD` is in :data:`COVER`.  Every difference modulo the period occurs
between two members of the cover, so two equal windows, wherever they start,
hold an equal anchor at the same place inside them.  Only windows around an
anchor that occurs twice are then extended to their full length and compared.

1. Texts that occur more than once are repeated as a whole; one copy goes on.
2. Anchors are counted, and those found twice are traced back to their places.
3. The full windows around them are counted likewise.
4. The words of repeated windows are cut from the texts.

Windows are compared by 64-bit hashes.  Words are runs of anything but ASCII
white space, compared unchanged; a null text has none.  Texts with fewer words
than a window stay whole.  Rows with equal ids but different texts are told
apart by a short hash of the text.  The input is read once per step, so a
costly plan should be saved first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.word_hashes import slices
from tallyline.llm.work import bound_batches, documents, join_side, released, saved

WINDOW = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)

# An anchor may start up to PERIOD - 1 words into a window and must end within it.
_ANCHOR_SEED, _WINDOW_SEED = 1, 2
_KEY = ["__id", "__tag"]
_PLACES = "hash long, __id long, __tag short, at int"
_WHOLE = -1

KEPT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept_sha256", T.StringType()),
        T.StructField("kept_text", T.StringType()),
    ]
)


def _runs(places: Column, gap: int) -> list[Column]:
    """First and last members of the runs of sorted ``places`` that lie at most ``gap`` apart."""
    n = F.size(places)
    first = F.filter(places, lambda x, i: (i == 0) | (x - F.get(places, i - 1) > gap))
    last = F.filter(places, lambda x, i: (i == n - 1) | (F.get(places, i + 1) - x > gap))
    return [first.alias("__first"), last.alias("__last")]


def found_twice(places: DataFrame, label: str) -> DataFrame:
    """The rows of ``places`` whose hash occurs more than once.

    The repeated hashes are saved before the join, so that Spark can split a
    passage found in very many documents over several tasks.
    """
    twice = saved(places.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), label)
    return join_side(places, twice, ["hash"], "inner", 16).select(*_KEY, "at")


def _by_document(places: DataFrame, gap: int, label: str) -> DataFrame:
    gathered = places.groupBy(*_KEY).agg(F.array_sort(F.collect_list("at")).alias("places"))
    return saved(gathered.select(*_KEY, *_runs(F.col("places"), gap)), label)


def _as_places(hashes: np.ndarray, ids: np.ndarray, tags: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    columns = [hashes.view(np.int64), ids, tags, at.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", *_KEY, "at"])


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    length = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, words in slices(batch.column(2)):
                chosen = np.flatnonzero((words.left >= length) & np.isin(words.at % PERIOD, COVER))
                if len(chosen):
                    of = row + words.text[chosen]
                    yield _as_places(words.windows(length, _ANCHOR_SEED)[chosen], ids[of], tags[of], words.at[chosen])

    return texts.select(*_KEY, "__text").mapInArrow(released(run), _PLACES)


def _spread(words, lists: tuple[pa.Array, pa.Array], row: int, before: int) -> np.ndarray:
    """Which words lie in their text's runs, each run starting ``before`` words early."""
    n, marks = len(words.counts), np.zeros(len(words.at) + 1, dtype=np.int64)
    begin = np.cumsum(words.counts) - words.counts
    for list_column, step in zip(lists, (1, -1)):
        own = list_column.slice(row, n)
        values, sizes = own.flatten().to_numpy(), np.diff(own.offsets.to_numpy())
        text = np.repeat(np.arange(n), np.where(own.is_valid().to_numpy(zero_copy_only=False), sizes, 0))
        place = np.maximum(values - before, 0) if step > 0 else values + 1
        np.add.at(marks, begin[text] + np.minimum(place, words.counts[text]), step)
    return np.cumsum(marks[:-1]) > 0


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Full windows that hold a repeated anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, words in slices(batch.column(2)):
                near = _spread(words, (batch.column(3), batch.column(4)), row, PERIOD - 1)
                chosen = np.flatnonzero(near & (words.left >= window))
                if len(chosen):
                    of = row + words.text[chosen]
                    yield _as_places(words.windows(window, _WINDOW_SEED)[chosen], ids[of], tags[of], words.at[chosen])

    return texts.select(*_KEY, "__text", "__first", "__last").mapInArrow(released(run), _PLACES)


def cut(text: str | None, first: list[int] | None, last: list[int] | None, window: int) -> tuple[int, int, list[bytes], str | None]:
    """Word count, removed words, kept words and kept text, given runs of repeated window starts."""
    raw = (text or "").encode()
    words = raw.split()
    if not first or len(words) < window:
        return len(words), 0, words, text
    if first[0] == _WHOLE:
        return len(words), len(words), [], ""
    kept, parts, at, place = [], [], 0, 0
    for a, b in zip(first, last):
        end = min(b + window, len(words))
        kept += words[at:a]
        if at < a:
            # The kept stretch as it stands in the text, white space included.
            for i in range(at, a):
                start = raw.index(words[i], place)
                place = start + len(words[i])
                begin = start if i == at else begin
            parts.append(raw[begin:place])
        for i in range(max(at, a), end):
            place = raw.index(words[i], place) + len(words[i])
        at = max(at, end)
    kept += words[at:]
    if at < len(words):
        parts.append(raw[raw.index(words[at], place) :])
    return len(words), len(words) - len(kept), kept, b"\n".join(parts).decode()


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", into: str = "repeats", window: int = WINDOW, kept_text: bool = True
) -> DataFrame:
    """``docs`` with a struct column ``into`` of :data:`KEPT`; ``kept_text`` may be left null.

    A column that is already called ``into`` is replaced; all others are kept.
    """
    if window < PERIOD:
        raise ValueError(f"a window must have at least {PERIOD} words")
    bound_batches(docs.sparkSession)
    body = F.col(f"`{text}`")
    copy_key = {"__copy1": F.xxhash64(body), "__copy2": F.xxhash64(F.lit(1), body)}
    keyed = docs.withColumns(
        {"__id": F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(-(1 << 63))), "__tag": F.xxhash64(body).bitwiseAND(F.lit(0x7FFF)).cast("short")}
    )
    texts = keyed.select(*_KEY, body.alias("__text"))

    copies = keyed.select("__id", *[c.alias(n) for n, c in copy_key.items()]).groupBy(*copy_key)
    copies = saved(copies.agg(F.count("*").alias("n"), F.min("__id").alias("__one")).filter("n > 1").drop("n"), "copies")
    with_copies = join_side(keyed.select(*_KEY, body.alias("__text"), *[c.alias(n) for n, c in copy_key.items()]), copies, [*copy_key], "left", 40)
    single = with_copies.filter("__one is null or __one = __id")

    near = _by_document(found_twice(_anchors(single, window), "anchor-hashes"), PERIOD, "anchors")
    run_bytes = 40 + 8 * F.size("__first")
    windows = _windows(join_side(single, near, _KEY, "inner", run_bytes), window)
    whole = with_copies.filter("__one is not null").select(*_KEY, F.lit(_WHOLE).alias("at"))
    marks = _by_document(found_twice(windows, "window-hashes").union(whole), 1, "repeats")

    others = [f for f in docs.schema.fields if f.name != into]
    schema = T.StructType(others + [T.StructField(into, KEPT)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, first, last in zip(*(c.to_pylist() for c in batch.columns[-3:])):
                n, removed, kept, left = cut(body, first, last, window)
                rows.append((n, removed, hashlib.sha256(b" ".join(kept)).hexdigest(), left if kept_text else None))
            columns, kinds = (zip(*rows) if rows else [()] * 4), (pa.int64(), pa.int64(), pa.string(), pa.string())
            struct = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=KEPT.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], struct], names=schema.names)

    marked = join_side(keyed.withColumn("__text", body), marks, _KEY, "left", run_bytes)
    return marked.select(*[f"`{f.name}`" for f in others], "__text", "__first", "__last").mapInArrow(released(finish), schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document before and after its repeated passages are removed."""
    docs = documents(spark, root).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return without_repeats(docs, kept_text=False).select("doc_id", "repeats.n_words", "repeats.n_removed", "repeats.kept_sha256")
