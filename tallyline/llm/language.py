"""Language identification by known words, backing off to character n-grams.

Training counts words per language over labelled documents and keeps, for every
language, its most frequent words and character n-grams with their smoothed log
frequencies.  A text is scored word by word.  A known word adds its log
frequency in each language.  An unknown word is represented by its longest
known n-grams: those of four characters, or if none is known three, then two,
then one.  The language with the highest sum wins, and its probability against
the other languages is the score.

The score tells learned languages apart, but not whether a text is in any of
them.  That shows in its fit: the mean log frequency of its three-character
n-grams in the winning language, unseen ones included.

Training and the lowest fits use every labelled document.  Words are added up
first, so each distinct word of a language is taken apart only once.  Prediction
reads whole texts and nothing but the text.  A null text, or one without a
letter, is :data:`UNKNOWN` with score 0 and no fit, and so is any text if no labelled
document was given.  Rows are independent: repeats get equal results.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.work import bound_batches, documents, released, saved

UNKNOWN = "und"

WORDS_PER_LANGUAGE = 30_000
GRAMS_PER_LANGUAGE = 20_000
LONGEST_GRAM = 4
FIT_GRAM = 3

# Distinct words that a task adds up before it passes them on.
COUNTED_WORDS = 100_000
# Parts in which a language's entries are ranked first, and decimals to which fits are compared.
RANKED_PARTS = 64
FIT_DECIMALS = 3
# The lowest fit lies below the median by so many times the distance from there
# to the worst twentieth, and by LEAST_MARGIN at least.
FIT_SPREADS = 2
LEAST_MARGIN = 0.5

# Words whose scores a worker keeps at a time, and scores in all.
KEPT_WORDS = 150_000
KEPT_SCORES = 4_000_000

PREDICTION = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("fit", T.DoubleType())]
)

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words; none if no character is a letter."""
    words = _WORD.findall(text.lower()) if text else []
    return words if any(map(str.isalpha, words)) or any(map(str.isalpha, "".join(words))) else []


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked (single characters without)."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams in each of ``languages``.

    Most entries occur in few of the languages.  Only those are stored, as what
    the entry's log frequency there has above that of an unseen one.
    """

    def __init__(self, languages: list[str], rows: list[tuple[str, str, int, int]], totals: dict[tuple[str, int], int]):
        """``rows`` are (language, entry, size, count) with size 0 for words; ``totals`` counts by language and size."""
        self.languages = languages
        place = {language: i for i, language in enumerate(languages)}
        sizes = range(LONGEST_GRAM + 1)
        self.unseen = np.log([[0.5 / (totals.get((language, size), 0) + 1) for language in languages] for size in sizes]).astype(np.float32)
        self.entries: list[dict[str, int]] = [{} for _ in sizes]
        rows = sorted(rows, key=lambda row: (row[2], row[1]))
        starts: list[int] = []
        for at, (_, entry, size, _) in enumerate(rows):
            if entry not in self.entries[size]:
                self.entries[size][entry] = len(starts)
                starts.append(at)
        self._starts = np.array([*starts, len(rows)])
        self._place = np.fromiter((place[row[0]] for row in rows), dtype=np.int32, count=len(rows))
        self._above = np.log1p(2 * np.fromiter((row[3] for row in rows), dtype=np.float64, count=len(rows))).astype(np.float32)

    def above_unseen(self, groups: list[list[int]]) -> np.ndarray:
        """For each group of entries, what their log frequencies add up to above those of unseen ones, by language."""
        sizes = np.fromiter(map(len, groups), dtype=np.int64, count=len(groups))
        entries = np.fromiter(chain.from_iterable(groups), dtype=np.int64, count=sizes.sum())
        first, stored = self._starts[entries], self._starts[entries + 1] - self._starts[entries]
        at = np.arange(stored.sum()) + np.repeat(first - stored.cumsum() + stored, stored)
        cell = np.repeat(np.repeat(np.arange(len(groups)), sizes), stored) * len(self.languages) + self._place[at]
        return np.bincount(cell, self._above[at], len(groups) * len(self.languages)).reshape(len(groups), -1)


class Scorer:
    """Predicts texts with a model, keeping the scores of words already met."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._number: dict[str, int] = {}
        self._kept = min(KEPT_WORDS, KEPT_SCORES // max(1, len(model.languages)))
        self._scores = np.zeros((1024, len(model.languages)), dtype=np.float32)
        self._fits = np.zeros_like(self._scores)

    def _known_parts(self, word: str) -> tuple[int, list[int]]:
        """The word's own entry, or those of its longest known n-grams, with their size."""
        known = self._model.entries[0].get(word)
        if known is not None:
            return 0, [known]
        for size in range(LONGEST_GRAM, 0, -1):
            entry = self._model.entries[size].get
            found = [i for gram in grams_of(word, size) if (i := entry(gram)) is not None]
            if found:
                return size, found
        return 0, []

    def _learn(self, words: set[str]) -> None:
        if len(self._number) + len(words) > self._kept:
            self._number.clear()
        new = [word for word in words if word not in self._number]
        if not new:
            return
        first = len(self._number)
        self._number.update(zip(new, range(first, first + len(new))))
        while len(self._number) > len(self._scores):
            self._scores, self._fits = (np.concatenate([x, np.zeros_like(x)]) for x in (self._scores, self._fits))
        model, own = self._model, slice(first, first + len(new))
        sizes, parts = zip(*map(self._known_parts, new))
        count = np.fromiter(map(len, parts), dtype=np.int64, count=len(new))[:, None]
        self._scores[own] = np.where(count, model.above_unseen(parts) / np.maximum(count, 1) + model.unseen[list(sizes)], 0)
        entry, grams = model.entries[FIT_GRAM].get, [grams_of(word, FIT_GRAM) for word in new]
        known = [[i for gram in g if (i := entry(gram)) is not None] for g in grams]
        self._fits[own] = model.above_unseen(known) / np.fromiter(map(len, grams), dtype=np.int64, count=len(new))[:, None] + model.unseen[FIT_GRAM]

    def predict(self, text: str | None) -> tuple[str, float, float | None]:
        words = words_of(text)
        if not words or not self._model.languages:
            return UNKNOWN, 0.0, None
        self._learn(set(words))
        at = np.fromiter(map(self._number.__getitem__, words), dtype=np.int64, count=len(words))
        total = self._scores[at].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self._model.languages[best], float(1 / np.exp(total - total[best]).sum()), float(self._fits[at, best].mean(dtype=np.float64))


def _as_rows(found: Counter, names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    """The keys of ``found`` in columns, with their counts last."""
    columns = [*zip(*found)] if found else [()] * (len(names) - 1)
    arrays = [pa.array(c, k) for c, k in zip([*columns, list(found.values())], kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each language, from texts and their languages."""
    names, kinds = ["lang", "word", "n"], [pa.string(), pa.string(), pa.int64()]
    words: dict[str, Counter] = defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        return _as_rows(Counter({(lang, word): n for lang, own in words.items() for word, n in own.items()}), names, kinds)

    for batch in batches:
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words[lang].update(words_of(text))
        if sum(map(len, words.values())) > COUNTED_WORDS:
            yield rows()
            words.clear()
    yield rows()


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, with size 0, and their n-grams, from counted words."""
    for batch in batches:
        found: Counter = Counter()
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            found[lang, word, 0] += n
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams_of(word, size):
                    found[lang, gram, size] += n
        yield _as_rows(found, ["lang", "entry", "size", "n"], [pa.string(), pa.string(), pa.int32(), pa.int64()])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model on all ``text, lang`` rows whose ``lang`` is not null."""
    bound_batches(labelled.sparkSession)
    rows = labelled.select("text", "lang").filter("lang is not null")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], [], {})
    words = rows.mapInArrow(released(_count_words), "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    entries = words.mapInArrow(released(_count_entries), "lang string, entry string, size int, n long")
    summed = saved(entries.groupBy("lang", "size", "entry").agg(F.sum("n").alias("n")), "language-entries")
    totals = {(r["lang"], r["size"]): r["total"] for r in summed.groupBy("lang", "size").agg(F.sum("n").alias("total")).collect()}

    most = F.when(F.col("size") == 0, WORDS_PER_LANGUAGE).otherwise(GRAMS_PER_LANGUAGE)
    # No entry is among the most frequent ones unless it is so in its part.
    kept = summed.withColumn("part", F.pmod(F.xxhash64("entry"), F.lit(RANKED_PARTS)))
    for keys in (["lang", "size", "part"], ["lang", "size"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "entry"))
        kept = kept.withColumn("rank", rank).filter(F.col("rank") <= most)
    return LanguageModel(languages, [(r["lang"], r["entry"], r["size"], r["n"]) for r in kept.select("lang", "entry", "size", "n").collect()], totals)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of :data:`PREDICTION`.

    A column that is already called ``into`` is replaced; all others are kept.
    """
    bound_batches(docs.sparkSession)
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)
    keep = [i for i, f in enumerate(docs.schema.fields) if f.name != into]
    schema = T.StructType([docs.schema.fields[i] for i in keep] + [T.StructField(into, PREDICTION)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.predict(t) for t in batch.column(at).to_pylist()]
            columns, kinds = (zip(*found) if found else [()] * 3), (pa.string(), pa.float64(), pa.float64())
            struct = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=PREDICTION.names)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), struct], names=schema.names)

    return docs.mapInArrow(released(predict), schema)


def lowest_fits(found: DataFrame, prediction: str = "language") -> dict[str, float]:
    """The fit that a text in each language has at least, judged by all labelled documents that are recognised.

    ``found`` has the labels in ``lang`` and what :func:`with_language` has found in ``prediction``.
    """
    fit = F.round(f"{prediction}.fit", FIT_DECIMALS)  # few distinct values, of which Spark keeps counts
    recognised = found.filter(F.col("lang") == F.col(f"{prediction}.lang_pred")).groupBy("lang")
    rows = recognised.agg(F.percentile(fit, F.lit(0.05)).alias("low"), F.percentile(fit, F.lit(0.5)).alias("middle")).collect()
    return {r["lang"]: r["middle"] - max(LEAST_MARGIN, FIT_SPREADS * (r["middle"] - r["low"])) for r in rows}


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language from a model trained without the held-out quarter."""
    docs = documents(spark, root)
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return with_language(rows, model).select("doc_id", "held_out", "language.lang_pred", "language.score")
