"""Quality rules that clean a document line by line before judging it.

Every line is tested alone: for symbols, for menus and tables, for shouting,
and for repeating an earlier line.  Wrapped lines are joined into passages,
which are tested for a missing end of sentence and for boilerplate phrases.
Failing lines are removed.  A document is rejected if that takes away too much
of its text, or if it is too short or repeats itself too much to begin with.

Words are runs of anything but ASCII white space; lines end at ``\\n``.  A null
text has no words and is rejected, as is one of white space only.  Whole texts
are read, however long.  Repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.work import bound_batches, documents, released

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Most of a document's words that the line rules may remove.
MAX_LOST_SHARE = 0.3

# Per word of a line: symbols, and menu separators.  Share of a line's letters in upper case.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_SEPARATORS_PER_WORD = 0.1
MAX_UPPER_SHARE = 0.6
# Passages of so many words need an end of sentence: shorter ones may be headings, and
# longer ones hold sentences of which the last may be cut.
SENTENCE_WORDS = range(4, 31)
# Shortest line that may be wrapped, in characters.  Entries of menus are mostly shorter.
WRAPPED_CHARS = 40

SYMBOLS = "#*$%&|<>"
# Stops of Latin, Greek, Chinese, Indic, Arabic, Armenian, Ethiopic, Burmese, Khmer and Tibetan script, and what may follow them.
SENTENCE_ENDS = tuple(".!?:;…\u037e。．｡！？：；।॥۔؟؛։።፧፨။។៕།\"'”’»)」』）")

# Thai and Lao letters: their prose has no stops, so any line of it may end a sentence.
WITHOUT_STOPS = re.compile("[\u0e00-\u0eff]$")

# Words of these characters part the entries of menus and tables.
SEPARATORS = "|·•»›>/–-"

# Phrases of page furniture, in lower case.  Prose mentions them too, so they count in short passages only.
FURNITURE_WORDS = 30
FURNITURE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|(?:accept|use) (?:all )?cookies"
    r"|enable javascript|click here|lorem ipsum"
)
# Labels of links and buttons, which are common words in longer sentences.
LABEL_WORDS = 10
LABELS = re.compile(r"\b(?:read more|sign (?:in|up)|log in|subscribe)\b")

MEASURES = T.StructType(
    [
        *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("n_lost_words", T.LongType()),
        T.StructField("clean_text", T.StringType()),
    ]
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    _, pair = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pair[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), dtype=bool)
    twice = count[window] > 1
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line with ``n_words`` words is a menu, a table, code or shouting."""
    if sum(map(line.count, SYMBOLS)) > MAX_SYMBOLS_PER_WORD * n_words:
        return True
    if sum(w[0] in SEPARATORS and not w.strip(SEPARATORS) for w in line.split()) > MAX_SEPARATORS_PER_WORD * n_words:
        return True
    return n_words >= SENTENCE_WORDS.start and sum(map(str.isupper, line)) > MAX_UPPER_SHARE * sum(map(str.isalpha, line))


def ends_sentence(line: str) -> bool:
    line = line.rstrip()
    return line.endswith(SENTENCE_ENDS) or bool(WITHOUT_STOPS.match(line[-1:]))


def goes_on(line: str, n_words: int, following: str) -> bool:
    """Whether a line is wrapped within a sentence that the ``following`` line continues.

    A wrapped line had no room for the next word, so with that word it is at
    least about as long as the next line.
    """
    if n_words >= SENTENCE_WORDS.stop or len(line) < WRAPPED_CHARS or ends_sentence(line):
        return False
    following = following.strip()
    return bool(following) and 1.25 * (len(line.strip()) + len(following.split(None, 1)[0])) >= len(following)


def passage_fails(lines: list[str], n_words: int) -> bool:
    """Whether a line, or a run of wrapped ones, is no sentence or is page furniture."""
    if not ends_sentence(lines[-1]):
        if n_words in SENTENCE_WORDS:
            return True
        if len(lines) > 1 and n_words >= SENTENCE_WORDS.stop and not any(w.endswith(SENTENCE_ENDS) for x in lines for w in x.split()):
            return True
    if n_words > FURNITURE_WORDS:
        return False
    lower = " ".join(" ".join(lines).lower().split())
    return bool(FURNITURE.search(lower) or n_words <= LABEL_WORDS and LABELS.search(lower))


def judge(text: str | None) -> tuple:
    """The values of :data:`MEASURES` for one text."""
    text = text or ""
    words = text.encode().split()
    lines = text.split("\n")
    sizes = [len(line.encode().split()) for line in lines]
    seen, kept_lines, dup_lines, lost, end = set(), [], 0, 0, 0
    for i, (line, n) in enumerate(zip(lines, sizes)):
        if i == end:  # the next passage begins
            end += 1
            while end < len(lines) and goes_on(lines[end - 1], sizes[end - 1], lines[end]):
                end += 1
            debris = sum(sizes[i:end]) > 0 and passage_fails(lines[i:end], sum(sizes[i:end]))
        if not n:
            kept_lines.append(line)
            continue
        again = line in seen
        seen.add(line)
        dup_lines += again
        if again or debris or line_fails(line, n):
            lost += n
        else:
            kept_lines.append(line)
    n_words, repeats = len(words), repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words
    return (
        n_words,
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        repeats,
        failed,
        not failed and lost <= MAX_LOST_SHARE * n_words,
        lost,
        "\n".join(kept_lines),
    )


def with_quality(docs: DataFrame, text: str = "text", into: str = "quality", clean_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``into`` of :data:`MEASURES`; ``clean_text`` may be left null.

    A column that is already called ``into`` is replaced; all others are kept.
    """
    bound_batches(docs.sparkSession)
    at = docs.columns.index(text)
    keep = [i for i, f in enumerate(docs.schema.fields) if f.name != into]
    schema = T.StructType([docs.schema.fields[i] for i in keep] + [T.StructField(into, MEASURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64(), pa.string()]
        for batch in batches:
            rows = [judge(t) for t in batch.column(at).to_pylist()]
            if not clean_text:
                rows = [(*r[:-1], None) for r in rows]
            columns = zip(*rows) if rows else [()] * len(kinds)
            struct = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=MEASURES.names)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), struct], names=schema.names)

    return docs.mapInArrow(released(measure), schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = with_quality(documents(spark, root).select("doc_id", "text"), clean_text=False)
    return judged.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(f"quality.{c}") for c in MEASURES.names[:-1]])
