"""Alignment of two tokenizers' ids over the same texts.

Both id sequences of a text cover the same bytes.  Where a token of each ends at
the same byte, the text is cut, so every group holds the fewest tokens of both
sides that cover the same bytes.  The last tokens of a group are linked.

The two lists of token ends are walked along a diagonal: as long as both
tokenizers cut alike, the ends agree at a fixed shift between the two indexes.
Such a stretch is jumped by comparing slices of doubling length, and its end is
found by halving.  Where the ends differ, the smaller one is advanced until they
meet again, which closes one irregular group and sets the new shift.

How strong a link is shows in how often its pair of ids is linked in the whole
corpus.  Tokens that end at the same byte have the shorter one as a suffix of
the longer one, so the two vocabularies allow only some hundred thousand
pairs, whatever the corpus.  That bounds the table of counts, which is sent to
all tasks.

A text has no tokens here if it is null or empty, or if the tokens of either
side do not spell it out, as where a tokenizer replaces characters.  Its lists
are then empty.  Rows are independent, and repeated rows give equal results.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tokens import BYTE_BPE_JSON, byte_bpe_encoder, tokenizer_folder
from tallyline.llm.work import bound_batches, documents, released, saved

PIECE_MODEL = "piece_bpe_32k.model"

# Characters of text whose tokens are handed on together.
SLICE_CHARACTERS = 1 << 20

# Lists of numbers are stored as bytes: little-endian 32-bit integers, which pass through Spark much faster than arrays.
GROUPS_SCHEMA = "doc_id long, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"
MEASURES_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)

# A text's ids, and the bytes of each id.
Encoding = tuple[Callable[[str], list[int]], list[bytes]]


def byte_level(path: str) -> Encoding:
    """Ids of a space and the text, by a byte-level vocabulary file."""
    encoder = byte_bpe_encoder(path)
    return lambda text: encoder.ids(" " + text), encoder.token_bytes


def sentence_pieces(path: str) -> Encoding:
    """Ids by a sentencepiece model that puts a space before the text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    raw = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]
    return model.encode, raw


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """For each value in both ascending lists, its index in ``a`` and in ``b``; both must end with the same value."""
    in_a: list[int] = []
    in_b: list[int] = []
    i, shift, size = 0, 0, len(a)
    while i < size:
        j = i + shift
        if a[i] == b[j]:
            run, step = 1, 1
            while i + run < size and a[i + run : i + run + step] == b[j + run : j + run + step]:
                run += step
                step *= 2
            while step > 1:
                step //= 2
                if a[i + run : i + run + step] == b[j + run : j + run + step]:
                    run += step
            run = min(run, size - i)
            in_a += range(i, i + run)
            in_b += range(j, j + run)
            i += run
        else:
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            in_a.append(i)
            in_b.append(j)
            i, shift = i + 1, j - i
    return in_a, in_b


def _token_lengths(token_bytes: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, token_bytes), dtype=np.int64, count=len(token_bytes))


def align_documents(docs: DataFrame, first: Callable[[], Encoding], second: Callable[[], Encoding]) -> DataFrame:
    """Both id lists of each ``doc_id, text`` row, with the number of each side's tokens in every group.

    ``first`` and ``second`` make the two encodings inside a task.  Their
    tokens must spell out a space and the text.
    """
    bound_batches(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [(encode, raw, _token_lengths(raw)) for encode, raw in (first(), second())]

        def groups(text: str | None) -> list[bytes]:
            ids, ends = [], []
            whole = b" " + text.encode() if text else b""
            for encode, raw, lengths in sides if text else ():
                found = encode(text)
                if b"".join(map(raw.__getitem__, found)) != whole:
                    break
                ids.append(np.array(found, dtype="<i4"))
                ends.append(lengths[ids[-1]].cumsum().tolist())
            if len(ends) < 2:
                return [b""] * 4
            sizes = [np.diff(np.array(last, dtype="<i4"), prepend=np.int32(-1)) for last in common_ends(*ends)]
            return [x.tobytes() for x in ids + sizes]

        def rows(names: list[int], found: list[list[bytes]]) -> pa.RecordBatch:
            columns = [pa.array(names, pa.int64()), *(pa.array(lists, pa.binary()) for lists in zip(*found))]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

        for batch in batches:
            names, found, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                names.append(doc_id)
                found.append(groups(text))
                size += len(text or "")
                if size >= SLICE_CHARACTERS:
                    yield rows(names, found)
                    names, found, size = [], [], 0
            if names:
                yield rows(names, found)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(released(align), GROUPS_SCHEMA)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's list starts (and the last one ends), and all values."""
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(len(column) + 1, dtype=np.int64), np.zeros(0, dtype="<i4")
    return (starts - starts[0]) // 4, np.frombuffer(data, dtype="<i4", offset=starts[0], count=(starts[-1] - starts[0]) // 4)


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The pair of ids of every link in a batch of ``a_ids, b_ids, a_sizes, b_sizes``, as one number."""
    # Groups leave no token out, so the running sum of their sizes finds their last tokens in the joined lists.
    a, b = (_lists(batch.column(i))[1][_lists(batch.column(i + 2))[1].cumsum(dtype=np.int64) - 1].astype(np.int64) for i in (0, 1))
    return a << 32 | b


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair long, n long``: how often each pair of ids is linked; ``pair`` holds the first id above its lower 32 bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            new, n = np.unique(_links(batch), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, weights=np.concatenate([counts, n]), minlength=len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    parts = aligned.select("a_ids", "b_ids", "a_sizes", "b_sizes").mapInArrow(count, "pair long, n long")
    return parts.groupBy("pair").agg(F.sum("n").alias("n"))


class GroupWriter:
    """Writes the groups of texts as ``a1,a2|b1;a3|b2,b3`` in decimal ids."""

    # What follows a token within its group, the last one of the first side, and the last one of a group.
    MARKS = ",|;"

    def __init__(self) -> None:
        self._written: list[str] = []

    def _side(self, ids: np.ndarray, sizes: np.ndarray, other_before: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Where one side's tokens go among those of both, and how each is written."""
        marks = np.zeros(len(ids), dtype=np.int64)
        marks[sizes.cumsum() - 1] = last
        return np.arange(len(ids)) + np.repeat(other_before, sizes), ids * np.int64(len(self.MARKS)) + marks

    def write(self, a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> list[str]:
        """One string per token, in the order of the groups."""
        for i in range(len(self._written) // len(self.MARKS), int(max(a_ids.max(initial=-1), b_ids.max(initial=-1))) + 1):
            self._written += [f"{i}{mark}" for mark in self.MARKS]
        order = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        for place, how in (
            self._side(a_ids, a_sizes, b_sizes.cumsum() - b_sizes, 1),
            self._side(b_ids, b_sizes, a_sizes.cumsum(), 2),
        ):
            order[place] = how
        return [*map(self._written.__getitem__, order.tolist())]


def measure_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document: tokens, groups, links, how strong the links are, and a digest of the groups.

    ``n_best`` counts the links whose pair is the most frequent one of its
    second id, ties included; ``count_sum`` adds up the counts of all links.
    """
    table = counts.toArrow()
    pairs, n = (table.column(name).to_numpy() for name in ("pair", "n"))
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    second = pairs & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, second, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == most[second]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        writer = GroupWriter()
        for batch in batches:
            lists = batch.select(["a_ids", "b_ids", "a_sizes", "b_sizes"])
            at = np.searchsorted(pairs, _links(lists))
            (a, ids_a), (b, ids_b), (group, sizes_a), (_, sizes_b) = map(_lists, lists.columns)
            best_before, count_before = (np.concatenate([[0], x[at].cumsum(dtype=np.int64)])[group] for x in (best, n))
            tokens, ends = writer.write(ids_a, ids_b, sizes_a, sizes_b), (a + b).tolist()
            written = ("".join(tokens[start:end])[:-1] for start, end in zip(ends, ends[1:]))
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written]
            values = [np.diff(a), np.diff(b), np.diff(group), np.diff(group), np.diff(best_before), np.diff(count_before)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, values), pa.array(digests, pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return aligned.mapInArrow(released(measure), MEASURES_SCHEMA)


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align the 50k byte-level vocabulary with the 32k sentencepiece one over all documents."""
    folder = tokenizer_folder(tokenizers)
    aligned = saved(
        align_documents(
            documents(spark, root), lambda: byte_level(f"{folder}/{BYTE_BPE_JSON}"), lambda: sentence_pieces(f"{folder}/{PIECE_MODEL}")
        ),
        "aligned",
    )
    return measure_links(aligned, link_counts(aligned))
