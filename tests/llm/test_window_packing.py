"""Packing into windows: every token has one place, nothing is padded, few documents are cut."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm import window_packing as wp
from tallyline.llm.tokens import BYTE_BPE_JSON


def check_places(rests: np.ndarray, window: int) -> float:
    """Places every rest, checks that sequences are gapless and need no padding, and returns the share that was cut."""
    counts = np.bincount(rests, minlength=window)
    plan, number = wp.WindowPlan(counts, window), np.zeros(len(rests), dtype=np.int64)
    for length in np.unique(rests):
        number[rests == length] = np.arange(counts[length])
    found, sequences = plan.find(rests, number), defaultdict(list)
    for rest, parts in zip(rests.tolist(), found):
        assert sum(length for _, _, length in parts) == rest
        for sequence, offset, length in parts:
            sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end == window or end & (end - 1) == 0
    short = sum(sum(length for _, length in parts) < window for parts in sequences.values())
    assert short < window.bit_length()
    return sum(len(parts) > 1 for parts in found) / max(1, len(found))


@pytest.mark.parametrize("mean", [60, 250, 900])
@pytest.mark.parametrize("n, most_cut", [(0, 0), (1, 1), (40, 0.5), (3000, 0.02), (60_000, 0.002)])
def test_windows_are_full_and_few_rests_are_cut(n, most_cut, mean):
    rng = np.random.default_rng(n)
    assert check_places(rng.geometric(1 / mean, size=n) % 2047 + 1, 2048) <= most_cut


@pytest.mark.parametrize("length", [1, 100, 1024, 2047])
def test_equal_lengths_are_packed_too(length):
    check_places(np.full(500, length), 2048)


def test_combinations_are_complete():
    lengths = np.array([1, 2, 3, 5, 7, 8])
    expected = {
        tuple(sorted((a, b, c), reverse=True)) for a in lengths for b in lengths for c in [*lengths, 0] if a + b + c == 10
    }
    assert {*map(tuple, wp.combinations(lengths, 10).tolist())} == expected


def test_documents_are_whole_after_packing(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a b", "word " * 5000] + ["".join(rng.choices("ab c\n", k=rng.randint(1, 900))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_JSON)
    rows = wp.pack_windows(docs, path, end_id=1, window=256).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in enumerate(texts):
        ids, start = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for row in sorted(pieces[i], key=lambda r: r["start"]):
            part = np.array(ids[start : start + row["length"]], dtype="<u4")
            assert (row["start"], row["doc_tokens"], row["ids_crc32"]) == (start, len(ids), wp.zlib.crc32(part.tobytes()))
            start += row["length"]
        assert start == len(ids)
    for own in sequences.values():
        ends = 0
        for row in sorted(own, key=lambda r: r["offset"]):
            assert row["offset"] == ends
            ends += row["length"]
        assert ends == 256 or ends & (ends - 1) == 0
    assert wp.pack_windows(docs.limit(0), path, end_id=1).count() == 0
