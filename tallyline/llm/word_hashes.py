"""Hashes of all word windows of many texts at once.

Texts are read as the bytes of an Arrow column.  Words are runs of anything but
ASCII white space.  Each word gets a polynomial hash of its bytes, and a window
a polynomial hash of its words' hashes, both modulo 2^64, from prefix sums: the
cost per window does not depend on its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time (a longer text is one slice).
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordSlice:
    """The words of consecutive texts: where they lie, and hashes of windows of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        """``data`` holds the texts' bytes; text i lies from ``offsets[i]`` to ``offsets[i + 1]``."""
        inside = ~_SPACE[data]
        before = np.concatenate([[False], inside[:-1]])
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        firsts = np.cumsum(self.counts) - self.counts
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.at = np.arange(len(self.starts)) - np.repeat(firsts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.at
        self._data, self._inside = data, inside

    def windows(self, words: int, seed: int) -> np.ndarray:
        """A hash for the window of ``words`` words from each word on; only those with ``left >= words`` count."""
        n = len(self.starts)
        if not n:
            return np.empty(0, dtype=np.uint64)
        letters = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 32))
        # Place of each byte within its word; white space counts for nothing.
        lengths = np.diff(np.append(self.starts, len(self._data)))
        within = np.zeros(len(self._data), dtype=np.int64)
        within[self.starts[0] :] = np.arange(self.starts[0], len(self._data)) - np.repeat(self.starts, lengths)
        values = np.where(self._inside, letters[self._data], np.uint64(0)) * _powers(0x9E3779B97F4A7C15, int(within.max()) + 1)[within]
        word = mix(np.add.reduceat(values, self.starts) + np.uint64(seed))
        base = 0xD6E8FEB86659FD93
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(word * _powers(base, n), dtype=np.uint64)])
        ends = np.minimum(np.arange(n) + words, n)
        return mix((sums[ends] - sums[:-1]) * _powers(pow(base, -1, 1 << 64), n))


def slices(texts: pa.Array) -> Iterator[tuple[int, WordSlice]]:
    """Slices of a string column, each with the row it starts at; a null text has no words."""
    kept = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(kept.buffers()[1], dtype=np.int64)[kept.offset : kept.offset + len(kept) + 1]
    data = np.frombuffer(kept.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(kept):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, WordSlice(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
