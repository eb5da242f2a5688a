"""Token ids of whole texts.

The ids of a text are returned as bytes: little-endian unsigned 32-bit
integers, ready for checksums, ``numpy.frombuffer`` and flat token files.

:class:`ByteEncoder` encodes by a byte-level vocabulary and keeps nothing
between texts, so its memory does not grow with what it has read.

:class:`StretchEncoder` is for encoders that are slow on short words.  Most
words of a corpus occur many times, so it cuts a text into stretches that the
split pattern can never join, and keeps the ids of each.  A single space between
two characters that are not white space is such a cut: the pattern starts a new
piece at that space, and no piece before it looks past it.  Runs of white space
stay inside one stretch.  Long stretches, as in text without spaces, are not
kept, so the stores are bounded in bytes.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Callable, Iterable
from itertools import islice

BYTE_BPE_JSON = "byte_bpe_50k.json"

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Shortest run of white space that is left to the tokenizers library, in characters.
LONG_SPACE = 100_000

# Stretches, and matches of the pattern, kept per worker (about 250 bytes each), and the longest that are kept, in characters.
KEPT_STRETCHES = 200_000
LONGEST_KEPT = 32

# Characters of text cut up at a time, and new stretches encoded at a time: both
# take many times their own size while they are worked on.
SLICE_CHARACTERS = 1 << 20
NEW_STRETCHES = 4096

_SPACE_RUN = re.compile(r"\s | \s")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one named by the environment variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class StretchEncoder:
    """Encodes texts through ``encode_matches``, which turns matches of the split pattern into lists of ids."""

    def __init__(self, encode_matches: Callable[[list[str]], Iterable[list[int]]], kept: int = KEPT_STRETCHES):
        import regex

        self._encode_matches = encode_matches
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._kept = kept
        self._first: dict[str, bytes] = {}
        self._later: dict[str, bytes] = {}
        self._matches: dict[str, bytes] = {}

    @staticmethod
    def _cut(text: str) -> list[str]:
        if text[:1] == " " or text[-1:] == " " or _SPACE_RUN.search(text):
            return _CUT.split(text)
        return text.split(" ")

    def _new(self, store: dict[str, bytes], wanted: set[str]) -> list[str]:
        """What ``store`` lacks; a full store first forgets its later half, as frequent words come early."""
        new = [s for s in wanted if s not in store]
        if len(store) + len(new) > self._kept:
            for s in list(islice(store, self._kept // 2, None)):
                del store[s]
            new = [s for s in wanted if s not in store]
        return new

    def _learn(self, store: dict[str, bytes], stretches: set[str], prefix: str) -> list[str]:
        """Add ids of the stretches that ``store`` lacks; returns those that are too long to stay there."""
        unseen = self._new(store, stretches)
        for at in range(0, len(unseen), NEW_STRETCHES):
            part = unseen[at : at + NEW_STRETCHES]
            cut = [self._split(prefix + s) for s in part]
            matches = self._new(self._matches, {m for c in cut for m in c})
            for match, ids in zip(matches, self._encode_matches(matches)):
                self._matches[match] = struct.pack(f"<{len(ids)}I", *ids)
            known = self._matches.__getitem__
            for stretch, c in zip(part, cut):
                store[stretch] = b"".join(map(known, c))
            for match in matches:
                if len(match) > LONGEST_KEPT:
                    del self._matches[match]
        return [s for s in unseen if len(s) > LONGEST_KEPT]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text has none."""
        out: list[bytes] = []
        slice_, size = [], 0
        for text in texts:
            slice_.append(text)
            size += len(text or "")
            if size >= SLICE_CHARACTERS:
                out += self._encode_slice(slice_)
                slice_, size = [], 0
        return out + self._encode_slice(slice_)

    def _encode_slice(self, texts: list[str | None]) -> list[bytes]:
        cut = [self._cut(t) if t else [] for t in texts]
        long_first = self._learn(self._first, {c[0] for c in cut if c}, "")
        later: set[str] = set()
        for c in cut:
            later.update(c[1:])
        long_later = self._learn(self._later, later, " ")
        first, rest = self._first, self._later.__getitem__
        out = [first[c[0]] + b"".join(map(rest, c[1:])) if c else b"" for c in cut]
        for stretch in long_first:
            del self._first[stretch]
        for stretch in long_later:
            del self._later[stretch]
        return out


class ByteEncoder:
    """Encodes texts by a byte-level BPE file of the tokenizers library, without special tokens.

    The library itself spends most of its time on offsets and strings that are
    not wanted here.  The merges are therefore left to tiktoken, which gives the
    same ids from the same vocabulary.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._path = path
        self.token_bytes = byte_level_entries(Tokenizer.from_file(path).get_vocab(with_added_tokens=False))
        ranks = {raw: i for i, raw in enumerate(self.token_bytes)}
        self._merge = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(self, text: str | None) -> list[int]:
        """Ids of one text; a null text has none."""
        if not text:
            return []
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):  # too long a run for tiktoken's pattern matcher
            return self._ids_by_library(text)
        return self._merge(text)

    def _ids_by_library(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        # Such texts are rare, so the tokenizer is not kept in memory for them.
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as bytes."""
        return [array("I", self.ids(text)).tobytes() for text in texts]


def byte_level_entries(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each entry, by id: printable characters stand for themselves, the others are shifted to 256 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = sorted({*range(0x100)} - {*plain})
    as_byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(shifted)}
    return [bytes(map(as_byte.__getitem__, entry)) for entry in sorted(vocabulary, key=vocabulary.__getitem__)]


def byte_bpe_encoder(path: str) -> ByteEncoder:
    """The encoder of a vocabulary file, built once per Python process."""
    from tiktoken import registry

    name = f"tallyline:{path}"
    if name not in registry.ENCODINGS:
        registry.ENCODINGS[name] = ByteEncoder(path)
    return registry.ENCODINGS[name]
