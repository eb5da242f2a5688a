"""Byte-level BPE through a sentencepiece model built straight from a rank file.

The rank file lists byte strings by merge rank.  Each byte becomes one
character, each entry a piece scored by its negative rank, and the model
normalises nothing, so merging the best-scored pair is merging the lowest rank.
The model is serialised here field by field; nothing is trained.

Texts are split by the vocabulary's pattern and each match is encoded on its
own; a match that is an entry of the vocabulary is that one id.  Decoding maps
ids back to their bytes.  A null text is empty and has no ids.  Texts may hold
anything; strings that look like special tokens are ordinary text.  Other input
columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.tokens import KEPT_STRETCHES, StretchEncoder, tokenizer_folder
from tallyline.llm.work import bound_batches, documents

RANK_FILE = "byte_bpe_50k.tiktoken"

RESULT_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

# Bytes are written as the characters from here on, none of which is a space or a control.
_FIRST_CHARACTER = 0x100


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        entries = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return [piece for _, piece in entries]


def as_characters(raw: bytes) -> str:
    """One character per byte."""
    return (np.frombuffer(raw, dtype=np.uint8).astype("<u2") + _FIRST_CHARACTER).tobytes().decode("utf-16-le")


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def piece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model; id 0 is the unknown piece, rank r has id r + 1."""
    pieces = [_block(1, _block(1, b"<unk>") + _number(3, 2))]
    for rank, raw in enumerate(vocabulary):
        score = _varint(2 << 3 | 5) + struct.pack("<f", -rank)
        pieces.append(_block(1, _block(1, as_characters(raw).encode()) + score))
    no_id = (1 << 64) - 1  # -1: the model has no such piece
    trainer = _number(3, 2) + _number(4, len(vocabulary) + 1) + _number(40, 0)
    trainer += _number(41, no_id) + _number(42, no_id) + _number(43, no_id)
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


def piece_encoder(vocabulary: list[bytes], kept: int = KEPT_STRETCHES) -> StretchEncoder:
    """Encodes texts by the vocabulary; see the module's text."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model(vocabulary))
    whole = {raw: rank for rank, raw in enumerate(vocabulary)}

    def encode_matches(matches: list[str]) -> Iterable[list[int]]:
        raw = [m.encode() for m in matches]
        pieces = iter(processor.encode([as_characters(r) for r in raw if r not in whole], num_threads=1))
        return ([whole[r]] if r in whole else [i - 1 for i in next(pieces)] for r in raw)

    return StretchEncoder(encode_matches, kept)


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode each ``doc_id, text`` row and decode its ids again; digests of both."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_ranks(rank_path)
        encoder, decimal = piece_encoder(vocabulary), [str(i) for i in range(len(vocabulary))]
        for batch in batches:
            counts, ids_digest, text_digest = [], [], []
            for raw in encoder.encode(batch.column(1).to_pylist()):
                ids = np.frombuffer(raw, dtype="<u4").tolist()
                counts.append(len(ids))
                ids_digest.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digest.append(hashlib.sha256(b"".join(map(vocabulary.__getitem__, ids))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, RESULT_SCHEMA)


def document_byte_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document by the 50k byte-level vocabulary."""
    return encode_and_decode(documents(spark, root), f"{tokenizer_folder(tokenizers)}/{RANK_FILE}")
