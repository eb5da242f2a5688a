"""Alignment of two tokenizers against a brute-force version over small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from tallyline.llm import alignment
from tallyline.llm.tokens import BYTE_BPE_JSON

TEXTS = [
    None, "", " ", "a", "  two  spaces\n\n", "Ünï <|endoftext|> <s> ça\x00 <0x0A>", "not ▁ spelled out", "中文 text", "😀" * 3,
    "Hello there, wörld's end." * 40, "Hello there, wörld's end." * 40,
]


def brute_force(texts: list[str | None]) -> list[tuple]:
    """The measures of each text from sets of token ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, BYTE_BPE_JSON))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    found = []
    for text in texts:
        whole = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False)
        # Each token's bytes: the library's own decoder cannot split characters, so take them from its byte alphabet.
        alphabet = alignment.byte_bpe_encoder(os.path.join(folder, BYTE_BPE_JSON)).token_bytes
        a = [(i, alphabet[i]) for i in a.ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(None)
            continue
        ends = []
        for side in (a, b):
            at, own = 0, {}
            for i, raw in side:
                at += len(raw)
                own[at] = i
            ends.append(own)
        groups, last = [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append([[i for at, i in own.items() if last < at <= end] for own in ends])
            last = end
        found.append((len(a), len(b), groups))
    counts = Counter((g[0][-1], g[1][-1]) for f in found if f for g in f[2])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for f in found:
        if not f:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        links = [(g[0][-1], g[1][-1]) for g in f[2]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in f[2])
        best = sum(counts[link] == most[link[1]] for link in links)
        rows.append((f[0], f[1], len(links), len(links), best, sum(counts[link] for link in links), hashlib.sha256(written.encode()).hexdigest()))
    return rows


def test_alignment_equals_brute_force(spark, tmp_path):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices(["th", "e", "ing", " ", "é", "qu", "x", "\n", "1", ","], k=60)) for _ in range(60)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, a_ids string").repartition(3).write.parquet(path)
    got = {r[0]: tuple(r)[1:] for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_alignment_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_common_ends_equal_set_intersection(seed):
    rng = random.Random(seed)
    share = rng.choice([0.1, 0.5, 0.98])
    a, b = ([*sorted({i for i in range(400) if rng.random() < share} | {400})] for _ in range(2))
    in_a, in_b = alignment.common_ends(a, b)
    assert [a[i] for i in in_a] == [b[j] for j in in_b] == sorted({*a} & {*b})
