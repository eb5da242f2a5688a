"""Hard negatives against a brute-force version over small made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyline.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, wanted string"


def brute_force(rows: list[tuple], scale: int, every: int) -> set[tuple]:
    valid = {}
    for vec_id, vector, label, _ in rows:
        if vector is None or label is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        whole = [int(np.floor(float(np.float32(x)) * scale)) for x in vector] + [0] * 6
        valid[vec_id] = (label, whole[:6])
    found = set()
    for anchor, (label, x) in valid.items():
        if anchor % every:
            continue
        score = {i: sum(a * b for a, b in zip(x, y)) for i, (_, y) in valid.items() if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if valid[i][0] == label][:5]:
            most = score[positive]
            fit = [i for i in ranked if valid[i][0] != label and 50 * most <= 100 * score[i] <= 95 * most]
            found |= {(anchor, positive, rank, i, most, score[i]) for rank, i in enumerate(fit[:3], 1)}
    return found


def random_rows(seed: int, n: int, labels: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.3, 0.1, 0.2, 0.5]) for _ in range(6)], rng.randrange(labels), "x") for i in range(n)]
    rows[3] = (3, None, 1, "x")
    rows[4] = (4, rows[4][1], None, "x")
    rows[5] = (5, [0.1, None], 1, "x")
    rows[6] = (6, [float("nan"), 0.1], 1, "x")
    rows[8] = (8, [0.5, 0.5], 1, "x")
    rows[9] = (9, [], 1, "x")
    return rows


@pytest.mark.parametrize("labels, limit", [(3, None), (10, None), (1, None), (3, 2000)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, labels, limit):
    """With a low limit for broadcasts, several groups of anchors meet the candidates in a shuffle join."""
    monkeypatch.setattr(hn, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK_ROWS", 7)
    if limit:
        monkeypatch.setattr(hn, "BROADCAST_BYTES", limit)
        monkeypatch.setattr(hn, "BLOCKS_PER_CELL", 2)
    rows = random_rows(labels, 400, labels)
    embeddings = spark.createDataFrame(rows + rows[20:40], SCHEMA).repartition(3)
    got = [tuple(r) for r in hn.embedding_hard_negatives(embeddings, every=10).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 256, 10)


def test_no_vectors_have_no_negatives(spark):
    assert hn.embedding_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("most", [0, 1, 100, 10**6, 10**9])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    a, c = (rng.integers(-most, most + 1, size=(n, 7)) for n in (5, 23))
    expected = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in c] for p in a]
    assert hn.packed_products(a, c).tolist() == expected
    assert hn.packed_products(a, c[:0]).shape == (5, 0)
