"""The pipeline's stages on odd rows: columns, order of work, and empty tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm.work import saved
from tests.llm.test_text_operators import DOCS, prose


def run_stages(spark, docs):
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(saved(stage(spark, tables[-1], ""), "stage"))
    return tables


def test_stages_keep_clean_documents_and_columns(spark):
    rng = random.Random(9)
    clean = ["\n".join(prose(rng, 15) for _ in range(8)) for _ in range(20)]
    passage = prose(rng, 60)
    texts = [*clean, clean[0], clean[1] + " end.", None, "", "too short", "### $$$ " * 60, passage + "\n" + prose(rng, 90), passage + "\n" + prose(rng, 90)]
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("first", F.lit(1)).withColumn("language", F.lit("x"))
    tables = run_stages(spark, docs)
    assert all(t.columns == docs.columns for t in tables[:-1])
    kept = {r.doc_id: r for r in tables[-2].collect()}
    assert set(range(20)) <= set(kept) and not {20, 22, 23, 24, 25} & set(kept)
    assert all(r.lang == "en" and r.n_chars == len(r.text) for r in kept.values())
    assert passage not in kept[26].text and passage not in kept[27].text
    assert {r.doc_id for r in tables[-1].collect()} == set(kept)


def test_documents_in_no_learned_language_go(spark):
    rng = random.Random(3)
    learned = [(i, prose(rng, 80, ("abcdeé", "xyzwaü")[i % 2]), (("aa", "bb")[i % 2], None)[i > 40], "s", 0) for i in range(60)]
    # Made-up words of a third language, which shares letters with both others.
    other = [(100 + i, prose(rng, 80, "adghxy"), None, "s", 0) for i in range(5)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(learned + other, DOCS), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: ("aa", "bb")[i % 2] for i in range(60)}


def test_one_row_of_repeated_rows_stays(spark):
    rng = random.Random(2)
    a, b, c, d = ("\n".join(prose(rng, 15) for _ in range(8)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (7, c), (5, c + " end."), (8, d), (8, prose(rng, 90))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS).repartition(3)
    one = saved(corpus_pipeline.keep_one_of_near_copies(spark, docs, ""), "stage")
    left = corpus_pipeline.cut_repeated_passages(spark, one, "").collect()
    assert Counter(r.doc_id for r in left) == {1: 1, None: 1, 5: 1, 8: 2}
    assert {r.text for r in left} == {a, b, c + " end.", d, rows[-1][1]}


def test_stages_accept_an_empty_table(spark):
    assert run_stages(spark, spark.createDataFrame([], DOCS))[-1].count() == 0
