"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)``, with ``docs`` what the stage before
has kept, and returns a table.  All but the last return the columns of
``documents``.  Texts that a stage cleans are passed on cleaned, with
``n_chars`` following.  Null texts go in the first stage.  An empty table stays
empty.  Extra columns are passed through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.language import UNKNOWN, lowest_fits, train, with_language
from tallyline.llm.packing import cut_documents, pack
from tallyline.llm.quality import with_quality
from tallyline.llm.simhash import near_duplicate_groups
from tallyline.llm.substrings import without_repeats
from tallyline.llm.tokens import BYTE_BPE_JSON, tokenizer_folder
from tallyline.llm.work import bound_batches, documents, join_side, saved

END_OF_DOCUMENT = 2

# Lowest probability at which a document's language counts as known.
MIN_LANGUAGE_SCORE = 0.5

_FOUND = "__found"
_ROW = "__row"


def _with_text(docs: DataFrame, rows: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``rows``, with a new text and its length."""
    changed = {"text": text, "n_chars": F.length(text)}
    return rows.select(*[changed.get(f.name, F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema.fields])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    kept = with_quality(docs, into=_FOUND).filter(F.col(f"{_FOUND}.kept"))
    return _with_text(docs, kept, F.col(f"{_FOUND}.clean_text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language learned from the labelled ones, and fill in missing labels.

    A label that the text confirms is enough; other texts must fit the predicted language.
    Without any labelled document nothing can be learned, and all are kept.
    """
    model = train(docs)
    if not model.languages:
        return docs
    judged = saved(with_language(docs, model, into=_FOUND), "judged")
    found, lowest = F.col(_FOUND), F.lit(float("-inf"))
    for language, fit in lowest_fits(judged, _FOUND).items():
        lowest = F.when(found.lang_pred == language, fit).otherwise(lowest)
    known = judged.filter(
        (found.lang_pred != UNKNOWN) & (found.score >= MIN_LANGUAGE_SCORE) & (F.coalesce(F.col("lang") == found.lang_pred, F.lit(False)) | (found.fit >= lowest))
    )
    return known.withColumn("lang", F.coalesce("lang", F.col(f"{_FOUND}.lang_pred"))).drop(_FOUND)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the smallest id, or any if no row has an id.

    Rows are told apart by a number of their own, so that repeated or null ids do no harm.
    """
    numbered = saved(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered")
    # Null ids come last.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(_ROW).alias("row"))
    groups = near_duplicate_groups(numbered.select(key.alias("doc_id"), "text"))
    others = groups.filter("doc_id.row != component_id.row").select(F.col("doc_id.row").alias(_ROW))
    return join_side(numbered, saved(others, "near-copies"), [_ROW], "left_anti", 8).select(*[f"`{c}`" for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once, and drop documents of which nothing is left."""
    left = without_repeats(docs, into=_FOUND).filter(F.col(f"{_FOUND}.n_removed") < F.col(f"{_FOUND}.n_words"))
    return _with_text(docs, left, F.col(f"{_FOUND}.kept_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in the training sequences."""
    return pack(cut_documents(docs, os.path.join(tokenizer_folder(), BYTE_BPE_JSON), END_OF_DOCUMENT))


STAGES = [
    ("quality rules", keep_good_text),
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    bound_batches(spark)
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
