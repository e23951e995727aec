"""Turn raw documents into token sequences for model training.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and works
on all documents that the one before kept; all but the last return the columns
of ``docs``.  ``run`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from kwhouse.llm import bpe, contamination, language, secrets, simhash
from kwhouse.llm.common import Steps, materialize, remove_folder, steps_removed
from kwhouse.session import work_root


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that have no language: those with null text or without
    a letter.  A missing ``lang`` is filled with the predicted one; it stays
    null if no document tells its language, as there is nothing to learn from."""
    model = language.train(docs)
    if model is None:
        return docs.where(F.coalesce(language.has_letter("text"), F.lit(False)))
    # Whole rows go along in one column, so that no name of theirs can clash.
    guessed = language.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return guessed.where(F.col("lang_pred") != language.NO_LANGUAGE).select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest
    ``doc_id``; rows without one come last.  Rows are told apart by a key of
    their own, which is stored with them, as a ``doc_id`` may repeat."""
    rows = Steps(spark).write("rows", docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))
    texts = rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    groups = simhash.near_duplicates(texts, simhash.SHINGLE_WORDS, simhash.MAX_BITS).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    # Merge joins at every size, as the keys grow with the documents.
    named = rows.select("key", F.col("row.doc_id").alias("doc_id"))
    firsts = named.join(groups.hint("merge"), "key").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = materialize(firsts.select("first.key"))
    return rows.join(kept.hint("merge"), "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which one word in twenty or more comes from the
    benchmark; the others stay as they are."""
    found = contamination.scan_rows(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contamination.judge(found).where(~F.col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each secret; all documents stay."""
    return secrets.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of each document."""
    return bpe.encode(docs)


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of ``documents``.  Each stage's result is written to the
    session's shared work folder, read again by the next and then removed."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    earlier = None
    for name, stage in STAGES:
        with steps_removed():
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if earlier:
            remove_folder(spark, f"{folder}/{earlier}")
        earlier = name
    return docs
