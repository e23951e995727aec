"""The factorisation machine on made-up texts."""

import random

import numpy as np
from kwhouse.llm import quality
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, size long, score string, label string"


def made_up(spark, count):
    """Prose and three kinds of junk; one in three is junk."""
    rng = random.Random(7)
    said = "the of and river stone light over under small house green winter paper never walks sings holds a in by".split()
    rows = []
    for k in range(count):
        words = [rng.choice(said) + rng.choice(["", "s", "er"]) for _ in range(rng.randint(5, 200))]
        text = ". ".join(" ".join(words[n : n + 8]).capitalize() for n in range(0, len(words), 8))
        if k % 3 == 0:
            text = [words[0] + " ", " | ".join(words), text.upper() + "!!"][k // 3 % 3] * (50 if k // 3 % 3 == 0 else 1)
        rows.append((k, text, len(text), "x", "x"))
    return spark.createDataFrame(rows, DOCS)


def test_texts_held_out_are_told_apart(spark):
    docs = made_up(spark, 900)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = quality.train(docs, labels.where("doc_id < 600"), ["size"])
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model, ["size"]).collect()}
    right = sum((score >= 0.5) == (k % 3 != 0) for k, score in found.items() if k >= 600)
    assert len(found) == 900 and right >= 0.97 * 300 and all(0 <= x <= 1 for x in found.values())


def test_pairs_add_the_products_of_their_vectors():
    rng = np.random.default_rng(1)
    rows, vectors = rng.random((5, 9)), rng.normal(size=(9, 3))
    model = quality.FactorisationMachine(np.zeros((0, 0)), 0.5, rng.normal(size=9), vectors)
    for row, found in zip(rows, model.margins(rows)[0], strict=True):
        pairs = sum(row[a] * row[b] * vectors[a] @ vectors[b] for a in range(9) for b in range(a))
        assert np.isclose(found, 0.5 + row @ model.weights + pairs)


def test_odd_rows_and_labels(spark):
    # Made-up rows: null, empty, very long and repeated texts and ids.
    odd = [(1, None, None), (2, "", 0), (3, "word " * 50_000, None), (4, "漢字 😀", 4), (4, "漢字 😀", 4), (None, "no id", 5)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, size long")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (4, 1), (4, 0), (None, 1), (77, 1)], "doc_id long, label int")
    for known in (labels, labels.where("label = 1"), labels.limit(0), labels.where("doc_id = 77")):
        model = quality.train(docs, known, ["size"])
        scores = quality.score_quality(docs, model, ["size"]).collect()
        assert len(scores) == len(odd) and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_quality(docs.limit(0), model).count() == 0
