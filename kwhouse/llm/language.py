"""Language identification with string kernels.

A text is the set of n-grams of one to four letters that it holds; how often
one occurs does not count.  The kernel of two texts is the number of n-grams
they share, divided by the geometric mean of their sizes.  Kernel values with a
few labelled texts, the landmarks, stand for the kernel of all training texts
(Nystrom approximation), and for each language one ridge regression on them
tells its texts from all others.  Texts are scored in batches: one matrix
product gives the kernel values, another the regressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kwhouse.llm.common import map_slices, share_package

SIZES = (1, 2, 3, 4)  # letters in an n-gram
SLOTS = 1 << 14  # n-grams are hashed to so many
SAMPLE_ROWS = 500  # training texts of each language, fewer with many languages
LANDMARKS = 256  # one for each language if there are more
KERNEL_VALUES = 12_800_000  # of the training texts with the landmarks, about 100 MB
RIDGE = 1e-3
MULTIPLIER = 0x9E3779B1

NO_LANGUAGE = "und"


def ngram_set(text: str) -> np.ndarray:
    """Which n-grams a text holds, as a row of 0 and 1."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    there = np.zeros(SLOTS, np.float32)
    code = np.zeros(len(letters), np.uint32)
    for size in range(1, max(SIZES) + 1):
        if len(letters) < size:
            break
        code = (code[: len(letters) - size + 1] * np.uint32(0x01000193)) ^ letters[size - 1 :]
        if size in SIZES:
            there[(code + np.uint32(size)) * np.uint32(MULTIPLIER) >> np.uint32(18)] = 1
    return there


def normalized(rows: np.ndarray) -> np.ndarray:
    """Rows divided by the root of their size, so that products are kernels."""
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # normalized rows
    weights: np.ndarray  # landmarks x languages

    def scores(self, texts: list[str]) -> np.ndarray:
        """From 0 (another language) to 1 (this one), a row for each text."""
        kernel = normalized(np.stack([ngram_set(x) for x in texts])) @ self.landmarks.T
        return np.clip((kernel @ self.weights + 1) / 2, 0, 1)


def texts_for_each(languages: int) -> tuple[int, int]:
    """Landmarks and training texts of each of so many languages: fewer the
    more there are, but at least one."""
    landmarks = max(1, LANDMARKS // languages)
    return landmarks, max(landmarks, min(SAMPLE_ROWS, KERNEL_VALUES // (landmarks * languages**2)))


def fit_kernel_ridge(sets: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit one ridge regression for each label on the Nystrom features.
    ``sets`` has the n-gram sets as rows of bits; they are spread out in parts,
    so that memory follows the number of landmarks."""
    languages, names = sorted(set(labels)), np.array(labels, object)
    places = [np.flatnonzero(names == x) for x in languages]
    share, _ = texts_for_each(len(languages))
    chosen = np.concatenate([p[:share] for p in places])
    spread = lambda part: normalized(np.unpackbits(part, axis=1).astype(np.float32))
    landmarks = spread(sets[chosen])
    parts = np.array_split(sets, 1 + len(sets) // 256)
    kernel = np.concatenate([spread(part) @ landmarks.T for part in parts]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > 1e-8 * max(values.max(initial=0), 1)
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ project
    # Rows count so that each side of a regression weighs the same.  The other
    # side's sums are those of all rows without the language's own.
    products, total = features.T @ features, features.sum(axis=0)
    weights = []
    for place in places:
        own = features[place]
        here, there = 0.5 / len(own), 0.5 / max(len(features) - len(own), 1)
        left = there * products + (here - there) * (own.T @ own) + RIDGE * np.eye(features.shape[1])
        right = (here + there) * own.sum(axis=0) - there * total
        weights.append(project @ np.linalg.solve(left, right))
    return LanguageModel(languages, landmarks, np.array(weights).T.astype(np.float32))


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model on ``text`` and ``lang``; None without labelled letters.

    It learns every language, from as many texts of each as ``texts_for_each``
    says, chosen by a hash.  Executors reduce them to n-gram sets, so what
    reaches the driver does not grow with the documents.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.coalesce(has_letter("text"), F.lit(False)))
    place = F.xxhash64("doc_id", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("rows"), F.min(place).alias("first")).collect()
    if not sizes:
        return None
    _, wanted = texts_for_each(len(sizes))
    # Hashes up to the limit are taken: the wanted share of all, the first at least.
    limits = [(r.lang, max(r.first, int(min(1.0, 1.2 * wanted / r.rows) * 2**64) - 2**63 - 1)) for r in sizes]
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, last long")
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(limits), "lang").where(place <= F.col("last"))

    def run(batch: pa.RecordBatch) -> dict:
        sets = [np.packbits(ngram_set(x) > 0).tobytes() for x in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "ngrams": pa.array(sets, pa.binary())}

    rows = map_slices(sample.select("doc_id", "lang", "text"), run, "doc_id long, lang string, ngrams binary")
    found = sorted((r.lang, r.doc_id or 0, bytes(r.ngrams)) for r in rows.distinct().collect())
    sets = np.frombuffer(b"".join(r[2] for r in found), np.uint8).reshape(len(found), -1)
    return fit_kernel_ridge(sets, [r[0] for r in found])


def has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Each row's columns with ``lang_pred`` and ``score`` added.

    Only ``text`` decides, all of it.  A text that is null or has no letter is
    ``und`` with score 0, as is every text without a model.  Ties go to the
    first language by name.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(NO_LANGUAGE), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.landmarks, model.weights))
    share_package(docs)

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        fitted = LanguageModel(*shared.value)
        names, best = [], []
        for start in range(0, len(texts), 128):
            scores = fitted.scores(texts.slice(start, 128).to_pylist())
            first = scores.argmax(axis=1)
            names += [fitted.languages[k] for k in first]
            best += scores[np.arange(len(first)), first].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])

    readable = F.coalesce(has_letter("text"), F.lit(False))
    guess = docs.withColumns({"_readable": readable, "_guess": predict(F.coalesce("text", F.lit("")))})
    return guess.withColumns({
        "lang_pred": F.when(F.col("_readable"), F.col("_guess.lang")).otherwise(NO_LANGUAGE),
        "score": F.when(F.col("_readable"), F.col("_guess.score")).otherwise(0.0),
    }).drop("_readable", "_guess")


def held_out() -> Column:
    """A fixed quarter of the documents, chosen by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are
    not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
