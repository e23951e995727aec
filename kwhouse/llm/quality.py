"""Quality classifier: a factorisation machine on words, structure and metadata.

A text becomes a sparse row: its words, hashed to ``SLOTS`` slots, and for each
statistic of its structure (length, repetition, capitals, signs and so on) and
each metadata column the range or value it falls into.  Besides a weight, each
feature has a short vector, and two features that occur together add the
product of their vectors.  So a rare word in a table counts differently from
one in prose.  The sum over all pairs needs no pairs: it is half the squared
sum of the vectors less the sum of their squares, linear in the features.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kwhouse.llm.common import map_slices, utf8

SLOTS = 1 << 12  # for words
VALUE_SLOTS = 1 << 8  # for metadata
BINS = 12  # ranges of a statistic
RANK = 6  # length of a feature's vector
SAMPLE_ROWS = 6_000  # labelled texts to learn from, half of them of each label
ROUNDS, BATCH, RATE, DECAY = 25, 128, 0.02, 1e-4

STATISTICS = (
    "words", "distinct words", "words like the one before", "letters a word", "capitals", "digits", "signs", "other characters",
    "words a line", "distinct lines",
)
CAPITAL, DIGIT, SMALL, BLANK = range(1, 5)
KINDS = np.zeros(256, np.uint8)
KINDS[0x41:0x5B], KINDS[0x30:0x3A], KINDS[0x61:0x7B], KINDS[[0x20, *range(9, 14)]] = CAPITAL, DIGIT, SMALL, BLANK
KINDS[128:] = 5

MIN_SCORE = 0.3


def describe(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """How often each word slot occurs, and the statistics in their order."""
    words = text.lower().split()
    lines = text.split(b"\n")
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    kinds = np.bincount(KINDS[np.frombuffer(text, np.uint8)], minlength=6) / max(len(text), 1)
    n = max(len(words), 1)
    return np.bincount(codes % SLOTS, minlength=SLOTS), np.array([
        len(words), len(np.unique(codes)) / n, np.count_nonzero(codes[1:] == codes[:-1]) / n, sum(map(len, words)) / n,
        kinds[CAPITAL], kinds[DIGIT], kinds[0], kinds[5], n / len(lines), len(set(lines)) / len(lines),
    ])


def value_slot(column: int, value: object) -> int:
    """The slot of a metadata value.  Numbers share one with all of their
    binary length, as their order of magnitude matters."""
    if isinstance(value, (int, float)) and not isinstance(value, bool) and np.isfinite(value):
        value = int(abs(value)).bit_length()
    return zlib.crc32(f"{column}={value}".encode()) % VALUE_SLOTS


@dataclass
class FactorisationMachine:
    edges: np.ndarray  # statistics x borders between their ranges
    bias: float
    weights: np.ndarray  # one for each feature
    vectors: np.ndarray  # features x RANK

    def scores(self, words: np.ndarray, statistics: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        rows = features(self.edges, words, statistics, values)
        return 1 / (1 + np.exp(-self.margins(rows)[0]))

    def margins(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = rows @ self.vectors
        pairs = (sums**2 - rows**2 @ self.vectors**2).sum(axis=1) / 2
        return np.clip(self.bias + rows @ self.weights + pairs, -30, 30), sums


def features(edges: np.ndarray, words: np.ndarray, statistics: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Rows of features: words with length 1 in all, then ranges and values."""
    counts = np.log1p(words.astype(np.float32))
    counts /= np.maximum(np.sqrt((counts**2).sum(axis=1, keepdims=True)), 1)
    ranges = np.zeros((len(words), len(STATISTICS) * BINS + VALUE_SLOTS), np.float32)
    at = np.arange(len(words))
    for k, borders in enumerate(edges):
        ranges[at, k * BINS + np.searchsorted(borders, statistics[:, k], side="right")] = 1
    for column in values.T:
        ranges[at, len(STATISTICS) * BINS + column] = 1
    return np.concatenate([counts, ranges], axis=1)


def fit(words: np.ndarray, statistics: np.ndarray, values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> FactorisationMachine:
    """Fit by gradient steps (Adam) on the logistic loss; ``weights`` says how
    many texts each row stands for."""
    edges = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0).T
    rng = np.random.default_rng(0)
    width = SLOTS + len(STATISTICS) * BINS + VALUE_SLOTS
    share = float(np.clip((weights * labels).sum() / weights.sum(), 0.01, 0.99))
    model = FactorisationMachine(edges, np.log(share / (1 - share)), np.zeros(width, np.float32), rng.normal(0, 0.01, (width, RANK)).astype(np.float32))
    weights = weights / weights.mean()
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (model.weights, model.vectors)]
    step = 0
    for _ in range(ROUNDS):
        for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // BATCH)):
            step += 1
            rows = features(edges, words[chosen], statistics[chosen], values[chosen])
            margins, sums = model.margins(rows)
            error = ((1 / (1 + np.exp(-margins)) - labels[chosen]) * weights[chosen] / len(chosen)).astype(np.float32)
            slopes = rows.T @ error, rows.T @ (error[:, None] * sums) - ((rows**2).T @ error)[:, None] * model.vectors
            model.bias -= RATE * float(error.sum())
            for part, slope, (first, second) in zip((model.weights, model.vectors), slopes, moments, strict=True):
                slope = slope + DECAY * part
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                part -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def _values(batch: pa.RecordBatch, count: int) -> np.ndarray:
    columns = [[value_slot(k, x) for x in batch[f"value{k}"].to_pylist()] for k in range(count)]
    return np.array(columns, np.int64).reshape(count, batch.num_rows).T


def _inputs(docs: DataFrame, metadata: Sequence[str], *more: str | Column) -> DataFrame:
    values = [F.col(c).alias(f"value{k}") for k, c in enumerate(metadata)]
    return docs.select(F.coalesce("text", F.lit("")).alias("text"), *values, *more)


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> FactorisationMachine | None:
    """Fit a model on ``docs`` (``doc_id``, ``text`` and the columns named in
    ``metadata``) and ``labels`` (``doc_id``, ``label`` 0 or 1); None if no
    document has a label.

    It learns from about ``SAMPLE_ROWS`` texts at most, chosen by a hash, as
    many of each label as there are up to half of that.  Executors reduce them
    to features, so what reaches the driver doesn't grow with the documents.
    """
    labels = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "label").distinct()
    share = {r.label: min(1.0, SAMPLE_ROWS / 2 / r["count"]) for r in labels.groupBy("label").count().collect()}
    if not share:
        return None
    last = F.when(F.col("label") == 1, int(share.get(1, 0) * 2**32)).otherwise(int(share.get(0, 0) * 2**32))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < last)
    sample = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen.toDF("doc_id", "_label")), "doc_id")

    def run(batch: pa.RecordBatch) -> dict:
        found = [describe(x) for x in utf8(batch["text"])]
        slots = [np.flatnonzero(words) for words, _ in found]
        pairs = [np.stack([at, words[at]]).astype("<u4").tobytes() for at, (words, _) in zip(slots, found, strict=True)]
        return {
            "label": batch["label"], "words": pa.array(pairs, pa.binary()), "statistics": [s.tolist() for _, s in found],
            "metadata": _values(batch, len(metadata)).tolist(),
        }

    rows = map_slices(
        _inputs(sample, metadata, F.col("_label").cast("int").alias("label")), run,
        "label int, words binary, statistics array<double>, metadata array<long>",
    ).distinct().collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.label, bytes(r.words), r.statistics, r.metadata))
    words = np.zeros((len(rows), SLOTS), np.uint16)
    for row, found in zip(words, rows, strict=True):
        at, counts = np.frombuffer(found.words, "<u4").reshape(2, -1)
        row[at] = np.minimum(counts, 65535)
    labels = np.array([r.label for r in rows], np.float32)
    stand_for = np.array([1 / share[r.label] for r in rows])
    values = np.array([r.metadata for r in rows], np.int64).reshape(len(rows), len(metadata))
    return fit(words, np.array([r.statistics for r in rows]), values, labels, stand_for)


def score_quality(docs: DataFrame, model: FactorisationMachine | None, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``score`` of each row: the chance of label 1, from 0 to 1.

    All of each text counts; a null text is taken as empty and gets a score
    too.  Only the text and the ``metadata`` columns decide, which must be
    those of the training.  Without a model every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        words, statistics = zip(*map(describe, utf8(batch["text"])), strict=True)
        scores = shared.value.scores(np.stack(words), np.stack(statistics), _values(batch, len(metadata)))
        return {"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())}

    return map_slices(_inputs(docs, metadata, F.col("doc_id").cast("long").alias("doc_id")), run, "doc_id long, score double")


def held_out() -> Column:
    """A fixed fifth of the documents, chosen by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    metadata = ["n_chars"]
    model = train(docs, labels, metadata)
    scored = score_quality(docs, model, metadata)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
