"""Removal of long passages that an earlier document has already.

Documents are parsed against a reference, relative Lempel-Ziv style: into
factors that are copies of passages of earlier documents, and text of their
own.  The reference is indexed in blocks that the text itself delimits.  Each
window of 50 words belongs to its smallest 8-word hash, its anchor; a run of
windows with one anchor is a block.  Equal passages are cut into equal blocks
wherever they stand, so

* a block that occurs in an earlier document is a factor, and adjoining ones
  make the factor longer: all their windows are copies;
* only at the borders of factors, in blocks that share an anchor with another
  document's block but differ from it, are windows compared one by one.

All comparisons are grouped minima over hashes of 128 bits, so a passage that
millions of documents share is no larger a group than any other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from kwhouse.llm.common import WHITESPACE, Steps, map_slices, materialize, utf8

WINDOW = 50  # words
ANCHOR = 8  # words

SPACE = np.isin(np.arange(256), list(WHITESPACE))
# Odd factors and their inverses modulo 2**64, for hashes of bytes in words
# and of words in passages; the second pair makes passage hashes independent.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[0]))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (BASES[base], pow(BASES[base], -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


class Hashes:
    """Hashes of all runs of a sequence of values, by prefix sums."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        size = 1 << max(16, int(len(values)).bit_length())  # few sizes, so few tables
        powers, self.inverse = _powers(base, size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_hashes(text: bytes | None) -> np.ndarray:
    data = np.frombuffer(text or b"", np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[data], [True]))))
    return Hashes(BYTES[data], 0).of(edges[::2], edges[1::2])


def blocks(words: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first window and number of windows of each block."""
    count = len(words) - window + 1
    if count < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    places = np.arange(len(words) - anchor + 1)
    least = Hashes(words, 1).of(places, places + anchor)
    width, reach = window - anchor + 1, 1  # minimum over `width` hashes, by doubling
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach :][:count])
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    sizes = np.diff(starts, append=count)
    passages = Hashes(words, 2).of(starts, starts + sizes + window - 1)
    return least[starts], mix(passages + sizes.astype(np.uint64)), starts, sizes


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed text, to halve what a shuffle writes."""

    def run(batch: pa.RecordBatch) -> dict:
        pack = zstandard.ZstdCompressor(3).compress
        return {"doc_id": batch["doc_id"], "packed": pa.array([pack(x or b"") for x in utf8(batch["text"])], pa.binary())}

    return map_slices(docs.select("doc_id", "text"), run, "doc_id long, packed binary")


def unpacked(column: pa.Array) -> list[bytes]:
    return [*map(zstandard.ZstdDecompressor().decompress, column.to_pylist())]


def _rows(batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> dict:
    """Columns ``names`` of all rows' parts, with each row's ``doc_id``."""
    counts = [len(x[0]) for x in parts]
    columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * len(names)
    ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
    return {"doc_id": ids} | {n: pa.array(c.view(np.int64)) for n, c in zip(names, columns, strict=True)}


def _with_first(rows: DataFrame, *key: str) -> DataFrame:
    """The rows with ``first_id``, the smallest ``doc_id`` that has their key.
    The keys are stored first: the join then deals the rows itself and can split
    a frequent key over several tasks."""
    return rows.join(materialize(rows.groupBy(*key).agg(F.min("doc_id").alias("first_id"))), list(key))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (words, end exclusive) of passages of
    ``window`` words or more that begin in a document with a smaller id."""

    def cut(batch: pa.RecordBatch) -> dict:
        parts = [blocks(word_hashes(x), window) for x in utf8(batch["text"])]
        return _rows(batch, parts, ("anchor", "passage", "start", "windows"))

    schema = "doc_id long, anchor long, passage long, start long, windows long"
    steps = Steps(docs.sparkSession)
    every = steps.write("blocks", map_slices(docs.select("doc_id", "text"), cut, schema))
    # Blocks whose anchor another document has too; `mixed` if not all of the
    # anchor's blocks are equal.
    anchors = every.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.min("passage") < F.max("passage")).alias("mixed")
    )
    near = materialize(every.join(materialize(anchors.where("least < most").select("anchor", "mixed")), "anchor"))
    steps.remove()
    placed = _with_first(near, "anchor", "passage").where("doc_id > first_id or (doc_id = first_id and mixed)")
    placed = materialize(placed.select("doc_id", "start", "windows", (F.col("doc_id") > F.col("first_id")).alias("copied")))
    factors = placed.where("copied").drop("copied")
    # Borders: blocks seen first here, beside another block with their anchor.
    borders = placed.where("not copied").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("borders"))

    def expand(batch: pa.RecordBatch) -> dict:
        parts = []
        for text, there in zip(unpacked(batch["packed"]), batch["borders"].to_pylist(), strict=True):
            words = word_hashes(text)
            places = np.concatenate([np.arange(x["start"], x["start"] + x["windows"]) for x in there])
            places = places[places <= len(words) - window]
            parts.append((*(Hashes(words, k).of(places, places + window) for k in (1, 2)), places))
        return _rows(batch, parts, ("hash_a", "hash_b", "start"))

    schema = "doc_id long, hash_a long, hash_b long, start long"
    steps = Steps(docs.sparkSession)
    windows = steps.write("windows", map_slices(packed(docs).join(borders, "doc_id"), expand, schema))
    shared = windows.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = materialize(shared.where("first_id < last_id").drop("last_id"))
    copied = windows.join(shared, ["hash_a", "hash_b"]).where("doc_id > first_id")
    singles = materialize(copied.select("doc_id", "start", F.lit(1).cast("long").alias("windows")))
    steps.remove()
    return factors.union(singles).select("doc_id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word within a passage of ``window`` words that also begins
    in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept,
    joined by one space.  All passages are judged on the input.  Null text has
    no words.  Repeats within one document stay.  Each input row gives one
    output row; rows that repeat a ``doc_id`` count as one document, and rows
    without one are left as they are.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def drop(batch: pa.RecordBatch) -> dict:
        counts, removed, texts = [], [], []
        for text, there in zip(unpacked(batch["packed"]), batch["spans"].to_pylist(), strict=True):
            words = (text or b"").split()
            steps = np.zeros(len(words) + 1, np.int64)
            for span in there or ():
                steps[min(span["start"], len(words))] += 1
                steps[min(span["end"], len(words))] -= 1
            kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(words if len(kept) == len(words) else [words[k] for k in kept.tolist()]))
        return {
            "doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
        }

    found = packed(docs).join(spans, "doc_id", "left")
    return map_slices(found, drop, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
