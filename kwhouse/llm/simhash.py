"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two 64-bit fingerprints that differ in at most four bits agree in one 32-bit
half up to two.  In each half the anchors are the points of a covering code:
the perfect binary Golay code on 23 bits (every word is within three bits of
exactly one code word) beside the other nine bits as they are.  A fingerprint
is copied to every anchor within the covering radius plus half of the half's
threshold, which is one bit.  The point midway between two linked fingerprints
is within one bit of both, so both are copied to its anchor and are compared
there.  A half has two million anchors and a fingerprint about fourteen copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from kwhouse.llm.common import WHITESPACE, map_slices, materialize, share_package, utf8
from kwhouse.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUP_ROWS = 4096  # larger groups at an anchor are compared in parts

GOLAY = 0b101011100011  # generator polynomial of the [23, 12, 7] code
CODE_BITS, PLAIN_BITS = 23, 9

LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b in WHITESPACE else b for b in range(256))
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    shingles = [joined[a:b] for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    cells = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits((2 * counts > len(shingles)).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number."""

    def run(batch: pa.RecordBatch) -> dict:
        bits = np.array([fingerprint(x, shingle_words) for x in utf8(batch["text"])], np.uint64)
        return {"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))}

    return map_slices(docs.select("doc_id", "text"), run, "doc_id long, bits long")


def _syndrome(word: int) -> int:
    for shift in range(CODE_BITS - 1, 10, -1):
        if word >> shift & 1:
            word ^= GOLAY << (shift - 11)
    return word


@lru_cache(maxsize=1)
def covering_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte of a 23-bit word its share of the word's syndrome; for
    each syndrome the differences to the code words within four bits (six at
    most, the first repeated if there are fewer)."""
    shares = np.array([[_syndrome(v << 8 * k) if v << 8 * k < 1 << CODE_BITS else 0 for v in range(256)] for k in range(3)])
    near: list[dict[int, None]] = [{} for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(CODE_BITS), weight):
            error = sum(1 << p for p in places)
            near[_syndrome(error)][error] = None
    return shares, np.array([[*x, *[next(iter(x))] * (6 - len(x))] for x in near])


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of fingerprints, and the fingerprints copied to them."""
    shares, near = covering_tables()
    keys, copies = [], []
    for half in (0, 1):
        part = (bits >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        code, plain = part & ((1 << CODE_BITS) - 1), part >> CODE_BITS
        syndrome = shares[0, code & 255] ^ shares[1, code >> 8 & 255] ^ shares[2, code >> 16]
        words = code[:, None] ^ near[syndrome]
        own = np.concatenate([np.ones((len(bits), 1), bool), words[:, 1:] != words[:, :1]], axis=1)
        flipped = words[:, :1] | (plain[:, None] ^ (1 << np.arange(PLAIN_BITS))) << CODE_BITS
        found = np.concatenate([words | plain[:, None] << CODE_BITS, flipped], axis=1)
        own = np.concatenate([own, np.ones(flipped.shape, bool)], axis=1)
        keys.append((found | half << 32)[own])
        copies.append(np.repeat(bits, own.sum(axis=1)))
    return np.concatenate(keys), np.concatenate(copies)


def _copies(points: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> dict:
        keys, copies = anchors(batch["bits"].to_numpy().view(np.uint64))
        return {"anchor": pa.array(keys), "bits": pa.array(copies.view(np.int64))}

    return map_slices(points.select("bits"), run, "anchor long, bits long")


def _forest(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that join the linked points of a group: from each point to the
    first of its component, found by search through the points not yet
    reached.  A dense group takes one comparison for most points."""
    while len(points) > 1:
        first, points = points[0], points[1:]
        border = [first]
        while border and len(points):
            close = np.bitwise_count(points ^ border.pop()) <= max_bits
            if close.any():
                found, points = points[close], points[~close]
                border.extend(found)
                yield np.full(len(found), first), found


def _compare(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Edges within groups of rows with equal ``anchor`` and ``part``, which
    arrive in that order.  A group may go on in the next batch."""
    rest = [np.zeros(0, np.int64)] * 3

    def edges(anchor: np.ndarray, part: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(part, prepend=-1))
        sizes = np.diff(bounds, append=len(anchor))
        points = bits.view(np.uint64)
        found = [(np.zeros(0, np.uint64),) * 2]
        pairs = bounds[sizes == 2]  # most groups by far
        close = pairs[np.bitwise_count(points[pairs] ^ points[pairs + 1]) <= max_bits]
        found.append((points[close], points[close + 1]))
        large = sizes > 2
        for start, size in zip(bounds[large].tolist(), sizes[large].tolist(), strict=True):
            found.extend(_forest(points[start : start + size], max_bits))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    for batch in batches:
        rows = [np.concatenate([old, batch[k].to_numpy()]) for k, old in enumerate(rest)]
        same = (rows[0] == rows[0][-1:]) & (rows[1] == rows[1][-1:])
        last = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
        rest = [x[last:] for x in rows]
        if last:
            yield edges(*(x[:last] for x in rows))
    yield edges(*rest)


def links(points: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Edges (``a``, ``b``) that join all distinct fingerprints ``bits`` which
    chains of links of at most ``max_bits`` (4 or fewer) differing bits join.

    Groups beyond ``group_rows`` are split into blocks.  Each pair of blocks
    meets in a part of its own, so no task takes a whole large group and no
    link is lost.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the anchors cover up to four differing bits")
    copies = _copies(points)
    large = copies.groupBy("anchor").count().where(F.col("count") > group_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / group_rows), F.lit(1)).cast("int")
    other = F.col("other")
    parts = (
        copies.join(large, "anchor", "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("anchor", (F.least("block", other) * F.col("blocks") + F.greatest("block", other)).cast("long").alias("part"), "bits")
    )
    share_package(points)
    count = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        parts.repartition(count, "anchor", "part").sortWithinPartitions("anchor", "part")
        .mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` (fingerprint) and ``component_id``: the smallest
    ``doc_id`` that links between fingerprints reach from the document.

    Copies share a fingerprint and are compared once.  A null, empty or blank
    text has fingerprint 0, which links like any other.  Each input row gives
    one output row; rows that repeat a ``doc_id`` are further copies.
    """
    found = materialize(fingerprints(docs, shingle_words))
    points = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(points, max_bits)).withColumnRenamed("node", "bits")
    linked = groups.join(points, "bits")
    heads = linked.groupBy("component").agg(F.min("first_id").alias("head"))
    heads = linked.join(heads, "component").select("bits", "head")
    # Stored, so that the last join can split a fingerprint that many copies have.
    component = materialize(
        points.join(heads, "bits", "left").select("bits", F.coalesce("head", "first_id").alias("component_id"))
    )
    return found.join(component, "bits").select("doc_id", "bits", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
