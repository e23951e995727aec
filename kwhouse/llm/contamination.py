"""Removal of benchmark passages from training text.

The words of the benchmark items form a generalised suffix automaton.  The
words of a document stream through it; after each word the automaton's state
tells the longest passage of any item that ends there.  Where that passage
holds a whole window (a run of ``window`` words of an item, or all of a shorter
item), the words of the window are hit, and the document is contaminated if
its hits reach a share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from kwhouse.llm.common import map_slices, materialize, utf8

WINDOW = 13  # words
MIN_SHARE = 20  # a document is contaminated from one hit in so many words
MAX_WORDS = 20  # a longer span is removed wherever it stands
BLOCK_WORDS = 200_000  # benchmark words in one automaton, about 100 MB

FOUND = (
    StructType().add("n_words", LongType()).add("spans", ArrayType(ArrayType(IntegerType()))).add("items", ArrayType(LongType()))
)

# Bytes as the comparison sees them: letters in lower case, digits and all
# bytes of non-ASCII characters; the rest separates words.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class PassageAutomaton:
    """Generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int) -> None:
        self.window = window
        self.ids: dict[bytes, int] = {}  # word -> number
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        found: list[tuple[int, object]] = []  # states at the end of each prefix, with the item
        short: dict[int, set[int]] = {}  # state -> lengths of the short items that end there
        self.windows: dict[tuple[int, int], set] = {}  # state and window length -> items
        for item, words in items:
            state, states = 0, []
            for word in words:
                state = self._extend(state, self.ids.setdefault(word, len(self.ids)))
                states.append(state)
            if words:
                size = min(window, len(words))
                found += ((s, item, size) for s in states[size - 1 :])
        # States may have been split since; look each window's state up anew.
        for state, item, size in found:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.windows.setdefault((state, size), set()).add(item)
            short.setdefault(state, set()).add(size)
        self.sizes = {s: sorted(x) for s, x in short.items()}
        self.least = min((size for _, size in self.windows), default=0)
        # The nearest state with windows, from each state up its suffix links.
        self.marked = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.sizes else self.marked[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """The state of the passage at ``last`` followed by ``word``."""
        following = self.next[last].get(word)
        if following is not None and self.length[following] == self.length[last] + 1:
            return following
        if following is not None:
            return self._split(last, word, following)
        state = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            following = self.next[last][word]
            exact = self.length[following] == self.length[last] + 1
            self.link[state] = following if exact else self._split(last, word, following)
        return state

    def _split(self, last: int, word: int, following: int) -> int:
        """Give the shorter passages of ``following`` a state of their own."""
        state = self._state(dict(self.next[following]), self.length[last] + 1, self.link[following])
        self.link[following] = state
        while last >= 0 and self.next[last].get(word) == following:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _state(self, arcs: dict[int, int], length: int, link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of hit words (start, end), not overlapping, and the items
        whose windows occur."""
        spans: list[list[int]] = []
        items: set = set()
        if not self.least or len(words) < self.least:
            return [], items
        numbers = np.fromiter(map(lambda w: self.ids.get(w, -1), words), np.int64, len(words))
        # A word that no item has returns the automaton to its start, so runs
        # of known words shorter than every window cannot hold one.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], numbers >= 0, [False])).astype(np.int8)))
        for start, stop in edges.reshape(-1, 2).tolist():
            if stop - start >= self.least:
                self._scan_run(numbers[start:stop].tolist(), start, spans, items)
        return [(a, b) for a, b in spans], items

    def _scan_run(self, numbers: list[int], offset: int, spans: list[list[int]], items: set) -> None:
        following, link, length, marked = self.next, self.link, self.length, self.marked
        state = matched = 0
        for end, word in enumerate(numbers, offset + 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            at = marked[state] if matched >= self.least else 0
            longest = 0
            while at:
                for size in self.sizes[at]:
                    if size <= matched:
                        items |= self.windows[at, size]
                        longest = max(longest, size)
                at = marked[link[at]]
            if longest:
                start = end - longest
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])


def _blocks(benchmark: DataFrame, block_words: int) -> Iterable[list[tuple[int, bytes]]]:
    """The items in blocks of about ``block_words`` words, one at a time."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    block, size, full = [], 0, 0
    for row in items.toLocalIterator():
        words = words_of(bytes(row.text))
        block.append((row.item_id, words))
        size += len(words)
        if size >= block_words:
            yield block
            block, size, full = [], 0, full + 1
    if block or not full:
        yield block


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Where benchmark passages occur in the whole ``text`` of each document.

    Returns ``doc_id``, ``n_words``, ``spans`` (word ranges, end exclusive, in
    order) and ``items`` (ids of the items with windows there).  A null text
    has no words; items without words match nothing; an empty benchmark leaves
    every document without spans.  Each input row gives one output row.
    """
    found = scan_rows(docs.select("doc_id", "text"), benchmark, window, block_words)
    return found.select("row.doc_id", "n_words", "spans", "items")


def scan_rows(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """What ``find_passages`` finds, beside the whole ``row`` of ``docs``, so
    that rows can be judged one by one, whatever their ``doc_id``.

    A benchmark beyond ``block_words`` words is searched in blocks, one pass
    over the documents for each, so a worker holds one block at a time.
    """
    context = docs.sparkSession.sparkContext
    found = docs.select(F.struct(*docs.columns).alias("row"))
    schema = StructType([*found.schema.fields, *FOUND.fields])
    for k, block in enumerate(_blocks(benchmark, block_words)):
        shared = context.broadcast(PassageAutomaton(block, window))
        if k:
            found = materialize(found)
        found = map_slices(
            found,
            lambda batch, shared=shared: _scan_batch(batch, shared.value),
            schema,
        )
    return found


def _scan_batch(batch: pa.RecordBatch, automaton: PassageAutomaton) -> dict:
    earlier = batch.to_pydict() if "spans" in batch.schema.names else {}
    counts, spans, items = [], [], []
    for k, text in enumerate(utf8(batch["row"].field("text"))):
        words = words_of(text)
        there, ids = automaton.scan(words)
        if earlier:
            there = merge_spans([*earlier["spans"][k], *there])
            ids |= set(earlier["items"][k])
        counts.append(len(words))
        spans.append([list(x) for x in there])
        items.append(sorted(ids, key=lambda x: (x is None, x)))
    return {
        "row": batch["row"], "n_words": pa.array(counts, pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))), "items": pa.array(items, pa.list_(pa.int64())),
    }


def merge_spans(spans: list) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def judge(found: DataFrame, min_share: int = MIN_SHARE) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least one hit, and one in
    ``min_share`` words or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (min_share * F.col("n_hit") >= F.col("n_words"))
    )


def cut_words(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(FOLD))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join(kept) + text[at:]


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, max_words: int = MAX_WORDS, min_share: int = MIN_SHARE, window: int = WINDOW
) -> DataFrame:
    """The same rows and columns without benchmark passages: spans of hit words
    beyond ``max_words`` go, and all spans of a document in which they make up
    one in ``min_share`` words or more."""
    found = scan_rows(docs, benchmark, window)

    def run(batch: pa.RecordBatch) -> dict:
        row, texts = batch["row"], []
        for text, count, spans in zip(utf8(row.field("text")), batch["n_words"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            everywhere = min_share * sum(b - a for a, b in spans) >= count
            gone = [x for x in spans if everywhere or x[1] - x[0] > max_words]
            texts.append(cut_words(text, gone).decode() if gone else text and text.decode())
        columns = [pa.array(texts, pa.string()) if f.name == "text" else row.field(f.name) for f in row.type]
        return {"row": pa.StructArray.from_arrays(columns, names=[f.name for f in row.type])}

    return map_slices(found, run, StructType([found.schema["row"]])).select("row.*")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = find_passages(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    names = F.array_sort(F.col("items").cast("array<string>"))
    return judge(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated",
    )
