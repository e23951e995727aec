"""Byte-level BPE encoding and decoding with a tokenization automaton.

The merges of a tokenizer file are compiled, in order, into a deterministic
automaton over tokens.  It accepts exactly the token sequences that applying
the merges would produce.  The state after a token is the token itself, and
each merge (u, v) -> uv adds one gadget to the automaton:

* the state of ``u`` loses its arc ``v``, because the pair is now merged;
* every state with an arc ``u`` gains an arc ``uv``;
* ``uv`` leads where ``v`` led before the merge.

A state's arcs are stored as what the gadgets changed: each token's two parts
and the merge that joined them.  The right spine of a token is itself, its right
part, that one's right part and so on; the left spine is its mirror image.  An arc from ``s`` to
``t`` is missing exactly if a merge joins a part on the right spine of ``s`` to
a part on the left spine of ``t`` before either has been absorbed.

Every prefix of a word has one accepted path, so a word is encoded in time
linear in its length.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kwhouse.llm.common import map_slices, ragged

# The published split pattern of byte-level BPE, for the classes of letters,
# numbers and white space.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
CLASSES = (r"\p{L}", r"\p{N}", r"\p{White_Space}")
NEVER = 1 << 60  # the merge that absorbs a whole token
CACHED_WORDS = 150_000  # words in each of the two halves of a worker's memory
KNOWN_ARCS = 200_000  # arcs whose presence a worker remembers
CACHED_LETTERS = 64  # longer words are encoded anew each time


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class TokenAutomaton:
    """The compiled automaton.  ``labels`` has each token's bytes by id."""

    labels: list[bytes]
    special: dict[str, int]
    merged: dict[int, int] = field(default_factory=dict)  # pair of ids -> merge number
    parts: dict[int, tuple[int, int, int]] = field(default_factory=dict)  # id -> left, right, merge number
    arcs: dict[int, int] = field(default_factory=dict)  # trie node and byte -> trie node
    ends: list[int] = field(default_factory=lambda: [-1])  # trie node -> token id
    shorter: dict[int, int] = field(default_factory=dict)  # id -> longest token that starts it
    known: dict[int, bool] = field(default_factory=dict)  # arcs looked up so far

    def add_token(self, token: int) -> None:
        """Make the token's bytes readable from any state."""
        node = 0
        for byte in self.labels[token]:
            key = node << 8 | byte
            if key not in self.arcs:
                self.arcs[key] = len(self.ends)
                self.ends.append(-1)
            node = self.arcs[key]
        self.ends[node] = token

    def add_merge(self, number: int, u: int, v: int, uv: int) -> None:
        """Add the gadget of one merge."""
        if u not in self.parts or v not in self.parts or not self.follows(u, v):
            return  # the pair never arises, so the merge never applies
        self.parts[uv] = (u, v, number)
        self.merged[u << 32 | v] = number
        self.add_token(uv)

    def follows(self, s: int, t: int) -> bool:
        """Whether state ``s`` has an arc ``t``.  Merges go from left to right,
        so one across the border comes before its like inside ``t``."""
        merged, parts = self.merged, self.parts
        x, x_absorbed = s, NEVER
        while x >= 0:
            y, y_absorbed = t, NEVER
            while y >= 0:
                number = merged.get(x << 32 | y)
                if number is not None and number < x_absorbed and number <= y_absorbed:
                    return False
                y, _, y_absorbed = parts[y]
            _, x, x_absorbed = parts[x]
        return True

    def longest(self, word: bytes, start: int) -> int:
        """The longest token that the word has at ``start``."""
        arcs, ends = self.arcs, self.ends
        node, token = 0, -1
        for byte in word[start:]:
            node = arcs.get(node << 8 | byte)
            if node is None:
                break
            if ends[node] >= 0:
                token = ends[node]
        return token

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Tokens of one pre-split word: the accepted path that spells it,
        found by trying longer arcs first.  A position has one accepted path
        to it, so one that leads nowhere is never tried again."""
        size, labels, shorter, known = len(word), self.labels, self.shorter, self.known
        dead = bytearray(size + 1)
        path: list[int] = []
        position, token = 0, self.longest(word, 0)
        while position < size:
            while token >= 0:
                stop = position + len(labels[token])
                if not dead[stop]:
                    if not path:
                        break
                    arc = path[-1] << 32 | token
                    allowed = known.get(arc)
                    if allowed is None:
                        if len(known) >= KNOWN_ARCS:
                            known.clear()
                        allowed = known[arc] = self.follows(path[-1], token)
                    if allowed:
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                position, token = stop, self.longest(word, stop)
            else:
                dead[position] = 1
                token = path.pop()
                position -= len(labels[token])
                token = shorter[token]
        return tuple(path)


def compile_automaton(path: str) -> TokenAutomaton:
    """Compile a byte-level BPE file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and not spec["normalizer"]
    odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                       "byte_fallback", "ignore_merges") if model.get(k)]
    odd += [k for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip") if t[k]]
    if not plain or odd or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"not a plain byte-level BPE file: {path} {odd}")

    letters, vocab = byte_letters(), model["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = [b""] * (1 + max([*vocab.values(), *special.values()]))
    for text, token in vocab.items():
        if text not in special:
            labels[token] = bytes(letters[c] for c in text)
    for text, token in special.items():
        labels[token] = text.encode("utf-8")

    automaton = TokenAutomaton(labels, special)
    for letter in letters:
        token = vocab[letter]
        automaton.parts[token] = (-1, -1, NEVER)
        automaton.add_token(token)
    for number, merge in enumerate(model["merges"]):
        u, v = merge.split(" ") if isinstance(merge, str) else merge
        automaton.add_merge(number, vocab[u], vocab[v], vocab[u + v])
    automaton.shorter = {t: automaton.longest(labels[t][:-1], 0) for t in automaton.parts}
    return automaton


def word_splitters() -> tuple:
    """Functions that split a text into words: one for texts within the basic
    plane, where the standard library's character sets are fast, and one for
    any text."""
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    spans = (regex.findall(f"{name}+", plane) for name in CLASSES)
    sets = ["".join(f"\\u{ord(x[0]):04x}-\\u{ord(x[-1]):04x}" for x in found) for found in spans]
    return re.compile(SPLIT.format(*sets)).findall, regex.compile(SPLIT.format(*CLASSES)).findall


class Encoder(dict):
    """Encodes texts and remembers the tokens of short words.  When full, the
    newer half of the memory becomes the older one, from which words that
    come up again are taken over; the rest is forgotten."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton
        self.older: dict[str, tuple[int, ...]] = {}
        self.basic_words, self.any_words = word_splitters()
        names = sorted(automaton.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        tokens = self.older.get(word)
        if tokens is None:
            tokens = self.automaton.encode_word(word.encode("utf-8"))
        if len(word) <= CACHED_LETTERS:
            if len(self) >= CACHED_WORDS:
                self.older = self.copy()
                self.clear()
            self[word] = tokens
        return tokens

    def encode(self, text: str) -> list[int]:
        parts = self.special.split(text) if self.special else [text]
        tokens: list[int] = []
        for i, part in enumerate(parts):
            if i % 2:  # split() puts the special tokens between the other parts
                tokens.append(self.automaton.special[part])
            else:
                basic = len(part.encode("utf-16-le")) == 2 * len(part)
                words = self.basic_words if basic else self.any_words
                tokens += chain.from_iterable(map(self.__getitem__, words(part)))
        return tokens


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode the whole ``text`` of each row: ``doc_id``, ``tokens``.

    A null text counts as empty and has no tokens.  Each input row gives one
    output row, repeated rows included; other columns are not read.  The
    compiled automaton is broadcast; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_automaton(tokenizer or default_tokenizer()))
    encoders: list[Encoder] = []  # one for each task

    def run(batch: pa.RecordBatch) -> dict:
        if not encoders:
            encoders.append(Encoder(shared.value))
        tokens = [np.array(encoders[0].encode(text or ""), np.int32) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "tokens": ragged(tokens, pa.int32())}

    return map_slices(docs.select("doc_id", "text"), run, "doc_id long, tokens array<int>")


def decoder(spark: SparkSession, tokenizer: str | None = None):
    """A column function from ``tokens`` to the text they stand for: the
    labels of the automaton's arcs, one after the other.  Bytes that are not
    UTF-8 become U+FFFD, and null stays null."""
    labels = spark.sparkContext.broadcast(compile_automaton(tokenizer or default_tokenizer()).labels)

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        label = labels.value.__getitem__
        texts = (None if row.as_py() is None else b"".join(map(label, row.values.to_numpy().tolist()))
                 for row in tokens)
        return pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts], pa.string())

    return decode


def digest(column: Column) -> Column:
    return F.sha2(column, 256)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens and decoded text of every document, as digests."""
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    decode = decoder(spark)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("tokens").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(decode("tokens")).alias("decoded_sha256"),
    )
