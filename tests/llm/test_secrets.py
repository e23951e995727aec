"""Spans of secrets against Python's own search, and texts with very many."""

import hashlib
import random
import re

from kwhouse.llm import secrets
from pyspark.sql import functions as F

KNOWN = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
# One model that calls every long string random, and one that calls none so.
ALL, NONE = ([x] * secrets.CODES**2 for x in (9.0, -9.0))


def known_spans(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate(KNOWN, 1):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def all_spans(text):
    known = known_spans(text)
    strings = [(m.start(), 4, m.end(), "random") for m in re.finditer(r"[A-Za-z0-9+/_=-]+", text) if m.end() - m.start() >= 20]
    return sorted(known + [x for x in strings if not any(a < x[2] and x[0] < b for a, _, b, _ in known)])


def redacted(text, spans):
    parts, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            parts += text[at:start], secrets.MARK
        at = max(at, end)
    return "".join(parts) + text[at:]


def test_spans_equal_a_plain_search(spark):
    # Made-up credentials, whole and cut short.
    rng = random.Random(5)
    digest = hashlib.sha256(b"x").hexdigest()
    parts = [
        "token", "Secret", "api_key", "'", '"', ":", "=", " ", "  ", "abcdefgh", "abc", "AKIA", "AKIAABCDEFGHIJKL", digest, digest[:31],
        digest[:32].upper(), "é", "😀", "\n", ".", "-", "Zx9" * 8,
    ]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(1_500)]
    texts += [" ".join(rng.choice(parts) for _ in range(2_000)), ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for ratios, wanted in ((NONE, known_spans), (ALL, all_spans)):
        found = {r.doc_id: [tuple(x) for x in r.secret_spans] for r in secrets.find_secrets(docs, ratios).collect()}
        assert found == {k: wanted(x) for k, x in enumerate(texts)}
        clean = {r.doc_id: r.text for r in secrets.redact(docs, ratios).collect()}
        assert clean == {k: redacted(x, wanted(x)) for k, x in enumerate(texts)}


def test_a_long_text_of_hashes_is_redacted(spark):
    text = " ".join(hashlib.md5(str(k).encode()).hexdigest() for k in range(10_000))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "Ab1" * 100_000)], "doc_id long, text string")
    docs = docs.withColumns({"secret_spans": F.lit(7), "state": F.lit("x")})
    rows = {r.doc_id: r for r in secrets.redact(docs, ALL).collect()}
    assert rows[1].text == " ".join([secrets.MARK] * 10_000) and rows[2].text is None and rows[3].text == secrets.MARK
    assert {(r.secret_spans, r.state) for r in rows.values()} == {(7, "x")}
