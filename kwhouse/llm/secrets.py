"""Secrets in text: known forms, and random strings by Markov models.

Everything here is built from DataFrame functions.

Known forms are values assigned to a name like ``password`` (``assign``),
access key ids (``access``) and long hexadecimal strings (``hex``).  Other keys
have no form to look for, but they are random.  Two Markov models, one of
random strings and one of ordinary identifiers, give the probability of each
character after the one before it.  A long string is reported as ``random`` if
the first model explains it better, by ``MIN_BITS`` a character or more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]++"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+"
# Kind -> pattern, in the order of spans with equal starts.
KINDS = {
    "assign": ASSIGNED + VALUE,
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
    "random": STRING % 20,
}
KNOWN = ("assign", "access", "hex")
MIN_VALUE = 8  # characters of an assigned value

SAMPLE_DOCS = 300  # documents that give the ordinary identifiers
SAMPLE_STRINGS = 2_000  # random strings
MIN_BITS = 0.75
CODES = 128

MARK = "[SECRET]"

SPAN = "struct<start:int,end:int,kind:string,value:string>"
CUT = "struct<after:int,start:int,end:int>"
CHUNK = 256  # list items handled at once


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, though lambdas
    inside may refer to it for each item of a list."""
    return F.transform(F.array(value), use)[0]


def chunks(items: Column) -> Column:
    """A list as a list of lists with up to ``CHUNK`` items."""
    count = F.ceil(F.size(items) / CHUNK).cast("int")
    parts = F.transform(F.sequence(F.lit(1), count), lambda k: F.slice(items, (k - 1) * CHUNK + 1, F.lit(CHUNK)))
    return F.when(F.size(items) > 0, parts).otherwise(F.slice(parts, 1, 0))


def scan(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk along a list.  ``step`` gets the state and an item and returns the
    next state and a list of what to keep, of type ``kind``.

    Kept items are put together chunk by chunk, as adding to a list copies it:
    with thousands of items one list alone would take quadratic time."""
    none = F.array().cast(f"array<{kind}>")

    def add(done: Column, item: Column) -> Column:
        after, kept = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["kept"], kept).alias("kept"))

    def join(done: Column, chunk: Column) -> Column:
        part = F.aggregate(chunk, F.struct(done["state"].alias("state"), none.alias("kept")), add)
        return once(part, lambda x: F.struct(x["state"].alias("state"), F.concat(done["kept"], x["kept"]).alias("kept")))

    start = F.struct(state.alias("state"), none.alias("kept"))
    return once(items, lambda x: F.aggregate(chunks(x), start, join, lambda done: done["kept"]))


def find(text: Column, kind: str) -> Column:
    """Matches of a kind, from left to right and not overlapping: an array of
    ``start``, ``end`` (code points, end exclusive), ``kind`` and ``value``."""
    pattern = KINDS[kind]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.split(text, pattern, -1)  # the text between matches, and the rest

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return end, F.when(pair["value"].isNotNull(), F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))

    spans = scan(F.arrays_zip(before.alias("before"), values.alias("value")), F.lit(0), SPAN, place)
    if kind == "assign":
        value = lambda span: F.regexp_extract(span["value"], f"{ASSIGNED}({VALUE})", 1)
        spans = F.filter(spans, lambda span: F.length(value(span)) >= MIN_VALUE)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))  # most texts have no match


def _pairs(strings: DataFrame) -> Counter:
    """How often each character follows each other one.  The result has one
    entry for each pair of letters at most."""
    pair = F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2))
    ))
    return Counter({r.pair: r["count"] for r in strings.select(pair.alias("pair")).groupBy("pair").count().collect()})


def train(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio, in bits, of each character after each other one:
    random strings against ordinary ones, from a ``value`` column of samples
    of each.  The entry for ``b`` after ``a`` is at ``128 * a + b``."""
    samples = [_pairs(x.where(F.length("value") > 1)) for x in (random, ordinary)]
    ratios = [0.0] * (CODES * CODES)
    for a in LETTERS:
        totals = [sum(pairs[a + b] for b in LETTERS) for pairs in samples]
        for b in LETTERS:
            chances = [(pairs[a + b] + 0.5) / (n + 0.5 * len(LETTERS)) for pairs, n in zip(samples, totals)]
            ratios[CODES * ord(a) + ord(b)] = round(math.log2(chances[0] / chances[1]), 3)
    return ratios


def samples(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled strings: random ones, made from hashes in base 64 and base 16,
    and the long words of ``SAMPLE_DOCS`` documents without the known forms."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    random = docs.sparkSession.range(SAMPLE_STRINGS).select(F.when(F.col("id") % 4 == 0, digest).otherwise(base64).alias("value"))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    ids = [r.doc_id for r in chosen.collect() if r.doc_id is not None]
    text = F.col("text")
    for kind in KNOWN:
        text = F.regexp_replace(text, KINDS[kind], " ")
    words = docs.where(F.col("doc_id").isin(ids)).select(
        F.explode(F.regexp_extract_all(text, F.lit(STRING % 6), F.lit(0))).alias("value")
    )
    return random, words


def spans(text: Column, ratios: list[float]) -> Column:
    """All secrets in ``text``, by start and then kind.  A random string is
    left out where it touches a known form; null text has none."""
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    order = F.array(*map(F.lit, KINDS))
    kind = "struct<start:int,order:int,end:int,kind:string>"
    none = F.array().cast(f"array<{kind}>")

    def bits(value: Column) -> Column:
        def total(letters: Column) -> Column:
            codes = F.transform(letters, F.ascii)
            steps = F.sequence(F.lit(0), F.length(value) - 2)
            return once(codes, lambda x: F.aggregate(steps, F.lit(0.0), lambda n, i: n + F.get(table, F.get(x, i) * CODES + F.get(x, i + 1))))

        return once(F.split(value, ""), total)

    def apart(state: Column, span: Column) -> tuple[Column, Column]:
        """Keep known forms, and a random string once the next span is known
        not to touch it.  The state is the end of the known forms so far and
        the random string in question."""
        random = span["kind"] == "random"
        waiting = F.filter(state["waiting"], lambda x: random | (x["end"] <= span["start"]))
        kept = F.concat(waiting, F.when(random, none).otherwise(F.array(span)))
        free = random & (span["start"] >= state["end"])
        return F.struct(
            F.when(random, state["end"]).otherwise(F.greatest(state["end"], span["end"])).alias("end"),
            F.when(free, F.array(span)).otherwise(none).alias("waiting"),
        ), kept

    random = F.filter(find(text, "random"), lambda span: bits(span["value"]) >= MIN_BITS * F.length(span["value"]))
    found = F.array_sort(F.transform(F.concat(*(find(text, x) for x in KNOWN), random), lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).cast("int").alias("order"), x["end"].alias("end"), x["kind"].alias("kind")
    )))
    # A last known form of no length lets a waiting string go.
    end = F.array(F.struct(F.lit(2**31 - 1).alias("start"), F.lit(0).alias("order"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("kind")))
    start = F.struct(F.lit(0).alias("end"), none.alias("waiting"))
    kept = lambda x: F.filter(scan(F.concat(x, end), start, kind, apart), lambda span: span["kind"] != "")
    return once(found, lambda x: F.when(F.size(x) > 0, kept(x)).otherwise(none))


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """Each row's columns with ``secret_spans`` added, an array of ``start``,
    ``order``, ``end`` and ``kind``.  Without ``ratios`` the models are trained
    on samples of ``docs``.  All of each text is read."""
    return docs.withColumn("secret_spans", spans(F.col("text"), ratios or train(*samples(docs))))


def marked(text: Column, found: Column) -> Column:
    """``text`` with a mark in place of each span; spans that overlap get one."""
    def gap(end: Column, span: Column) -> tuple[Column, Column]:
        cut = F.struct(end.alias("after"), span["start"].alias("start"), F.greatest(end, span["end"]).alias("end"))
        return cut["end"], F.array(cut)

    def cut(part: Column) -> Column:
        """The text from the end of the span before a chunk, with its marks.
        It is taken out once, as finding a place in a long text takes long."""
        first = part[0]["after"]
        piece = F.substring(text, first + 1, F.element_at(part, -1)["end"] - first)
        between = lambda x, here: F.substring(here, x["after"] - first + 1, F.greatest(x["start"] - x["after"], F.lit(0)))
        mark = lambda x: F.when((x["start"] >= x["after"]), F.lit(MARK)).otherwise("")
        return once(piece, lambda here: F.array_join(F.transform(part, lambda x: F.concat(between(x, here), mark(x))), ""))

    def whole(cuts: Column) -> Column:
        rest = F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(chunks(cuts), cut), ""), rest)

    return once(scan(found, F.lit(0), CUT, gap), whole)


def redact(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """The same rows and columns, with a mark in place of each secret; secrets
    that overlap get one.  Texts without secrets stay as they are."""
    text = F.col("text")
    found = spans(text, ratios or train(*samples(docs)))
    return docs.withColumn("text", once(found, lambda x: F.when(F.size(x) > 0, marked(text, x)).otherwise(text)))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of
    their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secret_spans", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", *map(count, KNOWN), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
    )
