"""Replacement of personal data by surrogates.

E-mail addresses, IP addresses, card, phone and social security numbers and
personal names are replaced by others of the same kind.  The same person or
number gets the same surrogate in every document, so references stay intact,
and different ones get different surrogates.

Numbers, addresses and family names go through a keyed permutation of all
values of their form, so two can never collide.  Separators, letter case,
country codes and the validity of a card's check digit stay.  Given names are
exchanged within their gender and script.  Family names are made from syllables
of their script.  Names are found by titles, common given names, introductions
and closing phrases, and by e-mail addresses that spell them out.  A name found
once in a document is replaced wherever it stands there.
Without the key no surrogate leads back to the original.
"""

from __future__ import annotations

import hashlib
import ipaddress
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kwhouse.llm.common import map_slices

KEY_CONF = "spark.kwhouse.surrogateKey"

EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,}")
NUMBERS = {
    "ip": re.compile(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"),
    "ssn": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    "card": re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{3,4}(?![\w-])|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?![\w-])"),
}
CARD_GROUPS = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5}")

# Common given names by script and gender.
GIVEN = {
    ("latin", "f"): "Anna Maria Emma Laura Julia Sofia Clara Alice Lucia Elena Marie Sarah Paula Helen Irene Nora".split(),
    ("latin", "m"): "John Peter Paul Thomas Lucas David Daniel Martin Carlos Pierre Hans Michael James Robert Hugo Oscar".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("cyrillic", "m"): "Иван Пётр Сергей Андрей Михаил Николай Дмитрий Павел".split(),
}
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstvw" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрст" for v in "аеиоу"],
}
# Common letters of family names; others are spelled by their code point.
LETTERS = {
    "latin": "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßœšžłń",
    "cyrillic": "абвгдежзийклмнопрстуфхцчшщъыьэюяёіїєґўђјљњћџѓќѕ",
}
TITLES = r"Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora"
KNOWN = {name: group for group, names in GIVEN.items() for name in names}
CAPITALISED = r"[^\W\d_a-z][^\W\d_A-Z]+"
WORD = rf"(?:[OD]['’]|Ma?c)?{CAPITALISED}(?:-{CAPITALISED})*"  # O'Brien, McDonald, Meyer-Landrut
PARTICLES = r"(?:(?:van|von|der|den|de|du|del|della|di|da|dos|la|le|ter|zu) )*"
ANY_GIVEN = "|".join(KNOWN)
NAME = re.compile(
    rf"\b(?:(?P<title>{TITLES})\.? )?(?P<given>{ANY_GIVEN}) (?:(?P<middle>{ANY_GIVEN}) (?={PARTICLES}{CAPITALISED}))?{PARTICLES}(?P<family>{WORD})\b"
    rf"|\b(?:{TITLES})\.? {PARTICLES}(?P<only>{WORD})\b(?: {PARTICLES}(?P<last>{WORD})\b)?"
)
# Phrases that a person's name follows, whatever the name.
INTRODUCTION = re.compile(
    r"\b(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут"
    r"|[Rr]egards,|[Ss]incerely,|[Ff]reundlichen Grüßen,?|[Cc]ordialement,|[Aa]tentamente,|[Сс] уважением,)\s+"
)
PERSON = re.compile(rf"{PARTICLES}(?P<only>{WORD})\b(?: {PARTICLES}(?P<last>{WORD})\b)?")
NEIGHBOURS = re.compile(r"\b(?P<only>[^\W\d_]{2,})(?=,? (?P<last>[^\W\d_]{2,})\b)")
GIVEN_PARTS, FAMILY_PARTS = ("given", "middle"), ("family", "only", "last")


class Surrogates:
    """Keyed replacements.  The same key gives the same ones."""

    def __init__(self, key: bytes) -> None:
        self.key = hashlib.sha256(key).digest()
        self.permute = lru_cache(maxsize=50_000)(self._permute)

    def draw(self, label: str, size: int) -> int:
        """A number below ``size`` that depends on the key and the label."""
        digest = hashlib.blake2b(label.encode("utf-8", "surrogatepass"), key=self.key, digest_size=32).digest()
        return int.from_bytes(digest, "big") % size

    def _permute(self, kind: str, value: int, size: int) -> int:
        """A permutation of the numbers below ``size``: a Feistel network on
        the next even number of bits, applied until the result is in range."""
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        while True:
            left, right = value >> half, value & ((1 << half) - 1)
            for turn in range(8):
                left, right = right, left ^ self.draw(f"{kind}/{size}/{turn}/{right}", 1 << half)
            value = left << half | right
            if value < size:
                return value

    def characters(self, kind: str, text: str) -> str:
        """Exchange ASCII letters for letters and digits for digits."""
        sizes = [10 if c.isdigit() else 26 for c in text]
        value = total = 0
        for c, size in zip(text, sizes, strict=True):
            value, total = value * size + (int(c) if size == 10 else ord(c) - 97), (total or 1) * size
        value, changed = self.permute(kind + "".join(map(str, sizes)), value, total or 1), []
        for size in reversed(sizes):
            value, c = divmod(value, size)
            changed.append(str(c) if size == 10 else chr(97 + c))
        return "".join(reversed(changed))

    def email(self, text: str) -> str:
        name, dot, last = text.rpartition(".")
        places = [i for i, c in enumerate(name) if c.isascii() and c.isalnum()]
        # Letters of other scripts stay in place and make part of the key.
        rest = "".join(c.lower() for c in name if not (c.isascii() and c.isalnum()))
        changed = self.characters(f"email/{rest}/{last.lower()}/", "".join(name[i] for i in places).lower())
        letters = list(name)
        for i, c in zip(places, changed, strict=True):
            letters[i] = c.upper() if name[i].isupper() else c
        return "".join(letters) + dot + last

    def number(self, kind: str, text: str) -> str:
        if kind == "ip":
            value = 0
            for part in text.split("."):
                value = value << 8 | int(part)
            return str(ipaddress.IPv4Address(self.permute("ip", value, 1 << 32)))
        start = re.match(r"\+\d{1,3}(?=[ .(-])|", text).end()  # the country code
        digits = re.sub(r"\D", "", text[start:])
        if kind == "card":  # the last digit is as far from the right one as before
            off = int(digits[-1]) - check_digit(digits[:-1])
            body = self.characters("card", digits[:-1])
            changed = body + str((check_digit(body) + off) % 10)
        else:
            changed = self.characters(f"{kind}/{text[:start]}/", digits)
        left = iter(changed)
        return text[:start] + re.sub(r"\d", lambda _: next(left), text[start:])

    def given(self, name: str) -> str:
        """The next name of the same gender and script in a keyed order."""
        names = sorted(GIVEN[KNOWN[name]], key=lambda n: self.draw(f"given/{n}", 1 << 64))
        return names[(names.index(name) + 1) % len(names)]

    def family(self, name: str) -> str:
        """A made-up name that no other name gets.  Its syllables are the
        digits of a permuted number, at least five and as many as the letters
        of ``name``, so it is also longer than ``name``."""
        script = "cyrillic" if re.match("[Ѐ-ӿ]", name) else "latin"
        parts, digits = SYLLABLES[script], []
        for c in name.lower():
            place = LETTERS[script].find(c) + 1
            digits += [place] if place else [64, *(1 + (ord(c) >> shift & 63) for shift in (12, 6, 0))]
        digits += [0] * (5 - len(digits))
        value, made = 0, ""
        for digit in digits:
            value = value * len(parts) + digit
        value = self.permute(f"family/{script}", value, len(parts) ** len(digits))
        for _ in digits:
            value, k = divmod(value, len(parts))
            made += parts[k]
        return made.capitalize()


def check_digit(digits: str) -> int:
    """The Luhn check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return -(sum(doubled) + sum(map(int, digits[-2::-2]))) % 10


def entities(text: str) -> Iterator[tuple[int, int, str, re.Match]]:
    """Start, end, kind and match of each entity in ``text``."""
    if "@" in text:
        yield from ((*m.span(), "email", m) for m in EMAIL.finditer(text))
    for kind, pattern in NUMBERS.items():
        for m in pattern.finditer(text):
            octets_fit = kind != "ip" or all(int(x) < 256 for x in m[0].split("."))
            if octets_fit and (kind != "card" or CARD_GROUPS.fullmatch(m[0])):
                yield *m.span(), kind, m
    for m in NAME.finditer(text):
        if (m["family"] or m["only"])[0].isupper():
            yield *m.span(), "name", m
    for m in [PERSON.match(text, x.end()) for x in INTRODUCTION.finditer(text)]:
        if m and m["only"][0].isupper():
            yield *m.span(), "name", m


def addressees(text: str, found: list[tuple[int, int, str, re.Match]]) -> Iterator[tuple[int, int, str, re.Match]]:
    """Full names in ``text`` that one of its e-mail addresses spells out, like
    kevin.miller@example.com.  Any name is found so, in either order."""
    pairs = set()
    for *_, kind, m in found:
        if kind == "email":
            words = re.findall(r"[^\W\d_]{2,}", m[0].partition("@")[0].lower())
            pairs |= {x for a, b in zip(words, words[1:]) for x in ((a, b), (b, a))}
    for m in NEIGHBOURS.finditer(text) if pairs else ():
        if (m["only"].lower(), m["last"].lower()) in pairs and m["only"][0].isupper() and m["last"][0].isupper():
            yield m.start(), m.end("last"), "name", m


def mentions(text: str, found: list[tuple[int, int, str, re.Match]]) -> Iterator[tuple[int, int, str, re.Match]]:
    """Where single names of the persons ``found`` stand in ``text``."""
    names = [m for *_, kind, m in found if kind == "name"]
    if names:
        given, family = ({m[p] for m in names for p in parts if m.groupdict().get(p)} for parts in (GIVEN_PARTS, FAMILY_PARTS))
        family -= given
        either = lambda words: "|".join(map(re.escape, sorted(words, key=lambda x: (-len(x), x)))) or "(?!)"
        pattern = rf"\b(?:(?P<given>{either(given)})|(?P<family>{either(family)}))\b"
        yield from ((*m.span(), "name", m) for m in re.finditer(pattern, text))


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and kind and place of each in the new text.
    Of entities that overlap the first counts, then the longest."""
    parts, places, at, size = [], [], 0, 0
    found = list(entities(text))
    found += addressees(text, found)
    found += mentions(text, found)
    for start, end, kind, match in sorted(found, key=lambda e: (e[0], -e[1])):
        if start < at:
            continue
        if kind == "name":
            new = text[start:end]
            for group in ("last", "only", "family", "middle", "given"):  # from the end, so that places hold
                if match.groupdict().get(group):
                    a, b = (x - start for x in match.span(group))
                    made = surrogates.given(match[group]) if group in GIVEN_PARTS else surrogates.family(match[group])
                    new = new[:a] + made + new[b:]
        else:
            new = surrogates.email(match[0]) if kind == "email" else surrogates.number(kind, match[0])
        parts += (text[at:start], new)
        size += start - at
        places.append((kind, size, size + len(new)))
        size += len(new)
        at = end
    return "".join([*parts, text[at:]]), places


def replace_private(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with surrogates and ``entities`` (kind, start and
    end in the new text).  Null text stays null and has none; texts without
    personal data stay as they are.  Each input row gives one output row."""
    made: list[Surrogates] = []  # one for each task

    def run(batch: pa.RecordBatch) -> dict:
        if not made:
            made.append(Surrogates(key))
        done = [(None, []) if x is None else replace_entities(x, made[0]) for x in batch["text"].to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in places] for _, places in done]
        return {"doc_id": batch["doc_id"], "text": pa.array([x for x, _ in done], pa.string()), "entities": pa.array(found, kind)}

    schema = "doc_id long, text string, entities array<struct<kind:string,start:long,end:long>>"
    return map_slices(docs.select("doc_id", "text"), run, schema)


def private_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates for personal data.  The key is the
    session's ``spark.kwhouse.surrogateKey``; if unset, one is drawn that is
    forgotten afterwards."""
    key = spark.conf.get(KEY_CONF, None)
    return replace_private(spark.read.parquet(f"{sf_dir}/documents.parquet"), key.encode() if key else os.urandom(32))
