"""Conversations in any known layout to training text with a loss mask.

Data sets name the same things differently: a prompt and a completion, an
instruction with its output, lists of messages.  The layout of a record is
recognised by a fingerprint, a hash of those of its nested field paths that any
mapping uses, which selects a declared mapping to canonical turns.  Turns are written with marks::

    <|im_start|>role
    text<|im_end|>

Marks inside roles and texts are escaped, so what is written can be read back
exactly.  The loss mask covers the texts of the assistant.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kwhouse.llm.common import map_slices

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Names of the roles in the layout that says "from".
SENDERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Layout -> fields in the order of their turns: (path, role).  A path with []
# is a list of messages, whose role is in the field named beside it.  Fields
# that end in ? may be missing; texts of one role in a row are one turn.
LAYOUTS = {
    "messages": [("messages[].content", "messages[].role")],
    "turns": [("turns[].text", "turns[].role")],
    "conversations": [("conversations[].value", "conversations[].from")],
    "instruction": [("system?", "system"), ("instruction", "user"), ("input?", "user"), ("output", "assistant")],
    "instruction_response": [("instruction", "user"), ("context?", "user"), ("response", "assistant")],
    "completion": [("prompt", "user"), ("completion", "assistant")],
    "response": [("system?", "system"), ("prompt", "user"), ("response", "assistant")],
    "question": [("context?", "user"), ("question", "user"), ("answer", "assistant")],
}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields that hold no further fields."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and any(isinstance(x, dict) for x in value):
        for inner in value:
            yield from field_paths(inner, path + "[]")
    else:
        yield path


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _known_layouts() -> dict[str, str]:
    """Fingerprint -> layout, for each choice of the fields that may miss."""
    known = {}
    for layout, fields in LAYOUTS.items():
        options = []
        for path, role in fields:
            paths = {path.rstrip("?")} | ({role} if "[]" in path else set())
            options.append([paths, set()] if path.endswith("?") else [paths])
        for choice in product(*options):
            known.setdefault(fingerprint(set().union(*choice)), layout)
    return known


KNOWN = _known_layouts()
# Paths that some mapping uses.  Records may have any others besides.
USED = {x.rstrip("?") for fields in LAYOUTS.values() for path, role in fields for x in (path, role) if x == path or "[]" in x}


def canonical_turns(record: object) -> tuple[str | None, list[tuple[str, str]]]:
    """The record's layout and its (role, text) turns; None if unknown.  A
    null role or text is empty, and an empty list of messages has no turns."""
    text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    paths = USED.intersection(field_paths(record))
    if not paths and isinstance(record, dict):
        return next((k for k, v in LAYOUTS.items() if "[]" in v[0][0] and record.get(v[0][0].split("[]")[0]) == []), None), []
    layout = KNOWN.get(fingerprint(paths))
    turns: list[tuple[str, str]] = []
    for path, role in LAYOUTS.get(layout, ()):
        if "[]" in path:
            messages, name = path.split("[].")
            named = role.split("[].")[1]
            for x in record[messages]:
                said = text(x.get(named))
                turns.append((SENDERS.get(said, said) if named == "from" else said, text(x.get(name))))
        elif (name := path.rstrip("?")) in record:
            if turns and turns[-1][0] == role:
                turns[-1] = (role, f"{turns[-1][1]}\n\n{text(record[name])}")
            else:
                turns.append((role, text(record[name])))
    return layout, turns


def escape(text: str) -> str:
    """Put one more backslash between < and | wherever only backslashes are
    there, so that no mark is left in the text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans under the loss mask (code points)."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        # A role is one line: line breaks are written as \n, backslashes doubled.
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, END, "\n")
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        stop = formatted.index(END, line + 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(formatted[at + len(START) : line]))
        turns.append((role, unescape(formatted[line + 1 : stop])))
        at = stop + len(END) + 1
    return turns


def format_records(records: DataFrame) -> DataFrame:
    """Format the JSON objects in ``record``: ``conv_id``, ``layout``,
    ``formatted`` and ``loss`` (spans of code points, end exclusive).

    Records that are null, not JSON or of an unknown layout give null for all
    three.  Each input row gives one output row.
    """

    def run(batch: pa.RecordBatch) -> dict:
        layouts, texts, masks = [], [], []
        for record in batch["record"].to_pylist():
            try:
                layout, turns = canonical_turns(json.loads(record or "null"))
            except json.JSONDecodeError:
                layout, turns = None, []
            text, spans = write_turns(turns) if layout else (None, None)
            layouts.append(layout)
            texts.append(text)
            masks.append(spans and [list(x) for x in spans] if spans is not None else None)
        return {
            "conv_id": batch["conv_id"], "layout": pa.array(layouts, pa.string()), "formatted": pa.array(texts, pa.string()),
            "loss": pa.array(masks, pa.list_(pa.list_(pa.int64()))),
        }

    schema = "conv_id long, layout string, formatted string, loss array<array<long>>"
    return map_slices(records.select("conv_id", "record"), run, schema)


def records_of(messages: DataFrame) -> DataFrame:
    """One JSON record for each ``conv_id``, from rows with ``turn``, ``role``
    and ``text``.  Equal turns are ordered by role and text; null role and
    text are empty.  A conversation is one training text, so its rows meet."""
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(row)), lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    return messages.groupBy("conv_id").agg(F.to_json(F.struct(turns.alias("turns"))).alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` (role and text) as read from each formatted text, and
    ``learned``: the texts under its loss mask, joined without a break."""

    def run(batch: pa.RecordBatch) -> dict:
        texts, masks = batch["formatted"].to_pylist(), batch["loss"].to_pylist()
        turns = [[{"role": r, "text": t} for r, t in read_turns(x or "")] for x in texts]
        learned = ["".join(unescape(x[a:b]) for a, b in mask or ()) for x, mask in zip(texts, masks, strict=True)]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return {
            "conv_id": batch["conv_id"], "formatted": batch["formatted"],
            "turns": pa.array(turns, kind), "learned": pa.array(learned, pa.string()),
        }

    schema = "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned string"
    return map_slices(formatted.select("conv_id", "formatted", "loss"), run, schema)


def formatting_digests(messages: DataFrame) -> DataFrame:
    """Format conversations, read them back and return digests of what the
    output holds."""
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read_back(format_records(records_of(messages))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
