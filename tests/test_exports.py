"""Delivered CSV files, read as Spark does and by a reader of single
characters.  All files are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kwhouse import schemas
from kwhouse.sources import exports

NAMES = schemas.STAGING_COLUMNS[1:]


def split_line(line):
    """Fields of a line, or None if it is malformed."""
    found, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            value, at = "", at + 1
            while True:
                if at >= len(line):
                    return None
                if line[at] != '"':
                    value, at = value + line[at], at + 1
                elif line[at + 1 : at + 2] == '"':
                    value, at = value + '"', at + 2
                else:
                    at += 1
                    break
            if at < len(line) and line[at] != ",":
                return None
        else:
            end = line.find(",", at)
            value, at = (line[at:], len(line)) if end < 0 else (line[at:end], end)
        found.append(value)
        if at >= len(line):
            return found
        at += 1


def lines_of(content):
    """Number, text and named fields (None if malformed) of each data line."""
    lines = [x.removesuffix("\r") if k < content.count("\n") else x for k, x in enumerate((content or "").split("\n"))] if content else []
    header = split_line(lines[0]) if lines else None
    if header and len(set(header)) < len(header):
        header = None
    rows = []
    for number, line in enumerate(lines[1:], 2):
        if line:
            found = split_line(line)
            good = header is not None and found is not None and len(found) == len(header)
            rows.append((number, line, dict(zip(header, found)) if good else None))
    return header, rows


def test_lines_equal_a_reader_of_single_characters(spark):
    rng = random.Random(1)
    parts = ["a", '"', '""', ",", '","', " ", "é", "\r", ""]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3_000)]
    found = spark.createDataFrame(list(enumerate(lines)), "id long, line string").select("id", exports.fields(F.col("line")).alias("f"))
    assert {r.id: r.f for r in found.collect()} == {k: split_line(x) for k, x in enumerate(lines)}
