"""Lines of delivered CSV export files, by the names in each file's header.

Every line is a record of its own: a line break ends it even inside quotes, so
a quotation mark that is never closed spoils one line and not the rest of the
file.  A field that starts with a quotation mark runs to the next one that is
not doubled; elsewhere quotation marks are ordinary text.  Files differ in the
order of their columns, may lack some and may have others besides.

A line is ``malformed`` if a quotation mark stays open, if text follows a
closing one, or if it has more or fewer fields than the header.  If the header
itself breaks these rules or repeats a name, all lines of the file are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhouse import schemas
from kwhouse.sources.ingest import type_lines

MALFORMED = "malformed"
NAMES = schemas.STAGING_COLUMNS[1:]
ARRIVAL_ORDER = ("received_at", "file_id", "line_no")

# A comma and the field after it; lines are given a comma in front.
FIELD = r""",("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)"""


def fields(line: Column) -> Column:
    """The fields of a line without their quotation marks; NULL if they are
    not well-formed, which shows in what is left between them."""
    padded = F.concat(F.lit(","), line)
    plain = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    found = F.transform(F.regexp_extract_all(padded, F.lit(FIELD), F.lit(1)), lambda x: F.when(x.startswith('"'), plain(x)).otherwise(x))
    return F.when(F.regexp_replace(padded, FIELD, "") == "", found)


def with_header(files: DataFrame) -> DataFrame:
    """Each file with its ``lines`` (NULL if it has none) and ``header``, the
    names in its first line (NULL if they can't be used)."""
    lines = F.split(F.when(F.col("content") != "", F.col("content")), "\r?\n", -1)
    names = files.withColumn("lines", lines).withColumn("header", fields(F.get("lines", F.lit(0))))
    usable = F.size("header") == F.size(F.array_distinct("header"))
    return names.withColumn("header", F.when(usable, F.col("header"))).drop("content")


def missing_columns(header: Column) -> Column:
    """Staging columns that a header doesn't name, joined by commas."""
    return F.array_join(F.array_except(F.array(*map(F.lit, NAMES)), header), ",")


def typed_lines(files: DataFrame) -> DataFrame:
    """Every line after the header that is not empty: where it stands, its
    text, the 20 typed fields and ``reason`` (NULL for an accepted line)."""
    places = F.transform(F.array(*map(F.lit, NAMES)), lambda name: F.array_position("header", name).cast("int"))
    lines = (
        with_header(files)
        .select("file_id", "source_file", "received_at", F.size("header").alias("width"), places.alias("places"), F.posexplode("lines").alias("at", "line"))
        .where("at > 0 and line <> ''")
        .withColumn("found", fields(F.col("line")))
    )
    # The width is NULL or negative without a usable header.
    well_formed = F.coalesce((F.col("width") > 0) & (F.size("found") == F.col("width")), F.lit(False))
    value = lambda k: F.when(F.col("well_formed"), F.get("found", F.get("places", F.lit(k)) - 1))
    named = lines.withColumn("well_formed", well_formed).select(
        "file_id", "source_file", "received_at", (F.col("at") + 1).cast("int").alias("line_no"), "line", "well_formed",
        *(value(k).alias(name) for k, name in enumerate(NAMES)),
    )
    typed = type_lines(named, ["file_id", "source_file", "received_at", "line_no", "line", "well_formed"])
    reason = F.when(~F.col("well_formed"), F.lit(MALFORMED)).otherwise(F.col("reason"))
    return typed.withColumn("reason", reason).drop("well_formed")
