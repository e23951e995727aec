"""Storage layouts that let filters skip data.

Parquet keeps min/max statistics per row group and Spark pushes equality and
range filters into the scan, so a table sorted on the filter columns lets a
lookup read a few row groups instead of the whole table.  Columns that a table
cannot also be sorted on get Parquet bloom filters, which let an equality
lookup skip row groups that cannot hold the value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per output file of a clustered rewrite.
ROWS_PER_FILE = 1_000_000
# Rows per Parquet row group, the unit a pushed filter can skip.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def clustered(df: DataFrame, cluster_by: Sequence[str], rows: int, min_files: int = 1) -> DataFrame:
    """Range-partition and sort ``df`` on ``cluster_by`` so that each file
    covers a narrow, disjoint range of the cluster columns."""
    files = max(min_files, math.ceil(max(rows, 1) / ROWS_PER_FILE))
    cols = [F.col(c) for c in cluster_by]
    return df.repartitionByRange(files, *cols).sortWithinPartitions(*cols)


def curve_position(ranks: Sequence[Column], bits: int = 12) -> Column:
    """Place of a row on a space-filling curve (Z-order) through several
    columns.  ``ranks`` say how far up each column's order the value stands,
    from 0 to below 1.  Rows close on the curve are close in every column, so a
    range of it has narrow ranges of all of them."""
    steps = [F.least(F.floor(rank * (1 << bits)), F.lit((1 << bits) - 1)).cast("bigint") for rank in ranks]
    place = F.lit(0).cast("bigint")
    for bit in range(bits):
        for k, step in enumerate(steps):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(steps) + k))
    return place


def clustered_options(bloom_columns: Sequence[str] = ()) -> dict[str, str]:
    """Writer options: small row groups and bloom filters on secondary columns."""
    options = {"parquet.block.size": str(ROW_GROUP_BYTES)}
    if bloom_columns:  # as large as the values need, not the largest allowed
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
    for c in bloom_columns:
        options[f"parquet.bloom.filter.enabled#{c}"] = "true"
    return options


def month_partitioned(df: DataFrame, order_within: Sequence[str]) -> DataFrame:
    """One task per (year, month) writing that month's rows sorted by
    ``order_within``; write with ``partitionBy('year', 'month')``.

    Summaries hold one row per group and month, so a month is small.
    """
    return df.repartition("year", "month").sortWithinPartitions("year", "month", *order_within)


def retype_column(df: DataFrame, column: str, dtype) -> DataFrame:
    """The same rows with one column cast to a new type, columns in place."""
    return df.withColumn(column, F.col(column).cast(dtype))
