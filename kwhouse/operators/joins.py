"""Join helpers: size-checked broadcasts.

A dimension is broadcast only when its row count is known (it was just written
or counted) and both bounds hold: at most ``spark.kwhouse.broadcastMaxRows``
rows (default one million), and rows times the width of the columns that are
joined at most ``spark.sql.autoBroadcastJoinThreshold`` bytes (the same budget
Spark uses for its own broadcast decisions).  Otherwise the join is left to
adaptive query execution, which still turns it into a broadcast when the
runtime size is under the threshold and otherwise runs a sort-merge join with
skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
)

DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_ROWS_CONF = "spark.kwhouse.broadcastMaxRows"
DEFAULT_THRESHOLD_BYTES = 10 * 1024 * 1024
# Bytes Spark's row format spends per row beyond the values.
ROW_OVERHEAD = 8


def _width(dtype: DataType) -> int:
    """Bytes per value, as Spark's size estimates count them."""
    if isinstance(dtype, (BooleanType, ByteType)):
        return 1
    if isinstance(dtype, ShortType):
        return 2
    if isinstance(dtype, (IntegerType, DateType)):
        return 4
    if isinstance(dtype, DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, StringType):
        return 20
    return 8


def row_width(df: DataFrame) -> int:
    return ROW_OVERHEAD + sum(_width(f.dataType) for f in df.schema.fields)


def broadcast_max_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_budget_bytes(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if not value:
        return DEFAULT_THRESHOLD_BYTES
    text = value.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Whether ``df`` with so many rows is within both bounds."""
    return rows <= broadcast_max_rows(df) and rows * row_width(df) <= broadcast_budget_bytes(df)


def sized(df: DataFrame, rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast if its known size is within both bounds."""
    return F.broadcast(df) if rows is not None and fits_broadcast(df, rows) else df
