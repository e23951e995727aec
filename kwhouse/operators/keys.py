"""Dense surrogate keys 1..n in a declared order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and the time dimension and the fact are as large as staging.  Instead:

1. ``orderBy`` range-partitions and sorts the rows (Spark samples the
   partition boundaries once);
2. each row is tagged with its partition index and its position inside the
   partition, and the tagged rows are written once as Parquet in the shared work
   folder, so boundaries and positions stay fixed even if an executor is lost
   and work is recomputed;
3. the row count of every partition is collected (one small row per
   partition, bounded by the partition count, never by the data) and turned
   into starting offsets, which reach the executors as an array literal.

Keys are identical for any partition count, because ``order`` is a total
order on the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhouse.session import work_root

_PART = "__key_part"
_POS = "__key_pos"
# monotonically_increasing_id puts the partition index above bit 33.
_POS_BITS = 33


@dataclass(frozen=True)
class Keyed:
    """A keyed frame, its exact row count and the folder that holds its rows."""

    frame: DataFrame
    rows: int
    folder: str

    def release(self) -> None:
        """Remove the written rows once the frame has been stored elsewhere."""
        spark = self.frame.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def assign_keys_counted(df: DataFrame, key: str, order: Sequence[Column]) -> Keyed:
    """Number the rows of ``df`` 1..n in ``order`` as a new first column ``key``.

    ``order`` must be a total order on the rows (ties would make keys depend on
    partitioning); state NULL placement with ``asc_nulls_last`` and friends.
    """
    spark = df.sparkSession
    folder = f"{work_root(spark)}/keys/{uuid.uuid4().hex}"
    ordered = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ordered.write.option("compression", "zstd").parquet(folder)
    tagged = spark.read.schema(ordered.schema).parquet(folder)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict[int, int] = {row[_PART]: row["n"] for row in sizes}
    parts = max(counts) + 1 if counts else 0
    offsets, running = [], 0
    for p in range(parts):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        keyed = tagged.withColumn(key, F.lit(None).cast("bigint"))
    else:
        start = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col(_PART) + 1)
        local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), _POS_BITS)
        keyed = tagged.withColumn(key, (start + local + F.lit(1)).cast("bigint"))
    return Keyed(keyed.select(key, *df.columns), running, folder)
