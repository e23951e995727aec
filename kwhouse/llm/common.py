"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import kwhouse
from kwhouse.session import ensure_checkpoint_dir, work_root

# Rows in an Arrow batch, and rows handed to a function at a time.  Both keep
# the copies of long texts few.
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1024
SLICE_ROWS = 256

# ASCII white space, the separators of plain words.
WHITESPACE = b"\x20\t\n\x0b\x0c\r"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the shared checkpoint folder and cut its
    lineage, so that a lost executor costs a re-read and not a recomputation."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Steps:
    """Intermediate tables that are removed once later ones are written.  They
    take less room than checkpoints and lie in the shared work folder."""

    made: list[Steps] | None = None

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{work_root(spark)}/steps/{uuid.uuid4().hex}"
        if Steps.made is not None:
            Steps.made.append(self)

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def remove(self) -> None:
        remove_folder(self.spark, self.folder)


@contextmanager
def steps_removed() -> Iterator[None]:
    """Remove at the end all intermediate tables made inside.  What is computed
    from them must be stored by then."""
    Steps.made = []
    try:
        yield
    finally:
        made, Steps.made = Steps.made, None
        for steps in made:
            steps.remove()


def share_package(frame: DataFrame) -> None:
    """Let Python workers import this package from where the application did,
    and send them texts in small batches, unless the session says otherwise."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(kwhouse.__file__)))
    frame.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", root)
    conf = frame.sparkSession.conf
    if conf.get(BATCH_CONF, None) is None:
        conf.set(BATCH_CONF, BATCH_ROWS)


def map_slices(
    frame: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``function`` to slices of each partition.  It receives a record
    batch and returns the output columns by name."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                columns = function(batch.slice(start, SLICE_ROWS))
                yield pa.RecordBatch.from_pydict(columns)

    share_package(frame)
    return frame.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.binary()).to_pylist()


def ragged(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A list column whose rows are ``arrays``."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(x) for x in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
