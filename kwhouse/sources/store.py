"""A folder of versioned Parquet tables with an append-only commit log.

Parquet files cannot be updated in place, and overwriting a table that readers
use would expose half-written data.  Every publish therefore writes each table
into a new version folder, and only after all of them are complete appends one
file to ``_commits`` naming the new versions.  Readers follow the newest
commit, so they see either the previous tables or the new ones, never a mix.
A job stopped half-way leaves only unreferenced version folders behind, and
running it again publishes a complete new version.

Nothing is ever deleted: old versions stay readable until an operator removes
them with the retention policy of the storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType(
    [
        StructField("version", StringType()),
        StructField("committed_at", LongType()),
        StructField("job", StringType()),
        StructField("fingerprint", StringType()),
        StructField("table_name", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
    ]
)


@dataclass(frozen=True)
class Entry:
    """One table of one commit."""

    table_name: str
    path: str
    row_count: int
    version: str
    job: str
    fingerprint: str


class TableStore:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    @staticmethod
    def new_version() -> str:
        return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:12]}"

    def table_folder(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def write(
        self,
        name: str,
        df: DataFrame,
        version: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        rows: int | None = None,
    ) -> Entry:
        """Write ``df`` as version ``version`` of table ``name`` (not yet published).

        ``rows`` is the row count when the caller already knows it; otherwise
        the written files are counted.
        """
        path = self.table_folder(name, version)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if rows is None:
            rows = self.spark.read.parquet(path).count() if _has_files(self.spark, path) else 0
        return Entry(name, path, rows, version, "", "")

    def commit(self, job: str, fingerprint: str, entries: Sequence[Entry]) -> dict[str, Entry]:
        """Publish written tables in one step: one new file in the commit log."""
        now = time.time_ns() // 1000
        rows = [(e.version, now, job, fingerprint, e.table_name, e.path, e.row_count) for e in entries]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        return {
            e.table_name: Entry(e.table_name, e.path, e.row_count, e.version, job, fingerprint)
            for e in entries
        }

    def publish(
        self,
        job: str,
        frames: Mapping[str, DataFrame],
        fingerprint: str = "",
        partition_by: Mapping[str, Sequence[str]] | None = None,
        options: Mapping[str, Mapping[str, str]] | None = None,
        prepare: Callable[[str, DataFrame], DataFrame] | None = None,
    ) -> dict[str, Entry]:
        """Write every frame as a new version (independent tables from parallel
        threads), then commit them together."""
        from concurrent.futures import ThreadPoolExecutor

        version = self.new_version()

        def write_one(name: str) -> Entry:
            df = frames[name]
            out = prepare(name, df) if prepare else df
            return self.write(name, out, version, (partition_by or {}).get(name, ()), (options or {}).get(name))

        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            entries = list(pool.map(write_one, list(frames)))
        return self.commit(job, fingerprint, entries)

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None

    def current(self) -> dict[str, Entry]:
        """Newest committed entry of every table.

        The log holds one row per table per commit, so it stays small; a
        long-lived store is compacted by its retention policy.  The log only
        ever gains files, so an unchanged file listing means unchanged
        contents and the previous answer is reused without a Spark job.
        """
        listing = file_listing(self.spark, self.log_path)
        cached = _CURRENT_CACHE.get(self.log_path)
        if listing is not None and cached is not None and cached[0] == listing:
            return dict(cached[1])
        out = self._read_current()
        if listing is not None:
            _CURRENT_CACHE[self.log_path] = (listing, dict(out))
        return out

    def _read_current(self) -> dict[str, Entry]:
        log = self._log()
        if log is None:
            return {}
        latest = log.groupBy("table_name").agg(
            F.max_by(F.struct(*[c for c in COMMIT_SCHEMA.names]), F.col("committed_at")).alias("e")
        )
        out = {}
        for row in latest.select("e.*").collect():
            out[row.table_name] = Entry(
                row.table_name, row.path, row.row_count, row.version, row.job, row.fingerprint
            )
        return out

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Current version of table ``name`` with its declared column order."""
        entries = self.current()
        if name not in entries:
            raise KeyError(f"table {name!r} has never been published under {self.root}")
        return read_versioned(self.spark, entries[name].path, schema)

    def find(self, job: str, fingerprint: str, names: Sequence[str]) -> dict[str, Entry] | None:
        """Current entries of ``names`` if all were published by ``job`` for
        ``fingerprint``; None when a reload is needed."""
        entries = self.current()
        if all(n in entries for n in names) and all(
            entries[n].job == job and entries[n].fingerprint == fingerprint for n in names
        ):
            return {n: entries[n] for n in names}
        return None


# log path -> (file listing, entries) of the last read.
_CURRENT_CACHE: dict[str, tuple[tuple, dict[str, Entry]]] = {}


def file_listing(spark: SparkSession, path: str) -> tuple | None:
    """Sorted (name, size) of the files under ``path``; () when it does not
    exist, None when the file system cannot be listed from this client."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return ()
        return tuple(sorted((st.getPath().getName(), st.getLen()) for st in fs.listStatus(hpath)))
    except Exception:
        return None


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def read_versioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one table version with its declared schema; an empty version with
    no data file reads as an empty frame."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
