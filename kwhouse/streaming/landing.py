"""Continuous staging ingest of export files as they land.

The landing location is read with Spark's file stream source, typed like the
batch ingest (``kwhouse.sources.ingest``) and appended by Spark's file sink:
accepted lines to one folder, quarantined lines to another.  The checkpoint and
the sink's own log record progress, so stopping and restarting the job at any
point neither loses nor repeats a line, and the work of a micro-batch does not
depend on how many came before.

Session ids follow the order of receipt over all lines.  A file may land late,
so lines are appended with their receipt, and ``staging`` stores them numbered
once the files that have landed are consumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse import schemas
from kwhouse.sources import ingest
from kwhouse.sources.store import TableStore, read_versioned
from kwhouse.sources.tables import stream_location

LINES = "lines"
STAGING = "staging"


def _typed(landing: DataFrame) -> DataFrame:
    return ingest.type_lines(landing).withColumn("rejected", F.col("reason").isNotNull())


def start_landing_stream(
    spark: SparkSession,
    source_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream from ``source_path`` into the store at ``root``.

    With ``available_now`` the stream processes what has landed and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    reader = spark.readStream.schema(schemas.LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name_filter = stream_location(spark, source_path)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    writer = (
        _typed(reader.parquet(folder))
        .writeStream.format("parquet")
        .partitionBy("rejected")
        .option("path", f"{root}/{LINES}")
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """All typed lines appended so far; none before the first micro-batch."""
    schema = _typed(spark.createDataFrame([], schemas.LANDING)).schema
    try:
        return spark.read.schema(schema).parquet(f"{root}/{LINES}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def staging(spark: SparkSession, root: str) -> DataFrame:
    """Store all accepted lines so far as staging records, numbered by receipt,
    in place of the staging stored before; return them as stored."""
    store = TableStore(spark, f"{root}/tables")
    keyed = ingest.accepted_lines(_lines(spark, root).filter("not rejected"))
    entry = store.write(STAGING, keyed.frame, store.new_version(), rows=keyed.rows)
    keyed.release()
    store.commit("landing_stream", "", [entry])
    return read_versioned(spark, entry.path, schemas.STAGING)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All quarantined lines so far."""
    return ingest.rejected_lines(_lines(spark, root).filter("rejected"))
