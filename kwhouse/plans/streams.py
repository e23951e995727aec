"""Streaming jobs run to completion over what has landed so far.

Each job runs its stream with an available-now trigger: it processes every
file not yet processed, then stops.  Run again, it resumes from its
checkpoint; with nothing new it returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhouse import schemas
from kwhouse.session import store_root
from kwhouse.sources.tables import table_path
from kwhouse.streaming import city_summary, landing


def landing_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``session_landing`` as a stream; return the staging written so far."""
    source = table_path(folder, "session_landing")
    root = store_root(spark, "landing_stream", source)
    landing.start_landing_stream(spark, source, root).awaitTermination()
    return landing.staging(spark, root)


def monthly_city_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the monthly city summary over ``charge_sessions`` as a stream;
    return the summary as last published."""
    source = table_path(folder, "charge_sessions")
    root = store_root(spark, "city_summary_stream", source)
    city_summary.start_city_summary_stream(spark, source, root).awaitTermination()
    try:
        return city_summary.stored_summary(spark, root)
    except KeyError:
        return spark.createDataFrame([], schemas.MV_CITY)
