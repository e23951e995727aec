"""Readers for the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhouse import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Typed staging records (charging sessions)."""
    return spark.read.schema(schemas.STAGING).parquet(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines: bookkeeping columns plus 20 text fields."""
    return spark.read.schema(schemas.LANDING).parquet(path)


def read_vehicle_dim_v1(spark: SparkSession, path: str) -> DataFrame:
    """Vehicle dimension stored under the first schema (age in whole years)."""
    return spark.read.schema(schemas.VEHICLE_DIM_V1).parquet(path)


def charge_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_staging(spark, table_path(folder, "charge_sessions"))


def session_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, table_path(folder, "session_landing"))


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.EXPORT_FILES).parquet(table_path(folder, "export_files"))


def vehicle_dim_v1(spark: SparkSession, folder: str) -> DataFrame:
    return read_vehicle_dim_v1(spark, table_path(folder, "vehicle_dim_v1"))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a file stream over ``path``.

    Spark's file stream source watches a folder.  A table stored as one file
    is watched through its parent folder with a filter on its file name.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.getFileStatus(hpath).isDirectory():
            return path, None
        return hpath.getParent().toString(), hpath.getName()
    except Exception:
        return path, None
