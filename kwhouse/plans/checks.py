"""Integrity check jobs over the current clean-first warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhouse.operators import quality
from kwhouse.plans.warehouse import etl_warehouse


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_check(etl_warehouse(spark, folder).tables)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return quality.foreign_key_check(wh.tables, wh.rows)


def fact_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return quality.fact_grain_check(wh.tables, wh.rows)


def station_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_attribute_conflicts(etl_warehouse(spark, folder)["dim_station"])


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_rows(etl_warehouse(spark, folder).tables)
