"""Integrity checks of a written warehouse.

Parquet enforces no keys, so the key constraints of the star schema are
checked by jobs that report what they find instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwhouse.operators.joins import sized
from kwhouse.schemas import TABLE_KEYS, WAREHOUSE_TABLES

Tables = Mapping[str, DataFrame]

# Fact column -> dimension it refers to.
FOREIGN_KEYS = {
    "user_key": "dim_user",
    "vehicle_key": "dim_vehicle",
    "station_key": "dim_station",
    "time_key": "dim_time",
    "environment_key": "dim_environment",
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_count(cleaned: DataFrame) -> DataFrame:
    """One row: the number of cleaned staging records."""
    return cleaned.agg(F.count(F.lit(1)).alias("cleaned_records"))


def count_rows(wh: Tables, names=WAREHOUSE_TABLES) -> DataFrame:
    """Row count of each named table, read from the tables themselves."""
    return _union(
        [
            wh[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name in names
        ]
    )


def primary_key_check(wh: Tables) -> DataFrame:
    """Per table: rows with a NULL key, and key values held by more than one row.

    Each table shuffles only its key column.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        key = TABLE_KEYS[name]
        per_key = wh[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.lit(1))).alias("duplicate_keys"),
            ).select(F.lit(name).alias("table_name"), "null_keys", "duplicate_keys")
        )
    return _union(parts)


def foreign_key_check(wh: Tables, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Per foreign key of the fact: fact rows whose non-null value has no
    dimension member.

    The fact is first reduced to one row per key value with its row count
    (partial aggregation, so a key held by a large share of the fact never
    gathers in one task), and only those rows meet the dimension.
    """
    fact = wh["fact_charging_sessions"]
    parts = []
    for column, dim in FOREIGN_KEYS.items():
        members = sized(wh[dim].select(F.col(TABLE_KEYS[dim]).alias(column)), (rows or {}).get(dim))
        per_value = fact.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_value.join(members, column, "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans")).select(
                F.lit(column).alias("foreign_key"), "orphans"
            )
        )
    return _union(parts)


def fact_grain_check(wh: Tables, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Sessions (user_id, station_id, start_time) held by more than one fact row."""
    r = rows or {}
    users = sized(wh["dim_user"].select("user_key", "user_id"), r.get("dim_user"))
    stations = sized(wh["dim_station"].select("station_key", "station_id"), r.get("dim_station"))
    return (
        wh["session_facts"]
        .select("user_key", "station_key", "start_time")
        .join(users, "user_key")
        .join(stations, "station_key")
        .groupBy("user_id", "station_id", "start_time")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def station_attribute_conflicts(dim_station: DataFrame) -> DataFrame:
    """Stations with more than one member: member count and the number of
    distinct cities and charger types (NULL counting as one value)."""
    return (
        dim_station.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_distinct(F.struct("location_city")).alias("cities"),
            F.count_distinct(F.struct("charger_type")).alias("charger_types"),
        )
        .filter(F.col("members") > 1)
    )
