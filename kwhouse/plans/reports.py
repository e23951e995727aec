"""Report jobs over the current clean-first warehouse.

Each job opens the published warehouse of its input (loading it first only
when none was built from this input) and runs one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhouse.operators import reports
from kwhouse.plans.warehouse import etl_warehouse


def monthly_energy_by_city(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.monthly_energy_by_city(wh.tables, wh.rows)


def monthly_cost_by_user_type(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.monthly_cost_by_user_type(wh.tables, wh.rows)


def top_stations_by_energy(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.top_stations_by_energy(wh.tables, k, wh.rows)


def energy_by_battery_bucket(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.energy_by_battery_bucket(wh.tables, wh.rows)


def energy_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.energy_by_temperature(wh.tables, wh.rows)


def sessions_by_daypart(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.sessions_by_daypart(wh.tables)


def monthly_revenue_by_city(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.monthly_revenue_by_city(wh.tables, n, wh.rows)


def monthly_city_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.monthly_city_trend(reports.monthly_energy_by_city(wh.tables, wh.rows))


def fact_user_vehicle_join(spark: SparkSession, folder: str, n: int = 100, method: str | None = None) -> DataFrame:
    return reports.fact_user_vehicle_join(etl_warehouse(spark, folder).tables, n, method)


def fact_time_station_join(spark: SparkSession, folder: str, n: int = 100, method: str | None = None) -> DataFrame:
    return reports.fact_time_station_join(etl_warehouse(spark, folder).tables, n, method)


def sessions_by_user(spark: SparkSession, folder: str, user_key: int = 101) -> DataFrame:
    return reports.sessions_by_user(etl_warehouse(spark, folder)["fact_charging_sessions"], user_key)


def sessions_by_user_vehicle(spark: SparkSession, folder: str, user_key: int = 101, vehicle_key: int = 5) -> DataFrame:
    return reports.sessions_by_user_vehicle(etl_warehouse(spark, folder)["fact_charging_sessions"], user_key, vehicle_key)


def session_by_key(spark: SparkSession, folder: str, session_key: int = 1) -> DataFrame:
    return reports.session_by_key(etl_warehouse(spark, folder)["fact_charging_sessions"], session_key)


def station_hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.station_hourly_utilization(wh.tables, wh.rows)


def monthly_top_cities(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    wh = etl_warehouse(spark, folder)
    return reports.monthly_top_cities(wh.tables, k, wh.rows)
