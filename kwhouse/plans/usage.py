"""Jobs on how stations, users and vehicles are used, and on what the two loads
keep.  Each opens the published warehouse of its input, loading it if needed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse import schemas
from kwhouse.operators import audits, models, usage
from kwhouse.plans.warehouse import (
    CLEANED_STAGING,
    FACT,
    FILTERED_STAGING,
    SESSION_FACTS,
    elt_warehouse,
    etl_store,
    etl_warehouse,
    strict_warehouse,
)
from kwhouse.sources.layouts import clustered, clustered_options, curve_position
from kwhouse.sources.tables import charge_sessions

CUBE = "charging_cube"
REPORT = "session_report"
FORECAST = "energy_forecast"
# So many files at least, as each of three filters should skip most of them.
REPORT_FILES = 64


def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    return usage.grain_sessions(etl_warehouse(spark, folder)[CLEANED_STAGING])


def city_energy_daily_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and yearly energy of each city with the change from the one before."""
    wh = etl_warehouse(spark, folder)
    return usage.city_energy_daily_yearly(wh.tables, wh.rows)


def efficiency_by_vehicle_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kWh per km of each vehicle model in the load-first warehouse."""
    wh = elt_warehouse(spark, folder)
    return usage.efficiency_by_vehicle_model(wh.tables, wh.rows)


def sessions_by_station_period(
    spark: SparkSession,
    folder: str,
    station_id: str | None = "ST-HUB-0001",
    start: dt.datetime | None = dt.datetime(2024, 6, 1),
    end: dt.datetime | None = dt.datetime(2024, 7, 1),
) -> DataFrame:
    """Sessions of one station, of a period, or of both."""
    wh = etl_warehouse(spark, folder)
    return usage.sessions_by_station_period(wh.tables, wh.rows, station_id, start, end)


def station_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Most sessions each station ever served at once, to size its charging points."""
    return usage.station_peak_load(_sessions(spark, folder))


def user_charging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Charging habits of each user, for fleet and commuter segmentation."""
    return usage.user_charging_profile(_sessions(spark, folder))


def charging_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the summary behind dashboard filters; return it as stored."""
    cube = usage.charging_cube(_sessions(spark, folder))
    store = etl_store(spark, folder)
    store.publish(CUBE, {CUBE: cube})
    return store.read(CUBE, cube.schema)


def etl_elt_fact_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that only the clean-first load keeps, and why the other lost them."""
    etl, elt = etl_warehouse(spark, folder), elt_warehouse(spark, folder)
    return usage.load_differences(etl[SESSION_FACTS], elt[SESSION_FACTS], elt[FILTERED_STAGING])


def billing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions billed far above or below the usual price of their charger type."""
    wh = strict_warehouse(spark, folder)
    return audits.billing_audit(wh.tables, wh.rows)


def evicted_valid_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sessions lost to an invalid re-send, with their energy and cost."""
    return audits.evicted_valid_sessions(charge_sessions(spark, folder))


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new users who come back in later months."""
    return audits.user_retention_cohorts(_sessions(spark, folder))


def session_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the flat table of all sessions; return it as stored.

    Rows lie along a space-filling curve through station, start time and user,
    so that a filter on any of them, or on several, reads few files.  Keys
    follow the order of what they stand for, so they serve as ranks."""
    wh, store = etl_warehouse(spark, folder), etl_store(spark, folder)
    rank = lambda key, dim: F.col(key) / F.lit(wh.rows[dim] + 1)
    place = curve_position([rank("user_key", "dim_user"), rank("station_key", "dim_station"), rank("time_key", "dim_time")])
    flat = audits.session_report(wh.tables, wh.rows).withColumn("place", place)
    rows = wh.rows[FACT]
    ordered = clustered(flat, ["place"], rows, REPORT_FILES).select(*schemas.SESSION_REPORT.names)
    store.publish(REPORT, {REPORT: ordered}, options={REPORT: clustered_options(["user_id", "station_id"])})
    return store.read(REPORT, schemas.SESSION_REPORT)


def session_energy_forecast(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Predict the energy of sessions that begin at ``cut`` or later from what is
    known at plug-in, with a model learned from the sessions before.  The model is
    stored beside the warehouse, under a version of its own, and read from there."""
    wh, store = strict_warehouse(spark, folder), etl_store(spark, folder)
    known = models.plug_in_facts(wh.tables, wh.rows)
    model = models.learn_energy(known, cut)
    if model is None:
        return spark.createDataFrame([], schemas.ENERGY_FORECAST)
    path = store.table_folder(FORECAST, store.new_version())
    model.save(path)
    return models.predict_energy(known, PipelineModel.load(path), cut)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Users in three groups of similar charging behaviour, for tariffs and campaigns."""
    return models.user_segments(_sessions(spark, folder))
