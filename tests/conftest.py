"""Shared test fixtures: one local Spark session with its own work folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from kwhouse import schemas


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kwhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.kwhouse.root", f"{work}/store")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


# Base session record used by the hand-computed cases; all values are made up
# for the tests.
BASE = {
    "session_id": 1,
    "user_id": "U1",
    "vehicle_model": "tesla model 3",
    "battery_capacity_kwh": D("60"),
    "station_id": "S1",
    "location_city": "new york",
    "start_time": dt.datetime(2024, 1, 1, 8, 0),
    "end_time": dt.datetime(2024, 1, 1, 9, 30),
    "energy_consumed_kwh": D("30"),
    "charging_duration_hr": D("1.50"),
    "charging_rate_kw": D("20"),
    "charging_cost_usd": D("12"),
    "time_of_day": "evening",
    "day_of_week": "monday",
    "soc_start_pct": D("20"),
    "soc_end_pct": D("80"),
    "distance_driven_km": D("150"),
    "temperature_c": D("10"),
    "vehicle_age_years": D("2"),
    "charger_type": "level 2",
    "user_type": "commuter",
}


def staging_rows(spark, *overrides: dict):
    """Staging frame of BASE rows, each updated by one override dict; session
    ids default to 1, 2, ... in order."""
    rows = []
    for i, o in enumerate(overrides, start=1):
        r = dict(BASE)
        r["session_id"] = i
        r.update(o)
        rows.append(tuple(r[c] for c in schemas.STAGING_COLUMNS))
    return spark.createDataFrame(rows, schemas.STAGING)
