"""Dimension loading: one member per distinct attribute tuple, keyed 1..n.

Two conventions exist.  The clean-first (``etl``) load reads staging that is
already cleaned and standardized and applies a filter per dimension.  The
load-first (``elt``) load reads filtered staging, standardizes text inside the
projection and keeps every tuple, NULLs included (NULLs compare equal for
distinctness).

Members are numbered in ascending order of their attributes, text by code
point, NULL last, so keys do not depend on partitioning.  ``distinct`` runs as
a partial aggregate on every partition before its shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwhouse.functions import standardize
from kwhouse.operators.keys import Keyed, assign_keys_counted


def user_members(staging: DataFrame, mode: str) -> DataFrame:
    """Distinct (user_id, user_type).  ETL requires both; ELT title-cases the type."""
    if mode == "etl":
        src = staging.filter(F.col("user_id").isNotNull() & F.col("user_type").isNotNull()).select(
            "user_id", "user_type"
        )
    else:
        src = staging.select("user_id", standardize("user_type").alias("user_type"))
    return src.distinct()


def vehicle_members(staging: DataFrame, mode: str) -> DataFrame:
    """Distinct (model, battery, age).  ETL requires a model, battery above 0 and
    age at least 0; ELT title-cases the model and keeps NULL battery or age."""
    cols = ["vehicle_model", "battery_capacity_kwh", "vehicle_age_years"]
    if mode == "etl":
        src = staging.filter(
            F.col("vehicle_model").isNotNull()
            & (F.col("battery_capacity_kwh") > 0)
            & (F.col("vehicle_age_years") >= 0)
        ).select(*cols)
    else:
        src = staging.select(
            standardize("vehicle_model").alias("vehicle_model"),
            "battery_capacity_kwh",
            "vehicle_age_years",
        )
    return src.distinct()


def station_members(staging: DataFrame, mode: str) -> DataFrame:
    """Distinct (station_id, city, charger type).  ETL requires ID and city; the
    charger type may be NULL.  ELT title-cases city and charger type."""
    if mode == "etl":
        src = staging.filter(F.col("station_id").isNotNull() & F.col("location_city").isNotNull()).select(
            "station_id", "location_city", "charger_type"
        )
    else:
        src = staging.select(
            "station_id",
            standardize("location_city").alias("location_city"),
            standardize("charger_type").alias("charger_type"),
        )
    return src.distinct()


def time_members(staging: DataFrame, mode: str) -> DataFrame:
    """Distinct (start, end, weekday label, daypart label).  Labels are copied
    as sent (title-cased in ELT), not derived.  ETL requires both timestamps.

    Few sessions share a member, so the rows are dealt out in key order at once,
    and neither ``distinct`` nor the numbering has to shuffle them again."""
    if mode == "etl":
        src = staging.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
            "start_time", "end_time", "day_of_week", "time_of_day"
        )
    else:
        src = staging.select(
            "start_time",
            "end_time",
            standardize("day_of_week").alias("day_of_week"),
            standardize("time_of_day").alias("time_of_day"),
        )
    return src.repartitionByRange(*[F.col(c).asc_nulls_last() for c in src.columns]).distinct()


def environment_members(staging: DataFrame, mode: str) -> DataFrame:
    """Distinct temperature.  ETL excludes NULL; ELT keeps one NULL member."""
    src = staging.select("temperature_c")
    if mode == "etl":
        src = src.filter(F.col("temperature_c").isNotNull())
    return src.distinct()


def _time_attributes(keyed: DataFrame) -> DataFrame:
    """Add the calendar date, month and year of the start time."""
    return keyed.select(
        "time_key",
        "start_time",
        "end_time",
        F.to_date("start_time").alias("date"),
        "day_of_week",
        F.month("start_time").cast("int").alias("month"),
        F.year("start_time").cast("int").alias("year"),
        "time_of_day",
    )


@dataclass(frozen=True)
class DimensionSpec:
    members: Callable[[DataFrame, str], DataFrame]
    key: str
    order: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame] | None = None


SPECS = {
    "dim_user": DimensionSpec(user_members, "user_key", ("user_id", "user_type")),
    "dim_vehicle": DimensionSpec(
        vehicle_members, "vehicle_key", ("vehicle_model", "battery_capacity_kwh", "vehicle_age_years")
    ),
    "dim_station": DimensionSpec(
        station_members, "station_key", ("station_id", "location_city", "charger_type")
    ),
    # The time dimension is about as large as staging; it is never broadcast.
    "dim_time": DimensionSpec(
        time_members,
        "time_key",
        ("start_time", "end_time", "day_of_week", "time_of_day"),
        _time_attributes,
    ),
    "dim_environment": DimensionSpec(environment_members, "environment_key", ("temperature_c",)),
}


def keyed_dimension(name: str, staging: DataFrame, mode: str = "etl") -> Keyed:
    """Members of dimension ``name`` numbered in attribute order, with the count."""
    spec = SPECS[name]
    order = [F.col(c).asc_nulls_last() for c in spec.order]
    keyed = assign_keys_counted(spec.members(staging, mode), spec.key, order)
    frame = spec.finish(keyed.frame) if spec.finish else keyed.frame
    return replace(keyed, frame=frame)


def dim_user(staging: DataFrame, mode: str = "etl") -> DataFrame:
    return keyed_dimension("dim_user", staging, mode).frame


def dim_vehicle(staging: DataFrame, mode: str = "etl") -> DataFrame:
    return keyed_dimension("dim_vehicle", staging, mode).frame


def dim_station(staging: DataFrame, mode: str = "etl") -> DataFrame:
    return keyed_dimension("dim_station", staging, mode).frame


def dim_time(staging: DataFrame, mode: str = "etl") -> DataFrame:
    return keyed_dimension("dim_time", staging, mode).frame


def dim_environment(staging: DataFrame, mode: str = "etl") -> DataFrame:
    return keyed_dimension("dim_environment", staging, mode).frame


def build_dimensions(staging: DataFrame, mode: str = "etl") -> dict[str, Keyed]:
    """All five dimensions of one load with their row counts, by table name.

    The five key assignments are independent, so they are submitted from
    parallel threads and Spark schedules their jobs side by side.
    """
    with ThreadPoolExecutor(max_workers=len(SPECS)) as pool:
        built = pool.map(lambda name: keyed_dimension(name, staging, mode), SPECS)
        return dict(zip(SPECS, built))
