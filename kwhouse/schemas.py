"""Declared schemas of the input tables, the warehouse and the stored summaries.

Nothing is inferred: every table is read and written with one of these types so
that a change in an input file shows up as an error rather than a silent cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
TS = TimestampNTZType()
DATE = DateType()


def dec(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Staging record: one delivered charging session, typed.  Column order is the
# order of the export file.
STAGING_FIELDS: list[tuple[str, object]] = [
    ("session_id", BIGINT),
    ("user_id", STRING),
    ("vehicle_model", STRING),
    ("battery_capacity_kwh", dec(6, 2)),
    ("station_id", STRING),
    ("location_city", STRING),
    ("start_time", TS),
    ("end_time", TS),
    ("energy_consumed_kwh", dec(8, 2)),
    ("charging_duration_hr", dec(5, 2)),
    ("charging_rate_kw", dec(6, 2)),
    ("charging_cost_usd", dec(8, 2)),
    ("time_of_day", STRING),
    ("day_of_week", STRING),
    ("soc_start_pct", dec(5, 2)),
    ("soc_end_pct", dec(5, 2)),
    ("distance_driven_km", dec(8, 2)),
    ("temperature_c", dec(5, 2)),
    ("vehicle_age_years", dec(5, 2)),
    ("charger_type", STRING),
    ("user_type", STRING),
]
STAGING = _struct(*STAGING_FIELDS)
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]

# Declared maximum text lengths of the staging columns (characters).
TEXT_LENGTHS = {
    "user_id": 50,
    "vehicle_model": 100,
    "station_id": 50,
    "location_city": 100,
    "time_of_day": 20,
    "day_of_week": 15,
    "charger_type": 50,
    "user_type": 30,
}

# Raw export line before typing: landing bookkeeping plus the 20 staging fields
# as text.
LANDING = _struct(
    ("line_id", BIGINT),
    ("source_file", STRING),
    ("line_no", INT),
    ("received_at", TS),
    *[(name, STRING) for name in STAGING_COLUMNS[1:]],
)

LANDING_REJECTS = _struct(
    ("line_id", BIGINT),
    ("source_file", STRING),
    ("line_no", INT),
    ("reason", STRING),
)

# A delivered CSV file, and what becomes of its lines.
EXPORT_FILES = _struct(("file_id", BIGINT), ("source_file", STRING), ("received_at", TS), ("content", STRING))
EXPORT_STAGING = _struct(STAGING_FIELDS[0], ("file_id", BIGINT), ("line_no", INT), *STAGING_FIELDS[1:])
EXPORT_REJECTS = _struct(
    ("file_id", BIGINT),
    ("source_file", STRING),
    ("line_no", INT),
    ("line", STRING),
    ("reason", STRING),
)

# Vehicle dimension as stored under the first schema, with age in whole years.
VEHICLE_DIM_V1 = _struct(
    ("vehicle_key", BIGINT),
    ("vehicle_model", STRING),
    ("battery_capacity_kwh", dec(6, 2)),
    ("vehicle_age_years", INT),
)

DIM_USER = _struct(("user_key", BIGINT), ("user_id", STRING), ("user_type", STRING))
DIM_VEHICLE = _struct(
    ("vehicle_key", BIGINT),
    ("vehicle_model", STRING),
    ("battery_capacity_kwh", dec(6, 2)),
    ("vehicle_age_years", dec(5, 2)),
)
DIM_STATION = _struct(
    ("station_key", BIGINT),
    ("station_id", STRING),
    ("location_city", STRING),
    ("charger_type", STRING),
)
DIM_TIME = _struct(
    ("time_key", BIGINT),
    ("start_time", TS),
    ("end_time", TS),
    ("date", DATE),
    ("day_of_week", STRING),
    ("month", INT),
    ("year", INT),
    ("time_of_day", STRING),
)
DIM_ENVIRONMENT = _struct(("environment_key", BIGINT), ("temperature_c", dec(5, 2)))

FACT_FIELDS: list[tuple[str, object]] = [
    ("session_key", BIGINT),
    ("user_key", BIGINT),
    ("vehicle_key", BIGINT),
    ("station_key", BIGINT),
    ("time_key", BIGINT),
    ("environment_key", BIGINT),
    ("energy_consumed_kwh", dec(8, 2)),
    ("charging_cost_usd", dec(8, 2)),
    ("charging_duration_min", INT),
    ("distance_driven_km", dec(8, 2)),
    ("soc_start_pct", dec(5, 2)),
    ("soc_end_pct", dec(5, 2)),
]
FACT = _struct(*FACT_FIELDS)
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]
# The stored fact also keeps where each row comes from, so that reports by
# calendar and session need no join with the time dimension, which is as large
# as the fact.
SESSION_FACT = _struct(*FACT_FIELDS, ("session_id", BIGINT), ("start_time", TS), ("end_time", TS), ("day_of_week", STRING), ("time_of_day", STRING))
SESSION_FACT_COLUMNS = SESSION_FACT.names
# The load-first fact carries a derived efficiency column.
FACT_ELT = _struct(*FACT_FIELDS, ("charging_efficiency", dec(18, 6)))
# It is stored once, as loaded, with a mark on the rows that are removed later.
MARKED_FACT = StructType([*SESSION_FACT.fields, FACT_ELT["charging_efficiency"], *_struct(("outlier", BooleanType()))])
# Energy expected at plug-in beside the energy taken.
ENERGY_FORECAST = _struct(("session_key", BIGINT), ("predicted_energy_kwh", DoubleType()), ("actual_energy_kwh", dec(8, 2)))

WAREHOUSE_TABLES = [
    "dim_user",
    "dim_vehicle",
    "dim_station",
    "dim_time",
    "dim_environment",
    "fact_charging_sessions",
]
# Surrogate key column of each warehouse table.
TABLE_KEYS = {
    "dim_user": "user_key",
    "dim_vehicle": "vehicle_key",
    "dim_station": "station_key",
    "dim_time": "time_key",
    "dim_environment": "environment_key",
    "fact_charging_sessions": "session_key",
}
WAREHOUSE_SCHEMAS = {
    "dim_user": DIM_USER,
    "dim_vehicle": DIM_VEHICLE,
    "dim_station": DIM_STATION,
    "dim_time": DIM_TIME,
    "dim_environment": DIM_ENVIRONMENT,
    "fact_charging_sessions": FACT,
}

TOTAL = dec(18, 2)

MV_CITY = _struct(
    ("year", INT),
    ("month", INT),
    ("location_city", STRING),
    ("total_energy_kwh", TOTAL),
    ("total_cost_usd", TOTAL),
    ("sessions_count", BIGINT),
)
MV_USER_TYPE = _struct(
    ("year", INT),
    ("month", INT),
    ("user_type", STRING),
    ("sessions_count", BIGINT),
    ("avg_cost_usd", TOTAL),
    ("total_energy_kwh", TOTAL),
)
MV_STATION = _struct(
    ("year", INT),
    ("month", INT),
    ("station_id", STRING),
    ("location_city", STRING),
    ("charger_type", STRING),
    ("sessions_count", BIGINT),
    ("total_energy_kwh", TOTAL),
    ("total_cost_usd", TOTAL),
    ("avg_duration_min", TOTAL),
)
# One flat row for each fact row, with the attributes of its members.
SESSION_REPORT = StructType(
    [
        FACT["session_key"],
        *[f for dim in (DIM_USER, DIM_VEHICLE, DIM_STATION, DIM_TIME, DIM_ENVIRONMENT) for f in dim.fields[1:]],
        *FACT.fields[6:],
    ]
)

SUMMARY_SCHEMAS = {
    "mv_monthly_city_summary": MV_CITY,
    "mv_monthly_user_type_summary": MV_USER_TYPE,
    "mv_station_monthly_summary": MV_STATION,
}
