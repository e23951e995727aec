"""Fact loading: swap natural keys of staging rows for dimension surrogates.

Each staging row yields one fact row per combination of matching members.  The
station is matched on (station_id, city) whatever its charger type and the time
member on (start, end) whatever its labels, so a station with two charger types
multiplies its sessions; ``strict_grain=True`` also matches those columns,
null-safely, giving at most one fact row per session.  Loaded facts also carry the session id
and the start and end time of each row.

Join strategy: the four small dimensions are broadcast when their row count is
known and under ``broadcast_max_rows`` (otherwise adaptive execution decides at
run time, and splits a skewed hot station or fleet account).  Vehicles and
temperatures stay few in a long history and come first, so that rows are
narrower when users and stations need a shuffle; the time dimension is as large as staging and is joined last, by a shuffle on
(start_time, end_time), after the other joins have narrowed the rows to keys
and measures.  Users too many to broadcast are matched with session ids alone,
and their keys reach the fact in the shuffle that numbers its rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwhouse.functions import standardize
from kwhouse.operators.cleaning import duration_minutes, guard_measures
from kwhouse.operators.joins import fits_broadcast, sized
from kwhouse.operators.keys import Keyed, assign_keys_counted
from kwhouse.schemas import FACT_COLUMNS, SESSION_FACT_COLUMNS

MEASURES = [
    "energy_consumed_kwh",
    "charging_cost_usd",
    "charging_duration_min",
    "distance_driven_km",
    "soc_start_pct",
    "soc_end_pct",
]


def _star_join(
    st: DataFrame,
    dims: Mapping[str, DataFrame],
    strict_grain: bool,
    dim_rows: Mapping[str, int] | None,
) -> DataFrame:
    """Join prepared staging (match columns prefixed ``m_``) with the dimensions."""
    rows = dim_rows or {}
    u = sized(dims["dim_user"], rows.get("dim_user")).alias("u")
    v = sized(dims["dim_vehicle"], rows.get("dim_vehicle")).alias("v")
    s = sized(dims["dim_station"], rows.get("dim_station")).alias("s")
    e = sized(dims["dim_environment"], rows.get("dim_environment")).alias("e")
    t = sized(dims["dim_time"], rows.get("dim_time")).alias("t")
    st = st.alias("st")
    c = F.col

    station_on = (c("st.station_id") == c("s.station_id")) & (c("st.m_city") == c("s.location_city"))
    time_on = (c("st.start_time") == c("t.start_time")) & (c("st.end_time") == c("t.end_time"))
    if strict_grain:
        station_on = station_on & c("st.m_charger").eqNullSafe(c("s.charger_type"))
        time_on = (
            time_on
            & c("st.m_dow").eqNullSafe(c("t.day_of_week"))
            & c("st.m_tod").eqNullSafe(c("t.time_of_day"))
        )
    user_on = (c("st.user_id") == c("u.user_id")) & (c("st.m_user_type") == c("u.user_type"))
    many_users = "dim_user" in rows and not fits_broadcast(dims["dim_user"], rows["dim_user"])
    members = (
        st.join(
            v,
            (c("st.m_model") == c("v.vehicle_model"))
            & (c("st.battery_capacity_kwh") == c("v.battery_capacity_kwh"))
            & (c("st.vehicle_age_years") == c("v.vehicle_age_years")),
        )
        .join(e, c("st.temperature_c") == c("e.temperature_c"))
    )
    if not many_users:
        members = members.join(u, user_on)
    fact = (
        members.join(s, station_on)
        .join(t, time_on)
        .select(
            c("st.session_id").alias("session_id"),
            *([] if many_users else [c("u.user_key").alias("user_key")]),
            c("v.vehicle_key").alias("vehicle_key"),
            c("s.station_key").alias("station_key"),
            c("t.time_key").alias("time_key"),
            c("e.environment_key").alias("environment_key"),
            *[c(f"st.{m}").alias(m) for m in MEASURES],
            c("t.start_time").alias("start_time"),
            c("t.end_time").alias("end_time"),
            c("t.day_of_week").alias("day_of_week"),
            c("t.time_of_day").alias("time_of_day"),
        )
    )
    return _with_users(fact, st.join(u, user_on).select("st.session_id", "u.user_key")) if many_users else fact


def _with_users(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows with the ``user_key`` that ``users`` has for their session.
    Session ids must be unique in staging.

    Both are dealt out in order of session ids, which the numbering of the fact
    needs anyway, so whole rows are not shuffled once more for the users."""
    both = fact.unionByName(users, allowMissingColumns=True).repartitionByRange(F.col("session_id").asc_nulls_last())
    found = both.withColumn("user_key", F.max("user_key").over(Window.partitionBy("session_id")))
    return found.filter(F.col("time_key").isNotNull() & F.col("user_key").isNotNull())


def _number(fact: DataFrame, strict_grain: bool) -> Keyed:
    order = ["session_id"] if strict_grain else ["session_id", "station_key", "time_key"]
    keyed = assign_keys_counted(fact, "session_key", [F.col(o).asc_nulls_last() for o in order])
    return replace(keyed, frame=keyed.frame.select(*SESSION_FACT_COLUMNS))


def fact_load_etl(
    cleaned: DataFrame,
    dims: Mapping[str, DataFrame],
    strict_grain: bool = False,
    dim_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Fact of the clean-first load; see ``load_fact_etl``."""
    return load_fact_etl(cleaned, dims, strict_grain, dim_rows).frame.select(*FACT_COLUMNS)


def fact_load_elt(
    filtered: DataFrame,
    dims: Mapping[str, DataFrame],
    dim_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Fact of the load-first load; see ``load_fact_elt``."""
    return load_fact_elt(filtered, dims, dim_rows).frame.select(*FACT_COLUMNS)


def load_fact_etl(
    cleaned: DataFrame,
    dims: Mapping[str, DataFrame],
    strict_grain: bool = False,
    dim_rows: Mapping[str, int] | None = None,
) -> Keyed:
    """Fact of the clean-first load from cleaned staging and its dimensions.

    Measures get the fact-load guards (energy and distance floored at 0, the
    cost rule a second time, impossible state of charge reset to 0) and the
    duration in whole minutes with NULL hours as 0.  Cleaned staging is already
    trimmed and title-cased, and standardizing is idempotent, so its text is
    matched as it is.  ``session_key`` numbers rows by session_id, station_key,
    time_key.
    """
    st = (
        cleaned.transform(guard_measures)
        .withColumn("charging_duration_min", duration_minutes(null_as_zero=True))
        .withColumns(
            {
                "m_user_type": F.col("user_type"),
                "m_model": F.col("vehicle_model"),
                "m_city": F.col("location_city"),
                "m_charger": F.col("charger_type"),
                "m_dow": F.col("day_of_week"),
                "m_tod": F.col("time_of_day"),
            }
        )
    )
    return _number(_star_join(st, dims, strict_grain, dim_rows), strict_grain)


def load_fact_elt(
    filtered: DataFrame,
    dims: Mapping[str, DataFrame],
    dim_rows: Mapping[str, int] | None = None,
) -> Keyed:
    """Fact of the load-first load from filtered staging and its dimensions.

    Staging text is trimmed and title-cased for the lookups; NULL battery, age
    or temperature matches nothing, so such rows yield no fact.  Measures pass
    through unchanged; the duration in minutes is NULL when hours are NULL.
    """
    st = filtered.withColumn(
        "charging_duration_min", duration_minutes(null_as_zero=False)
    ).withColumns(
        {
            "m_user_type": standardize("user_type"),
            "m_model": standardize("vehicle_model"),
            "m_city": standardize("location_city"),
            "m_charger": standardize("charger_type"),
            "m_dow": standardize("day_of_week"),
            "m_tod": standardize("time_of_day"),
        }
    )
    return _number(_star_join(st, dims, False, dim_rows), False)
