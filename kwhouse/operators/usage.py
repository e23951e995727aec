"""How stations, users and vehicles are used: trends, profiles and peak load.

Functions that count each session once work on ``grain_sessions``, which needs
no join.  The others read the stored fact with the start time of each row
(``session_facts``), so none meets the time dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kwhouse.functions import mean_from_totals
from kwhouse.operators.cleaning import daypart, guard_measures
from kwhouse.operators.joins import sized

Tables = Mapping[str, DataFrame]
Rows = Mapping[str, int]
TOTAL = DecimalType(18, 2)

# A session has a member in every dimension when these are present.
MEMBER_COLUMNS = [
    "user_id", "user_type", "vehicle_model", "battery_capacity_kwh", "vehicle_age_years",
    "station_id", "location_city", "start_time", "end_time", "temperature_c",
]
CUBE_AXES = ("month_start", "location_city", "user_type", "charger_type")


def grain_sessions(cleaned: DataFrame) -> DataFrame:
    """Cleaned sessions as the fact holds them at one row per session, with the
    attributes of their dimension members.  The members were made from these
    rows, so a session has one in each dimension unless an attribute is missing."""
    known = cleaned.dropna(subset=MEMBER_COLUMNS)
    return known.filter((F.col("battery_capacity_kwh") > 0) & (F.col("vehicle_age_years") >= 0)).transform(guard_measures)


def _with_previous(totals: DataFrame, period: str, previous: Column) -> DataFrame:
    """Add the city's total of the period that starts at ``previous``, if any.
    A city has one row per period, so its window is short."""
    w = Window.partitionBy("location_city").orderBy("period_start")
    before = F.when(F.lag("period_start").over(w) == previous, F.lag("total_energy_kwh").over(w))
    return totals.select(
        F.lit(period).alias("period"),
        "period_start",
        "location_city",
        "total_energy_kwh",
        "sessions_count",
        before.alias("prev_total_energy_kwh"),
        (F.col("total_energy_kwh") - before).cast(TOTAL).alias("energy_change_kwh"),
    )


def city_energy_daily_yearly(wh: Tables, rows: Rows) -> DataFrame:
    """Energy and sessions per city and day, and per city and year, with the
    change from the day or year just before; gaps are not bridged."""
    stations = sized(wh["dim_station"].select("station_key", "location_city"), rows.get("dim_station"))
    days = (
        wh["session_facts"]
        .groupBy("station_key", F.to_date("start_time").alias("day"))
        .agg(F.sum("energy_consumed_kwh").alias("energy"), F.count(F.lit(1)).alias("n"))
        .join(stations, "station_key")
    )

    def totals(start: Column) -> DataFrame:
        return days.groupBy(start.alias("period_start"), "location_city").agg(
            F.sum("energy").cast(TOTAL).alias("total_energy_kwh"), F.sum("n").alias("sessions_count")
        )

    start = F.col("period_start")
    daily = _with_previous(totals(F.col("day")), "day", F.date_sub(start, 1))
    yearly = _with_previous(totals(F.trunc("day", "year")), "year", F.add_months(start, -12))
    return daily.unionByName(yearly)


def efficiency_by_vehicle_model(wh: Tables, rows: Rows) -> DataFrame:
    """Sessions and mean kWh per km of each vehicle model, from a fact that has
    ``charging_efficiency``; every session with an efficiency weighs the same."""
    vehicles = sized(wh["dim_vehicle"].select("vehicle_key", "vehicle_model"), rows.get("dim_vehicle"))
    per_vehicle = wh["fact_charging_sessions"].groupBy("vehicle_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("charging_efficiency").alias("total"),
        F.count("charging_efficiency").alias("known"),
    )
    mean = mean_from_totals(F.sum("total"), F.sum("known"), 6, DecimalType(18, 6))
    return (
        per_vehicle.join(vehicles, "vehicle_key")
        .groupBy("vehicle_model")
        .agg(F.sum("n").alias("sessions_count"), mean.alias("avg_kwh_per_km"))
    )


def sessions_by_station_period(
    wh: Tables, rows: Rows, station_id: str | None, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    """Fact rows of one station that start from ``start`` up to, but not
    including, ``end``, with their user and vehicle.  None restricts nothing."""
    fact, stations = wh["session_facts"], wh["dim_station"]
    if start is not None:
        fact = fact.filter(F.col("start_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        fact = fact.filter(F.col("start_time") < F.lit(end).cast("timestamp_ntz"))
    if station_id is not None:
        stations = stations.filter(F.col("station_id") == station_id)
    return (
        fact.join(sized(stations, rows.get("dim_station")), "station_key")
        .join(sized(wh["dim_user"], rows.get("dim_user")), "user_key")
        .join(sized(wh["dim_vehicle"], rows.get("dim_vehicle")), "vehicle_key")
        .select(
            "session_key", "station_id", "location_city", "charger_type", "start_time", "end_time",
            "user_id", "vehicle_model", "energy_consumed_kwh", "charging_cost_usd", "charging_duration_min",
        )
    )


def station_peak_load(sessions: DataFrame) -> DataFrame:
    """Largest number of sessions each station served at one moment, and the
    earliest moment it did.  A session has left at its end time.

    Arrivals and departures are summed within each day of a station, then the
    days are summed, so a busy station is spread over as many tasks as it has days.
    """
    change = F.explode(
        F.array(
            F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("step")),
            F.struct(F.col("end_time").alias("moment"), F.lit(-1).alias("step")),
        )
    )
    moments = (
        sessions.filter(F.col("start_time") < F.col("end_time"))
        .select("station_id", change.alias("c"))
        .groupBy("station_id", F.to_date("c.moment").alias("day"), F.col("c.moment").alias("moment"))
        .agg(F.sum("c.step").alias("step"))
    )
    in_day = Window.partitionBy("station_id", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        moments.withColumn("present", F.sum("step").over(in_day))
        .groupBy("station_id", "day")
        .agg(F.sum("step").alias("net"), F.min(F.struct(-F.col("present"), "moment")).alias("top"))
    )
    earlier_days = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("net").over(earlier_days), F.lit(0))
    return (
        days.select("station_id", (F.col("top.col1") - carried).alias("negative"), F.col("top.moment").alias("moment"))
        .groupBy("station_id")
        .agg(F.min(F.struct("negative", "moment")).alias("top"))
        .select("station_id", (-F.col("top.negative")).alias("peak_sessions"), F.col("top.moment").alias("peak_start"))
    )


def user_charging_profile(sessions: DataFrame) -> DataFrame:
    """Sessions, mean energy and the most frequent charger type and daypart of
    each user; ties go to the first value in code-point order.

    Sessions are first counted per user, charger type and daypart, so even a
    fleet account is a handful of rows when its values are compared.
    """
    counted = sessions.groupBy("user_id", "charger_type", daypart("start_time").alias("daypart")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("energy_consumed_kwh").alias("energy"),
        F.count("energy_consumed_kwh").alias("energy_n"),
    )

    def ranked(value: str) -> Column:
        times = F.sum("n").over(Window.partitionBy("user_id", value))
        return F.when(F.col(value).isNotNull(), F.struct((-times).alias("rank"), F.col(value).alias("value")))

    return (
        counted.withColumns({"charger": ranked("charger_type"), "part": ranked("daypart")})
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("sessions_count"),
            mean_from_totals(F.sum("energy"), F.sum("energy_n"), 2, TOTAL).alias("avg_energy_kwh"),
            F.min("charger")["value"].alias("preferred_charger_type"),
            F.min("part")["value"].alias("preferred_daypart"),
        )
    )


def charging_cube(sessions: DataFrame) -> DataFrame:
    """Sessions, energy and cost for every combination of month, city, user type
    and charger type, and for every subtotal.  ``grouped_by`` names the axes of a
    row, which tells a subtotal from a missing charger type.

    Only the finest groups are multiplied into the 16 subtotals, not the sessions.
    """
    finest = (
        sessions.withColumn("month_start", F.trunc("start_time", "month"))
        .groupBy(*CUBE_AXES)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("energy_consumed_kwh").alias("energy"),
            F.sum("charging_cost_usd").alias("cost"),
        )
    )
    axes = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_AXES]
    return (
        finest.cube(*CUBE_AXES)
        .agg(
            F.concat_ws(",", *axes).alias("grouped_by"),
            F.sum("n").alias("sessions_count"),
            F.sum("energy").cast(TOTAL).alias("total_energy_kwh"),
            F.sum("cost").cast(TOTAL).alias("total_cost_usd"),
        )
        .select("grouped_by", *CUBE_AXES, "sessions_count", "total_energy_kwh", "total_cost_usd")
    )


def load_differences(etl_facts: DataFrame, elt_facts: DataFrame, filtered: DataFrame) -> DataFrame:
    """Sessions that the clean-first fact has and the load-first fact lacks, with
    the load-first step that lost them.  ``filtered`` is load-first staging."""
    lost = (
        etl_facts.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
        .join(elt_facts.select("session_id"), "session_id", "left_anti")
    )
    step = (
        F.when(F.col("vehicle_age_years").isNull(), "vehicle_lookup")
        .when(F.col("temperature_c").isNull(), "environment_lookup")
        .otherwise("drop_outliers")
    )
    return lost.join(filtered.select("session_id", step.alias("removed_by")), "session_id").select(
        "session_id", F.lit("etl").alias("kept_by"), "removed_by", "fact_rows"
    )
