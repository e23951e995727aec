"""Reports over the star schema: aggregates, the join workloads and lookups.

Every report first reduces the fact to one row per dimension key (``per_key``,
partially aggregated on every partition), then joins the few reduced rows with
the dimension and aggregates with exact decimal sums and means.  Small dimensions are broadcast
when their written row count is under the bound (``kwhouse.operators.joins``).

Stored facts carry their start time (``session_facts``), so reports by month,
day or hour never meet the time dimension, which is as large as the fact.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kwhouse.functions import mean_from_totals
from kwhouse.operators.joins import sized

Tables = Mapping[str, DataFrame]
TOTAL = DecimalType(18, 2)

def _rows(rows: Mapping[str, int] | None, name: str) -> int | None:
    return (rows or {}).get(name)


def fact_with_month(wh: Tables) -> DataFrame:
    """The fact of ``wh`` with the year and month in which each row starts."""
    return wh["session_facts"].withColumns({"year": F.year("start_time"), "month": F.month("start_time")})


def _station(wh: Tables, rows, *cols: str) -> DataFrame:
    return sized(wh["dim_station"].select("station_key", *cols), _rows(rows, "dim_station"))


def per_key(fact: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of ``keys``: row count and the sums and counts of the
    measures.  Partial aggregation on every partition reduces a hot key to one
    row per partition before anything is shuffled, and only these rows meet
    the dimension.  Unused columns are pruned by the optimizer."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("energy_consumed_kwh").alias("energy"),
        F.count("energy_consumed_kwh").alias("energy_n"),
        F.sum("charging_cost_usd").alias("cost"),
        F.count("charging_cost_usd").alias("cost_n"),
        F.sum(F.col("charging_duration_min").cast(DecimalType(20, 0))).alias("minutes"),
        F.count("charging_duration_min").alias("minutes_n"),
    )


def _total(name: str) -> Column:
    return F.sum(name).cast(TOTAL)


def _mean(total: str, n: str) -> Column:
    return mean_from_totals(F.sum(total), F.sum(n), 2, TOTAL)


def _sessions() -> Column:
    return F.sum("n").cast("bigint")


def _month_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("year", "month", "location_city")]


def monthly_energy_by_city(wh: Tables, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Energy delivered and session count per (year, month, city)."""
    return (
        per_key(fact_with_month(wh), ["station_key", "year", "month"])
        .join(_station(wh, rows, "location_city"), "station_key")
        .groupBy("year", "month", "location_city")
        .agg(_total("energy").alias("total_energy_kwh"), _sessions().alias("sessions_count"))
        .orderBy(*_month_order())
    )


def monthly_cost_by_user_type(wh: Tables, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Mean and total cost and session count per (year, month, user type)."""
    users = sized(wh["dim_user"].select("user_key", "user_type"), _rows(rows, "dim_user"))
    return (
        per_key(fact_with_month(wh), ["user_key", "year", "month"])
        .join(users, "user_key")
        .groupBy("year", "month", "user_type")
        .agg(
            _mean("cost", "cost_n").alias("avg_cost_usd"),
            _total("cost").alias("total_cost_usd"),
            _sessions().alias("sessions_count"),
        )
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), F.col("user_type").asc_nulls_last())
    )


def top_stations_by_energy(wh: Tables, k: int = 10, rows: Mapping[str, int] | None = None) -> DataFrame:
    """The ``k`` (station_id, city) pairs with the most energy, across charger
    types; ties broken by station_id, then city."""
    return (
        per_key(wh["fact_charging_sessions"], ["station_key"])
        .join(_station(wh, rows, "station_id", "location_city"), "station_key")
        .groupBy("station_id", "location_city")
        .agg(_total("energy").alias("total_energy_kwh"), _sessions().alias("sessions_count"))
        .orderBy(
            F.col("total_energy_kwh").desc_nulls_first(),
            F.col("station_id").asc_nulls_last(),
            F.col("location_city").asc_nulls_last(),
        )
        .limit(k)
    )


def _dec(text: str) -> Column:
    return F.lit(Decimal(text))


def battery_bucket(battery: Column) -> Column:
    """Battery band label; NULL falls in the top band."""
    d = _dec
    return (
        F.when(battery < d("40"), F.lit("<40"))
        .when(battery.between(d("40"), d("59.99")), F.lit("40-59.99"))
        .when(battery.between(d("60"), d("79.99")), F.lit("60-79.99"))
        .otherwise(F.lit(">=80"))
    )


def energy_by_battery_bucket(wh: Tables, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Mean energy per session and session count by battery band."""
    vehicles = sized(wh["dim_vehicle"].select("vehicle_key", "battery_capacity_kwh"), _rows(rows, "dim_vehicle"))
    return (
        per_key(wh["fact_charging_sessions"], ["vehicle_key"])
        .join(vehicles, "vehicle_key")
        .groupBy(battery_bucket(F.col("battery_capacity_kwh")).alias("battery_bucket"))
        .agg(_mean("energy", "energy_n").alias("avg_energy_kwh"), _sessions().alias("sessions_count"))
        .orderBy(F.col("battery_bucket").asc_nulls_last())
    )


def energy_by_temperature(wh: Tables, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Mean energy per session and session count by temperature rounded half
    away from zero to a tenth of a degree."""
    env = sized(wh["dim_environment"], _rows(rows, "dim_environment"))
    return (
        per_key(wh["fact_charging_sessions"], ["environment_key"])
        .join(env, "environment_key")
        .groupBy(F.round("temperature_c", 1).cast(DecimalType(5, 1)).alias("temp_rounded"))
        .agg(_mean("energy", "energy_n").alias("avg_energy_kwh"), _sessions().alias("sessions_count"))
        .orderBy(F.col("temp_rounded").asc_nulls_last())
    )


def sessions_by_daypart(wh: Tables) -> DataFrame:
    """Session count, mean duration and mean cost per daypart label, busiest
    first.  The stored fact carries the label, so nothing is joined."""
    return (
        per_key(wh["session_facts"], ["time_of_day"])
        .groupBy("time_of_day")
        .agg(
            _sessions().alias("sessions_count"),
            _mean("minutes", "minutes_n").alias("avg_duration_min"),
            _mean("cost", "cost_n").alias("avg_cost_usd"),
        )
        .orderBy(F.col("sessions_count").desc_nulls_first(), F.col("time_of_day").asc_nulls_last())
    )


def monthly_revenue_by_city(wh: Tables, n: int = 100, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Cost total per (year, month, city), the first ``n`` groups in key order."""
    return (
        per_key(fact_with_month(wh), ["station_key", "year", "month"])
        .join(_station(wh, rows, "location_city"), "station_key")
        .groupBy("year", "month", "location_city")
        .agg(_total("cost").alias("monthly_revenue"))
        .orderBy(*_month_order())
        .limit(n)
    )


def monthly_city_trend(monthly: DataFrame) -> DataFrame:
    """Each city's monthly energy beside the previous calendar month's.

    ``monthly`` holds one row per (year, month, city), such as the output of
    ``monthly_energy_by_city``.  A month after a gap has no previous value.
    The input is already aggregated, so the window per city is small.
    """
    idx = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("location_city").orderBy("__idx")
    with_prev = monthly.withColumn("__idx", idx).select(
        "year",
        "month",
        "location_city",
        "total_energy_kwh",
        F.when(F.lag("__idx").over(w) == F.col("__idx") - 1, F.lag("total_energy_kwh").over(w)).alias(
            "prev_total_energy_kwh"
        ),
    )
    return with_prev.withColumn(
        "energy_change_kwh", (F.col("total_energy_kwh") - F.col("prev_total_energy_kwh")).cast(DecimalType(18, 2))
    ).orderBy("year", "month", "location_city")


def _first_facts(fact: DataFrame, n: int) -> DataFrame:
    # Top-n by key keeps n rows per partition, then merges: no full sort.
    return fact.orderBy("session_key").limit(n)


def _hinted(df: DataFrame, method: str | None) -> DataFrame:
    hints = {"merge": "merge", "hash": "shuffle_hash", "broadcast": "broadcast"}
    if method is None:
        return df
    return df.hint(hints[method])


def fact_user_vehicle_join(wh: Tables, n: int = 100, method: str | None = None) -> DataFrame:
    """session_key, user_id and vehicle_model of the first ``n`` fact rows.

    ``method`` forces a join algorithm (``merge``, ``hash`` or
    ``broadcast``) for comparing them; the result does not depend on it.
    The ``n`` rows are taken before joining, which is equivalent because each
    fact row has exactly one user and one vehicle member.
    """
    first = _first_facts(wh["fact_charging_sessions"], n).select("session_key", "user_key", "vehicle_key")
    users = _hinted(wh["dim_user"].select("user_key", "user_id"), method)
    vehicles = _hinted(wh["dim_vehicle"].select("vehicle_key", "vehicle_model"), method)
    return (
        first.join(users, "user_key")
        .join(vehicles, "vehicle_key")
        .select("session_key", "user_id", "vehicle_model")
        .orderBy("session_key")
    )


def fact_time_station_join(wh: Tables, n: int = 100, method: str | None = None) -> DataFrame:
    """session_key, date and station_id of the first ``n`` fact rows."""
    first = _first_facts(wh["fact_charging_sessions"], n).select("session_key", "time_key", "station_key")
    times = _hinted(wh["dim_time"].select("time_key", "date"), method)
    stations = _hinted(wh["dim_station"].select("station_key", "station_id"), method)
    return (
        first.join(times, "time_key")
        .join(stations, "station_key")
        .select("session_key", "date", "station_id")
        .orderBy("session_key")
    )


def sessions_by_user(fact: DataFrame, user_key: int = 101) -> DataFrame:
    """Every fact row of one user key (pushed into the Parquet scan)."""
    return fact.filter(F.col("user_key") == F.lit(user_key))


def sessions_by_user_vehicle(fact: DataFrame, user_key: int = 101, vehicle_key: int = 5) -> DataFrame:
    """Fact rows of one user key and one vehicle key; both filters are pushed."""
    return fact.filter((F.col("user_key") == F.lit(user_key)) & (F.col("vehicle_key") == F.lit(vehicle_key)))


def session_by_key(fact: DataFrame, session_key: int = 1) -> DataFrame:
    """The fact row with one session key, or none."""
    return fact.filter(F.col("session_key") == F.lit(session_key))


def station_hourly_utilization(wh: Tables, rows: Mapping[str, int] | None = None) -> DataFrame:
    """Sessions, energy and mean duration per station and hour of day of the
    start, across cities and charger types: when each station is busiest."""
    fact = wh["session_facts"].withColumn("hour", F.hour("start_time"))
    return (
        per_key(fact, ["station_key", "hour"])
        .join(_station(wh, rows, "station_id"), "station_key")
        .groupBy("station_id", "hour")
        .agg(
            _sessions().alias("sessions_count"),
            _total("energy").alias("total_energy_kwh"),
            _mean("minutes", "minutes_n").alias("avg_duration_min"),
        )
        .orderBy(F.col("station_id").asc_nulls_last(), "hour")
    )


def monthly_top_cities(wh: Tables, k: int = 3, rows: Mapping[str, int] | None = None) -> DataFrame:
    """The ``k`` cities with the most energy in each month, ranked 1..k (ties
    broken by city name).  The window runs over the monthly totals, one small
    group per month."""
    monthly = monthly_energy_by_city(wh, rows).select("year", "month", "location_city", "total_energy_kwh")
    w = Window.partitionBy("year", "month").orderBy(
        F.col("total_energy_kwh").desc_nulls_last(), F.col("location_city").asc_nulls_last()
    )
    return (
        monthly.withColumn("city_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("city_rank") <= k)
        .select("year", "month", "city_rank", "location_city", "total_energy_kwh")
        .orderBy("year", "month", "city_rank")
    )
