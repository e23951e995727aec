"""Reports and summaries over a small made-up warehouse, worked out by hand."""

import datetime as dt

import pytest

from kwhouse import schemas
from kwhouse.operators import cleaning, reports
from tests.conftest import D, staging_rows

DEC, JAN, MAR = dt.datetime(2023, 12, 31, 23, 30), dt.datetime(2024, 1, 1, 0, 10), dt.datetime(2024, 3, 5, 9)


@pytest.fixture(scope="module")
def wh(spark):
    dayparts = {1: "Night", 2: "Night", 3: "Night", 4: "Evening", 5: "Morning"}

    def fact(key, user, station, start, energy, cost, minutes, vehicle=1, env=1):
        return (key, user, vehicle, station, key, env, D(energy), D(cost), minutes, D(1), D(1), D(2), key, start, start, None, dayparts[key])

    facts = spark.createDataFrame([
        fact(1, 1, 1, DEC, "10.00", "1.00", 10),
        fact(2, 1, 1, JAN, "20.00", "1.01", 11, vehicle=2),
        fact(3, 2, 2, JAN, "5.00", "1.00", 10, env=2),
        fact(4, 1, 3, JAN, "15.01", None, None, vehicle=3),
        fact(5, 2, 1, MAR, "20.02", "3.00", 30),
    ], schemas.SESSION_FACT)
    return {
        "session_facts": facts,
        "fact_charging_sessions": facts.select(*schemas.FACT_COLUMNS),
        "dim_station": spark.createDataFrame(
            [(1, "S1", "Lyon", "Level 2"), (2, "S2", "Lyon", None), (3, "S3", "Oslo", None)],
            "station_key long, station_id string, location_city string, charger_type string"),
        "dim_user": spark.createDataFrame([(1, "Commuter"), (2, None)], "user_key long, user_type string"),
        "dim_vehicle": spark.createDataFrame(
            [(1, D("59.99")), (2, D("60")), (3, D("80"))], "vehicle_key long, battery_capacity_kwh decimal(6,2)"),
        "dim_environment": spark.createDataFrame(
            [(1, D("-0.05")), (2, D("0.04"))], "environment_key long, temperature_c decimal(5,2)"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_months_split_at_new_year_and_gaps_have_no_previous_month(wh):
    monthly = reports.monthly_energy_by_city(wh)
    assert rows(monthly) == [
        (2023, 12, "Lyon", D("10.00"), 1), (2024, 1, "Lyon", D("25.00"), 2),
        (2024, 1, "Oslo", D("15.01"), 1), (2024, 3, "Lyon", D("20.02"), 1),
    ]
    trend = {(r[1], r[2]): tuple(r)[3:] for r in reports.monthly_city_trend(monthly).collect()}
    assert trend[1, "Lyon"] == (D("25.00"), D("10.00"), D("15.00"))
    assert trend[3, "Lyon"][1:] == (None, None) and trend[12, "Lyon"][1:] == (None, None)


def test_revenue_keeps_cities_without_any_cost(wh):
    assert rows(reports.monthly_revenue_by_city(wh, 3)) == [
        (2023, 12, "Lyon", D("1.00")), (2024, 1, "Lyon", D("2.01")), (2024, 1, "Oslo", None),
    ]


def test_mean_cost_rounds_half_away_from_zero_and_skips_missing(wh):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.monthly_cost_by_user_type(wh).collect()}
    assert got[2024, 1, "Commuter"] == (D("1.01"), D("1.01"), 2)
    assert got[2024, 3, None] == (D("3.00"), D("3.00"), 1)
    night = {r.time_of_day: tuple(r)[1:] for r in reports.sessions_by_daypart(wh).collect()}
    assert night["Night"] == (3, D("10.33"), D("1.00")) and night["Evening"] == (1, None, None)


def test_top_stations_break_ties_by_id(wh, spark):
    assert rows(reports.top_stations_by_energy(wh, 2)) == [("S1", "Lyon", D("50.02"), 3), ("S3", "Oslo", D("15.01"), 1)]
    even = wh["fact_charging_sessions"].withColumn("energy_consumed_kwh", cleaning.F.lit(D("1.00")).cast("decimal(8,2)"))
    tied = reports.top_stations_by_energy({**wh, "fact_charging_sessions": even.where("session_key > 2")}, 2)
    assert [r[0] for r in rows(tied)] == ["S1", "S2"]


def test_bands_include_their_limits(wh):
    assert rows(reports.energy_by_battery_bucket(wh)) == [
        ("40-59.99", D("11.67"), 3), ("60-79.99", D("20.00"), 1), (">=80", D("15.01"), 1),
    ]
    assert rows(reports.energy_by_temperature(wh)) == [(D("-0.1"), D("16.26"), 4), (D("0.0"), D("5.00"), 1)]


def test_audit_counts_each_step_on_what_the_last_one_left(spark):
    staging = staging_rows(
        spark, {"energy_consumed_kwh": D("-1")}, {"charging_cost_usd": D("1200")},  # the second replaces the first
        {"user_id": None, "temperature_c": None, "location_city": "Lyon"},
        {"user_id": "U2", "battery_capacity_kwh": None, "soc_end_pct": D("101")},
    )
    got = {(r.step, r.column_name): r.rows_affected for r in cleaning.cleaning_audit(staging).collect()}
    assert len(got) == 23
    assert {k: n for k, n in got.items() if n and k[0] != "standardize_text"} == {
        ("dedup_keep_last", None): 1, ("cost_normalize", "charging_cost_usd"): 1,
        ("fill_zero_measures", "battery_capacity_kwh"): 1, ("impute_mean_temperature", "temperature_c"): 1,
        ("drop_invalid", None): 1, ("drop_invalid", "battery_capacity_kwh"): 1, ("drop_invalid", "soc_end_pct"): 1,
    }
    assert got["standardize_text", "location_city"] == 2 and got["standardize_text", "user_type"] == 3
    assert cleaning.etl_clean(staging).count() == 4 - 1 - 1
