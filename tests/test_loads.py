"""Hand-computed load cases: each input is a few made-up session records."""

import datetime as dt

from pyspark.sql import functions as F

from kwhouse.operators import quality
from kwhouse.plans.warehouse import run_elt_load, run_etl_load
from kwhouse.sources.store import TableStore
from tests.conftest import D, staging_rows

NEXT_DAY = {"start_time": dt.datetime(2024, 1, 2, 8, 0), "end_time": dt.datetime(2024, 1, 2, 9, 30)}


def _etl(spark, work_dir, df):
    return run_etl_load(spark, df, TableStore(spark, f"{work_dir}/etl"))


def _elt(spark, work_dir, df):
    return run_elt_load(spark, df, TableStore(spark, f"{work_dir}/elt"))


def _facts(wh):
    return wh["fact_charging_sessions"].orderBy("session_key").collect()


def test_base_record(spark, work_dir):
    df = staging_rows(spark, {})
    etl = _etl(spark, work_dir, df)
    f = _facts(etl)
    assert len(f) == 1 and f[0].charging_duration_min == 90
    assert etl["dim_time"].first().time_of_day == "Evening"
    elt = _elt(spark, work_dir, df)
    f = _facts(elt)
    assert len(f) == 1 and f[0].charging_efficiency == D("0.200000")
    assert elt["dim_time"].first().time_of_day == "Morning"


def test_resend_corrects_energy(spark, work_dir):
    wh = _etl(spark, work_dir, staging_rows(spark, {}, {"energy_consumed_kwh": D("31")}))
    assert [r.energy_consumed_kwh for r in _facts(wh)] == [D("31.00")]


def test_null_user_twice(spark, work_dir):
    df = staging_rows(spark, {"user_id": None}, {"user_id": None})
    etl = _etl(spark, work_dir, df)
    assert etl.rows["staging_cleaned"] == 2 and etl.rows["dim_vehicle"] == 1
    assert etl.rows["fact_charging_sessions"] == 0
    elt = _elt(spark, work_dir, df)
    assert all(elt.rows[n] == 0 for n in ("dim_user", "dim_vehicle", "dim_time", "fact_charging_sessions"))


def test_cost_applied_twice_in_clean_first_fact(spark, work_dir):
    costs = [D("1000"), D("1234.50"), D("250000"), None]
    df = staging_rows(spark, *[{"charging_cost_usd": c, "start_time": dt.datetime(2024, 1, 1 + i, 8)} for i, c in enumerate(costs)])
    etl = _etl(spark, work_dir, df)
    assert [r.charging_cost_usd for r in _facts(etl)] == [D("1000.00"), D("12.35"), D("25.00"), D("0.00")]
    elt = _elt(spark, work_dir, df)
    assert [r.charging_cost_usd for r in _facts(elt)] == [D("1000.00"), D("1234.50"), D("250000.00"), None]


def test_null_energy_and_duration(spark, work_dir):
    df = staging_rows(spark, {"energy_consumed_kwh": None, "charging_duration_hr": None})
    f = _facts(_etl(spark, work_dir, df))[0]
    assert (f.energy_consumed_kwh, f.charging_duration_min) == (D("0.00"), 0)
    f = _facts(_elt(spark, work_dir, df))[0]
    assert (f.energy_consumed_kwh, f.charging_duration_min, f.charging_efficiency) == (None, None, None)


def test_null_battery_second_session(spark, work_dir):
    df = staging_rows(spark, {}, {**NEXT_DAY, "battery_capacity_kwh": None})
    etl = _etl(spark, work_dir, df)
    assert (etl.rows["fact_charging_sessions"], etl.rows["dim_vehicle"]) == (1, 1)
    elt = _elt(spark, work_dir, df)
    assert elt.rows["fact_charging_sessions"] == 1
    assert [r.battery_capacity_kwh for r in elt["dim_vehicle"].collect()] == [D("60.00"), D("60.00")]


def test_temperature_mean_before_invalid_rows(spark, work_dir):
    df = staging_rows(
        spark,
        {"temperature_c": D("10")},
        {**NEXT_DAY, "temperature_c": None},
        {"start_time": dt.datetime(2024, 1, 3, 8), "temperature_c": D("20"), "energy_consumed_kwh": D("-1")},
    )
    etl = _etl(spark, work_dir, df)
    temps = sorted(r.temperature_c for r in etl["dim_environment"].collect())
    assert etl.rows["fact_charging_sessions"] == 2 and temps == [D("10.00"), D("15.00")]
    elt = _elt(spark, work_dir, df)
    assert elt.rows["fact_charging_sessions"] == 1
    assert [r.temperature_c for r in elt["dim_environment"].orderBy("environment_key").collect()] == [D("10.00"), None]


def test_two_charger_types_multiply_facts(spark, work_dir):
    df = staging_rows(spark, {}, {**NEXT_DAY, "charger_type": "level 1"})
    etl = _etl(spark, work_dir, df)
    assert etl.rows["fact_charging_sessions"] == 4
    grain = quality.fact_grain_check(etl.tables)
    assert grain.count() == 2
    from kwhouse.operators.facts import load_fact_etl

    dims = {n: etl[n] for n in ("dim_user", "dim_vehicle", "dim_station", "dim_time", "dim_environment")}
    strict = load_fact_etl(etl["staging_cleaned"], dims, strict_grain=True).frame
    assert strict.count() == 2
    assert [r.session_key for r in strict.orderBy("session_key").collect()] == [1, 2]
    assert quality.fact_grain_check({**etl.tables, "session_facts": strict}).count() == 0


def test_label_pairs_multiply_facts_and_elt_rederives(spark, work_dir):
    df = staging_rows(spark, {}, {"user_id": "U2", "time_of_day": "night"})
    etl = _etl(spark, work_dir, df)
    assert etl.rows["fact_charging_sessions"] == 4 and etl.rows["dim_time"] == 2
    elt = _elt(spark, work_dir, df)
    assert elt.rows["fact_charging_sessions"] == 4 and elt.rows["dim_time"] == 2
    assert {r.time_of_day for r in elt["dim_time"].collect()} == {"Morning"}


def test_outliers_dropped_only_load_first(spark, work_dir):
    df = staging_rows(spark, {"charging_duration_hr": D("17")}, {**NEXT_DAY, "energy_consumed_kwh": D("500.01")})
    assert _etl(spark, work_dir, df).rows["fact_charging_sessions"] == 2
    elt = _elt(spark, work_dir, df)
    assert elt.rows["fact_charging_sessions"] == 0 and elt.rows["dim_time"] == 2


def test_empty_staging_gives_six_zero_counts(spark, work_dir):
    df = staging_rows(spark)
    for wh in (_etl(spark, work_dir, df), _elt(spark, work_dir, df)):
        counts = {r.table_name: r.row_count for r in quality.count_rows(wh.tables).collect()}
        assert len(counts) == 6 and set(counts.values()) == {0}


def test_reload_is_identical_and_checks_pass(spark, work_dir):
    df = staging_rows(spark, {}, {**NEXT_DAY, "charger_type": "level 1"}, {"user_id": "U2", "start_time": dt.datetime(2024, 2, 1, 20)})
    first = _etl(spark, work_dir, df)
    second = _etl(spark, work_dir, df)
    for name in first.tables:
        a = sorted(tuple(r) for r in first[name].collect())
        b = sorted(tuple(r) for r in second[name].collect())
        assert a == b, name
    assert {r.null_keys + r.duplicate_keys for r in quality.primary_key_check(second.tables).collect()} == {0}
    assert {r.orphans for r in quality.foreign_key_check(second.tables).collect()} == {0}


def test_checks_find_planted_faults(spark, work_dir):
    wh = _etl(spark, work_dir, staging_rows(spark, {}, NEXT_DAY))
    tables = dict(wh.tables)
    fact = tables["fact_charging_sessions"]
    tables["fact_charging_sessions"] = fact.unionByName(fact.limit(1)).unionByName(
        fact.limit(1).withColumn("session_key", F.lit(None).cast("bigint")).withColumn("user_key", F.lit(999).cast("bigint"))
    )
    pk = {r.table_name: (r.null_keys, r.duplicate_keys) for r in quality.primary_key_check(tables).collect()}
    assert pk["fact_charging_sessions"] == (1, 1) and pk["dim_user"] == (0, 0)
    fk = {r.foreign_key: r.orphans for r in quality.foreign_key_check(tables).collect()}
    assert fk == {"user_key": 1, "vehicle_key": 0, "station_key": 0, "time_key": 0, "environment_key": 0}


def test_all_temperatures_missing(spark, work_dir):
    df = staging_rows(spark, {"temperature_c": None})
    etl = _etl(spark, work_dir, df)
    assert (etl.rows["dim_environment"], etl.rows["fact_charging_sessions"]) == (0, 0)
    elt = _elt(spark, work_dir, df)
    assert [r.temperature_c for r in elt["dim_environment"].collect()] == [None]
    assert elt.rows["fact_charging_sessions"] == 0


def test_missing_age(spark, work_dir):
    df = staging_rows(spark, {"vehicle_age_years": None})
    etl = _etl(spark, work_dir, df)
    assert etl.rows["fact_charging_sessions"] == 1
    assert etl["dim_vehicle"].first().vehicle_age_years == D("0.00")
    elt = _elt(spark, work_dir, df)
    assert (elt.rows["dim_vehicle"], elt.rows["fact_charging_sessions"]) == (1, 0)


def test_zero_distance_keeps_row_without_efficiency(spark, work_dir):
    df = staging_rows(spark, {"distance_driven_km": D("0")})
    assert _etl(spark, work_dir, df).rows["fact_charging_sessions"] == 1
    f = _facts(_elt(spark, work_dir, df))
    assert len(f) == 1 and f[0].charging_efficiency is None


def test_stored_tables_are_compressed_well(spark, work_dir):
    import pyarrow.dataset as ds

    entry = TableStore(spark, f"{work_dir}/packed").write("t", spark.range(10), "1")
    files = list(ds.dataset(entry.path, format="parquet").get_fragments())
    assert {f.metadata.row_group(0).column(0).compression for f in files if f.metadata.num_row_groups} == {"ZSTD"}


def test_small_dimensions_are_joined_first(spark):
    """Rows are narrower when they reach the dimensions that need a shuffle."""
    import re

    from kwhouse import schemas
    from kwhouse.operators import facts

    dims = {n: spark.createDataFrame([], s) for n, s in schemas.WAREHOUSE_SCHEMAS.items() if n.startswith("dim_")}
    matched = {c: F.lit("x") for c in ("m_user_type", "m_model", "m_city", "m_charger", "m_dow", "m_tod")}
    st = staging_rows(spark, {}).withColumns({**matched, "charging_duration_min": F.lit(1)})
    plan = facts._star_join(st, dims, False, None)._jdf.queryExecution().analyzed().toString()
    order = re.findall(r"(?:LogicalRDD|LocalRelation)[^\[]*\[(\w+)", plan)
    assert order == ["session_id", "vehicle_key", "environment_key", "user_key", "station_key", "time_key"]


def test_users_too_many_to_broadcast(spark, work_dir):
    """They give the same fact; measures are not shuffled by user, and once for the numbering."""
    import re

    from kwhouse.operators import facts

    df = staging_rows(
        spark, {}, {**NEXT_DAY, "charger_type": "level 1"}, {"user_id": "U2", "user_type": "fleet"}, {"user_id": "U3", "user_type": None}, {**NEXT_DAY, "user_id": None}
    )
    plans, number = [], facts.assign_keys_counted

    def seen(fact, key, order):
        plans.append(fact.orderBy(*order)._jdf.queryExecution().executedPlan().toString())
        return number(fact, key, order)

    few = [_etl(spark, work_dir, df), _elt(spark, work_dir, df)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts.assign_keys_counted = seen
    try:
        many = [_etl(spark, work_dir, df), _elt(spark, work_dir, df)]
    finally:
        facts.assign_keys_counted = number
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for a, b in zip(few, many):
        assert _facts(a) == _facts(b) and a.rows == b.rows and b.rows["fact_charging_sessions"] > 0
    for plan in plans:
        by_user = re.findall(r"Exchange hashpartitioning\(user_id.*\n.*", plan)
        assert by_user and not any("energy_consumed_kwh" in shuffled for shuffled in by_user)
        assert plan.count("Exchange rangepartitioning") == 1
