from decimal import Decimal

from pyspark.sql import functions as F

from kwhouse.operators import cleaning
from tests.conftest import D, staging_rows


def _col(df, name, order="session_id"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def test_dedup_keeps_last_and_all_incomplete_keys(spark):
    df = staging_rows(
        spark,
        {},  # 1: evicted by 2
        {"energy_consumed_kwh": D("31")},  # 2: survivor
        {"user_id": None},  # 3 and 4: NULL key, both kept
        {"user_id": None},
        {"user_id": "U1 "},  # 5: trailing space is another user
        {"station_id": None, "start_time": None},  # 6: kept
    )
    out = cleaning.dedup_keep_last(df)
    assert _col(out, "session_id") == [2, 3, 4, 5, 6]
    assert _col(out, "energy_consumed_kwh")[0] == Decimal("31.00")


def test_dedup_invalid_resend_evicts_valid_original(spark):
    df = staging_rows(spark, {}, {"energy_consumed_kwh": D("-1")})
    assert _col(cleaning.etl_clean(df), "session_id") == []


def test_cost_rule(spark):
    df = staging_rows(
        spark,
        {"charging_cost_usd": D("1000")},
        {"charging_cost_usd": D("1234.50")},
        {"charging_cost_usd": D("250000")},
        {"charging_cost_usd": None},
        {"charging_cost_usd": D("-5")},
    )
    once = cleaning.cost_normalize(df)
    assert _col(once, "charging_cost_usd") == [D("1000.00"), D("12.35"), D("2500.00"), D("0.00"), D("-5.00")]
    twice = cleaning.cost_normalize(once)
    assert _col(twice, "charging_cost_usd")[2] == D("25.00")


def test_fill_zero_keeps_types(spark):
    df = staging_rows(spark, {"battery_capacity_kwh": None, "soc_end_pct": None, "energy_consumed_kwh": D("-2")})
    out = cleaning.fill_zero(df)
    row = out.first()
    assert row.battery_capacity_kwh == D("0.00") and row.soc_end_pct == D("0.00")
    assert row.energy_consumed_kwh == D("-2.00")
    assert out.schema == df.schema


def test_impute_mean_is_exact_and_rounded_half_away(spark):
    # 0.01 and 0.00 -> mean 0.005 -> 0.01; a NULL gets it.
    df = staging_rows(spark, {"temperature_c": D("0.01")}, {"temperature_c": D("0")}, {"temperature_c": None})
    assert _col(cleaning.impute_mean(df), "temperature_c") == [D("0.01"), D("0.00"), D("0.01")]
    neg = staging_rows(spark, {"temperature_c": D("-0.01")}, {"temperature_c": D("0")}, {"temperature_c": None})
    assert _col(cleaning.impute_mean(neg), "temperature_c")[2] == D("-0.01")


def test_impute_mean_all_null_stays_null(spark):
    df = staging_rows(spark, {"temperature_c": None}, {"temperature_c": None})
    assert _col(cleaning.impute_mean(df), "temperature_c") == [None, None]


def test_drop_invalid_keeps_null_comparisons(spark):
    df = staging_rows(
        spark,
        {"energy_consumed_kwh": None, "battery_capacity_kwh": None},  # kept
        {"battery_capacity_kwh": D("0")},  # removed
        {"soc_start_pct": D("100.01")},  # removed
        {"soc_end_pct": D("100")},  # kept
        {"vehicle_age_years": D("-1")},  # removed
    )
    assert _col(cleaning.drop_invalid(df), "session_id") == [1, 4]


def test_drop_incomplete_keeps_blank_strings(spark):
    df = staging_rows(spark, {"location_city": ""}, {"location_city": None}, {"user_type": " "}, {"temperature_c": None})
    assert _col(cleaning.drop_incomplete(df), "session_id") == [1, 3, 4]


def test_guard_measures(spark):
    df = staging_rows(
        spark,
        {"energy_consumed_kwh": None, "distance_driven_km": D("-3"), "soc_start_pct": D("120"), "soc_end_pct": None},
    )
    row = cleaning.guard_measures(df).first()
    assert row.energy_consumed_kwh == D("0.00")
    assert row.distance_driven_km == D("0.00")
    assert row.soc_start_pct == D("0.00")
    assert row.soc_end_pct is None


def test_duration_minutes(spark):
    df = staging_rows(
        spark, {"charging_duration_hr": D("1.50")}, {"charging_duration_hr": D("0.01")}, {"charging_duration_hr": None}
    )
    out = df.select(
        "session_id",
        cleaning.duration_minutes(null_as_zero=True).alias("etl"),
        cleaning.duration_minutes(null_as_zero=False).alias("elt"),
    )
    assert [(r.etl, r.elt) for r in out.orderBy("session_id").collect()] == [(90, 90), (1, 1), (0, None)]


def test_repair_battery_mean_over_members(spark):
    dim = spark.createDataFrame(
        [(1, "A", D("60"), D("1")), (2, "B", D("0"), D("1")), (3, "C", None, D("1"))],
        "vehicle_key bigint, vehicle_model string, battery_capacity_kwh decimal(6,2), vehicle_age_years decimal(5,2)",
    )
    out = cleaning.repair_battery(dim)
    assert _col(out, "battery_capacity_kwh", "vehicle_key") == [D("60.00"), D("30.00"), D("30.00")]
    assert out.schema == dim.schema


def test_daypart_boundaries(spark):
    import datetime as dt

    hours = [5, 6, 11, 12, 17, 18, 23]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h, 30),) for h in hours], "start_time timestamp_ntz")
    got = [r[0] for r in df.select(cleaning.daypart("start_time")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening"]


def test_efficiency_and_outliers(spark):
    fact = spark.createDataFrame(
        [
            (1, D("30"), D("150"), 90, D("20"), D("80")),
            (2, D("30"), D("0"), 90, D("20"), D("80")),
            (3, D("500.01"), D("10"), 90, D("20"), D("80")),
            (4, D("10"), None, 1001, D("20"), D("80")),
            (5, None, D("3"), None, None, None),
        ],
        "session_key bigint, energy_consumed_kwh decimal(8,2), distance_driven_km decimal(8,2), "
        "charging_duration_min int, soc_start_pct decimal(5,2), soc_end_pct decimal(5,2)",
    )
    eff = cleaning.derive_efficiency(fact)
    assert _col(eff, "charging_efficiency", "session_key") == [D("0.200000"), None, D("50.001000"), None, None]
    kept = cleaning.drop_outliers(eff)
    assert _col(kept, "session_key", "session_key") == [1, 2, 5]


def test_efficiency_is_rounded_once(spark):
    fact = spark.createDataFrame(
        [(D("394.48"), D("1000.09"))], "energy_consumed_kwh decimal(8,2), distance_driven_km decimal(8,2)"
    )
    assert cleaning.derive_efficiency(fact).first().charging_efficiency == D("0.394444")


def test_clean_first_pipeline_text_and_fill(spark):
    import datetime as dt

    other_day = {"start_time": dt.datetime(2024, 1, 2, 8, 0), "end_time": dt.datetime(2024, 1, 2, 9, 30)}
    df = staging_rows(spark, {"user_type": " long-distance TRAVELER ", "battery_capacity_kwh": None}, other_day)
    out = cleaning.etl_clean(df)
    # NULL battery became 0 and was then removed as invalid.
    assert _col(out, "session_id") == [2]
    assert out.filter(F.col("time_of_day") == "Evening").count() == 1


def test_dedup_survives_a_hot_group_of_copies(spark):
    """A third of the made-up rows are copies of one session."""
    import datetime as dt

    from tests.conftest import BASE
    from kwhouse import schemas

    rows = []
    for i in range(1, 301):
        r = dict(BASE)
        r["session_id"] = i
        if i % 3:
            r["start_time"] = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)
        rows.append(tuple(r[c] for c in schemas.STAGING_COLUMNS))
    df = spark.createDataFrame(rows, schemas.STAGING).repartition(7)
    out = cleaning.dedup_keep_last(df)
    kept = sorted(r.session_id for r in out.select("session_id").collect())
    assert kept == sorted([i for i in range(1, 301) if i % 3] + [300])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_dedup_leaves_whole_rows_in_place(spark):
    """Only hashes, keys and ids are shuffled, however large the rows are."""
    df = staging_rows(spark, {}, {}, {"user_id": "U2"}, {"user_id": None}, {"user_id": None})
    without = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in without}
    try:
        for k, v in without.items():
            spark.conf.set(k, v)
        out = cleaning.dedup_keep_last(df)
        assert sorted(r.session_id for r in out.collect()) == [2, 3, 4, 5]
        physical = out._jdf.queryExecution().executedPlan()
        assert physical.toString().splitlines()[0].lstrip("*(0123456789) ").startswith("BroadcastHashJoin")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_dedup_with_more_older_records_than_are_broadcast(spark):
    df = staging_rows(spark, {}, {}, {}, {"user_id": "U2"}, {"start_time": None}, {"start_time": None})
    out = cleaning.dedup_keep_last(df, most_older=1)
    assert sorted(r.session_id for r in out.collect()) == [3, 4, 5, 6]
    assert out.columns == df.columns


def test_dedup_counts_shared_keys_once(spark):
    """Using the result does not count the session keys of all rows again."""
    plan = cleaning.dedup_keep_last(staging_rows(spark, {}, {}))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Aggregate [__hash" not in plan
