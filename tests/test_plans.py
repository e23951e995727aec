"""Plan shape: pushed filters, join choices, no Python evaluation."""

from pyspark.sql import functions as F

from kwhouse.operators import reports
from kwhouse.plans import ingest
from kwhouse.sources.fingerprint import input_fingerprint
from kwhouse.plans.warehouse import etl_warehouse, run_etl_load
from kwhouse.sources import layouts
from kwhouse.sources.store import TableStore
from kwhouse.sources.tables import charge_sessions


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_push_filters_into_the_scan(spark, data_dir):
    fact = etl_warehouse(spark, f"{data_dir}/sf0.001")["fact_charging_sessions"]
    plan = _plan(reports.sessions_by_user_vehicle(fact, 3, 5))
    assert "PushedFilters: [IsNotNull(user_key), IsNotNull(vehicle_key), EqualTo(user_key,3), EqualTo(vehicle_key,5)]" in plan
    assert "EqualTo(session_key,1)" in _plan(reports.session_by_key(fact, 1))


def test_join_methods_agree_and_are_used(spark, data_dir):
    wh = etl_warehouse(spark, f"{data_dir}/sf0.001").tables
    expected = [tuple(r) for r in reports.fact_user_vehicle_join(wh).collect()]
    operators = {
        "merge": "SortMergeJoin",
        "hash": "ShuffledHashJoin",
        "broadcast": "BroadcastHashJoin",
    }
    for method, operator in operators.items():
        df = reports.fact_user_vehicle_join(wh, method=method)
        assert [tuple(r) for r in df.collect()] == expected
        assert operator in _plan(df), method


def test_calendar_reports_do_not_read_the_time_dimension(spark, data_dir):
    wh = etl_warehouse(spark, f"{data_dir}/sf0.001")
    for df in (
        reports.monthly_energy_by_city(wh.tables, wh.rows),
        reports.monthly_cost_by_user_type(wh.tables, wh.rows),
        reports.station_hourly_utilization(wh.tables, wh.rows),
    ):
        plan = _plan(df)
        assert "dim_time" not in plan and "time_key" not in plan and "NestedLoop" not in plan


def test_reports_run_without_python_workers(spark, data_dir):
    wh = etl_warehouse(spark, f"{data_dir}/sf0.001")
    for df in (
        reports.monthly_energy_by_city(wh.tables, wh.rows),
        reports.sessions_by_daypart(wh.tables),
        wh["staging_cleaned"],
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_clustered_fact_lets_a_user_filter_skip_files(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clustered = ingest.warehouse_clustered_layout(spark, folder)
    fact = etl_warehouse(spark, folder)["fact_charging_sessions"]
    assert sorted(tuple(r) for r in clustered.collect()) == sorted(tuple(r) for r in fact.collect())
    files = clustered.inputFiles()
    assert len(files) > 1
    hit = clustered.filter(F.col("user_key") == 7)
    scanned = hit.select(F.input_file_name().alias("f")).distinct().count()
    assert scanned < len(files)


def test_a_load_stores_each_user_in_few_files(spark, data_dir, work_dir, monkeypatch):
    monkeypatch.setattr(layouts, "ROWS_PER_FILE", 200)
    sessions = charge_sessions(spark, f"{data_dir}/sf0.001")
    fact = run_etl_load(spark, sessions, TableStore(spark, f"{work_dir}/etl"))["fact_charging_sessions"]
    ranges = fact.groupBy(F.input_file_name()).agg(F.min("user_key").alias("low"), F.max("user_key").alias("high"))
    assert ranges.count() > 5
    # A filter on one user reads the files whose range holds it.
    assert 1 <= ranges.where("low <= 7 and high >= 7").count() <= 2


def test_broadcast_only_within_known_bounds(spark):
    from kwhouse.operators.joins import row_width, sized

    small = spark.range(10).selectExpr("id AS k", "CAST(id AS STRING) AS v")
    assert row_width(small) == 8 + 8 + 20
    big = 10 * 1024 * 1024 // row_width(small) + 1
    fact = spark.range(1000).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(fact.join(sized(small, 10), "k"))
    unknown = fact.join(sized(small, None), "k")._jdf.queryExecution().logical().toString()
    over = fact.join(sized(small, big), "k")._jdf.queryExecution().logical().toString()
    assert "broadcast" not in unknown.lower() and "broadcast" not in over.lower()


def test_an_unlistable_input_is_never_taken_as_current(spark):
    first, second = (input_fingerprint(spark, "nosuchscheme://host/folder") for _ in range(2))
    assert first != second
