"""Usage jobs: made-up sessions worked out by hand, and the DuckDB statements."""

import datetime as dt

import pytest

from kwhouse import schemas
from kwhouse.operators import audits, usage
from kwhouse.plans import usage as jobs, usage_sql as R
from tests.conftest import D
from tests.oracle import duck, rows_of, sql_rows

CASES = [
    (jobs.city_energy_daily_yearly, R.CITY_ENERGY_DAILY_YEARLY_SQL),
    (jobs.efficiency_by_vehicle_model, R.EFFICIENCY_BY_VEHICLE_MODEL_SQL),
    (jobs.sessions_by_station_period, R.SESSIONS_BY_STATION_PERIOD_SQL),
    (jobs.station_peak_load, R.STATION_PEAK_LOAD_SQL),
    (jobs.user_charging_profile, R.USER_CHARGING_PROFILE_SQL),
    (jobs.charging_cube, R.CHARGING_CUBE_SQL),
    (jobs.etl_elt_fact_diff, R.ETL_ELT_FACT_DIFF_SQL),
    (jobs.billing_audit, R.BILLING_AUDIT_SQL),
    (jobs.evicted_valid_sessions, R.EVICTED_VALID_SESSIONS_SQL),
    (jobs.user_retention_cohorts, R.USER_RETENTION_COHORTS_SQL),
    (jobs.session_report_table, R.SESSION_REPORT_TABLE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    got_cols, got = rows_of(job(spark, folder))
    want_cols, want = sql_rows(duck(folder), sql)
    assert got_cols == want_cols
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def test_peak_load_counts_across_midnight_and_frees_a_point_at_the_end(spark):
    rows = [
        ("A", at(1, 8), at(1, 9)), ("A", at(1, 8, 30), at(1, 10)), ("A", at(1, 9), at(1, 11)),
        ("B", at(1, 22), at(3, 1)), ("B", at(1, 23), at(2, 5)), ("B", at(2, 4), at(2, 6)), ("B", at(2, 7), at(2, 7)),
        ("C", at(1, 9), at(1, 8)),
    ]
    df = spark.createDataFrame(rows, "station_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = {tuple(r) for r in usage.station_peak_load(df).collect()}
    assert got == {("A", 2, at(1, 8, 30)), ("B", 3, at(2, 4))}


def test_profile_ties_and_missing_charger_types(spark):
    rows = [
        ("u", "Level 2", at(1, 8), D("1.00")), ("u", "Level 1", at(1, 13), D("1.01")),
        ("u", None, at(1, 13), D("1.00")), ("u", None, at(1, 8), D("1.01")), ("v", None, at(1, 2), D("3.00")),
    ]
    df = spark.createDataFrame(
        rows, "user_id string, charger_type string, start_time timestamp_ntz, energy_consumed_kwh decimal(8,2)"
    )
    got = {tuple(r) for r in usage.user_charging_profile(df).collect()}
    assert got == {("u", 4, D("1.01"), "Level 1", "Afternoon"), ("v", 1, D("3.00"), None, "Night")}


def test_daily_change_does_not_bridge_gaps(spark):
    facts = [(1, at(1, 8), D("5.00")), (1, at(2, 8), D("7.50")), (2, at(2, 9), D("1.00")), (1, at(4, 8), D("1.00"))]
    wh = {
        "session_facts": spark.createDataFrame(facts, "station_key long, start_time timestamp_ntz, energy_consumed_kwh decimal(8,2)"),
        "dim_station": spark.createDataFrame([(1, "X"), (2, "X")], "station_key long, location_city string"),
    }
    got = {(r.period, r.period_start.day): (r.total_energy_kwh, r.energy_change_kwh)
           for r in usage.city_energy_daily_yearly(wh, {}).collect()}
    assert got == {
        ("day", 1): (D("5.00"), None), ("day", 2): (D("8.50"), D("3.50")), ("day", 4): (D("1.00"), None),
        ("year", 1): (D("14.50"), None),
    }


def test_filters_skip_most_of_the_report_table(spark, data_dir):
    import pyarrow.parquet as pq

    table = jobs.session_report_table(spark, f"{data_dir}/sf0.001")
    files = [pq.ParquetFile(x.removeprefix("file://")).metadata.row_group(0) for x in table.inputFiles() if x.endswith(".parquet")]
    places = {name: k for k, name in enumerate(table.columns)}

    def share(**ranges):
        """Share of the files whose smallest and largest values meet all ranges."""
        met = [all(f.column(places[c]).statistics.min <= b and a <= f.column(places[c]).statistics.max for c, (a, b) in ranges.items()) for f in files]
        return sum(met) / len(met)

    user, station = (table.groupBy(c).count().orderBy("count", c).first()[0] for c in ("user_id", "station_id"))
    june, july = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    assert len(files) > 40
    # Bloom filters narrow this down further.
    assert share(user_id=(user, user)) < 0.6 and share(start_time=(june, june + dt.timedelta(7))) < 0.5
    assert share(station_id=(station, station), start_time=(june, july)) < 0.25


def test_usual_prices_go_to_the_sessions(spark):
    """The few usual prices are broadcast, so sessions are not shuffled by charger type."""
    tables = {"dim_station": schemas.DIM_STATION, "dim_user": schemas.DIM_USER, "session_facts": schemas.SESSION_FACT}
    # Frames made of an RDD have no known size, so Spark broadcasts none by itself.
    wh = {name: spark.createDataFrame(spark.sparkContext.emptyRDD(), schema) for name, schema in tables.items()}
    plan = audits.billing_audit(wh, {"dim_station": 0, "dim_user": 0})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
