"""DuckDB SQL stating what each job returns, written independently of the
Spark code, for testing the jobs against the same input tables.

Each statement reads the input tables as views named ``charge_sessions``,
``session_landing`` and ``vehicle_dim_v1`` and recomputes everything from
them in one statement.  Means are computed from integer cents so that DuckDB's
floating-point decimal division never enters: the mean of ``S`` cents over
``n`` values, rounded half away from zero, is ``sign(S) * ((2|S| + n) // 2n)``.
"""

from __future__ import annotations

# Trimmed (spaces only), title-cased text: upper-case the first character of
# every run of letters and digits, lower-case the rest.
_TOKEN = r"'[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'"
_WORD = r"'^[\p{L}\p{Nd}]'"


def _tc(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all(trim({x}, ' '), {_TOKEN}), "
        f"lambda w: CASE WHEN regexp_matches(w, {_WORD}) THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')"
    )


def _cost_rule(c: str) -> str:
    return f"CAST(coalesce(CASE WHEN {c} > 1000 THEN round({c} * 0.01, 2) ELSE {c} END, 0) AS DECIMAL(8,2))"


def _mean_of_cents(total: str, n: str, dtype: str = "DECIMAL(18,2)") -> str:
    """Mean of values whose sum in cents is ``total`` over ``n`` values."""
    return (
        f"CAST(CAST(CASE WHEN {n} = 0 THEN NULL ELSE sign({total}) * ((2 * abs({total}) + {n}) // (2 * {n})) END "
        f"AS DECIMAL(38,0)) * 0.01 AS {dtype})"
    )


def _mean2(x: str, dtype: str = "DECIMAL(18,2)") -> str:
    """Exact mean of a two-decimal column, rounded half away from zero."""
    return _mean_of_cents(f"sum(CAST(round({x} * 100) AS BIGINT))", f"count({x})", dtype)


def _mean_int(x: str) -> str:
    """Exact mean of an integer column to two decimals."""
    return _mean_of_cents(f"(100 * sum(CAST({x} AS BIGINT)))", f"count({x})")


_INVALID = """(energy_consumed_kwh < 0 OR charging_cost_usd < 0 OR distance_driven_km < 0
    OR vehicle_age_years < 0 OR battery_capacity_kwh <= 0
    OR soc_start_pct < 0 OR soc_start_pct > 100 OR soc_end_pct < 0 OR soc_end_pct > 100)"""

_STAGING_COLS = """session_id, user_id, vehicle_model, battery_capacity_kwh, station_id, location_city,
    start_time, end_time, energy_consumed_kwh, charging_duration_hr, charging_rate_kw, charging_cost_usd,
    time_of_day, day_of_week, soc_start_pct, soc_end_pct, distance_driven_km, temperature_c,
    vehicle_age_years, charger_type, user_type"""

_FACT_COLS = """session_key, user_key, vehicle_key, station_key, time_key, environment_key,
    energy_consumed_kwh, charging_cost_usd, charging_duration_min, distance_driven_km, soc_start_pct, soc_end_pct"""

# Later arrival of the same complete (user, start, station) removes a row.
DEDUP = """dedup AS (
  SELECT a.* FROM charge_sessions a
  WHERE NOT EXISTS (
    SELECT 1 FROM charge_sessions b
    WHERE b.user_id = a.user_id AND b.start_time = a.start_time
      AND b.station_id = a.station_id AND b.session_id > a.session_id))"""

# Clean-first load: cleaning, five dimensions, fact.
ETL_CTES = [
    DEDUP,
    f"""e_cost AS (SELECT * REPLACE ({_cost_rule('charging_cost_usd')} AS charging_cost_usd) FROM dedup)""",
    """e_fill AS (SELECT * REPLACE (
    CAST(coalesce(energy_consumed_kwh, 0) AS DECIMAL(8,2)) AS energy_consumed_kwh,
    CAST(coalesce(distance_driven_km, 0) AS DECIMAL(8,2)) AS distance_driven_km,
    CAST(coalesce(battery_capacity_kwh, 0) AS DECIMAL(6,2)) AS battery_capacity_kwh,
    CAST(coalesce(vehicle_age_years, 0) AS DECIMAL(5,2)) AS vehicle_age_years,
    CAST(coalesce(soc_start_pct, 0) AS DECIMAL(5,2)) AS soc_start_pct,
    CAST(coalesce(soc_end_pct, 0) AS DECIMAL(5,2)) AS soc_end_pct) FROM e_cost)""",
    f"""e_tmean AS (SELECT {_mean2('temperature_c', 'DECIMAL(5,2)')} AS m FROM e_fill)""",
    """e_temp AS (SELECT * REPLACE (coalesce(temperature_c, (SELECT m FROM e_tmean)) AS temperature_c) FROM e_fill)""",
    f"""e_text AS (SELECT * REPLACE (
    {_tc('location_city')} AS location_city, {_tc('vehicle_model')} AS vehicle_model,
    {_tc('user_type')} AS user_type, {_tc('charger_type')} AS charger_type,
    {_tc('day_of_week')} AS day_of_week, {_tc('time_of_day')} AS time_of_day) FROM e_temp)""",
    f"""e_clean AS (SELECT * FROM e_text WHERE NOT coalesce({_INVALID}, false))""",
    """e_dim_user AS (
  SELECT row_number() OVER (ORDER BY user_id, user_type) AS user_key, user_id, user_type
  FROM (SELECT DISTINCT user_id, user_type FROM e_clean WHERE user_id IS NOT NULL AND user_type IS NOT NULL))""",
    """e_dim_vehicle AS (
  SELECT row_number() OVER (ORDER BY vehicle_model, battery_capacity_kwh, vehicle_age_years) AS vehicle_key,
         vehicle_model, battery_capacity_kwh, vehicle_age_years
  FROM (SELECT DISTINCT vehicle_model, battery_capacity_kwh, vehicle_age_years FROM e_clean
        WHERE vehicle_model IS NOT NULL AND battery_capacity_kwh > 0 AND vehicle_age_years >= 0))""",
    """e_dim_station AS (
  SELECT row_number() OVER (ORDER BY station_id, location_city, charger_type NULLS LAST) AS station_key,
         station_id, location_city, charger_type
  FROM (SELECT DISTINCT station_id, location_city, charger_type FROM e_clean
        WHERE station_id IS NOT NULL AND location_city IS NOT NULL))""",
    """e_dim_time AS (
  SELECT row_number() OVER (ORDER BY start_time, end_time, day_of_week NULLS LAST, time_of_day NULLS LAST) AS time_key,
         start_time, end_time, CAST(start_time AS DATE) AS date, day_of_week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year, time_of_day
  FROM (SELECT DISTINCT start_time, end_time, day_of_week, time_of_day FROM e_clean
        WHERE start_time IS NOT NULL AND end_time IS NOT NULL))""",
    """e_dim_env AS (
  SELECT row_number() OVER (ORDER BY temperature_c) AS environment_key, temperature_c
  FROM (SELECT DISTINCT temperature_c FROM e_clean WHERE temperature_c IS NOT NULL))""",
    f"""e_fact_raw AS (
  SELECT st.session_id, u.user_key, v.vehicle_key, s.station_key, t.time_key, e.environment_key,
    CAST(CASE WHEN st.energy_consumed_kwh IS NULL OR st.energy_consumed_kwh < 0 THEN 0
              ELSE st.energy_consumed_kwh END AS DECIMAL(8,2)) AS energy_consumed_kwh,
    {_cost_rule('st.charging_cost_usd')} AS charging_cost_usd,
    CAST(round(coalesce(st.charging_duration_hr, 0) * 60) AS INTEGER) AS charging_duration_min,
    CAST(CASE WHEN st.distance_driven_km IS NULL OR st.distance_driven_km < 0 THEN 0
              ELSE st.distance_driven_km END AS DECIMAL(8,2)) AS distance_driven_km,
    CAST(CASE WHEN st.soc_start_pct < 0 OR st.soc_start_pct > 100 THEN 0 ELSE st.soc_start_pct END AS DECIMAL(5,2)) AS soc_start_pct,
    CAST(CASE WHEN st.soc_end_pct < 0 OR st.soc_end_pct > 100 THEN 0 ELSE st.soc_end_pct END AS DECIMAL(5,2)) AS soc_end_pct,
    st.charger_type AS st_charger, st.day_of_week AS st_dow, st.time_of_day AS st_tod,
    s.charger_type AS s_charger, t.day_of_week AS t_dow, t.time_of_day AS t_tod
  FROM e_clean st
  JOIN e_dim_user u ON st.user_id = u.user_id AND st.user_type = u.user_type
  JOIN e_dim_vehicle v ON st.vehicle_model = v.vehicle_model
       AND st.battery_capacity_kwh = v.battery_capacity_kwh AND st.vehicle_age_years = v.vehicle_age_years
  JOIN e_dim_station s ON st.station_id = s.station_id AND st.location_city = s.location_city
  JOIN e_dim_time t ON st.start_time = t.start_time AND st.end_time = t.end_time
  JOIN e_dim_env e ON st.temperature_c = e.temperature_c)""",
    f"""e_fact AS (
  SELECT row_number() OVER (ORDER BY session_id, station_key, time_key) AS session_key, {_FACT_COLS.replace('session_key, ', '')}
  FROM e_fact_raw)""",
]

# Load-first load: filter, load with standardized lookups, transform.
ELT_CTES = [
    DEDUP,
    f"""l_filter AS (SELECT * FROM dedup WHERE NOT coalesce({_INVALID}, false)
    AND start_time IS NOT NULL AND end_time IS NOT NULL AND user_id IS NOT NULL AND user_type IS NOT NULL
    AND vehicle_model IS NOT NULL AND station_id IS NOT NULL AND location_city IS NOT NULL)""",
    f"""l_dim_user AS (
  SELECT row_number() OVER (ORDER BY user_id, user_type NULLS LAST) AS user_key, user_id, user_type
  FROM (SELECT DISTINCT user_id, {_tc('user_type')} AS user_type FROM l_filter))""",
    f"""l_dim_vehicle_loaded AS (
  SELECT row_number() OVER (ORDER BY vehicle_model, battery_capacity_kwh NULLS LAST, vehicle_age_years NULLS LAST) AS vehicle_key,
         vehicle_model, battery_capacity_kwh, vehicle_age_years
  FROM (SELECT DISTINCT {_tc('vehicle_model')} AS vehicle_model, battery_capacity_kwh, vehicle_age_years FROM l_filter))""",
    f"""l_dim_station AS (
  SELECT row_number() OVER (ORDER BY station_id, location_city NULLS LAST, charger_type NULLS LAST) AS station_key,
         station_id, location_city, charger_type
  FROM (SELECT DISTINCT station_id, {_tc('location_city')} AS location_city, {_tc('charger_type')} AS charger_type FROM l_filter))""",
    f"""l_dim_time_loaded AS (
  SELECT row_number() OVER (ORDER BY start_time, end_time, day_of_week NULLS LAST, time_of_day NULLS LAST) AS time_key,
         start_time, end_time, CAST(start_time AS DATE) AS date, day_of_week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year, time_of_day
  FROM (SELECT DISTINCT start_time, end_time, {_tc('day_of_week')} AS day_of_week, {_tc('time_of_day')} AS time_of_day FROM l_filter))""",
    """l_dim_env AS (
  SELECT row_number() OVER (ORDER BY temperature_c NULLS LAST) AS environment_key, temperature_c
  FROM (SELECT DISTINCT temperature_c FROM l_filter))""",
    f"""l_fact_raw AS (
  SELECT st.session_id, u.user_key, v.vehicle_key, s.station_key, t.time_key, e.environment_key,
    st.energy_consumed_kwh, st.charging_cost_usd,
    CAST(round(st.charging_duration_hr * 60) AS INTEGER) AS charging_duration_min,
    st.distance_driven_km, st.soc_start_pct, st.soc_end_pct
  FROM l_filter st
  JOIN l_dim_user u ON st.user_id = u.user_id AND {_tc('st.user_type')} = u.user_type
  JOIN l_dim_vehicle_loaded v ON {_tc('st.vehicle_model')} = v.vehicle_model
       AND st.battery_capacity_kwh = v.battery_capacity_kwh AND st.vehicle_age_years = v.vehicle_age_years
  JOIN l_dim_station s ON st.station_id = s.station_id AND {_tc('st.location_city')} = s.location_city
  JOIN l_dim_time_loaded t ON st.start_time = t.start_time AND st.end_time = t.end_time
  JOIN l_dim_env e ON st.temperature_c = e.temperature_c)""",
    f"""l_fact_loaded AS (
  SELECT row_number() OVER (ORDER BY session_id, station_key, time_key) AS session_key, {_FACT_COLS.replace('session_key, ', '')}
  FROM l_fact_raw)""",
    f"""l_bmean AS (SELECT {_mean2('battery_capacity_kwh', 'DECIMAL(6,2)')} AS m FROM l_dim_vehicle_loaded)""",
    """l_dim_vehicle AS (
  SELECT vehicle_key, vehicle_model,
    CAST(CASE WHEN battery_capacity_kwh IS NULL OR battery_capacity_kwh <= 0 THEN (SELECT m FROM l_bmean)
         ELSE battery_capacity_kwh END AS DECIMAL(6,2)) AS battery_capacity_kwh, vehicle_age_years
  FROM l_dim_vehicle_loaded)""",
    """l_dim_time AS (
  SELECT * REPLACE (CASE WHEN hour(start_time) BETWEEN 6 AND 11 THEN 'Morning'
                         WHEN hour(start_time) BETWEEN 12 AND 17 THEN 'Afternoon'
                         WHEN hour(start_time) BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS time_of_day)
  FROM l_dim_time_loaded)""",
    # kWh per km to six decimals from integer hundredths: E / D rounded.
    """l_fact_eff AS (
  SELECT *, CAST(CAST(CASE WHEN distance_driven_km > 0 AND energy_consumed_kwh IS NOT NULL THEN
      sign(CAST(round(energy_consumed_kwh * 100) AS BIGINT)) *
      ((2 * abs(CAST(round(energy_consumed_kwh * 100) AS BIGINT)) * 1000000 + CAST(round(distance_driven_km * 100) AS BIGINT))
        // (2 * CAST(round(distance_driven_km * 100) AS BIGINT)))
    END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS charging_efficiency
  FROM l_fact_loaded)""",
    """l_fact AS (
  SELECT * FROM l_fact_eff
  WHERE NOT coalesce(charging_duration_min > 1000 OR energy_consumed_kwh > 500 OR soc_end_pct > 100 OR soc_start_pct < 0, false))""",
]


def _with(ctes: list[str], extra: list[str] | None = None) -> str:
    parts = list(ctes) + list(extra or [])
    seen, unique = set(), []
    for p in parts:
        if p not in seen:
            seen.add(p)
            unique.append(p)
    return "WITH " + ",\n".join(unique) + "\n"


def _etl(select: str, extra: list[str] | None = None) -> str:
    return _with(ETL_CTES, extra) + select


def _elt(select: str, extra: list[str] | None = None) -> str:
    return _with(ELT_CTES, extra) + select


# --- single cleaning steps --------------------------------------------------

DEDUP_KEEP_LAST_SQL = _with([DEDUP]) + f"SELECT {_STAGING_COLS} FROM dedup"

COST_NORMALIZE_SQL = f"SELECT session_id, {_cost_rule('charging_cost_usd')} AS charging_cost_usd FROM charge_sessions"

FILL_ZERO_MEASURES_SQL = """SELECT session_id,
  CAST(coalesce(energy_consumed_kwh, 0) AS DECIMAL(8,2)) AS energy_consumed_kwh,
  CAST(coalesce(distance_driven_km, 0) AS DECIMAL(8,2)) AS distance_driven_km,
  CAST(coalesce(battery_capacity_kwh, 0) AS DECIMAL(6,2)) AS battery_capacity_kwh,
  CAST(coalesce(vehicle_age_years, 0) AS DECIMAL(5,2)) AS vehicle_age_years,
  CAST(coalesce(soc_start_pct, 0) AS DECIMAL(5,2)) AS soc_start_pct,
  CAST(coalesce(soc_end_pct, 0) AS DECIMAL(5,2)) AS soc_end_pct
FROM charge_sessions"""

IMPUTE_MEAN_TEMPERATURE_SQL = f"""WITH m AS (SELECT {_mean2('temperature_c', 'DECIMAL(5,2)')} AS m FROM charge_sessions)
SELECT session_id, coalesce(temperature_c, (SELECT m FROM m)) AS temperature_c FROM charge_sessions"""

STANDARDIZE_TEXT_SQL = f"""SELECT session_id, {_tc('location_city')} AS location_city, {_tc('vehicle_model')} AS vehicle_model,
  {_tc('user_type')} AS user_type, {_tc('charger_type')} AS charger_type,
  {_tc('day_of_week')} AS day_of_week, {_tc('time_of_day')} AS time_of_day
FROM charge_sessions"""

DROP_INVALID_SQL = f"SELECT {_STAGING_COLS} FROM charge_sessions WHERE NOT coalesce({_INVALID}, false)"

DROP_INCOMPLETE_SQL = f"""SELECT {_STAGING_COLS} FROM charge_sessions WHERE NOT coalesce({_INVALID}, false)
  AND start_time IS NOT NULL AND end_time IS NOT NULL AND user_id IS NOT NULL AND user_type IS NOT NULL
  AND vehicle_model IS NOT NULL AND station_id IS NOT NULL AND location_city IS NOT NULL"""

GUARD_MEASURES_SQL = f"""SELECT session_id,
  CAST(CASE WHEN energy_consumed_kwh IS NULL OR energy_consumed_kwh < 0 THEN 0 ELSE energy_consumed_kwh END AS DECIMAL(8,2)) AS energy_consumed_kwh,
  CAST(CASE WHEN distance_driven_km IS NULL OR distance_driven_km < 0 THEN 0 ELSE distance_driven_km END AS DECIMAL(8,2)) AS distance_driven_km,
  {_cost_rule('charging_cost_usd')} AS charging_cost_usd,
  CAST(CASE WHEN soc_start_pct < 0 OR soc_start_pct > 100 THEN 0 ELSE soc_start_pct END AS DECIMAL(5,2)) AS soc_start_pct,
  CAST(CASE WHEN soc_end_pct < 0 OR soc_end_pct > 100 THEN 0 ELSE soc_end_pct END AS DECIMAL(5,2)) AS soc_end_pct
FROM charge_sessions"""

DURATION_MINUTES_SQL = """SELECT session_id,
  CAST(round(coalesce(charging_duration_hr, 0) * 60) AS INTEGER) AS duration_min_etl,
  CAST(round(charging_duration_hr * 60) AS INTEGER) AS duration_min_elt
FROM charge_sessions"""

# --- loads --------------------------------------------------------------------

ETL_CLEAN_STAGING_SQL = _etl(f"SELECT {_STAGING_COLS} FROM e_clean")
CLEANED_COUNT_SQL = _etl("SELECT count(*) AS cleaned_records FROM e_clean")
ELT_FILTER_STAGING_SQL = _elt(f"SELECT {_STAGING_COLS} FROM l_filter")

DIM_USER_ETL_SQL = _etl("SELECT user_key, user_id, user_type FROM e_dim_user")
DIM_VEHICLE_ETL_SQL = _etl("SELECT vehicle_key, vehicle_model, battery_capacity_kwh, vehicle_age_years FROM e_dim_vehicle")
DIM_STATION_ETL_SQL = _etl("SELECT station_key, station_id, location_city, charger_type FROM e_dim_station")
DIM_TIME_ETL_SQL = _etl("SELECT time_key, start_time, end_time, date, day_of_week, month, year, time_of_day FROM e_dim_time")
DIM_ENVIRONMENT_ETL_SQL = _etl("SELECT environment_key, temperature_c FROM e_dim_env")
FACT_LOAD_ETL_SQL = _etl(f"SELECT {_FACT_COLS} FROM e_fact")

FACT_LOAD_STRICT_GRAIN_SQL = _etl(
    f"""SELECT row_number() OVER (ORDER BY session_id) AS session_key, {_FACT_COLS.replace('session_key, ', '')}
FROM e_fact_raw
WHERE st_charger IS NOT DISTINCT FROM s_charger AND st_dow IS NOT DISTINCT FROM t_dow AND st_tod IS NOT DISTINCT FROM t_tod"""
)

DIM_USER_ELT_SQL = _elt("SELECT user_key, user_id, user_type FROM l_dim_user")
DIM_VEHICLE_ELT_SQL = _elt("SELECT vehicle_key, vehicle_model, battery_capacity_kwh, vehicle_age_years FROM l_dim_vehicle_loaded")
DIM_STATION_ELT_SQL = _elt("SELECT station_key, station_id, location_city, charger_type FROM l_dim_station")
DIM_TIME_ELT_SQL = _elt("SELECT time_key, start_time, end_time, date, day_of_week, month, year, time_of_day FROM l_dim_time_loaded")
DIM_ENVIRONMENT_ELT_SQL = _elt("SELECT environment_key, temperature_c FROM l_dim_env")
FACT_LOAD_ELT_SQL = _elt(f"SELECT {_FACT_COLS} FROM l_fact_loaded")
REPAIR_BATTERY_SQL = _elt("SELECT vehicle_key, vehicle_model, battery_capacity_kwh, vehicle_age_years FROM l_dim_vehicle")
DERIVE_DAYPART_SQL = _elt("SELECT time_key, start_time, end_time, date, day_of_week, month, year, time_of_day FROM l_dim_time")
DERIVE_EFFICIENCY_SQL = _elt("SELECT session_key, charging_efficiency FROM l_fact_eff")
DROP_OUTLIERS_SQL = _elt(f"SELECT {_FACT_COLS}, charging_efficiency FROM l_fact")

_ETL_COUNTS = """SELECT 'dim_user' AS table_name, count(*) AS row_count FROM e_dim_user
UNION ALL SELECT 'dim_vehicle', count(*) FROM e_dim_vehicle
UNION ALL SELECT 'dim_station', count(*) FROM e_dim_station
UNION ALL SELECT 'dim_time', count(*) FROM e_dim_time
UNION ALL SELECT 'dim_environment', count(*) FROM e_dim_env
UNION ALL SELECT 'fact_charging_sessions', count(*) FROM e_fact"""

_ELT_COUNTS = """SELECT 'dim_user' AS table_name, count(*) AS row_count FROM l_dim_user
UNION ALL SELECT 'dim_vehicle', count(*) FROM l_dim_vehicle
UNION ALL SELECT 'dim_station', count(*) FROM l_dim_station
UNION ALL SELECT 'dim_time', count(*) FROM l_dim_time
UNION ALL SELECT 'dim_environment', count(*) FROM l_dim_env
UNION ALL SELECT 'fact_charging_sessions', count(*) FROM l_fact"""

ETL_WAREHOUSE_LOAD_SQL = _etl(_ETL_COUNTS)
TABLE_COUNTS_SQL = ETL_WAREHOUSE_LOAD_SQL
ELT_WAREHOUSE_LOAD_SQL = _elt(_ELT_COUNTS)
ETL_ELT_COUNT_COMPARE_SQL = _with(
    ETL_CTES + ELT_CTES, [f"etl_counts AS ({_ETL_COUNTS})", f"elt_counts AS ({_ELT_COUNTS})"]
) + """SELECT a.table_name, a.row_count AS etl_count, b.row_count AS elt_count, a.row_count - b.row_count AS count_difference
FROM etl_counts a JOIN elt_counts b USING (table_name)"""

# --- reports ----------------------------------------------------------------------

_CITY_MONTH = "e_fact f JOIN e_dim_time t ON f.time_key = t.time_key JOIN e_dim_station s ON f.station_key = s.station_key"

MONTHLY_ENERGY_BY_CITY_SQL = _etl(
    f"""SELECT t.year, t.month, s.location_city,
  CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh, count(*) AS sessions_count
FROM {_CITY_MONTH} GROUP BY t.year, t.month, s.location_city ORDER BY 1, 2, 3"""
)

MONTHLY_COST_BY_USER_TYPE_SQL = _etl(
    f"""SELECT t.year, t.month, u.user_type, {_mean2('f.charging_cost_usd')} AS avg_cost_usd,
  CAST(sum(f.charging_cost_usd) AS DECIMAL(18,2)) AS total_cost_usd, count(*) AS sessions_count
FROM e_fact f JOIN e_dim_time t ON f.time_key = t.time_key JOIN e_dim_user u ON f.user_key = u.user_key
GROUP BY t.year, t.month, u.user_type ORDER BY 1, 2, 3"""
)

TOP_STATIONS_BY_ENERGY_SQL = _etl(
    """SELECT s.station_id, s.location_city,
  CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh, count(*) AS sessions_count
FROM e_fact f JOIN e_dim_station s ON f.station_key = s.station_key
GROUP BY s.station_id, s.location_city ORDER BY 3 DESC, 1, 2 LIMIT 10"""
)

ENERGY_BY_BATTERY_BUCKET_SQL = _etl(
    f"""SELECT CASE WHEN v.battery_capacity_kwh < 40 THEN '<40'
            WHEN v.battery_capacity_kwh >= 40 AND v.battery_capacity_kwh <= 59.99 THEN '40-59.99'
            WHEN v.battery_capacity_kwh >= 60 AND v.battery_capacity_kwh <= 79.99 THEN '60-79.99'
            ELSE '>=80' END AS battery_bucket,
  {_mean2('f.energy_consumed_kwh')} AS avg_energy_kwh, count(*) AS sessions_count
FROM e_fact f JOIN e_dim_vehicle v ON f.vehicle_key = v.vehicle_key GROUP BY 1 ORDER BY 1"""
)

ENERGY_BY_TEMPERATURE_SQL = _etl(
    f"""SELECT CAST(round(e.temperature_c, 1) AS DECIMAL(5,1)) AS temp_rounded,
  {_mean2('f.energy_consumed_kwh')} AS avg_energy_kwh, count(*) AS sessions_count
FROM e_fact f JOIN e_dim_env e ON f.environment_key = e.environment_key GROUP BY 1 ORDER BY 1"""
)

SESSIONS_BY_DAYPART_SQL = _etl(
    f"""SELECT t.time_of_day, count(*) AS sessions_count,
  {_mean_int('f.charging_duration_min')} AS avg_duration_min, {_mean2('f.charging_cost_usd')} AS avg_cost_usd
FROM e_fact f JOIN e_dim_time t ON f.time_key = t.time_key GROUP BY t.time_of_day ORDER BY 2 DESC, 1 NULLS LAST"""
)

MONTHLY_REVENUE_BY_CITY_SQL = _etl(
    f"""SELECT t.year, t.month, s.location_city, CAST(sum(f.charging_cost_usd) AS DECIMAL(18,2)) AS monthly_revenue
FROM {_CITY_MONTH} GROUP BY t.year, t.month, s.location_city ORDER BY 1, 2, 3 LIMIT 100"""
)

MONTHLY_CITY_TREND_SQL = _etl(
    """SELECT m.year, m.month, m.location_city, m.total_energy_kwh, p.total_energy_kwh AS prev_total_energy_kwh,
  CAST(m.total_energy_kwh - p.total_energy_kwh AS DECIMAL(18,2)) AS energy_change_kwh
FROM monthly m LEFT JOIN monthly p
  ON p.location_city = m.location_city AND p.year * 12 + p.month = m.year * 12 + m.month - 1
ORDER BY 1, 2, 3""",
    [
        f"""monthly AS (SELECT t.year, t.month, s.location_city,
  CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh
FROM {_CITY_MONTH} GROUP BY t.year, t.month, s.location_city)"""
    ],
)

FACT_USER_VEHICLE_JOIN_SQL = _etl(
    """SELECT f.session_key, u.user_id, v.vehicle_model
FROM (SELECT * FROM e_fact ORDER BY session_key LIMIT 100) f
JOIN e_dim_user u ON f.user_key = u.user_key JOIN e_dim_vehicle v ON f.vehicle_key = v.vehicle_key
ORDER BY 1"""
)

FACT_TIME_STATION_JOIN_SQL = _etl(
    """SELECT f.session_key, t.date, s.station_id
FROM (SELECT * FROM e_fact ORDER BY session_key LIMIT 100) f
JOIN e_dim_time t ON f.time_key = t.time_key JOIN e_dim_station s ON f.station_key = s.station_key
ORDER BY 1"""
)

STATION_HOURLY_UTILIZATION_SQL = _etl(
    f"""SELECT s.station_id, CAST(hour(t.start_time) AS INTEGER) AS hour, count(*) AS sessions_count,
  CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh,
  {_mean_int('f.charging_duration_min')} AS avg_duration_min
FROM {_CITY_MONTH} GROUP BY 1, 2 ORDER BY 1, 2"""
)

MONTHLY_TOP_CITIES_SQL = _etl(
    """SELECT year, month, city_rank, location_city, total_energy_kwh FROM (
  SELECT year, month, location_city, total_energy_kwh,
    CAST(row_number() OVER (PARTITION BY year, month ORDER BY total_energy_kwh DESC, location_city) AS INTEGER) AS city_rank
  FROM monthly) WHERE city_rank <= 3 ORDER BY 1, 2, 3""",
    [
        f"""monthly AS (SELECT t.year, t.month, s.location_city,
  CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh
FROM {_CITY_MONTH} GROUP BY t.year, t.month, s.location_city)"""
    ],
)

SESSIONS_BY_USER_SQL = _etl(f"SELECT {_FACT_COLS} FROM e_fact WHERE user_key = 101")
SESSIONS_BY_USER_VEHICLE_SQL = _etl(f"SELECT {_FACT_COLS} FROM e_fact WHERE user_key = 101 AND vehicle_key = 5")
SESSION_BY_KEY_SQL = _etl(f"SELECT {_FACT_COLS} FROM e_fact WHERE session_key = 1")
WAREHOUSE_CLUSTERED_LAYOUT_SQL = FACT_LOAD_ETL_SQL

# --- summaries ------------------------------------------------------------------

_CITY_SUMMARY = f"""SELECT t.year, t.month, s.location_city,
  CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh,
  CAST(sum(f.charging_cost_usd) AS DECIMAL(18,2)) AS total_cost_usd, count(*) AS sessions_count
FROM {_CITY_MONTH} GROUP BY t.year, t.month, s.location_city"""

_USER_TYPE_SUMMARY = f"""SELECT t.year, t.month, u.user_type, count(*) AS sessions_count,
  {_mean2('f.charging_cost_usd')} AS avg_cost_usd, CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh
FROM e_fact f JOIN e_dim_time t ON f.time_key = t.time_key JOIN e_dim_user u ON f.user_key = u.user_key
GROUP BY t.year, t.month, u.user_type"""

_STATION_SUMMARY = f"""SELECT t.year, t.month, s.station_id, s.location_city, s.charger_type, count(*) AS sessions_count,
  CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh,
  CAST(sum(f.charging_cost_usd) AS DECIMAL(18,2)) AS total_cost_usd,
  {_mean_int('f.charging_duration_min')} AS avg_duration_min
FROM {_CITY_MONTH} GROUP BY t.year, t.month, s.station_id, s.location_city, s.charger_type"""

MV_MONTHLY_CITY_SUMMARY_SQL = _etl(_CITY_SUMMARY)
MV_MONTHLY_USER_TYPE_SUMMARY_SQL = _etl(_USER_TYPE_SUMMARY)
MV_STATION_MONTHLY_SUMMARY_SQL = _etl(_STATION_SUMMARY)
SUMMARY_PARTITIONED_LAYOUT_SQL = MV_MONTHLY_CITY_SUMMARY_SQL
SUMMARY_REFRESH_SQL = MV_MONTHLY_CITY_SUMMARY_SQL
MONTHLY_CITY_SUMMARY_STREAM_SQL = MV_MONTHLY_CITY_SUMMARY_SQL

SUMMARY_PREVIEW_SQL = _etl(
    """SELECT * FROM (
  SELECT 'mv_monthly_city_summary' AS summary_name,
    CAST(row_number() OVER (ORDER BY year, month, location_city NULLS LAST) AS INTEGER) AS preview_rank,
    year, month, location_city, CAST(NULL AS VARCHAR) AS user_type, CAST(NULL AS VARCHAR) AS station_id,
    CAST(NULL AS VARCHAR) AS charger_type, sessions_count FROM city_s
  UNION ALL
  SELECT 'mv_monthly_user_type_summary',
    CAST(row_number() OVER (ORDER BY year, month, user_type NULLS LAST) AS INTEGER),
    year, month, NULL, user_type, NULL, NULL, sessions_count FROM user_s
  UNION ALL
  SELECT 'mv_station_monthly_summary',
    CAST(row_number() OVER (ORDER BY year, month, station_id NULLS LAST, location_city NULLS LAST, charger_type NULLS LAST) AS INTEGER),
    year, month, location_city, NULL, station_id, charger_type, sessions_count FROM station_s
) WHERE preview_rank <= 50 ORDER BY summary_name, preview_rank""",
    [f"city_s AS ({_CITY_SUMMARY})", f"user_s AS ({_USER_TYPE_SUMMARY})", f"station_s AS ({_STATION_SUMMARY})"],
)

# Just after a refresh the stored summary equals a fresh one, so every group matches.
SUMMARY_RECONCILE_SQL = _etl(
    """SELECT CAST(year AS VARCHAR) AS year, CAST(month AS VARCHAR) AS month, location_city,
  total_energy_kwh AS live_total_energy_kwh, total_energy_kwh AS mv_total_energy_kwh,
  total_cost_usd AS live_total_cost_usd, total_cost_usd AS mv_total_cost_usd,
  sessions_count AS live_sessions_count, sessions_count AS mv_sessions_count, 'match' AS comparison_status
FROM city_s ORDER BY 1, 2, 3 LIMIT 200""",
    [f"city_s AS ({_CITY_SUMMARY})"],
)
MONTHLY_SUMMARIES_JOB_SQL = SUMMARY_RECONCILE_SQL

SUMMARY_KEY_CHECK_SQL = _etl(
    """SELECT 'mv_monthly_city_summary' AS summary_name, year, month, location_city AS key_value, count(*) AS n
FROM city_s WHERE location_city IS NOT NULL GROUP BY year, month, location_city HAVING count(*) > 1
UNION ALL
SELECT 'mv_monthly_user_type_summary', year, month, user_type, count(*)
FROM user_s WHERE user_type IS NOT NULL GROUP BY year, month, user_type HAVING count(*) > 1
UNION ALL
SELECT 'mv_station_monthly_summary', year, month, station_id, count(*)
FROM station_s WHERE station_id IS NOT NULL GROUP BY year, month, station_id HAVING count(*) > 1""",
    [f"city_s AS ({_CITY_SUMMARY})", f"user_s AS ({_USER_TYPE_SUMMARY})", f"station_s AS ({_STATION_SUMMARY})"],
)

# --- checks -------------------------------------------------------------------------

PRIMARY_KEY_CHECK_SQL = _etl(
    """SELECT 'dim_user' AS table_name, count(*) FILTER (WHERE user_key IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT user_key FROM e_dim_user WHERE user_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys
FROM e_dim_user
UNION ALL SELECT 'dim_vehicle', count(*) FILTER (WHERE vehicle_key IS NULL),
  (SELECT count(*) FROM (SELECT vehicle_key FROM e_dim_vehicle WHERE vehicle_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM e_dim_vehicle
UNION ALL SELECT 'dim_station', count(*) FILTER (WHERE station_key IS NULL),
  (SELECT count(*) FROM (SELECT station_key FROM e_dim_station WHERE station_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM e_dim_station
UNION ALL SELECT 'dim_time', count(*) FILTER (WHERE time_key IS NULL),
  (SELECT count(*) FROM (SELECT time_key FROM e_dim_time WHERE time_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM e_dim_time
UNION ALL SELECT 'dim_environment', count(*) FILTER (WHERE environment_key IS NULL),
  (SELECT count(*) FROM (SELECT environment_key FROM e_dim_env WHERE environment_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM e_dim_env
UNION ALL SELECT 'fact_charging_sessions', count(*) FILTER (WHERE session_key IS NULL),
  (SELECT count(*) FROM (SELECT session_key FROM e_fact WHERE session_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM e_fact"""
)

FOREIGN_KEY_CHECK_SQL = _etl(
    """SELECT 'user_key' AS foreign_key, count(*) AS orphans FROM e_fact f
  WHERE f.user_key IS NOT NULL AND f.user_key NOT IN (SELECT user_key FROM e_dim_user)
UNION ALL SELECT 'vehicle_key', count(*) FROM e_fact f
  WHERE f.vehicle_key IS NOT NULL AND f.vehicle_key NOT IN (SELECT vehicle_key FROM e_dim_vehicle)
UNION ALL SELECT 'station_key', count(*) FROM e_fact f
  WHERE f.station_key IS NOT NULL AND f.station_key NOT IN (SELECT station_key FROM e_dim_station)
UNION ALL SELECT 'time_key', count(*) FROM e_fact f
  WHERE f.time_key IS NOT NULL AND f.time_key NOT IN (SELECT time_key FROM e_dim_time)
UNION ALL SELECT 'environment_key', count(*) FROM e_fact f
  WHERE f.environment_key IS NOT NULL AND f.environment_key NOT IN (SELECT environment_key FROM e_dim_env)"""
)

FACT_GRAIN_CHECK_SQL = _etl(
    """SELECT u.user_id, s.station_id, t.start_time, count(*) AS n
FROM e_fact f JOIN e_dim_user u ON f.user_key = u.user_key JOIN e_dim_station s ON f.station_key = s.station_key
JOIN e_dim_time t ON f.time_key = t.time_key
GROUP BY u.user_id, s.station_id, t.start_time HAVING count(*) > 1"""
)

STATION_ATTRIBUTE_CONFLICTS_SQL = _etl(
    """SELECT station_id, count(*) AS members,
  count(DISTINCT location_city) + max(CASE WHEN location_city IS NULL THEN 1 ELSE 0 END) AS cities,
  count(DISTINCT charger_type) + max(CASE WHEN charger_type IS NULL THEN 1 ELSE 0 END) AS charger_types
FROM e_dim_station GROUP BY station_id HAVING count(*) > 1"""
)

# --- ingest -----------------------------------------------------------------------

_TEXT_LIMITS = {
    "user_id": 50,
    "vehicle_model": 100,
    "station_id": 50,
    "location_city": 100,
    "time_of_day": 20,
    "day_of_week": 15,
    "charger_type": 50,
    "user_type": 30,
}
_DECIMALS = {
    "battery_capacity_kwh": (6, 2),
    "energy_consumed_kwh": (8, 2),
    "charging_duration_hr": (5, 2),
    "charging_rate_kw": (6, 2),
    "charging_cost_usd": (8, 2),
    "soc_start_pct": (5, 2),
    "soc_end_pct": (5, 2),
    "distance_driven_km": (8, 2),
    "temperature_c": (5, 2),
    "vehicle_age_years": (5, 2),
}
_LANDING_FIELDS = [
    "user_id", "vehicle_model", "battery_capacity_kwh", "station_id", "location_city", "start_time", "end_time",
    "energy_consumed_kwh", "charging_duration_hr", "charging_rate_kw", "charging_cost_usd", "time_of_day",
    "day_of_week", "soc_start_pct", "soc_end_pct", "distance_driven_km", "temperature_c", "vehicle_age_years",
    "charger_type", "user_type",
]
_NUMBER = r"'^-?[0-9]+(\.[0-9]+)?$'"
_STAMP = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$'"


def _landing_value(f: str) -> str:
    if f in _DECIMALS:
        p, s = _DECIMALS[f]
        return f"CASE WHEN {f} = '' THEN NULL ELSE TRY_CAST(trim({f}, ' ') AS DECIMAL({p},{s})) END AS {f}"
    if f in ("start_time", "end_time"):
        return f"CASE WHEN {f} = '' THEN NULL ELSE TRY_CAST(replace({f}, 'T', ' ') AS TIMESTAMP) END AS {f}"
    return f"CASE WHEN {f} = '' THEN NULL ELSE {f} END AS {f}"


def _landing_reason(f: str) -> str:
    if f in _DECIMALS:
        p, s = _DECIMALS[f]
        return (
            f"CASE WHEN {f} IS NULL OR {f} = '' THEN NULL "
            f"WHEN NOT regexp_matches(trim({f}, ' '), {_NUMBER}) THEN '{f}:not_a_number' "
            f"WHEN TRY_CAST(trim({f}, ' ') AS DECIMAL({p},{s})) IS NULL THEN '{f}:overflow' END"
        )
    if f in ("start_time", "end_time"):
        return (
            f"CASE WHEN {f} IS NULL OR {f} = '' THEN NULL "
            f"WHEN NOT regexp_matches({f}, {_STAMP}) OR TRY_CAST(replace({f}, 'T', ' ') AS TIMESTAMP) IS NULL "
            f"THEN '{f}:bad_timestamp' END"
        )
    return f"CASE WHEN {f} <> '' AND length({f}) > {_TEXT_LIMITS[f]} THEN '{f}:too_long' END"


_TYPED_LINES = (
    "typed AS (SELECT line_id, source_file, line_no, received_at, "
    + ", ".join(_landing_value(f) for f in _LANDING_FIELDS)
    + ", coalesce("
    + ", ".join(_landing_reason(f) for f in _LANDING_FIELDS)
    + ") AS reason FROM session_landing)"
)

STAGING_INGEST_SQL = (
    f"WITH {_TYPED_LINES}\n"
    "SELECT row_number() OVER (ORDER BY received_at, source_file, line_no, line_id) AS session_id, "
    + ", ".join(_LANDING_FIELDS)
    + " FROM typed WHERE reason IS NULL"
)
LANDING_STREAM_INGEST_SQL = STAGING_INGEST_SQL
LANDING_REJECTS_SQL = f"WITH {_TYPED_LINES}\nSELECT line_id, source_file, line_no, reason FROM typed WHERE reason IS NOT NULL"

VEHICLE_AGE_RETYPE_SQL = """SELECT vehicle_key, vehicle_model, battery_capacity_kwh,
  CAST(vehicle_age_years AS DECIMAL(5,2)) AS vehicle_age_years FROM vehicle_dim_v1"""

def _changed(step: str, before: str, after: str, *columns: str) -> list[str]:
    """One SELECT for each column: rows whose value differs between two steps."""
    return [
        f"SELECT '{step}' AS step, '{c}' AS column_name, count(*) AS rows_affected "
        f"FROM {before} a JOIN {after} b USING (session_id) WHERE a.{c} IS DISTINCT FROM b.{c}"
        for c in columns
    ]


def _broken(column: str, rule: str) -> str:
    return f"SELECT 'drop_invalid', '{column}', count(*) FROM e_text WHERE {rule}"


CLEANING_AUDIT_SQL = _with(ETL_CTES[:7]) + " UNION ALL ".join([
    "SELECT 'dedup_keep_last' AS step, CAST(NULL AS VARCHAR) AS column_name, "
    "(SELECT count(*) FROM charge_sessions) - (SELECT count(*) FROM dedup) AS rows_affected",
    *_changed("cost_normalize", "dedup", "e_cost", "charging_cost_usd"),
    *_changed("fill_zero_measures", "e_cost", "e_fill", "energy_consumed_kwh", "distance_driven_km",
              "battery_capacity_kwh", "vehicle_age_years", "soc_start_pct", "soc_end_pct"),
    *_changed("impute_mean_temperature", "e_fill", "e_temp", "temperature_c"),
    *_changed("standardize_text", "e_temp", "e_text", "location_city", "vehicle_model", "user_type",
              "charger_type", "day_of_week", "time_of_day"),
    "SELECT 'drop_invalid', NULL, (SELECT count(*) FROM e_text) - (SELECT count(*) FROM e_clean)",
    *(_broken(c, f"{c} < 0") for c in ("energy_consumed_kwh", "charging_cost_usd", "distance_driven_km", "vehicle_age_years")),
    *(_broken(c, f"{c} < 0 OR {c} > 100") for c in ("soc_start_pct", "soc_end_pct")),
    _broken("battery_capacity_kwh", "battery_capacity_kwh <= 0"),
])

# --- additions ----------------------------------------------------------------

# The city summary over staging alone and over staging with the accepted landing
# lines; the inner statement reads the enlarged table under the same name.
WAREHOUSE_ADD_EXPORTS_SQL = f"""WITH enlarged AS (
  SELECT {_STAGING_COLS} FROM charge_sessions
  UNION ALL
  SELECT * REPLACE (session_id + (SELECT coalesce(max(session_id), 0) FROM charge_sessions) AS session_id)
  FROM (SELECT {_STAGING_COLS} FROM ({STAGING_INGEST_SQL}))),
before AS ({MV_MONTHLY_CITY_SUMMARY_SQL}),
after AS ({MV_MONTHLY_CITY_SUMMARY_SQL.replace("WITH ", "WITH charge_sessions AS (SELECT * FROM enlarged), ", 1)})
SELECT year, month, location_city,
  b.total_energy_kwh AS old_total_energy_kwh, a.total_energy_kwh AS new_total_energy_kwh,
  b.total_cost_usd AS old_total_cost_usd, a.total_cost_usd AS new_total_cost_usd,
  b.sessions_count AS old_sessions_count, a.sessions_count AS new_sessions_count
FROM before b FULL JOIN after a USING (year, month, location_city)
WHERE b.total_energy_kwh IS DISTINCT FROM a.total_energy_kwh OR b.total_cost_usd IS DISTINCT FROM a.total_cost_usd
  OR b.sessions_count IS DISTINCT FROM a.sessions_count"""
