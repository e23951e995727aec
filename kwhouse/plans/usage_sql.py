"""DuckDB statements that state independently what the usage jobs return."""

from kwhouse.plans.duckdb_sql import _INVALID, ELT_CTES, ETL_CTES, _cost_rule, _elt, _etl, _with

# One row per session: members that also agree on charger type and labels.
_STRICT = """strict AS (SELECT r.session_id, row_number() OVER (ORDER BY r.session_id) AS session_key, r.energy_consumed_kwh, r.charging_cost_usd, u.user_id, u.user_type,
    s.station_id, s.location_city, s.charger_type, t.start_time, t.end_time
  FROM e_fact_raw r JOIN e_dim_user u USING (user_key) JOIN e_dim_station s USING (station_key) JOIN e_dim_time t USING (time_key)
  WHERE st_charger IS NOT DISTINCT FROM s_charger AND st_dow IS NOT DISTINCT FROM t_dow AND st_tod IS NOT DISTINCT FROM t_tod)"""

CITY_ENERGY_DAILY_YEARLY_SQL = _etl(
    """SELECT a.period, a.period_start, a.location_city, a.total_energy_kwh, a.sessions_count,
  b.total_energy_kwh AS prev_total_energy_kwh, CAST(a.total_energy_kwh - b.total_energy_kwh AS DECIMAL(18,2)) AS energy_change_kwh
FROM totals a LEFT JOIN totals b ON a.period = b.period AND a.location_city = b.location_city
  AND b.period_start = CAST(a.period_start - CASE a.period WHEN 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 1 YEAR END AS DATE)""",
    [
        """totals AS (SELECT p.period, CAST(date_trunc(p.period, t.start_time) AS DATE) AS period_start, s.location_city,
    CAST(sum(f.energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh, count(*) AS sessions_count
  FROM e_fact f JOIN e_dim_time t USING (time_key) JOIN e_dim_station s USING (station_key), (VALUES ('day'), ('year')) p(period)
  GROUP BY ALL)"""
    ],
)

EFFICIENCY_BY_VEHICLE_MODEL_SQL = _elt(
    """SELECT vehicle_model, count(*) AS sessions_count,
  CAST(CAST(CASE WHEN count(charging_efficiency) > 0 THEN sign(sum(CAST(charging_efficiency * 1000000 AS BIGINT))) *
    ((2 * abs(sum(CAST(charging_efficiency * 1000000 AS BIGINT))) + count(charging_efficiency)) // (2 * count(charging_efficiency)))
    END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS avg_kwh_per_km
FROM l_fact JOIN l_dim_vehicle USING (vehicle_key) GROUP BY vehicle_model"""
)

SESSIONS_BY_STATION_PERIOD_SQL = _etl(
    """SELECT f.session_key, s.station_id, s.location_city, s.charger_type, t.start_time, t.end_time, u.user_id, v.vehicle_model,
  f.energy_consumed_kwh, f.charging_cost_usd, f.charging_duration_min
FROM e_fact f JOIN e_dim_station s USING (station_key) JOIN e_dim_time t USING (time_key)
  JOIN e_dim_user u USING (user_key) JOIN e_dim_vehicle v USING (vehicle_key)
WHERE s.station_id = 'ST-HUB-0001' AND t.start_time >= TIMESTAMP '2024-06-01' AND t.start_time < TIMESTAMP '2024-07-01'"""
)

# Brute force: at each arrival, count the sessions that are present.
STATION_PEAK_LOAD_SQL = _etl(
    """SELECT station_id, max(present) AS peak_sessions, arg_min(moment, (-present, moment)) AS peak_start
FROM (SELECT a.station_id, a.moment, count(*) AS present
  FROM (SELECT DISTINCT station_id, start_time AS moment FROM strict WHERE start_time < end_time) a
  JOIN strict b ON a.station_id = b.station_id AND b.start_time <= a.moment AND a.moment < b.end_time GROUP BY ALL)
GROUP BY station_id""",
    [_STRICT],
)

USER_CHARGING_PROFILE_SQL = _etl(
    """SELECT s.user_id, count(*) AS sessions_count,
  CAST(CAST((2 * sum(CAST(energy_consumed_kwh * 100 AS BIGINT)) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
    AS avg_energy_kwh,
  (SELECT charger_type FROM chargers c WHERE c.user_id = s.user_id ORDER BY n DESC, charger_type LIMIT 1) AS preferred_charger_type,
  (SELECT part FROM parts p WHERE p.user_id = s.user_id ORDER BY n DESC, part LIMIT 1) AS preferred_daypart
FROM strict s GROUP BY s.user_id""",
    [
        _STRICT,
        """chargers AS (SELECT user_id, charger_type, count(*) AS n FROM strict WHERE charger_type IS NOT NULL GROUP BY ALL)""",
        """parts AS (SELECT user_id, CASE WHEN hour(start_time) < 6 THEN 'Night' WHEN hour(start_time) < 12 THEN 'Morning'
    WHEN hour(start_time) < 18 THEN 'Afternoon' ELSE 'Evening' END AS part, count(*) AS n FROM strict GROUP BY ALL)""",
    ],
)

CHARGING_CUBE_SQL = _etl(
    """SELECT concat_ws(',', CASE WHEN grouping(month_start) = 0 THEN 'month_start' END,
    CASE WHEN grouping(location_city) = 0 THEN 'location_city' END, CASE WHEN grouping(user_type) = 0 THEN 'user_type' END,
    CASE WHEN grouping(charger_type) = 0 THEN 'charger_type' END) AS grouped_by,
  month_start, location_city, user_type, charger_type, count(*) AS sessions_count,
  CAST(sum(energy_consumed_kwh) AS DECIMAL(18,2)) AS total_energy_kwh, CAST(sum(charging_cost_usd) AS DECIMAL(18,2)) AS total_cost_usd
FROM (SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS month_start FROM strict)
GROUP BY CUBE (month_start, location_city, user_type, charger_type) HAVING count(*) > 0""",
    [_STRICT],
)

ETL_ELT_FACT_DIFF_SQL = (
    _with(
        [*ETL_CTES, *ELT_CTES],
        [
            """kept AS (SELECT DISTINCT r.session_id FROM l_fact_raw r WHERE NOT coalesce(charging_duration_min > 1000
    OR energy_consumed_kwh > 500 OR soc_end_pct > 100 OR soc_start_pct < 0, false))"""
        ],
    )
    + """SELECT session_id, 'etl' AS kept_by, CASE WHEN any_value(c.vehicle_age_years) IS NULL THEN 'vehicle_lookup'
  WHEN any_value(c.temperature_c) IS NULL THEN 'environment_lookup' ELSE 'drop_outliers' END AS removed_by, count(*) AS fact_rows
FROM e_fact_raw JOIN charge_sessions c USING (session_id) WHERE session_id NOT IN (SELECT session_id FROM kept) GROUP BY session_id"""
)

BILLING_AUDIT_SQL = _etl(
    """SELECT session_key, user_id, station_id, start_time, p.charger_type, energy_consumed_kwh, charging_cost_usd, price_per_kwh, usual_price_per_kwh,
  CASE WHEN price_per_kwh > 10 * usual_price_per_kwh THEN 'too_high' ELSE 'too_low' END AS finding
FROM priced p JOIN usual u ON p.charger_type IS NOT DISTINCT FROM u.charger_type
WHERE price_per_kwh > 10 * usual_price_per_kwh OR 10 * price_per_kwh < usual_price_per_kwh""",
    [
        _STRICT,
        """priced AS (SELECT *, CAST(CAST((2000000 * c + e) // (2 * e) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS price_per_kwh,
    (2000000 * c + e) // (2 * e) AS millionths
  FROM (SELECT *, CAST(charging_cost_usd * 100 AS BIGINT) AS c, CAST(energy_consumed_kwh * 100 AS BIGINT) AS e FROM strict WHERE energy_consumed_kwh > 0))""",
        """ranked AS (SELECT charger_type, millionths, row_number() OVER (PARTITION BY charger_type ORDER BY millionths) AS k,
    count(*) OVER (PARTITION BY charger_type) AS n FROM priced)""",
        """usual AS (SELECT charger_type, CAST(CAST((sum(millionths) + count(*) // 2) // count(*) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS usual_price_per_kwh
  FROM ranked WHERE k IN ((n + 1) // 2, n // 2 + 1) GROUP BY charger_type)""",
    ],
)

# Each record judged as if it were the last of its key.
EVICTED_VALID_SESSIONS_SQL = f"""WITH judged AS (SELECT session_id, user_id, station_id, start_time,
    CAST(coalesce(energy_consumed_kwh, 0) AS DECIMAL(8,2)) AS energy_consumed_kwh, {_cost_rule('charging_cost_usd')} AS charging_cost_usd,
    NOT coalesce({_INVALID}, false) AND battery_capacity_kwh IS NOT NULL AS valid
  FROM charge_sessions WHERE user_id IS NOT NULL AND station_id IS NOT NULL AND start_time IS NOT NULL)
SELECT a.session_id, b.session_id AS evicted_by, a.user_id, a.station_id, a.start_time, a.energy_consumed_kwh, a.charging_cost_usd
FROM judged a JOIN judged b USING (user_id, station_id, start_time)
WHERE a.valid AND NOT b.valid AND a.session_id < b.session_id AND NOT EXISTS (
  SELECT 1 FROM judged c WHERE c.user_id = a.user_id AND c.station_id = a.station_id AND c.start_time = a.start_time
    AND (c.session_id > b.session_id OR c.valid AND c.session_id > a.session_id))"""

USER_RETENTION_COHORTS_SQL = _etl(
    """SELECT cohort_month, CAST(m.since AS INTEGER) AS months_since, count(DISTINCT f.user_id) AS cohort_users,
  count(DISTINCT s.user_id) AS active_users,
  CAST(CAST((20000 * count(DISTINCT s.user_id) + count(DISTINCT f.user_id)) // (2 * count(DISTINCT f.user_id)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS retention_pct
FROM firsts f JOIN range(0, 2000) m(since)
  ON f.cohort_month + to_months(CAST(m.since AS INTEGER)) <= (SELECT max(start_time) FROM strict)
LEFT JOIN strict s ON s.user_id = f.user_id AND date_trunc('month', s.start_time) = f.cohort_month + to_months(CAST(m.since AS INTEGER))
GROUP BY ALL""",
    [_STRICT, "firsts AS (SELECT user_id, CAST(date_trunc('month', min(start_time)) AS DATE) AS cohort_month FROM strict GROUP BY user_id)"],
)

SESSION_REPORT_TABLE_SQL = _etl(
    """SELECT session_key, user_id, user_type, vehicle_model, battery_capacity_kwh, vehicle_age_years, station_id, location_city, charger_type,
  start_time, end_time, date, day_of_week, month, year, time_of_day, temperature_c,
  energy_consumed_kwh, charging_cost_usd, charging_duration_min, distance_driven_km, soc_start_pct, soc_end_pct
FROM e_fact JOIN e_dim_user USING (user_key) JOIN e_dim_vehicle USING (vehicle_key) JOIN e_dim_station USING (station_key)
  JOIN e_dim_time USING (time_key) JOIN e_dim_env USING (environment_key)"""
)
