"""Expected-result SQL (DuckDB dialect) for the gold jobs and their reports."""

from __future__ import annotations

from tripmart.plans.silver_sql import silver_ctes, spark_round

R = spark_round

GOLD_HOURLY_STATS_SQL = f"""WITH {silver_ctes()}
SELECT pickup_hour, pickup_dayofweek, CAST(count(*) AS BIGINT) AS trip_count,
  {R("avg(fare_amount)", 4)} AS avg_fare,
  {R("avg(tip_pct)", 4)} AS avg_tip_pct,
  {R("avg(trip_duration_minutes)", 4)} AS avg_trip_duration_minutes,
  {R("avg(speed_mph)", 4)} AS avg_speed_mph,
  {R("avg(tip_amount)", 4)} AS avg_tip_amount
FROM silver GROUP BY pickup_hour, pickup_dayofweek
ORDER BY pickup_dayofweek, pickup_hour"""

GOLD_LOCATION_STATS_SQL = f"""WITH {silver_ctes()}
SELECT pu_location_id, CAST(count(*) AS BIGINT) AS trip_count,
  {R("avg(fare_amount)", 4)} AS avg_fare,
  {R("avg(tip_pct)", 4)} AS avg_tip_pct,
  {R("avg(trip_duration_minutes)", 4)} AS avg_trip_duration_minutes,
  {R("avg(tip_amount)", 4)} AS avg_tip_amount,
  {R("avg(is_airport_trip)", 4)} AS airport_trip_rate
FROM silver GROUP BY pu_location_id
ORDER BY pu_location_id NULLS FIRST"""


def _monthly_sql(where: str, fare_places: int) -> str:
    return f"""WITH {silver_ctes()}
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, pickup_month,
  CAST(count(*) AS BIGINT) AS total_trips,
  {R("sum(fare_amount)", 2)} AS total_revenue,
  {R("sum(tip_amount)", 2)} AS total_tips,
  {R("avg(fare_amount)", fare_places)} AS avg_fare,
  {R("avg(tip_pct)", 4)} AS avg_tip_pct,
  {R("avg(speed_mph)", 4)} AS avg_speed_mph,
  {R("avg(trip_duration_minutes)", 4)} AS avg_trip_duration_minutes
FROM silver {where}
GROUP BY 1, 2
ORDER BY 1, 2"""


GOLD_MONTHLY_STATS_ALL_SQL = _monthly_sql("", 4)
GOLD_MONTHLY_STATS_SQL = _monthly_sql("WHERE pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'", 2)
GOLD_MONTHLY_PREVIEW_SQL = f"SELECT * FROM ({GOLD_MONTHLY_STATS_SQL}) ORDER BY pickup_year, pickup_month LIMIT 12"

DASHBOARD_FARE_BY_HOUR_SQL = f"""WITH hourly AS ({GOLD_HOURLY_STATS_SQL})
SELECT pickup_hour, CAST(sum(trip_count) AS BIGINT) AS trip_count,
  {R("sum(CASE WHEN avg_fare IS NOT NULL THEN avg_fare * trip_count END) / sum(CASE WHEN avg_fare IS NOT NULL THEN trip_count END)", 4)} AS avg_fare
FROM hourly GROUP BY pickup_hour ORDER BY pickup_hour"""

DASHBOARD_ZONE_TRIPS_SQL = f"""WITH location AS ({GOLD_LOCATION_STATS_SQL})
SELECT l.pu_location_id, l.trip_count, trim(z.Borough) AS borough, trim(z.Zone) AS zone_name
FROM location l LEFT JOIN taxi_zones z ON CAST(z.LocationID AS BIGINT) = CAST(l.pu_location_id AS BIGINT)
ORDER BY l.pu_location_id NULLS FIRST"""

TABLE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM trip_records"

SILVER_ROWS_PER_MONTH_SQL = f"""WITH {silver_ctes()}
SELECT pickup_month, CAST(count(*) AS BIGINT) AS row_count FROM silver GROUP BY 1 ORDER BY 1"""

SILVER_YEAR_PROBE_SQL = f"""WITH {silver_ctes()}
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(count(*) AS BIGINT) AS trip_count
FROM silver GROUP BY 1 ORDER BY 1"""

MONTHLY_REVENUE_CHANGE_SQL = f"""WITH m AS ({GOLD_MONTHLY_STATS_SQL})
SELECT m.pickup_year, m.pickup_month, m.total_trips, m.total_revenue,
  p.total_trips AS prev_trips, p.total_revenue AS prev_revenue,
  CASE WHEN p.total_revenue IS NOT NULL AND p.total_revenue <> 0
       THEN {R("(m.total_revenue - p.total_revenue) / p.total_revenue * 100.0", 2)} END AS revenue_change_pct
FROM m LEFT JOIN m AS p
  ON (p.pickup_year * 12 + p.pickup_month) + 1 = (m.pickup_year * 12 + m.pickup_month)
ORDER BY 1, 2"""

GOLD_RECONCILIATION_SQL = f"""WITH {silver_ctes()},
counts AS (
  SELECT CAST(count(*) AS BIGINT) AS n_all,
         CAST(count(*) FILTER (WHERE pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00') AS BIGINT) AS n_2020
  FROM silver
)
SELECT t.table_name, t.gold_trips,
  CASE WHEN t.table_name = 'gold_monthly_stats' THEN c.n_2020 ELSE c.n_all END AS silver_trips,
  t.gold_trips = CASE WHEN t.table_name = 'gold_monthly_stats' THEN c.n_2020 ELSE c.n_all END AS matches
FROM (VALUES ('gold_hourly_stats', (SELECT CAST(count(*) AS BIGINT) FROM silver)),
             ('gold_location_stats', (SELECT CAST(count(*) AS BIGINT) FROM silver)),
             ('gold_monthly_stats_all', (SELECT CAST(count(*) AS BIGINT) FROM silver)),
             ('gold_monthly_stats', (SELECT CAST(count(*) AS BIGINT) FROM silver
                                     WHERE pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'))
     ) AS t(table_name, gold_trips), counts c
ORDER BY t.table_name"""

HOURLY_FEATURE_TABLE_SQL = f"""SELECT pickup_hour, pickup_dayofweek, avg_fare AS g_avg_fare_hour,
  avg_tip_pct AS g_avg_tip_pct_hour, avg_trip_duration_minutes AS g_avg_duration_hour,
  avg_speed_mph AS g_avg_speed_hour
FROM ({GOLD_HOURLY_STATS_SQL})"""

LOCATION_FEATURE_TABLE_SQL = f"""SELECT pu_location_id, avg_fare AS g_avg_fare_loc,
  avg_tip_pct AS g_avg_tip_pct_loc, avg_trip_duration_minutes AS g_avg_duration_loc,
  airport_trip_rate AS g_airport_rate_loc, airport_trip_rate AS is_airport_trip
FROM ({GOLD_LOCATION_STATS_SQL})"""

SCORING_INPUTS_ENRICHED_SQL = f"""WITH {silver_ctes()},
h AS ({HOURLY_FEATURE_TABLE_SQL}),
l AS ({LOCATION_FEATURE_TABLE_SQL})
SELECT CAST(s.tip_pct AS DOUBLE) AS tip_pct, CAST(s.trip_distance AS DOUBLE) AS trip_distance,
  CAST(s.fare_amount AS DOUBLE) AS fare_amount,
  CAST(s.trip_duration_minutes AS DOUBLE) AS trip_duration_minutes,
  CAST(s.speed_mph AS DOUBLE) AS speed_mph, CAST(s.passenger_count AS DOUBLE) AS passenger_count,
  CAST(s.pickup_hour AS DOUBLE) AS pickup_hour, CAST(s.pickup_dayofweek AS DOUBLE) AS pickup_dayofweek,
  CAST(s.pu_location_id AS DOUBLE) AS pu_location_id, CAST(s.do_location_id AS DOUBLE) AS do_location_id,
  CAST(s.payment_type AS DOUBLE) AS payment_type, CAST(s.ratecode_id AS DOUBLE) AS ratecode_id,
  CAST(s.vendor_id AS DOUBLE) AS vendor_id,
  h.g_avg_fare_hour, h.g_avg_tip_pct_hour, h.g_avg_duration_hour, h.g_avg_speed_hour,
  l.g_avg_fare_loc, l.g_avg_tip_pct_loc, l.g_avg_duration_loc, l.g_airport_rate_loc, l.is_airport_trip
FROM silver s
LEFT JOIN h ON h.pickup_hour = s.pickup_hour AND h.pickup_dayofweek = s.pickup_dayofweek
LEFT JOIN l ON l.pu_location_id = s.pu_location_id
WHERE s.pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' AND s.pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'"""

SILVER_PARTITIONED_WRITE_SQL = SILVER_ROWS_PER_MONTH_SQL

GOLD_PUBLISH_SQL = f"""SELECT 'gold_hourly_stats' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({GOLD_HOURLY_STATS_SQL})
UNION ALL SELECT 'gold_location_stats', CAST(count(*) AS BIGINT) FROM ({GOLD_LOCATION_STATS_SQL})
UNION ALL SELECT 'gold_monthly_stats', CAST(count(*) AS BIGINT) FROM ({GOLD_MONTHLY_STATS_SQL})"""

MONTHLY_BATCH_RUN_SQL = f"""WITH {silver_ctes()}
SELECT 'silver' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver
UNION ALL SELECT 'gold_hourly_stats', CAST(count(*) AS BIGINT) FROM ({GOLD_HOURLY_STATS_SQL})
UNION ALL SELECT 'gold_location_stats', CAST(count(*) AS BIGINT) FROM ({GOLD_LOCATION_STATS_SQL})
UNION ALL SELECT 'gold_monthly_stats', CAST(count(*) AS BIGINT) FROM ({GOLD_MONTHLY_STATS_SQL})"""
