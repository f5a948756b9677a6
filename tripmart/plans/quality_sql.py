"""Expected-result SQL (DuckDB dialect) for the data-quality and profile jobs."""

from __future__ import annotations

from tripmart.plans.silver_sql import CONFORMED_COLUMN_LIST, conformed_sql, silver_ctes

CLEANING_REJECT_COUNTS_SQL = f"""WITH conformed AS (
{conformed_sql("trip_records", keep=", batch_month")}
), labelled AS (
  SELECT batch_month,
    CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL OR passenger_count IS NULL THEN 'missing_required'
         WHEN fare_amount IS NULL OR NOT (fare_amount > 0) THEN 'non_positive_fare'
         WHEN trip_distance IS NULL OR NOT (trip_distance > 0) THEN 'non_positive_distance'
         WHEN NOT (passenger_count BETWEEN 1 AND 8) THEN 'passengers_out_of_range'
         WHEN NOT (dropoff_datetime > pickup_datetime) THEN 'dropoff_not_after_pickup'
    END AS rule
  FROM conformed
)
SELECT batch_month, rule, CAST(count(*) AS BIGINT) AS rejected_rows
FROM labelled WHERE rule IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

DUPLICATE_TRIP_ROWS_SQL = """SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
  DOLocationID, fare_amount, batch_month, copies
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM trip_records GROUP BY ALL)
WHERE copies > 1"""

_LATE = """SELECT batch_year, batch_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
  FROM {table}
  WHERE tpep_pickup_datetime IS NOT NULL
    AND (year(tpep_pickup_datetime) <> batch_year OR month(tpep_pickup_datetime) <> batch_month)"""

LATE_BATCH_ROWS_SQL = f"""SELECT batch_year, batch_month, pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS off_rows
FROM ({_LATE.format(table="trip_records")} UNION ALL {_LATE.format(table="trip_resend")})
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4"""

UNKNOWN_ZONE_TRIPS_SQL = f"""WITH {silver_ctes()},
sides AS (
  SELECT 'pickup' AS side, pu_location_id AS zone_id FROM silver
  UNION ALL
  SELECT 'dropoff' AS side, do_location_id AS zone_id FROM silver
)
SELECT side, zone_id, CAST(count(*) AS BIGINT) AS trips
FROM sides
WHERE zone_id IS NULL OR zone_id IN (264, 265)
   OR zone_id NOT IN (SELECT CAST(LocationID AS INTEGER) FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2"""

ROW_KEY_COLLISIONS_SQL = f"""WITH {silver_ctes()},
grouped AS (
  SELECT row_id, count(*) AS n FROM (SELECT DISTINCT * FROM silver) GROUP BY row_id
)
SELECT s.row_id, CAST(count(*) AS BIGINT) AS rows, CAST(any_value(g.n) AS BIGINT) AS distinct_trips
FROM silver s JOIN grouped g ON s.row_id = g.row_id
GROUP BY s.row_id HAVING count(*) > 1 ORDER BY s.row_id"""

RESEND_CHANGE_SUMMARY_SQL = f"""WITH {silver_ctes()},
src AS (
  SELECT s.* FROM (
    WITH {silver_ctes("trip_resend", has_congestion=False)} SELECT * FROM silver
  ) s
),
classified AS (
  SELECT CASE
    WHEN EXISTS (SELECT 1 FROM silver t WHERE t.row_id = src.row_id AND
      {" AND ".join(f"t.{c} IS NOT DISTINCT FROM src.{c}" for c in CONFORMED_COLUMN_LIST.split(", "))})
      THEN 'unchanged'
    WHEN EXISTS (SELECT 1 FROM silver t WHERE t.row_id = src.row_id) THEN 'updated'
    WHEN EXISTS (SELECT 1 FROM silver t WHERE
      t.pickup_datetime IS NOT DISTINCT FROM src.pickup_datetime
      AND t.dropoff_datetime IS NOT DISTINCT FROM src.dropoff_datetime
      AND t.pu_location_id IS NOT DISTINCT FROM src.pu_location_id
      AND t.do_location_id IS NOT DISTINCT FROM src.do_location_id) THEN 'fare_corrected'
    ELSE 'new' END AS change
  FROM src
)
SELECT change, CAST(count(*) AS BIGINT) AS source_rows FROM classified GROUP BY 1 ORDER BY 1"""

BATCH_ROW_COUNTS_SQL = """SELECT batch_year, batch_month, CAST(count(*) AS BIGINT) AS row_count FROM trip_records GROUP BY 1, 2
UNION ALL
SELECT batch_year, batch_month, CAST(count(*) AS BIGINT) FROM trip_resend GROUP BY 1, 2
ORDER BY 1, 2"""

_NEG = """SELECT batch_year, batch_month,
  CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS negative_fare_count,
  CAST(count(*) FILTER (WHERE trip_distance < 0) AS BIGINT) AS negative_distance_count
FROM {table} GROUP BY 1, 2"""

NEGATIVE_COUNTS_SQL = f"""{_NEG.format(table="trip_records")}
UNION ALL
{_NEG.format(table="trip_resend")}
ORDER BY 1, 2"""

_RANGE = """SELECT batch_year, batch_month,
  strftime(min(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') AS pickup_min,
  strftime(max(tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') AS pickup_max,
  strftime(min(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') AS dropoff_min,
  strftime(max(tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S') AS dropoff_max
FROM {table} GROUP BY 1, 2"""

TIMESTAMP_RANGE_SQL = f"""{_RANGE.format(table="trip_records")}
UNION ALL
{_RANGE.format(table="trip_resend")}
ORDER BY 1, 2"""

DISTINCT_VENDOR_IDS_SQL = """SELECT DISTINCT batch_year, batch_month, CAST(VendorID AS BIGINT) AS vendor_id FROM trip_records
UNION ALL
SELECT DISTINCT batch_year, batch_month, CAST(VendorID AS BIGINT) FROM trip_resend
ORDER BY 1, 2, 3"""

_BRONZE_RAW = """SELECT
  TRY_CAST(trunc(VendorID) AS BIGINT) AS VendorID,
  CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
  CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
  CAST(passenger_count AS DOUBLE) AS passenger_count,
  CAST(trip_distance AS DOUBLE) AS trip_distance,
  CAST(RatecodeID AS DOUBLE) AS RatecodeID,
  CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
  TRY_CAST(trunc(PULocationID) AS BIGINT) AS PULocationID,
  TRY_CAST(trunc(DOLocationID) AS BIGINT) AS DOLocationID,
  TRY_CAST(trunc(payment_type) AS BIGINT) AS payment_type,
  CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra,
  CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount,
  CAST(tolls_amount AS DOUBLE) AS tolls_amount,
  CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
  CAST(total_amount AS DOUBLE) AS total_amount,
  CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
  CAST(Airport_fee AS DOUBLE) AS Airport_fee
FROM trip_records"""

BRONZE_UNION_POSITIONAL_SQL = _BRONZE_RAW

_RAW_TYPES = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "double"), ("trip_distance", "double"), ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
]

BRONZE_VALIDATION_SQL = f"""WITH raw AS ({_BRONZE_RAW})
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {pos} AS position, '{kind}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE \"{name}\" IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS total_rows FROM raw"
    for pos, (name, kind) in enumerate(_RAW_TYPES, start=1)
) + "\nORDER BY position"

BRONZE_UNION_BY_NAME_SQL = f"""{conformed_sql("trip_records", keep=", batch_year, batch_month")}
UNION ALL
{conformed_sql("trip_resend", has_congestion=False, keep=", batch_year, batch_month")}"""

_EXPECTED_BATCHES = """SELECT CAST(year(d) AS INTEGER) AS batch_year, CAST(month(d) AS INTEGER) AS batch_month
  FROM range(DATE '2023-01-01', DATE '2024-04-01', INTERVAL 1 MONTH) t(d)"""

BRONZE_TOLERANT_SCAN_SQL = f"""WITH expected AS ({_EXPECTED_BATCHES}),
counts AS (
  SELECT batch_year, batch_month, count(*) AS n FROM (
    SELECT batch_year, batch_month FROM trip_records UNION ALL SELECT batch_year, batch_month FROM trip_resend)
  GROUP BY 1, 2
)
SELECT e.batch_year, e.batch_month, coalesce(c.n, 0) > 0 AS readable,
  CASE WHEN coalesce(c.n, 0) > 0 THEN CAST(c.n AS BIGINT) END AS row_count,
  CASE WHEN coalesce(c.n, 0) = 0 THEN printf('no rows delivered for batch %04d-%02d', e.batch_year, e.batch_month) END AS error
FROM expected e LEFT JOIN counts c USING (batch_year, batch_month)
ORDER BY 1, 2"""
