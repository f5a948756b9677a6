"""Expected-result SQL (DuckDB dialect) for the silver jobs, used to test them.

The same rules as the Spark operators, written independently as plain
SQL over the delivery tables registered as views under their own names.
Spark's ``round`` on a double rounds the shortest decimal text half away
from zero; ``spark_round`` reproduces that through a DECIMAL cast.
"""

from __future__ import annotations


def spark_round(expr: str, places: int) -> str:
    """SQL for Spark's half-away-from-zero rounding of a double."""
    return (
        f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE) END)"
    )


def double_text(expr: str) -> str:
    """SQL for Spark's text of an ordinary double (NaN and infinities spelled as Spark does)."""
    return (
        f"(CASE WHEN isnan({expr}) THEN 'NaN' WHEN {expr} = 'inf'::DOUBLE THEN 'Infinity' "
        f"WHEN {expr} = '-inf'::DOUBLE THEN '-Infinity' ELSE CAST({expr} AS VARCHAR) END)"
    )


def conformed_sql(table: str, has_congestion: bool = True, keep: str = "") -> str:
    """SELECT mapping one delivery onto the 19 silver columns."""
    congestion = "CAST(congestion_surcharge AS DOUBLE)" if has_congestion else "CAST(NULL AS DOUBLE)"
    return f"""SELECT
  TRY_CAST(trunc(VendorID) AS INTEGER) AS vendor_id,
  CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
  CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
  TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
  CAST(trip_distance AS DOUBLE) AS trip_distance,
  TRY_CAST(trunc(RatecodeID) AS INTEGER) AS ratecode_id,
  CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
  TRY_CAST(trunc(PULocationID) AS INTEGER) AS pu_location_id,
  TRY_CAST(trunc(DOLocationID) AS INTEGER) AS do_location_id,
  TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type,
  CAST(fare_amount AS DOUBLE) AS fare_amount,
  CAST(extra AS DOUBLE) AS extra,
  CAST(mta_tax AS DOUBLE) AS mta_tax,
  CAST(tip_amount AS DOUBLE) AS tip_amount,
  CAST(tolls_amount AS DOUBLE) AS tolls_amount,
  CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
  CAST(total_amount AS DOUBLE) AS total_amount,
  {congestion} AS congestion_surcharge,
  CAST(Airport_fee AS DOUBLE) AS airport_fee{keep}
FROM {table}"""


CONFORMED_COLUMN_LIST = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecode_id, "
    "store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee"
)

VALID_TRIP_SQL = (
    "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL "
    "AND fare_amount > 0 AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 8 "
    "AND dropoff_datetime > pickup_datetime"
)

CLAMP_SQL = (
    "coalesce(greatest(tip_amount, 0.0), 0.0) AS tip_amount, "
    "coalesce(greatest(total_amount, 0.0), 0.0) AS total_amount"
)


def silver_ctes(table: str = "trip_records", has_congestion: bool = True) -> str:
    """CTEs ``conformed``, ``cleaned`` and ``silver`` (without the load stamp)."""
    return f"""conformed AS (
{conformed_sql(table, has_congestion)}
), cleaned AS (
  SELECT * REPLACE ({CLAMP_SQL}) FROM conformed WHERE {VALID_TRIP_SQL}
), timed AS (
  SELECT *, (epoch(date_trunc('second', dropoff_datetime))
             - epoch(date_trunc('second', pickup_datetime))) / 60.0 AS trip_duration_minutes
  FROM cleaned
), silver AS (
  SELECT {CONFORMED_COLUMN_LIST}, trip_duration_minutes,
    CASE WHEN trip_duration_minutes > 0.5 THEN trip_distance / (trip_duration_minutes / 60.0) END AS speed_mph,
    CASE WHEN fare_amount > 0 THEN {spark_round("tip_amount / fare_amount * 100.0", 2)} ELSE 0.0 END AS tip_pct,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
    CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
    CAST(ratecode_id IN (2, 3) AS INTEGER) AS is_airport_trip,
    md5(concat_ws('|', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                  strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                  CAST(pu_location_id AS VARCHAR), CAST(do_location_id AS VARCHAR),
                  {double_text("fare_amount")})) AS row_id
  FROM timed
)"""


# Both deliveries conformed and unioned.
CONFORM_TRIPS_SQL = f"""{conformed_sql("trip_records")}
UNION ALL
{conformed_sql("trip_resend", has_congestion=False)}"""

CLEAN_TRIPS_SQL = f"""WITH conformed AS (
{conformed_sql("trip_records")}
)
SELECT * REPLACE ({CLAMP_SQL}) FROM conformed WHERE {VALID_TRIP_SQL}"""


def _conformed_where(condition: str) -> str:
    return f"""WITH conformed AS (
{conformed_sql("trip_records")}
)
SELECT * FROM conformed WHERE {condition}"""


REQUIRED_FIELDS_FILTER_SQL = _conformed_where(
    "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL"
)
POSITIVE_AMOUNTS_FILTER_SQL = _conformed_where("fare_amount > 0 AND trip_distance > 0")
PASSENGER_RANGE_FILTER_SQL = _conformed_where("passenger_count BETWEEN 1 AND 8")
TIME_ORDER_FILTER_SQL = _conformed_where("dropoff_datetime > pickup_datetime")
CLAMP_AMOUNTS_SQL = f"""WITH conformed AS (
{conformed_sql("trip_records")}
)
SELECT * REPLACE ({CLAMP_SQL}) FROM conformed"""
