"""Reports over all trips: restated revenue, fares of routes, demand of zones, busy taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import demand
from tripmart.operators.aggregate import zone_names
from tripmart.operators.clean import clean_trips
from tripmart.operators.conform import conform_silver
from tripmart.operators.features import filter_year
from tripmart.operators.versions import restated_months
from tripmart.plans.silver import MIN_VALID_YEAR, MODEL_YEAR, silver_trips
from tripmart.plans.silver_sql import CLAMP_SQL, VALID_TRIP_SQL, conformed_sql, silver_ctes
from tripmart.schema import BATCH_COLUMNS
from tripmart.sources.tables import TripTables


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, revenue and tips before and after re-sent and late deliveries."""
    later = clean_trips(conform_silver(TripTables.open(spark, data_dir).resend, keep=BATCH_COLUMNS))
    return restated_months(silver_trips(spark, data_dir), later, MIN_VALID_YEAR).orderBy("pickup_year", "pickup_month")


def route_fare_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fare and duration between any two zones, in each direction, with the zones' names."""
    routes = demand.group_medians(silver_trips(spark, data_dir), ["pu_location_id", "do_location_id"],
                                  ["fare_amount", "trip_duration_minutes"])
    names = zone_names(TripTables.open(spark, data_dir).zones)
    for side, name in (("pu_location_id", "pickup_zone"), ("do_location_id", "dropoff_zone")):
        own = names.select(F.col("_zone_id").alias(f"_{side}"), F.col("zone_name").alias(name))
        routes = routes.join(own, F.col(side) == F.col(f"_{side}"), "left")
    return routes.select("pu_location_id", "do_location_id", "pickup_zone", "dropoff_zone", F.col("row_count").alias("trip_count"),
                         F.col("median_fare_amount").alias("median_fare"),
                         F.col("median_trip_duration_minutes").alias("median_duration_minutes"))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_pickups(filter_year(silver_trips(spark, data_dir), MODEL_YEAR), MODEL_YEAR)


def zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of each zone on each day of 2023 beside those of the week before."""
    return demand.beside_week_before(_series(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of each zone on each day of December 2023 beside their forecast of a week earlier."""
    return demand.forecast_week_ahead(_series(spark, data_dir)).where(F.month("pickup_date") == 12)


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most taxis busy at once, and their busy minutes, in each hour of 2023."""
    return demand.busy_hours(silver_trips(spark, data_dir), MODEL_YEAR)


_SAME_TRIP = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in ("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"))

#: DuckDB SQL that states the same results.
REVENUE_RESTATEMENT_SQL = f"""WITH {silver_ctes()},
resent AS ({conformed_sql("trip_resend", False, ", batch_year, batch_month")}),
later AS (SELECT * REPLACE ({CLAMP_SQL}) FROM resent WHERE {VALID_TRIP_SQL}),
latest AS (
  SELECT DISTINCT * EXCLUDE (batch_year, batch_month) FROM later r
  WHERE (batch_year, batch_month) = (SELECT max((s.batch_year, s.batch_month)) FROM later s WHERE {_SAME_TRIP})
),
trips AS (
  SELECT pickup_datetime, fare_amount, tip_amount, TRUE AS before, NOT EXISTS (SELECT 1 FROM later s WHERE {_SAME_TRIP}) AS after
  FROM silver r
  UNION ALL SELECT pickup_datetime, fare_amount, tip_amount, FALSE, TRUE FROM latest
)
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
  count(*) FILTER (before) AS trips_before, count(*) FILTER (after) AS trips_after,
  round(coalesce(sum(fare_amount) FILTER (before AND NOT isnan(fare_amount)), 0), 2) AS revenue_before,
  round(coalesce(sum(fare_amount) FILTER (after AND NOT isnan(fare_amount)), 0), 2) AS revenue_after,
  round(coalesce(sum(tip_amount) FILTER (before AND NOT isnan(tip_amount)), 0), 2) AS tips_before,
  round(coalesce(sum(tip_amount) FILTER (after AND NOT isnan(tip_amount)), 0), 2) AS tips_after
FROM trips WHERE year(pickup_datetime) >= 2020 GROUP BY 1, 2 HAVING count(*) FILTER (before OR after) > 0"""

ROUTE_FARE_GUIDE_SQL = f"""WITH {silver_ctes()},
zones AS (SELECT CAST(LocationID AS BIGINT) AS id, regexp_replace(Zone, '^\\s+|\\s+$', '', 'g') AS name FROM taxi_zones)
SELECT t.pu_location_id, t.do_location_id, any_value(p.name) AS pickup_zone, any_value(d.name) AS dropoff_zone, count(*) AS trip_count,
  median(fare_amount) FILTER (NOT isnan(fare_amount)) AS median_fare,
  median(trip_duration_minutes) FILTER (NOT isnan(trip_duration_minutes)) AS median_duration_minutes
FROM silver t LEFT JOIN zones p ON p.id = t.pu_location_id LEFT JOIN zones d ON d.id = t.do_location_id GROUP BY 1, 2"""

ZONE_DAILY_DEMAND_SQL = f"""WITH {silver_ctes()},
trips AS (SELECT pu_location_id, CAST(pickup_datetime AS DATE) AS day FROM silver WHERE year(pickup_datetime) = 2023 AND pu_location_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
series AS (
  SELECT z.pu_location_id, d.day AS pickup_date, (SELECT count(*) FROM trips t WHERE t.pu_location_id = z.pu_location_id AND t.day = d.day) AS trips
  FROM (SELECT DISTINCT pu_location_id FROM trips) z, days d
)
SELECT *, lag(trips, 7) OVER w AS trips_week_before,
  CASE WHEN pickup_date > DATE '2023-01-07' THEN avg(trips) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS avg_trips_7d
FROM series WINDOW w AS (PARTITION BY pu_location_id ORDER BY pickup_date)"""

TRIPS_UNDER_WAY_SQL = f"""WITH {silver_ctes()},
hours AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS h),
cut AS (SELECT date_trunc('second', pickup_datetime) AS b, date_trunc('second', dropoff_datetime) AS e FROM silver),
parts AS (
  SELECT h, greatest(b, h) AS b, least(e, h + INTERVAL 1 HOUR) AS e FROM hours JOIN cut ON b < h + INTERVAL 1 HOUR AND e > h AND b < e
),
peaks AS (SELECT x.h, x.b, (SELECT count(*) FROM parts y WHERE y.h = x.h AND y.b <= x.b AND y.e > x.b) AS n FROM (SELECT DISTINCT h, b FROM parts) x)
SELECT h AS hour_start, coalesce((SELECT max(n) FROM peaks p WHERE p.h = hours.h), 0) AS peak_trips,
  coalesce((SELECT sum(epoch(e) - epoch(b)) / 60 FROM parts p WHERE p.h = hours.h), 0) AS busy_minutes
FROM hours"""
