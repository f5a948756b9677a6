"""Silver-to-gold jobs and the reports read from gold.

The gold tables are written to the run's folder and returned as read back,
so what a caller sees is what was stored.  All aggregates are partial
before the shuffle; the inputs to the dashboard and change reports are
gold tables of at most a few hundred rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import report, run_dir
from tripmart.operators import aggregate as agg
from tripmart.operators.features import filter_year
from tripmart.plans.silver import MIN_VALID_YEAR, MODEL_YEAR, silver_trips
from tripmart.sources.storage import read_stored_typed, write_overwrite, write_partitioned
from tripmart.sources.tables import TripTables

HOURLY_TYPES = [
    ("pickup_hour", "int"), ("pickup_dayofweek", "int"), ("trip_count", "bigint"),
    ("avg_fare", "double"), ("avg_tip_pct", "double"), ("avg_trip_duration_minutes", "double"),
    ("avg_speed_mph", "double"), ("avg_tip_amount", "double"),
]
LOCATION_TYPES = [
    ("pu_location_id", "int"), ("trip_count", "bigint"), ("avg_fare", "double"),
    ("avg_tip_pct", "double"), ("avg_trip_duration_minutes", "double"),
    ("avg_tip_amount", "double"), ("airport_trip_rate", "double"),
]
MONTHLY_TYPES = [
    ("pickup_year", "int"), ("pickup_month", "int"), ("total_trips", "bigint"),
    ("total_revenue", "double"), ("total_tips", "double"), ("avg_fare", "double"),
    ("avg_tip_pct", "double"), ("avg_speed_mph", "double"), ("avg_trip_duration_minutes", "double"),
]
MONTHLY_PARTITIONS = ["pickup_year", "pickup_month"]
GOLD_TABLES = {"gold_hourly_stats": HOURLY_TYPES, "gold_location_stats": LOCATION_TYPES, "gold_monthly_stats": MONTHLY_TYPES}


def published_monthly(silver: DataFrame) -> DataFrame:
    """The published monthly table: pickups from 2020 on, average fare to 2 places."""
    return agg.gold_monthly(silver, min_year=MIN_VALID_YEAR, fare_places=2)


def store_hourly(hourly: DataFrame, path: str) -> DataFrame:
    write_overwrite(hourly, path)
    return read_stored_typed(hourly.sparkSession, path, HOURLY_TYPES)


def store_location(location: DataFrame, path: str) -> DataFrame:
    write_overwrite(location, path)
    return read_stored_typed(location.sparkSession, path, LOCATION_TYPES)


def store_monthly(monthly: DataFrame, path: str) -> DataFrame:
    write_partitioned(monthly, path, MONTHLY_PARTITIONS)
    return read_stored_typed(monthly.sparkSession, path, MONTHLY_TYPES)


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The stored gold tables by name."""
    return {name: read_stored_typed(spark, os.path.join(gold_root, name), types) for name, types in GOLD_TABLES.items()}


def build_gold(silver: DataFrame, gold_root: str, min_year_table: bool = True) -> dict[str, DataFrame]:
    """Write the hourly, zone and monthly gold tables from (stored) silver; return them read back.

    With ``min_year_table`` the monthly table ends as the published one
    (pickups from 2020 on), replacing the all-years version written first.
    """
    hourly = store_hourly(agg.gold_hourly(silver), os.path.join(gold_root, "gold_hourly_stats"))
    location = store_location(agg.gold_location(silver),
                              os.path.join(gold_root, "gold_location_stats"))
    monthly_path = os.path.join(gold_root, "gold_monthly_stats")
    monthly = store_monthly(agg.gold_monthly(silver), monthly_path)
    if min_year_table:
        monthly = store_monthly(published_monthly(silver), monthly_path)
    return {"gold_hourly_stats": hourly, "gold_location_stats": location,
            "gold_monthly_stats": monthly}


def gold_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gold over all silver trips, written, then read back by weekday and hour."""
    path = os.path.join(run_dir(spark, "gold"), "gold_hourly_stats")
    stored = store_hourly(agg.gold_hourly(silver_trips(spark, data_dir)), path)
    return stored.orderBy("pickup_dayofweek", "pickup_hour")


def gold_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone gold over all silver trips, written, then read back by zone."""
    path = os.path.join(run_dir(spark, "gold"), "gold_location_stats")
    stored = store_location(agg.gold_location(silver_trips(spark, data_dir)), path)
    return stored.orderBy("pu_location_id")


def gold_monthly_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gold over all silver trips, corrupt years included, stored by year and month."""
    path = os.path.join(run_dir(spark, "gold"), "gold_monthly_stats")
    stored = store_monthly(agg.gold_monthly(silver_trips(spark, data_dir)), path)
    return stored.orderBy(*MONTHLY_PARTITIONS)


def gold_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published monthly gold (2020 on), stored by year and month; first rows logged."""
    path = os.path.join(run_dir(spark, "gold"), "gold_monthly_stats")
    stored = store_monthly(published_monthly(silver_trips(spark, data_dir)), path)
    ordered = stored.orderBy(*MONTHLY_PARTITIONS)
    report("gold_monthly_stats first rows", ordered.limit(12).collect())
    return ordered


def dashboard_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: trip-weighted average fare per pickup hour."""
    hourly = agg.gold_hourly(silver_trips(spark, data_dir))
    return agg.fare_by_hour(hourly).orderBy("pickup_hour")


def dashboard_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: trips per pickup zone with its borough and name."""
    tables = TripTables.open(spark, data_dir)
    location = agg.gold_location(silver_trips(spark, data_dir))
    return agg.zone_trips(location, tables.zones).orderBy("pu_location_id")


def zone_tip_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with enough trips by average tip percent, best first."""
    location = agg.gold_location(silver_trips(spark, data_dir))
    ranking = agg.zone_tip_ranking(location, TripTables.open(spark, data_dir).zones)
    return ranking.orderBy(F.asc_nulls_last("tip_rank"), "pu_location_id")


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the year's trip deliveries as delivered."""
    return agg.row_count(TripTables.open(spark, data_dir).records)


def silver_rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per pickup month."""
    return agg.rows_per_month(silver_trips(spark, data_dir)).orderBy("pickup_month")


def gold_monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twelve published monthly rows by year and month."""
    monthly = published_monthly(silver_trips(spark, data_dir))
    return monthly.orderBy(*MONTHLY_PARTITIONS).limit(12)


def tip_pct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of tip percent over 2023 trips."""
    return agg.column_summary(filter_year(silver_trips(spark, data_dir), MODEL_YEAR), "tip_pct")


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of trips and fare revenue in the published monthly table."""
    monthly = published_monthly(silver_trips(spark, data_dir))
    return agg.monthly_change(monthly).orderBy(*MONTHLY_PARTITIONS)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the gold tables account for every silver trip they should?"""
    silver = silver_trips(spark, data_dir)
    totals = [
        agg.gold_totals(agg.gold_hourly(silver), "gold_hourly_stats", "trip_count"),
        agg.gold_totals(agg.gold_location(silver), "gold_location_stats", "trip_count"),
        agg.gold_totals(agg.gold_monthly(silver), "gold_monthly_stats_all", "total_trips"),
        agg.gold_totals(published_monthly(silver), "gold_monthly_stats", "total_trips"),
    ]
    return agg.reconcile(totals, silver, {"gold_monthly_stats": MIN_VALID_YEAR})


def silver_year_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips per pickup year; logs the 2023 count and tip percent summary."""
    silver = silver_trips(spark, data_dir)
    years = agg.rows_per_year(silver).orderBy("pickup_year")
    in_year = years.filter(F.col("pickup_year") == MODEL_YEAR).collect()
    report(f"silver rows in {MODEL_YEAR}", in_year[0][1] if in_year else 0)
    summary = agg.column_summary(filter_year(silver, MODEL_YEAR), "tip_pct").collect()
    report("tip_pct summary", [(r.statistic, r.value) for r in summary])
    return years
