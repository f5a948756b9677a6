"""Bronze-to-silver jobs: conform, clean, enrich and the single-rule views.

Nothing here shuffles: conforming, cleaning and deriving features are one
scan and a chain of projections and filters that Spark fuses into a single
generated-code stage per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import utc_now_iso
from tripmart.operators import clean as rules
from tripmart.operators.conform import conform_silver, union_by_name
from tripmart.operators.features import (
    add_trip_features,
    build_silver,
    ensure_year_month,
    filter_min_year,
    filter_year,
)
from tripmart.schema import SILVER_COLUMNS
from tripmart.sources.tables import TripTables

# Pickups before this year are corrupt dates and stay out of published tables.
MIN_VALID_YEAR = 2020
# The year whose trips train and score the tip model.
MODEL_YEAR = 2023


def conformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_silver(TripTables.open(spark, data_dir).records)


def silver_trips(spark: SparkSession, data_dir: str, loaded_utc: str | None = None) -> DataFrame:
    """Silver rows of the year's deliveries, built in memory (not stored)."""
    tables = TripTables.open(spark, data_dir)
    return build_silver([tables.records], loaded_utc or utc_now_iso())


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries mapped onto the 19 silver columns and unioned."""
    tables = TripTables.open(spark, data_dir)
    return union_by_name([conform_silver(tables.records), conform_silver(tables.resend)])


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips that pass every silver rule, tips and totals clamped."""
    return rules.clean_trips(conformed_records(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with the nine silver feature columns."""
    cleaned = rules.clean_trips(conformed_records(spark, data_dir))
    return add_trip_features(cleaned, utc_now_iso()).select(*SILVER_COLUMNS)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-column silver trips of every monthly batch, unioned, not written."""
    return silver_trips(spark, data_dir)


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips with pickup, drop-off and passenger count present."""
    return rules.filter_required(conformed_records(spark, data_dir))


def positive_amounts_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips with a positive fare and a positive distance."""
    return rules.filter_positive(conformed_records(spark, data_dir))


def passenger_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips carrying one to eight passengers."""
    return rules.filter_range(conformed_records(spark, data_dir))


def time_order_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips whose drop-off is strictly after pickup."""
    return rules.filter_time_order(conformed_records(spark, data_dir))


def clamp_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conformed trip, negative or missing tips and totals raised to zero."""
    return rules.clamp_amounts(conformed_records(spark, data_dir))


def trips_from_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips picked up in 2020 or later."""
    return filter_min_year(silver_trips(spark, data_dir), MIN_VALID_YEAR)


def trips_of_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips picked up in calendar year 2023."""
    return filter_year(silver_trips(spark, data_dir), MODEL_YEAR)


def pickup_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips with their pickup year added."""
    return ensure_year_month(silver_trips(spark, data_dir))
