"""Silver features and the silver build.

``add_trip_features`` appends the nine silver columns to cleaned trips;
``build_silver`` runs conform, clean and features over every delivery and
unions the results.  All of it is narrow (row-wise) work: no shuffle
happens until a job aggregates or writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import (
    airport_flag,
    calendar_parts,
    row_fingerprint,
    tip_percent,
    trip_duration_minutes,
    trip_speed_mph,
)
from tripmart.operators.clean import clean_trips
from tripmart.operators.conform import conform_silver, union_by_name
from tripmart.schema import AIRPORT_RATE_CODES, ROW_KEY_COLUMNS, SILVER_COLUMNS


def add_trip_features(df: DataFrame, loaded_utc: str | F.Column) -> DataFrame:
    """Duration, speed, tip percent, calendar parts, airport flag, row key and load stamp.

    ``loaded_utc`` is the run's ISO-8601 UTC text, or a column computing it
    (a stream stamps each micro-batch).
    """
    minutes = trip_duration_minutes("pickup_datetime", "dropoff_datetime")
    with_minutes = df.withColumn("trip_duration_minutes", minutes)
    parts = calendar_parts("pickup_datetime")
    return with_minutes.withColumns(
        {
            "speed_mph": trip_speed_mph("trip_distance", "trip_duration_minutes"),
            "tip_pct": tip_percent("tip_amount", "fare_amount"),
            "pickup_hour": parts["pickup_hour"],
            "pickup_dayofweek": parts["pickup_dayofweek"],
            "pickup_month": parts["pickup_month"],
            "is_airport_trip": airport_flag("ratecode_id", AIRPORT_RATE_CODES),
            "row_id": row_fingerprint(df, ROW_KEY_COLUMNS),
            "silver_loaded_utc": F.lit(loaded_utc) if isinstance(loaded_utc, str) else loaded_utc,
        }
    )


def silver_from_raw(raw: DataFrame, loaded_utc: str | F.Column) -> DataFrame:
    """Silver rows of one delivery: conform, clean, derive; 28 columns in order."""
    return add_trip_features(clean_trips(conform_silver(raw)), loaded_utc).select(*SILVER_COLUMNS)


def silver_by_month(raw: DataFrame, loaded_utc: str) -> DataFrame:
    """``silver_from_raw`` with the rows of a pickup month brought together, for storing.

    Columns are derived after the shuffle, which so carries the delivered ones only.
    """
    trips = clean_trips(conform_silver(raw)).withColumn("pickup_month", F.month("pickup_datetime"))
    return add_trip_features(trips.hint("rebalance", "pickup_month"), loaded_utc).select(*SILVER_COLUMNS)


def build_silver(deliveries: Sequence[DataFrame], loaded_utc: str) -> DataFrame:
    """Silver rows of every delivery, unioned; repeated rows stay."""
    return union_by_name([silver_from_raw(raw, loaded_utc) for raw in deliveries]).select(
        *SILVER_COLUMNS
    )


def ensure_year_month(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add ``pickup_year`` and ``pickup_month`` from ``ts`` where absent."""
    wanted = {"pickup_year": F.year(ts), "pickup_month": F.month(ts)}
    return df.withColumns({k: v for k, v in wanted.items() if k not in df.columns})


def year_start(year: int) -> F.Column:
    """Midnight of January 1 of ``year`` in the session zone, folded to a literal."""
    return F.to_timestamp(F.lit(f"{year:04d}-01-01 00:00:00"))


def filter_min_year(df: DataFrame, year: int, ts: str = "pickup_datetime") -> DataFrame:
    """Rows whose time falls in ``year`` or later, as a plain lower bound."""
    return df.filter(F.col(ts) >= year_start(year))


def filter_year(df: DataFrame, year: int, ts: str = "pickup_datetime") -> DataFrame:
    """Rows whose time falls in calendar ``year``, as a half-open range."""
    return df.filter((F.col(ts) >= year_start(year)) & (F.col(ts) < year_start(year + 1)))
