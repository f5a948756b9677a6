"""Silver cleaning rules for conformed trips.

A trip is kept when its times and passenger count are present, fare and
distance are positive, it carries one to eight passengers and it ends after
it starts.  Tips and totals below zero, or missing, become zero.  There is
no de-duplication and no upper bound on fare or distance.

NaN compares greater than every number in Spark, so a NaN fare or distance
passes ``> 0``; that is the silver rule and is kept here.

The same rules are available one at a time, as a single filter, and as a
labelling expression that names the first rule a row fails, so rejected
rows can be counted or quarantined in the same pass that keeps the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("pickup_datetime", "dropoff_datetime", "passenger_count")
POSITIVE_COLUMNS = ("fare_amount", "trip_distance")
CLAMPED_COLUMNS = ("tip_amount", "total_amount")
PASSENGER_RANGE = (1, 8)

# Reject reasons, in the order rules are checked.
REJECT_RULES = (
    "missing_required",
    "non_positive_fare",
    "non_positive_distance",
    "passengers_out_of_range",
    "dropoff_not_after_pickup",
)


def required_present(cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond


def positive(name: str) -> Column:
    """``name > 0`` with NULL counted as failing."""
    return F.coalesce(F.col(name) > 0, F.lit(False))


def in_range(name: str, lo: int, hi: int) -> Column:
    return F.coalesce(F.col(name).between(lo, hi), F.lit(False))


def time_order(start: str = "pickup_datetime", end: str = "dropoff_datetime") -> Column:
    return F.coalesce(F.col(end) > F.col(start), F.lit(False))


def filter_required(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.filter(required_present(cols))


def filter_positive(df: DataFrame, cols: Sequence[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Keep rows where every one of ``cols`` is greater than zero (NULL fails)."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & (F.col(name) > 0)
    return df.filter(cond)


def filter_range(df: DataFrame, name: str = "passenger_count",
                 lo: int = PASSENGER_RANGE[0], hi: int = PASSENGER_RANGE[1]) -> DataFrame:
    """Keep rows with ``lo <= name <= hi``; NULL is dropped."""
    return df.filter(in_range(name, lo, hi))


def filter_time_order(df: DataFrame, start: str = "pickup_datetime",
                      end: str = "dropoff_datetime") -> DataFrame:
    """Keep rows whose end is strictly after their start."""
    return df.filter(time_order(start, end))


def clamp_amounts(df: DataFrame, cols: Sequence[str] = CLAMPED_COLUMNS,
                  floor: float = 0.0) -> DataFrame:
    """Raise each of ``cols`` to at least ``floor``; NULL becomes ``floor``, NaN stays."""
    return df.withColumns(
        {name: F.coalesce(F.greatest(F.col(name), F.lit(floor)), F.lit(floor)) for name in cols}
    )


def reject_reason() -> Column:
    """The first silver rule a conformed row fails, or NULL if it passes all."""
    lo, hi = PASSENGER_RANGE
    return (
        F.when(~required_present(), F.lit(REJECT_RULES[0]))
        .when(~positive("fare_amount"), F.lit(REJECT_RULES[1]))
        .when(~positive("trip_distance"), F.lit(REJECT_RULES[2]))
        .when(~in_range("passenger_count", lo, hi), F.lit(REJECT_RULES[3]))
        .when(~time_order(), F.lit(REJECT_RULES[4]))
    )


def valid_trip() -> Column:
    """Filter condition: a conformed row passes every silver rule.

    Written as plain comparisons (a NULL comparison fails a filter anyway)
    so the fare and distance bounds reach the Parquet scan as pushed filters.
    """
    lo, hi = PASSENGER_RANGE
    return (
        required_present()
        & (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("passenger_count").between(lo, hi)
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )


def clean_trips(df: DataFrame) -> DataFrame:
    """All silver rules in one filter, then the tip and total clamp."""
    return clamp_amounts(df.filter(valid_trip()))
