"""Latest versions of trips that were delivered again with corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schema import BATCH_COLUMNS, CONFORMED_COLUMNS

#: What stays the same when a trip is corrected.
TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"]


def latest_resent(later: DataFrame) -> DataFrame:
    """Rows of each trip's latest batch in ``later``, rows equal in all conformed columns once."""
    batch = F.struct(*BATCH_COLUMNS)
    latest = later.groupBy(*TRIP_KEY).agg(F.max(batch).alias("_latest"))
    rows = later.alias("r").join(latest.alias("l"), _same_trip("r", "l") & (F.struct(*[f"r.{c}" for c in BATCH_COLUMNS]) == F.col("_latest")))
    return rows.select(*[F.col(f"r.{c}") for c in CONFORMED_COLUMNS]).distinct()


def _same_trip(a: str, b: str) -> Column:
    same = F.lit(True)
    for name in TRIP_KEY:
        same &= F.col(f"{a}.{name}").eqNullSafe(F.col(f"{b}.{name}"))
    return same


def restated_months(first: DataFrame, later: DataFrame, min_year: int) -> DataFrame:
    """Trips, revenue and tips per pickup month before and after the corrections in ``later``.

    A trip that was delivered again counts in its latest version only; all
    others as they are, repeats included.  Sending the same corrections again
    changes nothing.  Sums leave out NaN.
    """
    columns = ["pickup_datetime", "fare_amount", "tip_amount"]
    again = later.select(*TRIP_KEY).distinct().withColumn("again", F.lit(True))
    old = first.select(*dict.fromkeys([*TRIP_KEY, *columns])).alias("f").join(again.alias("a"), _same_trip("f", "a"), "left")
    old = old.select(*[F.col(f"f.{c}") for c in columns], F.lit(True).alias("before"), F.col("again").isNull().alias("after"))
    new = latest_resent(later).select(*columns, F.lit(False).alias("before"), F.lit(True).alias("after"))
    rows = old.union(new).where(F.year("pickup_datetime") >= min_year)

    def total(name: str, when: str) -> Column:
        kept = F.when(F.col(when) & ~F.isnan(name), F.col(name))
        return F.round(F.coalesce(F.sum(kept), F.lit(0.0)), 2)

    measures = [F.count_if(F.col(w)).alias(f"trips_{w}") for w in ("before", "after")]
    measures += [total(name, w).alias(f"{out}_{w}") for name, out in (("fare_amount", "revenue"), ("tip_amount", "tips"))
                 for w in ("before", "after")]
    months = rows.groupBy(F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month")).agg(*measures)
    return months.where("trips_before + trips_after > 0")
