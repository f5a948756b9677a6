"""Gold aggregates over silver trips and the small reports built on them.

Every gold table groups by a small key (hour x weekday, pickup zone, year x
month), so Spark aggregates partially on each input partition before the
shuffle and only a few rows per key and partition cross the network.  A
hot key (an airport zone holding a tenth of all trips) therefore costs no
more than any other.  Averages skip NULLs; ``count(*)`` does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.features import ensure_year_month, filter_min_year


def _avg(name: str, places: int = 4) -> Column:
    return F.round(F.avg(name), places)


def gold_hourly(silver: DataFrame) -> DataFrame:
    """Trips and rounded averages per pickup hour and weekday, all years."""
    return silver.groupBy("pickup_hour", "pickup_dayofweek").agg(
        F.count(F.lit(1)).alias("trip_count"),
        _avg("fare_amount").alias("avg_fare"),
        _avg("tip_pct").alias("avg_tip_pct"),
        _avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        _avg("speed_mph").alias("avg_speed_mph"),
        _avg("tip_amount").alias("avg_tip_amount"),
    )


def gold_location(silver: DataFrame) -> DataFrame:
    """Trips, rounded averages and airport-trip rate per pickup zone, all years."""
    return silver.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        _avg("fare_amount").alias("avg_fare"),
        _avg("tip_pct").alias("avg_tip_pct"),
        _avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        _avg("tip_amount").alias("avg_tip_amount"),
        _avg("is_airport_trip").alias("airport_trip_rate"),
    )


def gold_monthly(silver: DataFrame, min_year: int | None = None, fare_places: int = 4) -> DataFrame:
    """Revenue (sum of fares), tips and averages per pickup year and month.

    ``min_year`` drops earlier pickups (corrupt dates) before grouping;
    the published table uses 2020 and rounds ``avg_fare`` to 2 places.
    """
    rows = silver if min_year is None else filter_min_year(silver, min_year)
    rows = ensure_year_month(rows)
    return rows.groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.round(F.sum("fare_amount"), 2).alias("total_revenue"),
        F.round(F.sum("tip_amount"), 2).alias("total_tips"),
        _avg("fare_amount", fare_places).alias("avg_fare"),
        _avg("tip_pct").alias("avg_tip_pct"),
        _avg("speed_mph").alias("avg_speed_mph"),
        _avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def fare_by_hour(hourly: DataFrame) -> DataFrame:
    """Average fare per hour over all weekdays, each hourly row weighted by its trips."""
    weighted = F.when(F.col("avg_fare").isNotNull(), F.col("avg_fare") * F.col("trip_count"))
    weight = F.when(F.col("avg_fare").isNotNull(), F.col("trip_count"))
    agg = hourly.groupBy("pickup_hour").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum(weighted).alias("_weighted"),
        F.sum(weight).alias("_weight"),
    )
    return agg.select(
        "pickup_hour",
        "trip_count",
        F.round(
            F.when(F.col("_weight") > 0, F.col("_weighted") / F.col("_weight")), 4
        ).alias("avg_fare"),
    )


def _without_margins(name: str) -> Column:
    """A text column without leading and trailing white space of any kind."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def zone_names(zones: DataFrame) -> DataFrame:
    """Zone ids with trimmed borough and zone names."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("_zone_id"),
        _without_margins("Borough").alias("borough"),
        _without_margins("Zone").alias("zone_name"),
    )


def zone_trips(location: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone with trimmed borough and zone names from the lookup."""
    names = zone_names(zones)
    joined = location.join(
        names, location["pu_location_id"].cast("bigint") == names["_zone_id"], "left"
    )
    return joined.select("pu_location_id", "trip_count", "borough", "zone_name")


def zone_tip_ranking(location: DataFrame, zones: DataFrame, min_trips: int = 100) -> DataFrame:
    """Pickup zones of at least ``min_trips`` trips ranked by average tip percent, highest first.

    Equal averages share a rank.  A zone without a number as its average has
    no rank and does not count for others.  The ranking covers one row per zone.
    """
    rated = F.col("avg_tip_pct").isNotNull() & ~F.isnan("avg_tip_pct")
    enough = location.where(F.col("pu_location_id").isNotNull() & (F.col("trip_count") >= min_trips))
    order = Window.partitionBy(rated).orderBy(F.desc("avg_tip_pct"))
    ranked = enough.withColumn("tip_rank", F.when(rated, F.rank().over(order)))
    named = ranked.join(zone_names(zones), F.col("pu_location_id") == F.col("_zone_id"), "left")
    return named.select("tip_rank", "pu_location_id", "borough", "zone_name", "trip_count", "avg_tip_pct")


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def rows_per_month(silver: DataFrame) -> DataFrame:
    """Rows per pickup month (years mixed), the post-write check."""
    return silver.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("row_count"))


def rows_per_year(silver: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Rows per calendar year of ``ts``, exposing corrupt dates."""
    return silver.groupBy(F.year(ts).alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def monthly_change(monthly: DataFrame) -> DataFrame:
    """Each month's trips and revenue beside the previous calendar month's, with % change."""
    prev = monthly.select(
        F.when(F.col("pickup_month") == 12, F.col("pickup_year") + 1)
        .otherwise(F.col("pickup_year"))
        .alias("_year"),
        F.when(F.col("pickup_month") == 12, F.lit(1))
        .otherwise(F.col("pickup_month") + 1)
        .alias("_month"),
        F.col("total_trips").alias("prev_trips"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    joined = monthly.join(
        prev,
        (monthly["pickup_year"] == prev["_year"]) & (monthly["pickup_month"] == prev["_month"]),
        "left",
    )
    change = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.round((F.col("total_revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100.0, 2),
    )
    return joined.select(
        "pickup_year",
        "pickup_month",
        "total_trips",
        "total_revenue",
        "prev_trips",
        "prev_revenue",
        change.alias("revenue_change_pct"),
    )


def gold_totals(gold: DataFrame, table_name: str, count_col: str) -> DataFrame:
    """One row: the table's name and the trips its rows account for."""
    return gold.agg(F.sum(count_col).cast("bigint").alias("gold_trips")).select(
        F.lit(table_name).alias("table_name"), "gold_trips"
    )


def reconcile(totals: Sequence[DataFrame], silver: DataFrame, filtered: dict[str, int]) -> DataFrame:
    """Compare each gold table's trips with the silver rows it should cover.

    ``filtered`` names tables built from a year-filtered silver and their
    minimum year.  Silver counts are scalar subqueries, which the optimizer
    merges into one pass over silver.
    """
    expected = silver.select(F.count(F.lit(1))).scalar()
    for name, year in filtered.items():
        since = silver.select(
            F.count_if(F.col("pickup_datetime") >= F.to_timestamp(F.lit(f"{year:04d}-01-01 00:00:00")))
        ).scalar()
        expected = F.when(F.col("table_name") == name, since).otherwise(expected)
    union = totals[0]
    for extra in totals[1:]:
        union = union.unionByName(extra)
    return union.select(
        "table_name",
        "gold_trips",
        expected.cast("bigint").alias("silver_trips"),
    ).withColumn("matches", F.coalesce(F.col("gold_trips"), F.lit(0)) == F.col("silver_trips"))


def column_summary(df: DataFrame, name: str, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample stddev, min, approximate quartiles and max of a column.

    Quartiles come from a mergeable sketch (``percentile_approx``) whose rank
    error is at most n / ``accuracy``; they are values present in the data.
    """
    col = F.col(name)
    stats = df.agg(
        F.count(col).cast("double").alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("stddev"),
        F.min(col).cast("double").alias("min"),
        F.percentile_approx(col, [0.25, 0.75], accuracy).alias("_q"),
        F.max(col).cast("double").alias("max"),
    )
    labels = ["count", "mean", "stddev", "min", "25%", "75%", "max"]
    values = [
        F.col("count"), F.col("mean"), F.col("stddev"), F.col("min"),
        F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double"), F.col("max"),
    ]
    entries = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(label).alias("statistic"), value.alias("value"))
          for i, (label, value) in enumerate(zip(labels, values))]
    )
    return (
        stats.select(F.inline(entries))
        .orderBy("i")
        .select("statistic", "value")
    )
