"""Demand and traffic figures over silver trips: daily series, busy taxis, typical fares of a route."""

from __future__ import annotations

from calendar import timegm
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def daily_pickups(trips: DataFrame, year: int) -> DataFrame:
    """``trips`` of each pickup zone on each day of ``year``, days without any included.

    A zone is listed if it has a trip at all; trips without a zone are not.
    Trips are counted before zones meet the calendar, so that join is small.
    """
    counted = trips.where("pu_location_id IS NOT NULL").groupBy(
        "pu_location_id", F.to_date("pickup_datetime").alias("pickup_date")).agg(F.count("*").alias("trips"))
    days = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    calendar = counted.select("pu_location_id").distinct().select("pu_location_id", F.explode(days).alias("pickup_date"))
    found = calendar.join(counted, ["pu_location_id", "pickup_date"], "left")
    return found.select("pu_location_id", "pickup_date", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))


def beside_week_before(series: DataFrame) -> DataFrame:
    """A gap-free daily ``series`` with the trips seven days earlier and the mean of the seven days before."""
    by_day = Window.partitionBy("pu_location_id").orderBy("pickup_date")
    week = by_day.rowsBetween(-7, -1)
    return series.withColumns({
        "trips_week_before": F.lag("trips", 7).over(by_day),
        "avg_trips_7d": F.when(F.count("*").over(week) == 7, F.avg("trips").over(week)),
    })


def forecast_week_ahead(series: DataFrame, weeks: int = 8) -> DataFrame:
    """A gap-free daily ``series`` with a ``forecast``: the mean of the same weekday in the last ``weeks`` weeks.

    Nothing later than seven days before a day is used.  Without any earlier day the forecast is 0.
    """
    by_day = Window.partitionBy("pu_location_id").orderBy("pickup_date")
    earlier = F.array_compact(F.array(*[F.lag("trips", 7 * k).over(by_day) for k in range(1, weeks + 1)]))
    total = F.aggregate("earlier", F.lit(0).cast("long"), lambda a, b: a + b)
    forecast = F.when(F.size("earlier") > 0, total / F.size("earlier")).otherwise(0.0)
    return series.withColumn("earlier", earlier).withColumn("forecast", forecast).drop("earlier")


def busy_hours(trips: DataFrame, year: int) -> DataFrame:
    """``hour_start``, ``peak_trips`` under way at once and ``busy_minutes`` of each hour of ``year``.

    Trips are cut at full hours.  Begins and ends are summed by second before
    they are put in order, so an hour has at most 3,600 rows whatever its traffic.
    """
    first, last = (timegm((y, 1, 1, 0, 0, 0)) for y in (year, year + 1))
    # Casts from time to whole numbers round down, also before 1970.
    trips = trips.select(F.greatest(F.col("pickup_datetime").cast("long"), F.lit(first)).alias("begin"),
                         F.least(F.col("dropoff_datetime").cast("long"), F.lit(last)).alias("end")).where("begin < end")
    hours = F.explode(F.sequence(F.expr(f"begin div {HOUR}"), F.expr(f"(end - 1) div {HOUR}")))
    parts = trips.select("begin", "end", hours.alias("hour")).select(
        "hour", F.greatest("begin", F.col("hour") * HOUR).alias("begin"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))
    busy = F.col("end") - F.col("begin")
    events = F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), busy.alias("busy")),
                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy"))))
    by_second = parts.select("hour", events).groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    under_way = by_second.withColumn("under_way", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    found = under_way.groupBy("hour").agg(F.max("under_way").alias("peak"), (F.sum("busy") / 60).alias("minutes"))
    calendar = trips.sparkSession.range(first // HOUR, last // HOUR).withColumnRenamed("id", "hour")
    return calendar.join(found, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        F.coalesce("peak", F.lit(0)).cast("long").alias("peak_trips"), F.coalesce("minutes", F.lit(0.0)).alias("busy_minutes"))


def group_medians(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``row_count`` and the exact median of each measure, ``median_<name>``, per group of ``keys``.

    Equal values are counted first.  The counts of a group are then summed in
    order of value, which Spark does row by row and on disk if need be, so no
    group has to fit in memory.  NULL and NaN values are left out; the median of an even number
    is the mean of the two middle values.  NULL keys are groups of their own.
    """
    def value(name: str) -> Column:
        number = F.col(name).cast("double")
        return F.when(~F.isnan(number), number)

    entries = F.array(*[F.struct(F.lit(i).alias("measure"), value(name).alias("value")) for i, name in enumerate(measures)])
    counted = rows.select(*keys, F.inline(entries)).groupBy(*keys, "measure", "value").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    placed = counted.withColumns({
        "upto": F.sum("n").over(group.orderBy(F.asc_nulls_last("value"))),
        "total": F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(group)})

    def at(place: str) -> Column:
        here = F.expr(f"value IS NOT NULL AND upto - n < {place} AND {place} <= upto")
        return F.max(F.when(here, F.col("value")))

    found = placed.groupBy(*keys, "measure").agg(
        F.sum("n").alias("n"), ((at("(total + 1) div 2") + at("total div 2 + 1")) / 2).alias("median"))
    return found.groupBy(*keys).agg(
        F.max("n").alias("row_count"),
        *[F.max(F.when(F.col("measure") == i, F.col("median"))).alias(f"median_{name}") for i, name in enumerate(measures)])
