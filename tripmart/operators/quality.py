"""Data-quality checks over raw and silver trips.

Each check is an aggregate whose output is far smaller than its input:
repeated rows, shared row keys, off-month rows, unknown zones and the
change class of re-sent trips.  Groupings aggregate partially before the
shuffle, so a key that holds a large share of the rows (an exact row
repeated many times, a busy zone) is collapsed on the map side instead of
landing whole on one task.  Lookups are joined after aggregation, when
both sides are small.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import run_dir
from tripmart.operators.clean import clamp_amounts, reject_reason, valid_trip
from tripmart.schema import BATCH_COLUMNS, CONFORMED_COLUMNS, UNKNOWN_ZONE_IDS
from tripmart.sources.storage import read_stored, write_overwrite


def label_rejects(conformed: DataFrame) -> DataFrame:
    """Conformed rows with ``reject_reason``: the first silver rule they fail, or NULL."""
    return conformed.withColumn("reject_reason", reject_reason())


def split_quarantine(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows ready for silver, rejected rows tagged with their first failed rule)."""
    clean = clamp_amounts(conformed.filter(valid_trip()))
    quarantined = label_rejects(conformed).filter(F.col("reject_reason").isNotNull())
    return clean, quarantined


def reject_counts(conformed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows each rule removes per group of ``by``, charged to the first failing rule."""
    labelled = label_rejects(conformed).filter(F.col("reject_reason").isNotNull())
    return labelled.groupBy(*by, F.col("reject_reason").alias("rule")).agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )


#: Repeated values that are sent to all tasks at most, some 50 bytes each in memory; more are left to Spark.
MOST_SENT = 2_000_000


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that several rows hold, stored.

    Few trips repeat.  Up to ``MOST_SENT`` values are sent to the rows that are
    joined to them, so those are neither shuffled nor sorted.
    """
    path = os.path.join(run_dir(df.sparkSession, "repeated"), column)
    write_overwrite(df.groupBy(column).count().where("count > 1").select(column), path)
    repeated = read_stored(df.sparkSession, path)
    return F.broadcast(repeated) if repeated.count() <= MOST_SENT else repeated


def perhaps_repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that may equal another one in ``columns``: those that share their hash."""
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    return hashed.join(repeated_values(hashed, "_hash"), "_hash", "left_semi").select(*df.columns)


def repeated_rows(df: DataFrame, report: Sequence[str]) -> DataFrame:
    """Distinct rows that occur more than once (NULL equals NULL, NaN equals NaN).

    Returns the ``report`` columns of each and ``copies``.  Only rows whose hash
    occurs twice are compared in full.
    """
    counted = perhaps_repeated(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).select(*report, "copies")


def key_collisions(df: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Keys held by several rows: how many rows, and how many of them differ.

    Only rows whose key may occur twice are aggregated: first per distinct row
    (collapsing exact repeats on the map side), then per key.
    """
    columns = [c for c in df.columns if c not in ignore]
    distinct_rows = perhaps_repeated(df, [key]).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_trips"),
    )
    return per_key.filter(F.col("rows") > 1)


def off_month_rows(df: DataFrame, ts: str, by: Sequence[str] = BATCH_COLUMNS) -> DataFrame:
    """Rows whose time falls outside their batch's year and month, per batch and month found."""
    year, month = F.year(ts), F.month(ts)
    off = df.filter(
        F.col(ts).isNotNull() & ((year != F.col(by[0])) | (month != F.col(by[1])))
    )
    return off.groupBy(
        F.col(by[0]).cast("int").alias(by[0]), F.col(by[1]).cast("int").alias(by[1]),
        year.alias("pickup_year"), month.alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("off_rows"))


def unknown_zones(silver: DataFrame, zones: DataFrame,
                  sides: Sequence[tuple[str, str]] = (("pickup", "pu_location_id"),
                                                      ("dropoff", "do_location_id")),
                  unknown_ids: Sequence[int] = UNKNOWN_ZONE_IDS) -> DataFrame:
    """Trips per side and zone id where the zone is NULL, not in the lookup, or an unknown id."""
    per_zone = reduce(DataFrame.unionByName, [
        silver.groupBy(F.lit(side).alias("side"), F.col(col).cast("int").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
        for side, col in sides
    ])
    known = zones.select(F.col("LocationID").cast("int").alias("zone_id")).filter(
        ~F.col("zone_id").isin(list(unknown_ids))
    ).distinct()
    return per_zone.join(known, "zone_id", "left_anti").select("side", "zone_id", "trips")


def resend_changes(source: DataFrame, target: DataFrame, key: str = "row_id",
                   trip: Sequence[str] = ("pickup_datetime", "dropoff_datetime",
                                          "pu_location_id", "do_location_id"),
                   compared: Sequence[str] = CONFORMED_COLUMNS) -> DataFrame:
    """Count re-sent rows as 'unchanged', 'updated', 'fare_corrected' or 'new' against ``target``.

    Each source row is tagged by three left joins against de-duplicated
    projections of the target (whole rows, keys, trips), so no join can
    multiply source rows and a key repeated many times in the target
    collapses to one row before the shuffle.  One job, one final count per
    class.
    """
    cols = [key, *compared]
    src = source.select(*cols)
    tgt_rows = target.select(*cols).distinct().withColumn("_same", F.lit(True))
    tgt_keys = target.select(F.col(key).alias("_key")).distinct().withColumn("_matched", F.lit(True))
    tgt_trips = target.select(*[F.col(c).alias(f"_t_{c}") for c in trip]).distinct().withColumn(
        "_trip", F.lit(True))
    same = reduce(lambda a, b: a & b, [src[c].eqNullSafe(tgt_rows[c]) for c in cols])
    tagged = src.join(tgt_rows, same, "left").select(*[src[c] for c in cols], "_same")
    tagged = tagged.join(tgt_keys, tagged[key] == tgt_keys["_key"], "left")
    on_trip = reduce(lambda a, b: a & b, [tagged[c].eqNullSafe(tgt_trips[f"_t_{c}"]) for c in trip])
    tagged = tagged.join(tgt_trips, on_trip, "left")
    change = (
        F.when(F.col("_same"), F.lit("unchanged"))
        .when(F.col("_matched"), F.lit("updated"))
        .when(F.col("_trip"), F.lit("fare_corrected"))
        .otherwise(F.lit("new"))
    )
    return tagged.groupBy(change.alias("change")).agg(
        F.count(F.lit(1)).cast("bigint").alias("source_rows")
    )
