"""Data-quality jobs: cleaning rejects, quarantine, repeats, keys, late rows, zones, re-sends."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import run_dir, utc_now_iso
from tripmart.operators import quality
from tripmart.operators.conform import conform_silver
from tripmart.operators.features import add_trip_features, silver_from_raw
from tripmart.schema import BATCH_COLUMNS, CONFORMED_COLUMNS, SILVER_COLUMNS
from tripmart.plans.load import SILVER_PARTITIONS
from tripmart.plans.silver import silver_trips
from tripmart.sources.storage import read_stored, write_partitioned
from tripmart.sources.tables import TripTables

QUARANTINE_COLUMNS = CONFORMED_COLUMNS + BATCH_COLUMNS + ["reject_reason"]


def cleaning_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips removed by each cleaning rule, per delivery month."""
    conformed = conform_silver(TripTables.open(spark, data_dir).records, keep=["batch_month"])
    return quality.reject_counts(conformed, ["batch_month"]).orderBy("batch_month", "rule")


def load_with_quarantine(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Split the year's raw trips into the tables ``silver`` and ``trip_quarantine`` below ``folder``.

    Every raw trip ends up in one of them.  Returns the rejected ones, each with its first failed rule.
    """
    conformed = conform_silver(TripTables.open(spark, data_dir).records, keep=BATCH_COLUMNS)
    clean, quarantined = quality.split_quarantine(conformed)
    path = os.path.join(folder, "trip_quarantine")
    write_partitioned(quarantined, path, BATCH_COLUMNS)
    silver = add_trip_features(clean.drop(*BATCH_COLUMNS), utc_now_iso()).select(*SILVER_COLUMNS)
    write_partitioned(silver, os.path.join(folder, "silver"), SILVER_PARTITIONS)
    stored = read_stored(spark, path)
    return stored.select(
        *CONFORMED_COLUMNS,
        *[stored[c].cast("int").alias(c) for c in BATCH_COLUMNS],
        "reject_reason",
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw trips with their first failed rule; the clean ones are stored as silver in the same run."""
    return load_with_quarantine(spark, data_dir, run_dir(spark, "quarantine"))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows of the year's deliveries and how often each occurs."""
    records = TripTables.open(spark, data_dir).records
    report = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
              "DOLocationID", "fare_amount", "batch_month"]
    repeated = quality.repeated_rows(records, report)
    return repeated.select(
        repeated["VendorID"].cast("bigint").alias("VendorID"),
        repeated["tpep_pickup_datetime"].cast("timestamp").alias("tpep_pickup_datetime"),
        repeated["tpep_dropoff_datetime"].cast("timestamp").alias("tpep_dropoff_datetime"),
        repeated["PULocationID"].cast("bigint").alias("PULocationID"),
        repeated["DOLocationID"].cast("bigint").alias("DOLocationID"),
        "fare_amount",
        repeated["batch_month"].cast("int").alias("batch_month"),
        "copies",
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver row keys held by several rows, exact repeats told from distinct trips."""
    silver = silver_trips(spark, data_dir)
    return quality.key_collisions(silver, "row_id", ignore=["silver_loaded_utc"]).orderBy("row_id")


def late_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered in a month file other than their pickup month, per batch."""
    tables = TripTables.open(spark, data_dir)
    parts = [quality.off_month_rows(d.frame, "tpep_pickup_datetime") for d in tables.deliveries()]
    off = parts[0]
    for extra in parts[1:]:
        off = off.unionByName(extra)
    keys = BATCH_COLUMNS + ["pickup_year", "pickup_month"]
    from pyspark.sql import functions as F

    return off.groupBy(*keys).agg(F.sum("off_rows").cast("bigint").alias("off_rows")).orderBy(*keys)


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips per side and zone where the zone is unknown or missing from the lookup."""
    tables = TripTables.open(spark, data_dir)
    return quality.unknown_zones(silver_trips(spark, data_dir), tables.zones).orderBy(
        "side", "zone_id"
    )


def resend_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent trips classified against the year's silver rows."""
    tables = TripTables.open(spark, data_dir)
    stamp = utc_now_iso()
    target = silver_from_raw(tables.records, stamp)
    source = silver_from_raw(tables.resend, stamp)
    return quality.resend_changes(source, target).orderBy("change")
