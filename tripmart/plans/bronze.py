"""Bronze jobs: batch profile, schema drift, validation, tolerant scan, unions.

The expected batches are the twelve monthly files of 2023 and the three
re-delivery months of early 2024.  A batch with no rows in any delivery
is reported as an error, never silently skipped.  A delivery that is missing
or unreadable is told of and passed over: its batches are errors, the others
are profiled.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import prepare_session, report, run_dir
from tripmart.operators import profile
from tripmart.operators.conform import conform_bronze, conform_silver, union_by_name
from tripmart.schema import BATCH_COLUMNS, RAW_COLUMNS
from tripmart.sources.batches import scan_tolerant
from tripmart.sources.reports import write_document
from tripmart.sources.tables import TRIP_RECORDS, TRIP_RESEND, Delivery, TripTables, table_path

log = logging.getLogger(__name__)

FIRST_BATCH = (2023, 1)
LAST_BATCH = (2024, 3)
# The monthly files of the base year.
YEAR_BATCHES = ((2023, 1), (2023, 12))


def _deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """The readable deliveries; raises ``NoReadableBatchError`` if there is none."""
    names = (TRIP_RECORDS, TRIP_RESEND)
    scan = scan_tolerant(prepare_session(spark), [(name, table_path(data_dir, name)) for name in names])
    if len(scan.batches) < len(names):
        for skipped in scan.errors.collect():
            report(f"{skipped.status} delivery {skipped.batch}", skipped.error)
    return scan.batches


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivered batch across both deliveries."""
    return profile.batch_row_counts(_deliveries(spark, data_dir)).orderBy(*BATCH_COLUMNS)


def batch_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of every delivered batch."""
    return profile.batch_schemas(_deliveries(spark, data_dir)).orderBy(*BATCH_COLUMNS, "position")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added, removed or retyped against the earliest batch."""
    return profile.schema_drift(_deliveries(spark, data_dir)).orderBy(*BATCH_COLUMNS, "column_name")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per batch and column."""
    return profile.null_counts(_deliveries(spark, data_dir)).orderBy(*BATCH_COLUMNS, "column_name")


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and stddev of the money and count columns per batch."""
    return profile.numeric_stats(_deliveries(spark, data_dir)).orderBy(*BATCH_COLUMNS, "column_name")


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative fares and distances per batch."""
    return profile.negative_counts(_deliveries(spark, data_dir)).orderBy(*BATCH_COLUMNS)


def timestamp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest pickup and drop-off per batch."""
    return profile.timestamp_range(_deliveries(spark, data_dir)).orderBy(*BATCH_COLUMNS)


def distinct_vendor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor codes seen per batch, NULL included."""
    return profile.distinct_values(
        _deliveries(spark, data_dir), "VendorID", "vendor_id", "bigint"
    ).orderBy(*BATCH_COLUMNS, "vendor_id")


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and headline measures of every expected batch."""
    return profile.batch_profile(_deliveries(spark, data_dir), FIRST_BATCH, LAST_BATCH)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the batch profile."""
    return profile.profile_summary(batch_status(spark, data_dir))


def _report_name(now: datetime) -> str:
    return f"bronze_profile_{now.strftime('%Y%m%dT%H%M%SZ')}.json"


def save_profile_report(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the batch profile as one JSON file named by its UTC time; return its path."""
    now = datetime.now(timezone.utc)
    doc = profile.profile_document(
        _deliveries(spark, data_dir), FIRST_BATCH, LAST_BATCH,
        now.replace(tzinfo=None).isoformat(),
    )
    return write_document(doc, folder, _report_name(now))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every expected batch, save the JSON report, return the per-batch rows."""
    path = save_profile_report(spark, data_dir, os.path.join(run_dir(spark, "profile"), "reports"))
    log.info("profile report written to %s", path)
    return batch_status(spark, data_dir).orderBy(*BATCH_COLUMNS)


def profile_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the batch profile report; return its name and number of month entries."""
    path = save_profile_report(spark, data_dir, os.path.join(run_dir(spark, "profile"), "reports"))
    doc = spark.read.option("multiLine", "true").json(path)
    # Each month is one field of the document's "months" object.
    months = len(doc.schema["months"].dataType.fields)
    return doc.select(
        F.lit(os.path.basename(path)).alias("report_name"),
        F.lit(months).cast("int").alias("months"),
    )


def bronze_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability of every listed batch; fails when none is readable."""
    status = batch_status(spark, data_dir)
    result = status.select(
        *BATCH_COLUMNS,
        (F.col("status") == "ok").alias("readable"),
        "row_count",
        F.when(F.col("status") != "ok", F.format_string(
            "no rows delivered for batch %04d-%02d", F.col("batch_year"), F.col("batch_month")
        )).alias("error"),
    ).orderBy(*BATCH_COLUMNS)
    if not result.filter("readable").take(1):
        raise RuntimeError("no listed batch is readable")
    return result


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's files conformed to the raw schema: NULLs per column and total rows."""
    raw = conform_bronze(TripTables.open(spark, data_dir).records)
    totals = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name, _ in RAW_COLUMNS],
    )
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(pos).alias("position"),
                 F.lit(kind).alias("data_type"), F.col(name).cast("bigint").alias("null_count"))
        for pos, (name, kind) in enumerate(RAW_COLUMNS, start=1)
    ])
    result = totals.select(F.inline(entries), F.col("_total").alias("total_rows")).orderBy("position")
    report("pickup range", raw.agg(F.min("tpep_pickup_datetime"),
                                         F.max("tpep_pickup_datetime")).collect())
    report("sample rows", raw.take(5))
    return result


def bronze_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries conformed to silver names and united by name, batch columns kept."""
    tables = TripTables.open(spark, data_dir)
    keep = BATCH_COLUMNS
    return union_by_name([conform_silver(tables.records, keep), conform_silver(tables.resend, keep)])


def bronze_union_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's batches conformed to the 19 raw columns and united by position."""
    return conform_bronze(TripTables.open(spark, data_dir).records)
