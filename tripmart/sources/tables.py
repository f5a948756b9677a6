"""Named input tables of a data folder.

A data folder holds one Parquet file (or folder) per table:

* ``trip_records``  the monthly trip deliveries of one year, one batch per
  (``batch_year``, ``batch_month``), all in one writer's schema;
* ``trip_resend``   later re-deliveries in a newer writer's schema;
* ``taxi_zones``    the zone lookup.

Each delivery is read with its own inferred schema and never merged with
another's: the writers disagree on integer widths and column spelling, so
schemas are reconciled by the conform step, not by the reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.config import prepare_session

TRIP_RECORDS = "trip_records"
TRIP_RESEND = "trip_resend"
TAXI_ZONES = "taxi_zones"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of ``data_dir`` with its own schema."""
    return spark.read.option("mergeSchema", "false").parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Delivery:
    """One delivery: a table read with its own schema, split into monthly batches."""

    name: str
    frame: DataFrame


@dataclass(frozen=True)
class TripTables:
    """The trip deliveries and zone lookup of one data folder."""

    spark: SparkSession
    data_dir: str

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> TripTables:
        return cls(prepare_session(spark), data_dir)

    @property
    def records(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, TRIP_RECORDS)

    @property
    def resend(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, TRIP_RESEND)

    @property
    def zones(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, TAXI_ZONES)

    def deliveries(self) -> list[Delivery]:
        """Both deliveries in delivery order: the year's files, then the re-sends."""
        return [Delivery(TRIP_RECORDS, self.records), Delivery(TRIP_RESEND, self.resend)]
