"""Sampling, split, gold properties and the tip model on the small data folders."""

from __future__ import annotations

import math
import os
import tempfile
from pyspark.sql import functions as F

from tripmart.operators import aggregate as agg
from tripmart.plans.silver import silver_trips


def test_gold_counts_sum_to_silver(spark, sf01):
    silver = silver_trips(spark, sf01, "t")
    n = silver.count()
    for gold, col in ((agg.gold_hourly(silver), "trip_count"),
                      (agg.gold_location(silver), "trip_count"),
                      (agg.gold_monthly(silver), "total_trips")):
        assert gold.agg(F.sum(col)).collect()[0][0] == n


def test_silver_does_not_depend_on_partitioning(spark, sf001):
    one = silver_trips(spark, sf001, "t")
    from tripmart.operators.features import silver_from_raw
    from tripmart.sources.tables import TripTables

    many = silver_from_raw(TripTables.open(spark, sf001).records.repartition(5), "t")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
