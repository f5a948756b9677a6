"""Large tables are shuffled by hashes and delivered columns, not by whole derived rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.test_plans import plan_text
from tripmart.operators import quality
from tripmart.operators.features import silver_by_month
from tripmart.plans.silver import silver_trips
from tripmart.sources.storage import write_overwrite
from tripmart.sources.tables import TripTables


def test_repeats_are_found_without_shuffling_all_rows(spark, capsys):
    nan = float("nan")
    rows = [(1, nan, None), (1, nan, None), (2, 0.0, "a"), (2, -0.0, "a"), (3, 1.0, "b"), (3, 2.0, "b"), (4, 1.0, "c")]
    frame = spark.createDataFrame(rows, "id int, x double, s string")
    repeated = quality.repeated_rows(frame, ["id"])
    assert sorted(map(tuple, repeated.collect())) == [(1, 2), (2, 2)]
    collisions = quality.key_collisions(frame, "id")
    assert sorted(map(tuple, collisions.collect())) == [(1, 2, 1), (2, 2, 1), (3, 2, 2)]
    assert "BroadcastHashJoin" in plan_text(repeated, capsys)


def test_rows_stay_in_place_while_repeats_are_found(spark, sf001, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = TripTables.open(spark, sf001).records
        assert "SortMergeJoin" not in plan_text(quality.perhaps_repeated(records, records.columns), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_more_repeats_than_are_sent_give_the_same_rows(spark, sf001, monkeypatch):
    records = TripTables.open(spark, sf001).records
    records = records.union(records.limit(50))
    found = quality.repeated_rows(records, ["VendorID"]).groupBy("copies").count().collect()
    monkeypatch.setattr(quality, "MOST_SENT", 0)
    assert sorted(quality.repeated_rows(records, ["VendorID"]).groupBy("copies").count().collect()) == sorted(found)


def test_silver_is_derived_after_its_rows_are_spread(spark, sf001, capsys):
    raw = TripTables.open(spark, sf001).records
    text = plan_text(silver_by_month(raw, "t"), capsys)
    shuffled, derived = text.split("Exchange\n")[-2:]
    assert "md5" in derived and "md5" not in shuffled
    assert silver_by_month(raw, "t").exceptAll(silver_trips(spark, sf001, "t")).isEmpty()
