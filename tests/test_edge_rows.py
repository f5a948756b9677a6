"""Silver rules on hand-built trips: one valid trip, then one change at a time."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from tripmart.config import prepare_session
from tripmart.operators.clean import clean_trips, reject_reason
from tripmart.operators.conform import AmbiguousColumnError, conform_silver
from tripmart.operators.features import silver_from_raw

RAW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "Airport_fee double"
)
FIELDS = [f.split()[0] for f in RAW_SCHEMA.split(", ")]

# Sunday 2023-01-01 10:00 to 10:30, 5 miles, fare 20, tip 4, one passenger, rate code 1.
BASE = dict(
    VendorID=1, tpep_pickup_datetime=datetime(2023, 1, 1, 10, 0, 0),
    tpep_dropoff_datetime=datetime(2023, 1, 1, 10, 30, 0), passenger_count=1.0,
    trip_distance=5.0, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=132,
    DOLocationID=7, payment_type=1, fare_amount=20.0, extra=0.0, mta_tax=0.5, tip_amount=4.0,
    tolls_amount=0.0, improvement_surcharge=1.0, total_amount=25.5, congestion_surcharge=2.5,
    Airport_fee=0.0,
)


def trip(**changes):
    row = dict(BASE, **changes)
    return tuple(row[name] for name in FIELDS)


def silver_rows(spark, *rows):
    prepare_session(spark)
    raw = spark.createDataFrame(list(rows), RAW_SCHEMA)
    return silver_from_raw(raw, "2027-01-01T00:00:00").collect()


def test_valid_trip_features(spark):
    (row,) = silver_rows(spark, trip())
    assert row.trip_duration_minutes == 30.0
    assert row.speed_mph == 10.0
    assert row.tip_pct == 20.0
    assert (row.pickup_hour, row.pickup_dayofweek, row.pickup_month) == (10, 1, 1)
    assert row.is_airport_trip == 0
    assert len(row.row_id) == 32 and row.row_id == row.row_id.lower()


@pytest.mark.parametrize("changes", [
    dict(tpep_pickup_datetime=None), dict(tpep_dropoff_datetime=None), dict(passenger_count=None),
    dict(fare_amount=0.0), dict(fare_amount=-20.0), dict(fare_amount=None),
    dict(trip_distance=0.0), dict(trip_distance=-1.0), dict(trip_distance=None),
    dict(passenger_count=0.0), dict(passenger_count=0.9), dict(passenger_count=9.0),
    dict(tpep_dropoff_datetime=datetime(2023, 1, 1, 10, 0, 0)),
    dict(tpep_dropoff_datetime=datetime(2023, 1, 1, 9, 0, 0)),
])
def test_invalid_trip_dropped(spark, changes):
    assert silver_rows(spark, trip(**changes)) == []


def test_passengers_truncate_toward_zero(spark):
    rows = silver_rows(spark, trip(passenger_count=8.0), trip(passenger_count=8.9))
    assert [r.passenger_count for r in rows] == [8, 8]


@pytest.mark.parametrize("tip,total", [(-1.0, -3.0), (None, None)])
def test_tip_and_total_clamped_to_zero(spark, tip, total):
    (row,) = silver_rows(spark, trip(tip_amount=tip, total_amount=total))
    assert (row.tip_amount, row.total_amount, row.tip_pct) == (0.0, 0.0, 0.0)


def test_half_minute_trip_has_no_speed(spark):
    short = trip(tpep_dropoff_datetime=datetime(2023, 1, 1, 10, 0, 30))
    longer = trip(tpep_dropoff_datetime=datetime(2023, 1, 1, 10, 0, 31))
    a, b = silver_rows(spark, short, longer)
    assert a.speed_mph is None
    assert b.speed_mph == pytest.approx(580.645, abs=1e-3)


def test_large_tip_percent(spark):
    (row,) = silver_rows(spark, trip(tip_amount=30.0))
    assert row.tip_pct == 150.0


@pytest.mark.parametrize("code,flag", [(2.0, 1), (3.0, 1), (99.0, 0), (None, None)])
def test_airport_flag(spark, code, flag):
    (row,) = silver_rows(spark, trip(RatecodeID=code))
    assert row.is_airport_trip == flag


def test_nan_fare_is_kept(spark):
    (row,) = silver_rows(spark, trip(fare_amount=float("nan")))
    assert math.isnan(row.fare_amount) and math.isnan(row.tip_pct)


def test_repeated_trip_kept_with_same_key(spark):
    a, b = silver_rows(spark, trip(), trip())
    assert a.row_id == b.row_id


def test_row_key_text(spark):
    import hashlib

    (row,) = silver_rows(spark, trip(fare_amount=12.5))
    text = "2023-01-01 10:00:00|2023-01-01 10:30:00|132|7|12.5"
    assert row.row_id == hashlib.md5(text.encode()).hexdigest()


def test_null_zone_parts_are_skipped_in_key(spark):
    import hashlib

    (row,) = silver_rows(spark, trip(PULocationID=None, fare_amount=70.0))
    text = "2023-01-01 10:00:00|2023-01-01 10:30:00|7|70.0"
    assert row.row_id == hashlib.md5(text.encode()).hexdigest()


def test_reject_reason_order(spark):
    prepare_session(spark)
    raw = spark.createDataFrame([
        trip(passenger_count=None, fare_amount=-1.0),
        trip(fare_amount=-1.0, trip_distance=-1.0),
        trip(trip_distance=0.0, passenger_count=0.0),
        trip(passenger_count=9.0, tpep_dropoff_datetime=datetime(2023, 1, 1, 9, 0, 0)),
        trip(tpep_dropoff_datetime=datetime(2023, 1, 1, 9, 0, 0)),
        trip(),
    ], RAW_SCHEMA)
    reasons = [r[0] for r in conform_silver(raw).select(reject_reason()).collect()]
    assert reasons == ["missing_required", "non_positive_fare", "non_positive_distance",
                       "passengers_out_of_range", "dropoff_not_after_pickup", None]


def test_cleaning_is_idempotent(spark):
    prepare_session(spark)
    raw = spark.createDataFrame([trip(), trip(tip_amount=-2.0), trip(fare_amount=0.0)], RAW_SCHEMA)
    once = clean_trips(conform_silver(raw))
    twice = clean_trips(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_conform_matches_names_ignoring_case_and_fills_missing(spark):
    prepare_session(spark)
    raw = spark.createDataFrame([(1, 2.5, 7.0)], "vendorid int, airport_fee double, extra_col double")
    row = conform_silver(raw).collect()[0]
    assert row.vendor_id == 1 and row.airport_fee == 2.5 and row.congestion_surcharge is None
    assert "extra_col" not in conform_silver(raw).columns


def test_conform_rejects_ambiguous_names(spark):
    raw = spark.createDataFrame([(1.0, 2.0)], "Airport_fee double, airport_fee double")
    with pytest.raises(AmbiguousColumnError):
        conform_silver(raw)


def test_conform_nan_and_overflow_ids_become_null(spark):
    raw = spark.createDataFrame([(float("nan"), 3e10)], "passenger_count double, RatecodeID double")
    row = conform_silver(raw).collect()[0]
    assert row.passenger_count is None and row.ratecode_id is None
