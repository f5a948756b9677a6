"""Jobs on the odd data folder (NULLs, repeated rows and keys) against their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_rows_match, data_root, duck_rows
from tripmart.plans import bronze, gold, gold_sql, quality, quality_sql, silver, silver_sql

CASES = [
    (silver.conform_trips, silver_sql.CONFORM_TRIPS_SQL),
    (silver.clean_trips, silver_sql.CLEAN_TRIPS_SQL),
    (gold.gold_hourly_stats, gold_sql.GOLD_HOURLY_STATS_SQL),
    (gold.gold_location_stats, gold_sql.GOLD_LOCATION_STATS_SQL),
    (gold.gold_monthly_stats, gold_sql.GOLD_MONTHLY_STATS_SQL),
    (gold.dashboard_zone_trips, gold_sql.DASHBOARD_ZONE_TRIPS_SQL),
    (gold.gold_reconciliation, gold_sql.GOLD_RECONCILIATION_SQL),
    (quality.duplicate_trip_rows, quality_sql.DUPLICATE_TRIP_ROWS_SQL),
    (quality.row_key_collisions, quality_sql.ROW_KEY_COLLISIONS_SQL),
    (quality.resend_change_summary, quality_sql.RESEND_CHANGE_SUMMARY_SQL),
    (bronze.timestamp_range, quality_sql.TIMESTAMP_RANGE_SQL),
]


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    result = job(spark, odd)
    cols, expected = duck_rows(odd, sql)
    assert result.columns == cols
    assert_rows_match([tuple(r) for r in result.collect()], expected)


def test_profile_on_odd_data(spark, odd):
    summary = bronze.profile_summary(spark, odd).collect()[0]
    counts = bronze.batch_row_counts(spark, odd)
    assert summary.total_rows == counts.groupBy().sum("row_count").collect()[0][0]
    assert summary.months_error == ["2024-03"]
