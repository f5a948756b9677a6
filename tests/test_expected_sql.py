"""Each job against its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_rows_match, duck_rows
from tripmart.plans import  gold, gold_sql, silver, silver_sql

CASES = [
    (silver.conform_trips, silver_sql.CONFORM_TRIPS_SQL),
    (silver.clean_trips, silver_sql.CLEAN_TRIPS_SQL),
    (silver.required_fields_filter, silver_sql.REQUIRED_FIELDS_FILTER_SQL),
    (silver.positive_amounts_filter, silver_sql.POSITIVE_AMOUNTS_FILTER_SQL),
    (silver.passenger_range_filter, silver_sql.PASSENGER_RANGE_FILTER_SQL),
    (silver.time_order_filter, silver_sql.TIME_ORDER_FILTER_SQL),
    (silver.clamp_amounts, silver_sql.CLAMP_AMOUNTS_SQL),
    (gold.gold_hourly_stats, gold_sql.GOLD_HOURLY_STATS_SQL),
    (gold.gold_location_stats, gold_sql.GOLD_LOCATION_STATS_SQL),
    (gold.gold_monthly_stats_all, gold_sql.GOLD_MONTHLY_STATS_ALL_SQL),
    (gold.gold_monthly_stats, gold_sql.GOLD_MONTHLY_STATS_SQL),
    (gold.gold_monthly_preview, gold_sql.GOLD_MONTHLY_PREVIEW_SQL),
    (gold.dashboard_fare_by_hour, gold_sql.DASHBOARD_FARE_BY_HOUR_SQL),
    (gold.dashboard_zone_trips, gold_sql.DASHBOARD_ZONE_TRIPS_SQL),
    (gold.table_row_count, gold_sql.TABLE_ROW_COUNT_SQL),
    (gold.silver_rows_per_month, gold_sql.SILVER_ROWS_PER_MONTH_SQL),
    (gold.silver_year_probe, gold_sql.SILVER_YEAR_PROBE_SQL),
    (gold.monthly_revenue_change, gold_sql.MONTHLY_REVENUE_CHANGE_SQL),
    (gold.gold_reconciliation, gold_sql.GOLD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    result = job(spark, sf01)
    cols, expected = duck_rows(sf01, sql)
    assert result.columns == cols
    assert_rows_match([tuple(r) for r in result.collect()], expected)
