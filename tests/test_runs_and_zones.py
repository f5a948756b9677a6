"""Step retries of the monthly run, and zone handling on hand-built rows."""

from __future__ import annotations

import pytest

from tripmart.operators.aggregate import zone_tip_ranking, zone_trips
from tripmart.operators.quality import unknown_zones
from tripmart.plans.monthly import StepFailed, run_step


def test_step_is_retried_once_then_succeeds():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise OSError("lost executor")
        return "done"

    assert run_step("flaky", flaky) == "done"
    assert len(calls) == 2


def test_failing_step_stops_after_its_attempts():
    calls = []

    def broken():
        calls.append(1)
        raise ValueError("bad input")

    with pytest.raises(StepFailed):
        run_step("broken", broken, attempts=2)
    assert len(calls) == 2


ZONES = "LocationID bigint, Borough string, Zone string, service_zone string"


def test_unknown_zones_cover_null_missing_and_unknown_ids(spark):
    zones = spark.createDataFrame(
        [(1, "A", "Airport", "Airports"), (7, "B", " Park ", "Core Zone"),
         (264, "Unknown", None, None), (265, None, "Outside", None)], ZONES)
    trips = spark.createDataFrame(
        [(1, 7), (None, 7), (7, 999), (264, 1), (265, 265), (7, 7)],
        "pu_location_id int, do_location_id int")
    rows = [(r.side, r.zone_id, r.trips) for r in unknown_zones(trips, zones).collect()]
    assert len(rows) == 5
    assert set(rows) == {
        ("pickup", None, 1), ("pickup", 264, 1), ("pickup", 265, 1),
        ("dropoff", 999, 1), ("dropoff", 265, 1),
    }


def test_zone_names_are_trimmed_and_unmatched_are_null(spark):
    zones = spark.createDataFrame(
        [(7, " Borough ", "  Café Park ", "Core Zone"), (265, None, "Outside", None)], ZONES)
    location = spark.createDataFrame([(7, 10), (8, 2), (None, 1), (265, 3)],
                                     "pu_location_id int, trip_count bigint")
    got = {r.pu_location_id: (r.borough, r.zone_name) for r in zone_trips(location, zones).collect()}
    assert got == {7: ("Borough", "Café Park"), 8: (None, None), None: (None, None),
                   265: (None, "Outside")}


def test_zone_tip_ranking_shares_ranks_and_skips_small_zones(spark):
    location = spark.createDataFrame(
        [(1, 100, 20.0), (2, 500, 20.0), (3, 150, 10.0), (4, 99, 50.0), (5, 200, float("nan")), (6, 200, None), (None, 900, 30.0)],
        "pu_location_id int, trip_count bigint, avg_tip_pct double")
    zones = spark.createDataFrame([(1, " Queens\t", "Astoria ", None), (3, None, "Noho", None)], ZONES)
    got = {r.pu_location_id: (r.tip_rank, r.borough, r.zone_name) for r in zone_tip_ranking(location, zones).collect()}
    assert got == {1: (1, "Queens", "Astoria"), 2: (1, None, None), 3: (3, None, "Noho"), 5: (None, None, None), 6: (None, None, None)}
