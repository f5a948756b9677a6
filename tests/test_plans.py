"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python evaluation."""

from __future__ import annotations

import os
import tempfile

from tripmart.operators import aggregate as agg
from tripmart.plans.silver import silver_trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_silver_scan_prunes_and_pushes(spark, sf001, capsys):
    text = plan_text(agg.gold_hourly(silver_trips(spark, sf001, "t")), capsys)
    assert "GreaterThan(fare_amount,0.0)" in text
    assert "GreaterThan(trip_distance,0.0)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "store_and_fwd_flag" not in read_schema and "congestion_surcharge" not in read_schema
    assert "HashAggregate" in text and not any(node in text for node in PYTHON_NODES)


def test_quality_and_profile_plans_stay_in_the_jvm(spark, sf001, capsys):
    from tripmart.plans import bronze, quality

    for job in (quality.resend_change_summary, quality.row_key_collisions, bronze.batch_status,
                quality.duplicate_trip_rows):
        text = plan_text(job(spark, sf001), capsys)
        assert not any(node in text for node in PYTHON_NODES), job.__name__
