"""Month folders that can fail alone, restarts of the monthly run, and reads of the stored silver table."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from tripmart.plans import monthly
from tripmart.sources.storage import read_stored
from tripmart.sources.tables import TripTables


@pytest.fixture()
def months(spark, sf001, tmp_path):
    """Folders of three months: a sound one with another spelling, a damaged one and a missing one."""
    records = TripTables.open(spark, sf001).records.drop("batch_year")
    for month, frame in ((1, records.withColumnRenamed("Airport_fee", "airport_fee")), (2, records)):
        frame.where(frame.batch_month == month).drop("batch_month").coalesce(1).write.parquet(str(tmp_path / f"{month}"))
    (part,) = (tmp_path / "2").glob("*.parquet")
    part.write_bytes(part.read_bytes()[: part.stat().st_size // 2])
    for left in (tmp_path / "2").glob(".*.crc"):
        left.write_bytes(b"")
    return {month: str(tmp_path / f"{month}") for month in (1, 2, 3)}


@pytest.mark.parametrize("failing", ["a", "b", "c"])
def test_finished_steps_do_not_run_again(spark, tmp_path, failing):
    ran = []

    def step(name, broken):
        def run():
            ran.append(name)
            if name == broken:
                raise OSError("made up for the test")
        return monthly.Step(name, run, (f"table-{name}", "last"))

    with pytest.raises(monthly.StepFailed):
        monthly.run_steps(spark, [step(n, failing) for n in "abc"], str(tmp_path))
    ran.clear()
    stored = monthly.run_steps(spark, [step(n, None) for n in "abc"], str(tmp_path))
    assert ran == [n for n in "abc" if n >= failing]
    assert stored == {"last", *(f"table-{n}" for n in ran)}
    assert monthly.run_steps(spark, [step(n, None) for n in "abc"], str(tmp_path)) == set()
