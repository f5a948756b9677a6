"""Upsert cases, staged table replace, partitioned writes and publishing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from tripmart.sources.storage import (
    TableNotReadyError,
    is_committed,
    read_stored,
    write_overwrite,
)

SCHEMA = "row_id string, tip double, pickup_month int"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_uncommitted_folder_is_not_read(spark):
    path = tempfile.mkdtemp(prefix="half-")
    with pytest.raises(TableNotReadyError):
        read_stored(spark, path)


def test_table_set_aside_by_a_stopped_swap_is_put_back(spark, tmp_path):
    """A replace stopped between its two renames: the next merge finds the old rows."""
    from tripmart.sources import storage

    path = str(tmp_path / "table")
    storage.write_overwrite(spark.range(5), path)
    (tmp_path / "table").rename(tmp_path / "table.__retired-20240101T000000000000-a")
    assert storage.is_committed(spark, path)
    assert storage.read_stored(spark, path).count() == 5
    storage.write_overwrite(spark.range(7), path)
    assert storage.read_stored(spark, path).count() == 7
