"""Writing and reading stored tables.

Tables are folders of Parquet files (or another ``format`` the session
supports).  A full replace is written to a staging folder beside the
table and then swapped in by rename, so a run stopped midway never leaves
a half-written table behind: the old table stays until the new one is
complete, and a restarted run simply writes a new staging folder.  A replaced
table that an earlier run stored stays beside the new one, set aside.  If the
run stopped between the two renames of the swap, the old table is put back
before the next read or merge.  Readers
accept only folders that carry Spark's ``_SUCCESS`` commit marker.

Partitioned writes use the ``rebalance`` hint: adaptive execution splits a
heavy partition value into several files and packs light ones together,
so a busy month does not become one oversized file and a quiet one does
not scatter into many tiny ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

#: Tables that this process has stored; only these are removed when they are replaced.
_stored_here: set[str] = set()


class TableNotReadyError(RuntimeError):
    """The folder holds no committed table."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def restore_interrupted(spark: SparkSession, path: str) -> None:
    """Put the newest set-aside copy back if a stopped swap left no table at ``path``."""
    path = path.rstrip("/")
    if path_exists(spark, path):
        return
    fs, pattern = _fs(spark, f"{path}.__retired-*")
    copies = sorted(str(status.getPath()) for status in fs.globStatus(pattern) or ())
    if copies:
        _rename(spark, copies[-1], path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    restore_interrupted(spark, path)
    return path_exists(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the current run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def balanced_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows so each partition value lands in a few files of similar size."""
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df.hint("rebalance")


def _writer(df: DataFrame, fmt: str, partition_by: Sequence[str], options: dict[str, str] | None):
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    rebalance: bool = True,
    note: str | None = None,
    order_by: Sequence[str] = (),
) -> str:
    """Replace the table at ``path`` with ``df``, schema included, all or nothing.

    The rows are written to a staging folder next to ``path``; only after
    that job commits is the old table moved aside and the new one renamed
    into place.  ``note`` names an empty file that appears in the table
    together with the rows.  Files are sorted by ``order_by``, so that readers
    can skip parts of them by their statistics.  Returns ``path``.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    staging = f"{path}.__staging-{uuid.uuid4().hex[:12]}"
    frame = balanced_for_write(df, partition_by) if rebalance else df
    if order_by:
        frame = frame.sortWithinPartitions(*partition_by, *order_by)
    _writer(frame, fmt, partition_by, options).save(staging)
    if note:
        mark(spark, f"{staging}/{note}")
    return swap_in(spark, staging, path)


def swap_in(spark: SparkSession, staging: str, path: str) -> str:
    """Move a finished folder to ``path``.

    What stood there is removed afterwards if this process stored it, and
    stays in a ``__retired`` folder beside ``path`` otherwise.
    """
    restore_interrupted(spark, path)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    retired = f"{path}.__retired-{stamp}-{uuid.uuid4().hex[:8]}"
    had_old = path_exists(spark, path)
    if had_old:
        _rename(spark, path, retired)
    _rename(spark, staging, path)
    if had_old and path in _stored_here:
        _remove_own(spark, retired)
    _stored_here.add(path)
    return path


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty file at ``path``."""
    fs, file = _fs(spark, path)
    fs.create(file, True).close()


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> str:
    """Replace an unpartitioned table."""
    return replace_table(df, path, (), fmt, options, rebalance=False)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      note: str | None = None, order_by: Sequence[str] = ()) -> str:
    """Replace a whole table partitioned by ``partition_by``, files balanced per value."""
    return replace_table(df, path, partition_by, fmt, options, rebalance=True, note=note, order_by=order_by)


def read_stored(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read a committed table; partition columns go back to ``columns`` order.

    Raises ``TableNotReadyError`` when the folder has no committed table.
    """
    if not is_committed(spark, path):
        raise TableNotReadyError(f"no committed table at {path}")
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def read_stored_typed(spark: SparkSession, path: str, types: Sequence[tuple[str, str]],
                      fmt: str = "parquet") -> DataFrame:
    """Read a committed table and restore column order and types.

    Partition values come back from folder names with inferred types, so
    they are cast back to the declared ones.
    """
    df = read_stored(spark, path, None, fmt)
    from pyspark.sql import functions as F

    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in types])
